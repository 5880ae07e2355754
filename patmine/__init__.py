"""patmine: patent text mining and classification as Spark DataFrame jobs.

The package turns raw full-text section dumps and saved bibliographic search
responses into a patent corpus, mines it for terms that occur close together
in one sentence, and trains a bag-of-words classifier on hand labels.

Layout:

* ``functions``  -- Column expressions (markup removal, sentence and token
  rules, CPC rendering, label cleaning).
* ``operators``  -- DataFrame -> DataFrame operators (assembly, bibliography,
  proximity search, keywords, classification, reports).
* ``sources``    -- readers and writers (delimited text, XML responses, PDFs).
* ``plans``      -- composed jobs with input and output paths, and the named
  queries that read a folder of tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
