"""Packing documents into training sequences by concatenating and cutting.

All documents form one long row of tokens, which is cut into windows of equal
length.  A first pass encodes the texts and adds up the tokens of each
partition; prefix sums over these totals (one row per partition) say where
every document begins in the long row.  A second pass cuts each document at the
window bounds that fall into it, so only the last window has padding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed, read_table, slices, texts
from patmine.llm.words import encoder

TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per document: its partition, the tokens before it there, and its ids.

    Ids take two bytes each if the vocabulary allows it, else four.
    """

    def run(batches):
        words = encoder(tokenizer)
        narrow = max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        end = np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for rows in slices(batches):
            ids = [np.frombuffer(x + end, "<u4") for x in words.encode(rows["text"])]
            counts = np.array([len(x) for x in ids])
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()),
                "part": pa.array([part] * len(ids), pa.int64()),
                "before": pa.array(starts, pa.int64()),
                "doc_tokens": pa.array(counts, pa.int64()),
                "ids": pa.array([(x.astype("<u2") if narrow else x).tobytes() for x in ids], pa.binary()),
            })

    return texts(docs).mapInArrow(run, "doc_id long, part long, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and their places in sequences of ``window`` tokens.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens`` (with
    ``end_id``, which closes every document), ``sequence_id`` and ``offset``.
    Null and empty texts are one closing token; repeated rows are packed each on
    their own, null ids are kept, and other columns are ignored.  An empty table
    gives no pieces.
    """
    rows = checkpointed(encoded(docs, tokenizer, end_id))
    totals = rows.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input: small, however many documents there are.
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    placed = rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("place"), "doc_tokens", "ids")

    def run(batches):
        for docs in slices(batches):
            out = []
            for doc_id, place, n, ids in zip(docs["doc_id"], docs["place"], docs["doc_tokens"], docs["ids"]):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(place + start, window)
                    length = min(window - offset, n - start)
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)], n, sequence, offset))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with a checksum in place of the ids of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(docs, os.path.join(folder, TOKENIZER)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder packed into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))
