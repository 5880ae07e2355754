"""Encoding and decoding texts with reuse of the chunks that documents share.

A rolling hash over the bytes of a text decides where it is cut, so equal
passages are cut alike wherever they stand.  Each distinct chunk is encoded
once per Python worker.  A cut may fall within a word; the part of a text
between the last white space before a cut and the first one after it is
therefore encoded anew, and from there on the ids agree with those of the whole
text, because no token crosses white space.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.corpus import read_table, slices, texts
from patmine.llm.packing import TOKENIZER
from patmine.llm.words import WHITE, WordEncoder, encoder

CHUNK_BYTES = 1024
"""Mean length of a chunk; a power of two."""
CHUNKS_KEPT = 20_000
"""Chunks after which the cache starts anew: the bound on its memory."""

FIRST_WORD = re.compile(f"[^{WHITE}]*")
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: str, mean: int = CHUNK_BYTES) -> list[str]:
    """``text`` cut after each place where the hash of the last 16 bytes ends in zeros."""
    data = text.encode()
    if len(data) <= 16:
        return [text]
    h = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    cuts = np.flatnonzero((h[15:-1] >> np.uint32(8)) & np.uint32(mean - 1) == 0) + 16
    # A byte 10xxxxxx continues a character: no cut before it.
    bounds = [0, *(i for i in cuts.tolist() if data[i] & 0xC0 != 0x80), len(data)]
    return [data[a:b].decode() for a, b in zip(bounds, bounds[1:])]


class ChunkEncoder:
    """Encodes chunks once and mends the joins between them."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.known: dict[str, tuple[str, bytes, str | None]] = {}

    def _learn(self, new: list[str]) -> None:
        """Split each chunk into what touches its two edges and the words between."""
        cut = []
        for chunk in new:
            head = FIRST_WORD.match(chunk)[0]
            if len(head) == len(chunk):
                cut.append((chunk, "", None))
                continue
            tail = FIRST_WORD.match(chunk[::-1])[0][::-1]
            cut.append((head, chunk[len(head):len(chunk) - len(tail)], tail))
        ids = self.words.encode([body for _, body, _ in cut])
        self.known.update((chunk, (head, body, tail)) for chunk, (head, _, tail), body in zip(new, cut, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CHUNKS_KEPT:
            self.known = {}
        split = [chunks(text) for text in texts]
        new = {x for parts in split for x in parts if x not in self.known}
        if new:
            self._learn(list(new))
        plans, joins = [], set()
        for parts in split:
            plan, open_word = [], ""
            for head, body, tail in map(self.known.__getitem__, parts):
                open_word += head
                if tail is None:  # no white space: the word goes on
                    continue
                plan += [open_word, body]
                joins.add(open_word)
                open_word = tail
            joins.add(open_word)
            plans.append([*plan, open_word])
        joins = list(joins)
        mended = dict(zip(joins, self.words.encode(joins)))
        return [b"".join([x if isinstance(x, bytes) else mended[x] for x in plan]) for plan in plans]


@functools.lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(encoder(path))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (unsigned 32-bit little-endian) and the ``decoded`` text of each row.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows
    and null ids are kept; other columns are ignored.
    """

    def run(batches):
        coder = chunk_encoder(tokenizer)
        for rows in slices(batches):
            ids = coder.encode(rows["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "decoded": pa.array(coder.words.decode(ids), pa.string()),
            })

    return texts(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
