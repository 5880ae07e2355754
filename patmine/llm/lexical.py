"""Ranked search for the documents that share the telling words of an item.

Each task holds, for a block of documents, one bitmap per search term.  For an
item the bitmaps of its terms are turned into one mask per document, and
documents with equal masks form a group.  A group cannot score more than the
greatest gains of its terms, so groups are scored from the highest such bound
down, until no bound reaches the worst score kept.  Scores are whole numbers and
the result is exact.
"""

from __future__ import annotations

import math
import string
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import ascii_words, checkpointed, read_table, slices

TOP = 50
ITEM_BYTES = 4 << 20
"""Text of the items that are searched in one pass over the documents, about."""
MASK_TERMS = 64
NO_ID = (1 << 63) - 1
"""Stands for a null document id, which comes last among equal scores."""

words = ascii_words((string.ascii_letters + string.digits).encode())


def term_table(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of terms of each document, and which search ``terms`` it has how many ``times``."""

    def run(batches):
        for rows in slices(batches):
            split = [words(text) for text in rows["text"]]
            sizes = np.array([len(x) for x in split])
            found = np.fromiter(map(codes.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
            keys, times = np.unique((np.repeat(np.arange(len(split)), sizes) * len(codes) + found)[found >= 0], return_counts=True)
            owner, terms = np.divmod(keys, len(codes))
            ends = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, times array<int>")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several runs, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Block:
    """Bitmaps of the search terms over some documents, and what each term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        lists = batch["terms"]
        self.ids = batch["doc_id"].to_numpy()
        self.sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
        # Whole numbers of any size: the product can exceed 64 bits in a large corpus.
        length = np.array([50 + 50 * n * documents // total for n in batch["n"].to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.gains = weights[self.terms] * (10**9 * times // (1000 * times + 20 * length[owner]))
        self.best = np.zeros(len(weights), np.int64)
        np.maximum.at(self.best, self.terms, self.gains)
        order = np.argsort(self.terms, kind="stable")
        bounds = np.searchsorted(self.terms[order], np.arange(0, len(weights) + 512, 512))
        self.bitmaps = np.zeros((len(weights), -(-len(self.ids) // 8)), np.uint8)
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            own = order[start:end]
            bits = np.zeros((min(512, len(weights) - 512 * i), len(self.ids)), np.uint8)
            bits[self.terms[own] - 512 * i, owner[own]] = 1
            self.bitmaps[512 * i:512 * i + len(bits)] = np.packbits(bits, axis=1, bitorder="little")

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents by mask of matched terms: their order, first place and size of each group, and its greatest score.

        The mask has the terms that can add most; any others count as matched.
        """
        terms = terms[np.argsort(-self.best[terms], kind="stable")]
        named, rest = terms[:MASK_TERMS], terms[MASK_TERMS:]
        bits = np.unpackbits(self.bitmaps[named], axis=1, count=len(self.ids), bitorder="little")
        masks = np.zeros((8, len(self.ids)), np.uint8)
        masks[:-(-len(named) // 8)] = np.packbits(bits, axis=0, bitorder="little")
        masks = np.ascontiguousarray(masks.T).view("<u8")[:, 0]
        order = np.argsort(masks)
        starts = np.flatnonzero(np.r_[True, np.diff(masks[order]) != 0])
        matched = np.unpackbits(masks[order[starts]].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, count=len(named), bitorder="little")
        return order, starts, np.diff(np.r_[starts, len(order)]), matched @ self.best[named] + self.best[rest].sum()

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of documents that have at least one search term."""
        at = _ranges(self.starts[docs], self.sizes[docs])
        return np.add.reduceat(self.gains[at] * wanted[self.terms[at]], np.cumsum(self.sizes[docs]) - self.sizes[docs])

    def improve(self, best: tuple[np.ndarray, np.ndarray], terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids among those given and the documents of this block."""
        order, starts, sizes, bounds = self.groups(terms)
        wanted = np.zeros(len(self.best), bool)
        wanted[terms] = True
        by, at, step = np.argsort(-bounds), 0, k
        while at < len(by):
            worst = best[0][-1] if len(best[0]) == k else 1
            chosen = by[at:at + step]
            chosen = chosen[bounds[chosen] >= worst]
            if not len(chosen):
                break
            docs = order[_ranges(starts[chosen], sizes[chosen])]
            docs = docs[self.sizes[docs] > 0]
            if len(docs):
                scores = self.scores(docs, wanted)
                good = scores >= worst
                scores, ids = np.r_[best[0], scores[good]], np.r_[best[1], self.ids[docs[good]]]
                first = np.lexsort((ids, -scores))[:k]
                best = scores[first], ids[first]
            at, step = at + step, 2 * step
        return best


def _search(docs: DataFrame, items: list[tuple[int, int | None, list[bytes]]], k: int) -> DataFrame | None:
    """The best documents for a bounded number of items: ``item``, ``item_id``, ``doc_id``, ``score`` and ``part``."""
    codes = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(terms for _, _, terms in items)))}
    if not codes:
        return None
    table = checkpointed(term_table(docs, codes))
    documents, total = table.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = np.zeros(len(codes), np.int64)
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = [(item, item_id, np.array([codes[x] for x in terms])) for item, item_id, terms in items if terms]

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            if batch.num_rows and total:
                block = Block(batch, weights, documents, total)
                best = [block.improve(known, terms, k) for known, (_, _, terms) in zip(best, wanted)]
        found = [(item, item_id, doc_id, score) for (item, item_id, _), known in zip(wanted, best) for score, doc_id in zip(*(x.tolist() for x in known))]
        columns = [pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*columns, pa.array([TaskContext.get().partitionId()] * len(found), pa.int32())], ["item", "item_id", "doc_id", "score", "part"])

    return table.mapInArrow(run, "item long, item_id long, doc_id long, score long, part int")


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items`` (``item_id``, ``text``).

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    go by smaller id.  Null and empty texts have no terms; such items have no
    rows.  Repeated items are searched each on their own, repeated documents are
    ranked each, and other columns are ignored.  Items are taken in passes of
    about ``item_bytes`` of text, so the memory needed does not grow with them.
    """
    rows = checkpointed(items.select(
        F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")))
    passes = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // item_bytes) or 1
    found = None
    for i in range(passes):
        own = rows.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).collect()
        part = _search(docs, [(r.item, r.item_id, list(dict.fromkeys(words(bytes(r.text))))) for r in own], k)
        if part is not None:
            found = part if found is None else found.unionAll(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, item_id long, doc_id long, score long, part int")

    def best(df: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Each task has its own best documents.  They are merged in two steps, so no task meets those of all.
    merged = best(found.withColumn("share", F.pmod("part", F.lit(1024))), "item", "share")
    return best(merged, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
