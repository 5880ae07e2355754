"""Exact top-k search by inner product over a bit-sliced index.

The components of all vectors are integers.  For each component and each of its
leading bits a block of rows has one bitmap, with one bit per row.  A query adds
the bitmaps up, weighted by its own components, with bitwise logic on whole
bitmaps at once; the sums are again bitmaps, one per binary digit.  Walking them
from the most significant digit down gives the k-th greatest sum.  The trailing
bits left out of the index can move a score by a known amount at most, so the
rows that close to the k-th sum are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed, read_table

SCALE = 1024
ROWS_PER_BLOCK = 16_384
QUERIES_PER_PASS = 32_768
"""Queries that are sent to all tasks at once."""
ROWS_PER_TASK = 262_144
LEAST_TASKS = 64
INDEXED_BITS = 7
"""Leading bits of a component that the index holds."""


class BitSlices:
    """The index of one block: bitmaps by component and digit, and their complements."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = vectors.min(initial=0)
        width = int(vectors.max(initial=0) - low).bit_length()
        self.dropped = max(0, width - INDEXED_BITS)
        digits = max(1, width - self.dropped)
        kept = (vectors - low) >> self.dropped
        rows = -(-len(vectors) // 64) * 64
        bits = np.zeros((vectors.shape[1], digits, rows), np.uint8)
        for digit in range(digits):
            bits[:, digit, :len(vectors)] = ((kept >> digit) & 1).T
        slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.slices = np.stack([slices, ~slices])
        self.rows = np.packbits(np.arange(rows) < len(vectors), bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits, least first, of the weighted sums over all indexed components.

        A negative weight multiplies the complement, which shifts all sums alike.
        """
        weights = np.abs(query)
        digits = self.slices.shape[2]
        places = [(int(q < 0), j, b) for j, (q, w) in enumerate(zip(query.tolist(), weights.tolist()))
                  for b in range(w.bit_length()) if w >> b & 1]
        if not places:
            return []
        sign, column, shift = np.array(places).T
        out, carried = [], []
        place = 0
        while place < shift.max() + digits or carried:
            digit = place - shift
            here = (digit >= 0) & (digit < digits)
            stack = self.slices[sign[here], column[here], digit[here]]
            stack = np.concatenate([stack, *carried]) if carried else stack
            carried = []
            while len(stack) > 2:  # three bitmaps become one here and one at the next place
                third = len(stack) // 3
                a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
                odd = a ^ b
                carried.append((a & b) | (odd & c))
                stack = np.concatenate([odd ^ c, stack[3 * third:]])
            if len(stack) == 2:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
            out.append(stack[0] if len(stack) else np.zeros_like(self.rows))
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``k`` best, but for ``left_out``, and their exact scores."""
        allowed = self.rows.copy()
        for row in left_out.tolist():
            allowed[row >> 6] &= ~np.uint64(1 << (row & 63))
        sums = self.sums(query)
        equal, above, bound = allowed, 0, 0
        for place in range(len(sums) - 1, -1, -1):
            ones = equal & sums[place]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                equal, bound = ones, bound | 1 << place
            else:
                above, equal = above + count, equal & ~sums[place]
        slack = int(np.abs(query).sum()) * ((1 << self.dropped) - 1)
        bound = max(0, bound - (-(-slack >> self.dropped) if self.dropped else 0))
        equal, chosen = allowed, np.zeros_like(allowed)
        for place in range(len(sums) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & sums[place]
            else:
                chosen |= equal & sums[place]
                equal = equal & ~sums[place]
        rows = np.flatnonzero(np.unpackbits((chosen | equal).view(np.uint8), bitorder="little"))
        return rows, self.vectors[rows] @ query


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``row``, ``vec_id`` and ``v``: each component times ``scale``, rounded down.

    Rows without an id, and vectors that are null or empty or hold a null or
    non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, row numbers and the matrix of vectors, for each length of vector."""
    lengths = pc.list_value_length(rows["v"])
    found = {}
    for size in lengths.unique().to_pylist():
        own = rows.filter(pc.equal(lengths, size))
        found[size] = own["vec_id"].to_numpy(), own["row"].to_numpy(), own["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    return found


def top_scores(vectors: DataFrame, is_query, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` best other rows for each row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores
    go by smaller id.  Vectors meet only those of their own length.  Rows that
    repeat an id count each on their own.  Every row is shuffled once, and indexed
    once for all the queries of a pass; a task holds one block of rows at a time.
    """
    rows = checkpointed(whole_vectors(vectors, scale))
    queries = checkpointed(rows.where(is_query))
    n_rows, n_queries = rows.count(), queries.count()
    tasks = max(-(-n_rows // ROWS_PER_TASK), min(LEAST_TASKS, -(-n_rows // ROWS_PER_BLOCK)), 1)
    dealt = checkpointed(rows.repartition(tasks, "row"))
    passes = -(-n_queries // QUERIES_PER_PASS) or 1
    found = None
    for i in range(passes):
        own = queries.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == i).toArrow()
        part = _search(dealt, own, k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` best rows of each task for a bounded number of queries."""
    shared = rows.sparkSession.sparkContext.broadcast(_by_length(queries))

    def run(batches):
        best = {size: [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own[0]) for size, own in shared.value.items()}

        def search(held: list[pa.RecordBatch]) -> None:
            """Index one block of rows and let all queries of their length meet it."""
            for size, (ids, places, matrix) in _by_length(pa.Table.from_batches(held)).items():
                if size not in best:
                    continue
                index, at = BitSlices(matrix), {row: i for i, row in enumerate(places.tolist())}
                for i, (row, query) in enumerate(zip(shared.value[size][1].tolist(), shared.value[size][2])):
                    near, scores = index.top(query, k, np.array([at[row]] if row in at else [], np.int64))
                    scores, near = np.r_[best[size][i][0], scores], np.r_[best[size][i][1], ids[near]]
                    first = np.lexsort((near, -scores))[:k]
                    best[size][i] = scores[first], near[first]

        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= ROWS_PER_BLOCK:
                search(held)
                held, count = [], 0
        if count:
            search(held)
        for size, (ids, places, _) in shared.value.items():
            counts = [len(scores) for scores, _ in best[size]]
            yield pa.RecordBatch.from_pydict({
                "query_row": np.repeat(places, counts), "query_id": np.repeat(ids, counts),
                "vec_id": np.concatenate([near for _, near in best[size]]), "score": np.concatenate([scores for scores, _ in best[size]])})

    return rows.mapInArrow(run, "query_row long, query_id long, vec_id long, score long")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
