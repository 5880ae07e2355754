"""Language-model scores from a probabilistic suffix tree over words.

What the next word may be depends on the words before it, as far back as that
pays: a context is kept only if its next words diverge enough from those after
the same context without its first word.  Distributions are smoothed with those
of the shorter context, and each word is scored in the state of the longest
suffix kept.  The root holds smoothed token counts.

The tree grows with the corpus and is never in one place.  Texts are kept as blocks
of tokens.  In each round every block asks for the totals of the distinct runs of
words, or contexts, that it holds; the rows that ask for a key meet in one task,
which adds them up and answers each block.  A key comes at most once from a block,
however frequent it is, so no task gets more than its share.  From the answers so
far a block works out the chances of its own words and what to ask next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.corpus import checkpointed, partitioned, read_table, slices

DEPTH = 3
"""Longest context in words."""
LEAST_GAIN = 8.0
"""Divergence test: nats that a context must save over its suffix on the training texts."""
LEAST_RUN_GAIN = 2.0
"""Nats that a next word must save to have a chance of its own in a context."""
DISCOUNT = 0.75
"""Taken from the count of each such word, for all others."""
BLOCK_TOKENS = 1 << 20
"""Tokens after which a block ends with the text at hand."""
PART_TOKENS = 1 << 21
"""Tokens for each part of the keys: the more there are, the more parts."""
PARTS_PER_SPLIT = 4
"""Partitions of the blocks for each one of the texts: several, as blocks fall into them by chance."""

START = "A"
"""Stands before the first word of a text; no lower-case word is equal to it.  The empty token ends a text."""
ANSWERS = "block long, round int, part int, fresh long, totals binary"
"""``round`` numbers the questions: even ones after 0 test contexts, the others count."""
ASKED_AT_ONCE = [1, 1, 1, 1, *[2] * (DEPTH - 2), 1]
"""Questions that go out together: from contexts of two words on, their test and the next longer runs."""


def tokenized(texts: list[str]) -> tuple[pa.Array, list[int]]:
    """The tokens of all texts, one after the other, and how many each text has."""
    # The space at the end leaves an empty piece after the last word.
    found = pc.ascii_split_whitespace(pc.binary_join_element_wise(START, pc.ascii_lower(pa.array(texts, pa.string())), "", " "))
    return found.flatten(), pc.list_value_length(found).to_pylist()


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second ones, and so on."""
    import zstandard

    numbers = np.ascontiguousarray(numbers).ravel()
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).ravel(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as steps from one to the next."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def in_blocks(docs: DataFrame, learned: Column) -> DataFrame:
    """Whole texts as blocks of tokens: distinct ``words`` as sorted hashes, and ``codes`` that point to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        block = TaskContext.get().partitionId() << 32
        ids, learns, sizes, held, count = [], [], [], [], 0

        def flush():
            found = pa.concat_arrays(held).dictionary_encode()
            each = found.dictionary.to_numpy(zero_copy_only=False)
            words, _, own = distinct(np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in each), np.uint64, len(each)))
            codes = own[found.indices.to_numpy()]
            trained = sum(size - 1 for size, learn in zip(sizes, learns) if learn)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "learns": pa.array([learns], pa.list_(pa.bool_())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "words": [packed_keys(words)], "codes": [packed(codes.astype(np.int32))],
                "tokens": pa.array([count], pa.int64()), "trained": pa.array([trained], pa.int64())})

        for rows in slices(batches):
            found, lengths = tokenized(rows["text"])
            start = 0
            for doc_id, size, learn in zip(rows["doc_id"], lengths, rows["learn"]):
                held.append(found.slice(start, size))
                start += size
                ids.append(doc_id)
                learns.append(learn)
                sizes.append(size)
                count += size
                if count >= BLOCK_TOKENS:
                    yield flush()
                    block += 1
                    ids, learns, sizes, held, count = [], [], [], [], 0
        if ids:
            yield flush()

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learn")).mapInArrow(
        run, "block long, doc_ids array<long>, learns array<boolean>, sizes array<long>, words binary, codes binary, tokens long, trained long")


def longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of runs of words: those of the contexts, continued by one word each."""
    mixed = (context ^ (context >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, one place of each, and which of them stands at each place."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    own = np.empty(len(keys), np.int64)
    own[order] = np.cumsum(new) - 1
    return ranked[new], order[new], own


def follow(words: np.ndarray, codes: np.ndarray, place: np.ndarray, learn: np.ndarray, answers: list[np.ndarray], size: float, depth: int = DEPTH):
    """What a block knows by the ``answers`` so far: its next questions, or in the end the counts and chances of its tokens.

    ``place`` is the place of each token in its text, ``learn`` 1 in training texts and
    ``size`` what a smoothed count is divided by.  A question is distinct keys in order
    and rows of numbers for them: at first and for runs of words, their count in the
    training texts (see ``counted``), then for contexts what ``tested`` needs.  Which
    longer runs to count does not depend on that test, so both are asked at once, but
    for contexts of one word: these are so many that both would take much disk.

    Only runs met twice can have a chance of their own.  Their parts are met at least
    as often, so a longer run is asked for only where both of its parts were met twice.
    """
    answers, questions = iter(answers), []
    answer = next(answers, None)
    if answer is None:
        return [(words, np.bincount(codes, learn, len(words))[None])]
    known = counts = answer[1][codes]
    chance = (counts + 0.1) / size
    runs, run = words, codes
    for back in range(1, depth + 1):
        at = np.flatnonzero((place[1:] >= back) & (counts[:-1] > 1)) + 1
        before = run[at - 1]
        again = np.flatnonzero(counts[at] > 1)
        ends = at[again]
        longest, first, own = distinct(longer(runs[before[again]], words[codes[ends]]))
        answer = next(answers, None)
        if answer is None:
            return [*questions, (longest, np.bincount(own, learn[ends], len(longest))[None])]
        times = np.zeros(len(runs))
        times[before] = counts[at - 1]
        # Equal runs have equal chances, so these are worked out once for each.
        met, context = answer[1], before[again[first]]
        share = np.maximum(met - DISCOUNT, 1e-9) / times[context]
        gain = met * np.log(share / chance[ends[first]])
        held = (met > 1) & (gain >= LEAST_RUN_GAIN)
        test = next(answers, None)
        if test is None:
            once = held & (answer[0] > 0)
            sums = [np.bincount(context[once], x, len(runs)) for x in (None, met[once], gain[once].astype(np.float32))]
            questions = [(runs[times > 0], np.stack([times, *sums])[:, times > 0])]
            if back == 1:
                return questions
        else:
            rest = np.ones(len(runs))
            rest[times > 0] = test[0]
            chance[at] *= rest[before]
            chance[ends] += np.where(held & (rest[context] < 1), share, 0)[own]
        run, counts = np.zeros(len(codes), np.int64), np.zeros(len(codes))
        runs, run[ends], counts[ends] = longest, own, met[own]
    return questions or (known, chance)


def counted(own: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For the keys of all blocks, of which those with the same ``own`` are equal: 1 in one block alone, and the total count."""
    total = np.bincount(own, numbers[0])
    owner = np.zeros(len(total), np.int64)
    owner[own] = np.arange(len(own))
    return np.stack([owner[own] == np.arange(len(own)), total[own]])


def tested(own: np.ndarray, numbers: np.ndarray, least_gain: float = LEAST_GAIN) -> np.ndarray:
    """What contexts leave to next words without a chance of their own; 1 for contexts that fail the divergence test.

    ``numbers``: how often the context was met; next words with a chance of their own,
    their count and the nats that they save, each from the one block that owns the run.
    """
    held, covered, gains = (np.bincount(own, x) for x in numbers[1:])
    seen = np.empty(len(held))
    seen[own] = numbers[0]
    rest = 1 - (covered - DISCOUNT * held) / seen
    kept = (held > 0) & (gains + (seen - covered) * np.log(rest) >= least_gain)
    return np.where(kept, rest, 1).astype(np.float32).astype(float)[own][None]


def by_part(keys: np.ndarray, numbers: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A question in pieces of neighbouring keys, one for each part of all keys that it touches."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    found, starts = np.unique(part, return_index=True)
    for own, start, end in zip(found.tolist(), starts, [*starts[1:], len(keys)]):
        yield own, packed_keys(keys[start:end]), packed(numbers[:, start:end])


def answered(table: pa.Table) -> pa.Table:
    """The answers to all questions about one part of the keys."""
    pieces = [unpacked_keys(x) for x in table["keys"].to_pylist()]
    numbers = np.concatenate([unpacked(x, np.float64).reshape(-1, len(k)) for x, k in zip(table["numbers"].to_pylist(), pieces)], axis=1)
    own = np.unique(np.concatenate(pieces), return_inverse=True)[1]
    answers = (counted if len(numbers) == 1 else tested)(own, numbers)
    answers = np.split(answers, np.cumsum([len(x) for x in pieces])[:-1], axis=1)
    return pa.table({
        "block": table["block"], "round": table["round"], "part": table["part"],
        "fresh": pa.array([int(((x[0] > 0) & (x[-1] > 0)).sum()) for x in answers], pa.int64()),
        "totals": pa.array([packed(x) for x in answers], pa.binary())})


def known_by(block: pa.Table, answers: pa.Table, questions: int, size: float):
    """``follow`` for a block as stored, with the first token of each of its texts."""
    row = block.to_pylist()[0]
    sizes = np.array(row["sizes"])
    first = np.cumsum(sizes) - sizes
    codes = unpacked(row["codes"], np.int32)
    place = np.arange(len(codes)) - np.repeat(first, sizes)
    found = [[] for _ in range(questions)]
    for answer in sorted(answers.select(["round", "part", "totals"]).to_pylist(), key=lambda x: x["part"]):
        numbers = unpacked(answer["totals"], np.float64)
        found[answer["round"]].append(numbers.reshape(1 if answer["round"] and answer["round"] % 2 == 0 else 2, -1))
    found = [np.concatenate(x, axis=1) if x else np.zeros((2, 0)) for x in found]
    return row, first, follow(unpacked_keys(row["words"]), codes, place, np.repeat(np.array(row["learns"], float), sizes), found, size)


def scored(docs: DataFrame, learned: Column) -> DataFrame:
    """Scores of every whole text under a model of the texts for which ``learned`` holds.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed token counts)
    and ``score`` (by the suffix tree).  Null texts count as empty and have only
    their end; repeated rows are scored each on their own; other columns are
    ignored.  Without training texts both scores are 0.  Words and runs of words are
    told apart by 64-bit hashes.
    """
    blocks = partitioned(in_blocks(docs, learned), PARTS_PER_SPLIT * max(1, docs.rdd.getNumPartitions()), "block")
    tokens, total = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    parts = tokens // PART_TOKENS + 1
    answers, size = docs.sparkSession.createDataFrame([], ANSWERS), 1.0

    def joined(run, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    done = 0
    for together in ASKED_AT_ONCE:

        def ask(block: pa.Table, known: pa.Table) -> pa.Table:
            row, _, questions = known_by(block, known, done, size)
            rows = [(row["block"], done + i, *x) for i, question in enumerate(questions) for x in by_part(*question, parts)]
            kinds = {"block": pa.int64(), "round": pa.int32(), "part": pa.int32(), "keys": pa.binary(), "numbers": pa.binary()}
            return pa.table({name: pa.array([x[i] for x in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

        asked = joined(ask, "block long, round int, part int, keys binary, numbers binary")
        found = checkpointed(asked.groupBy("round", "part").applyInArrow(answered, ANSWERS))
        answers = answers.unionByName(found)
        if not done:
            fresh = found.agg(F.coalesce(F.sum("fresh"), F.lit(0))).first()[0]
            size = total + 0.1 * (max(fresh - 1, 0) + 1)  # the start of texts is no token
        done += together

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        row, first, (counts, chance) = known_by(block, known, done, size)
        base = np.log10((counts + 0.1) / size)
        better = np.log10(chance)
        seen = (counts > 0).astype(np.int64)
        for x in (base, better, seen):
            x[first] = 0
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(np.array(row["sizes"]) - 1),
            "n_known": np.add.reduceat(seen, first), "train_tokens": pa.array([total] * len(first), pa.int64()),
            "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(better, first)})

    return joined(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """A tenth of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return scored(read_table(spark, folder, "documents"), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
