import os
import zlib

from pyspark.sql import functions as F

from patmine.llm import sharding


def test_places_are_a_shuffle_that_runs_backwards(spark):
    for n in (1, 2, 3, 7, 10, 63, 1000, 12_347):
        rows = spark.range(n).withColumn("place", sharding.permuted(F.col("id"), n)).withColumn("again", sharding.permuted(F.col("place"), n, back=True)).collect()
        places = [r.place for r in rows]
        assert sorted(places) == list(range(n)) and all(r.again == r.id for r in rows)
        if n >= 1000:
            assert sum(abs(a - b) == 1 for a, b in zip(places, places[1:])) < 20
            mean = sum(abs(r.place - r.id) for r in rows) / n
            assert 0.3 * n < mean < 0.37 * n  # a third, for a random order
    assert [r.p for r in spark.range(50).select(sharding.permuted(F.col("id"), 50, seed=1).alias("p")).collect()] != [
        r.p for r in spark.range(50).select(sharding.permuted(F.col("id"), 50, seed=2).alias("p")).collect()]


def test_odd_rows_share_shards_evenly(spark):
    rows = [(i, f"text {i}", "x", i) for i in range(500)] + [(None, None, None, 0)] * 300 + [(7, "same", "y", 1)] * 5 + [(8, "", "é" * 9000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, place int")
    found = {}
    for parts in (1, 7):
        got = sharding.sharded(df.repartition(parts), ["doc_id", "text", "place"])
        assert set(got.columns) == {*df.columns, "slot"}
        found[parts] = sorted((r.shard, r.slot, str(r.doc_id), str(r.text), str(r.place)) for r in got.collect())
    assert found[1] == found[7] and len(found[1]) == len(rows)
    sizes = [sum(r[0] == s for r in found[1]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert [r[:2] for r in found[1]] == [(s, i) for s in range(8) for i in range(sizes[s])]
    assert sharding.sharded(df.limit(0), ["doc_id"]).count() == 0


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    got = sharding.document_shards(spark, folder).collect()
    assert len(got) == len(docs) and {(r.shard, r.slot) for r in got} == {(i % 8, i // 8) for i in range(len(docs))}
    assert all((r.size, r.text_crc32) == (len(docs[r.doc_id].encode()) + 1, zlib.crc32(docs[r.doc_id].encode())) for r in got)
