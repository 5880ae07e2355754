import os
import subprocess
import sys

from patmine import paths
from patmine.plans import classification


def test_prepared_text_follows_its_input(spark, data_root, scratch):
    source, root, kept = os.path.join(data_root, "sf0.001"), scratch + "/tables", scratch + "/kept"
    for name in classification.INPUTS:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    first = classification.persist_prepared_text(spark, root, kept).count()
    labels = spark.read.parquet(f"{source}/patent_labels.parquet")
    labels.write.mode("append").parquet(f"{root}/patent_labels.parquet")
    assert first > 0 and classification.persist_prepared_text(spark, root, kept).count() == 2 * first


def test_unfinished_writes_are_passed_over(spark, scratch):
    os.makedirs(f"{scratch}/out/half")
    assert paths.written(spark, f"{scratch}/out") == []
    spark.range(2).write.parquet(f"{scratch}/out/whole")
    assert [p.rsplit("/", 1)[-1] for p in paths.written(spark, f"{scratch}/out")] == ["whole"]
    assert paths.written(spark, f"{scratch}/missing") == []


SESSION = """
import sys
from pyspark.sql import SparkSession
from patmine.plans import classification
spark = SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", sys.argv[1]).config(
    "spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false").getOrCreate()
print(sorted(classification.prepared_text(spark, sys.argv[2]).inputFiles()))
"""


def test_a_second_session_reloads_the_text(data_root, scratch):
    args = [sys.executable, "-c", SESSION, scratch, os.path.join(data_root, "sf0.001")]
    where = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    first, second = (subprocess.run(args, cwd=where, capture_output=True, text=True, check=True).stdout.splitlines()[-1] for _ in range(2))
    assert first == second and ".parquet" in first
