"""Written intermediate tables."""

import os
import time

from pyspark.sql import functions as F

from encore.llm.staging import SHUFFLE_CLEANUP, Stage


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for folder in folders for _, _, names in os.walk(folder.getPath()) for name in names if name.startswith("shuffle_")}


def test_no_shuffle_files_stay_behind_a_written_table(spark):
    files, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count()
    assert Stage(spark, "staging_test").save(counts, "counts").count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    last = time.time() + 10
    while (left := {name for name in shuffle_files(spark) - files if name.endswith(".data")}) and time.time() < last:
        time.sleep(0.2)
    assert len(left) <= 1  # that of the test's own count
