import time

from hitmeter.llm.tables import saved


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_saved_tables_leave_no_shuffled_rows(spark):
    before = shuffle_files(spark)
    counted = spark.range(10_000).selectExpr("id % 1000 as k").groupBy("k").count()
    table = saved(counted, "counted")
    # Files are removed in the background; `counted` is still in use, so no garbage collection does it.
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == counted.count() == 1000
