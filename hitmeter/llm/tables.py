"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitmeter.sources.workspace import run_folder


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffled rows of each query inside this block as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect its
    garbage, which a job of many small steps may never make it do.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Cuts the lineage before a result is used more than once, so that lost
    executors cost only the tasks they were running.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
