"""Whole jobs and named queries over a folder of metering tables.

Every function here takes ``(spark, tables_dir)`` (plus keyword parameters
with the defaults of the counting job) and returns a DataFrame, reading the
tables with their fixed schemas from ``<tables_dir>/<table>.parquet``.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, over tables named as views.

    Used as an independent check of the Spark plans on small tables.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
