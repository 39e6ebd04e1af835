"""Previous-row lookups that survive a hot group.

``lag`` over a window partitioned by a group sorts each whole group in one
task.  When a group can hold a large share of all rows (one log partition
carrying a hot key, one payload repeated without end), that task becomes the
job.  :func:`with_previous` cuts each group into buckets of a monotone
bucket expression, takes ``lag`` inside each bucket, and fills the first row
of a bucket from the last row of the group's previous non-empty bucket, found
on the small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: the value of the previous row.

    The previous row is the one before in ``order`` within the same ``group``;
    ``bucket`` must not decrease along ``order`` within a group.  Group columns
    must not be null.  The first row of a group gets nulls.
    """
    group, order, carry = list(group), list(order), list(carry)
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    rows = rows.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(inside) == 1).alias("_first"),
    )
    last = rows.groupBy(*group, "_bucket").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    buckets = Window.partitionBy(*group).orderBy("_bucket")
    before = last.select(*group, "_bucket", F.lag("_last").over(buckets).alias("_before"))
    joined = rows.join(before, [*group, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_before.{c}"))
            .otherwise(F.col(f"_lag_{c}"))
            .alias(prefix + c)
            for c in carry
        ],
    )


def recent_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], within: int, bucket: int, name: str = "gap", tasks: int | None = None
) -> DataFrame:
    """Add ``name``: how long before a row the previous one of its group came, if at most ``within``; else null.

    The first column of ``order`` is the time.  Groups are cut into time buckets of length
    ``bucket``, and the rows of the last ``within`` of each bucket also take part in the next one,
    so one shuffle is enough and nothing is joined back.  Group columns must not be null.
    ``tasks`` is the number of tasks to deal the buckets to, by default that of any shuffle.
    """
    time, own = F.col(order[0]), F.floor(F.col(order[0]) / bucket)
    near_end = time >= (own + 1) * bucket - within
    placed = df.withColumn("_bucket", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    if tasks:
        placed = placed.repartition(tasks, *group, "_bucket")
    in_order = Window.partitionBy(*group, "_bucket").orderBy(*order)
    gap = time - F.lag(time).over(in_order)
    return placed.withColumn(name, gap).where(F.col("_bucket") == own).drop("_bucket").withColumn(
        name, F.when(F.col(name) <= within, F.col(name))
    )


TICK_BLOCK = 4096


def running_totals(deltas: DataFrame, bounds: DataFrame, step_ms: int, columns: Sequence[str]) -> DataFrame:
    """Running sums of ``columns`` at every tick between two bounds.

    ``deltas`` holds changes at ticks (``tick_ms``, multiples of ``step_ms``), also earlier ones;
    ``bounds`` is one row with the first and last tick, ``lo`` and ``hi``.  Ticks are summed in
    blocks, and only one row for each block is summed over the whole span, so a long
    span is shared among tasks.
    """
    length = step_ms * TICK_BLOCK
    block = F.floor(F.col("tick_ms") / length)
    blocks = bounds.where("lo is not null").select(
        "lo", "hi", F.explode(F.sequence(F.floor(F.col("lo") / length), F.floor(F.col("hi") / length))).alias("block")
    ).repartition("block")
    first, last = F.greatest("lo", F.col("block") * length), F.least("hi", F.col("block") * length + length - step_ms)
    grid = blocks.select(F.explode(F.sequence(first, last, F.lit(step_ms).cast("long"))).alias("tick_ms"), F.lit(True).alias("_listed"))
    rows = deltas.select("tick_ms", F.lit(False).alias("_listed"), *columns).unionByName(grid, allowMissingColumns=True)
    ticks = rows.groupBy("tick_ms").agg(
        F.max("_listed").alias("_listed"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns)
    ).withColumn("_block", block)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ticks.groupBy("_block").agg(*(F.sum(c).alias(c) for c in columns)).select(
        "_block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_carried_{c}") for c in columns)
    )
    inside = Window.partitionBy("_block").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    totals = ticks.join(carried, "_block").select(
        "tick_ms", "_listed", *((F.sum(c).over(inside) + F.col(f"_carried_{c}")).cast("bigint").alias(c) for c in columns)
    )
    return totals.where("_listed").drop("_listed")
