"""Ranks and predecessors within groups that may be very large.

A plain ``row_number()`` or ``lag()`` over ``Window.partitionBy(group)`` puts a
whole group in one task; one shop may hold a third of all rows. These
operators range-partition the rows on ``(group, order)`` instead, so a large
group spreads over many tasks, number the rows inside each range, and fix up
the range boundaries with small per-range summaries.

The numbered rows are written once to the shared checkpoint folder: both the
summaries and the final rows read that table, so the input is range-shuffled
once rather than once per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.session import stash


def _ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())


def rank_within(df: DataFrame, group: list[str], order: list[str | Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` within ``group``.

    ``order`` must make rows unique within a group. The only data that meets
    in one place are the per-(range, group) row counts.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.select("*", *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    okeys = [f"_o{i}" for i in range(len(order_cols))]
    parted = _ranges(keyed, group + okeys)
    local = stash(
        parted.withColumn("_i", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*okeys))), "ranked"
    )
    sizes = local.groupBy("_part", *group).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        *group,
        (F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(offsets, ["_part", *group])
        .withColumn(name, (F.col("_offset") + F.col("_i")).cast("bigint"))
        .drop("_part", "_i", "_offset", *okeys)
    )


def previous_within(
    df: DataFrame, group: list[str], order: list[str], value: str, name: str
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row in ``order`` within ``group`` (null for the first).

    Inside a range, ``lag`` finds the predecessor; the first row of each
    (range, group) takes the last row of the same group in the nearest earlier
    range, found from the per-range last rows alone.
    """
    parted = _ranges(df, group + order)
    w = Window.partitionBy("_part", *group).orderBy(*order)
    local = stash(
        parted.withColumn(name, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1), "previous"
    )
    lasts = local.groupBy("_part", *group).agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    carried = lasts.select(
        "_part",
        *group,
        F.lag("_last").over(Window.partitionBy(*group).orderBy("_part")).alias("_carry"),
    )
    return (
        local.join(carried, ["_part", *group], "left")
        .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name)))
        .drop("_part", "_first", "_carry")
    )
