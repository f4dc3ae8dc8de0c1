"""Places of rows in an order, without sorting all of them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wristlab.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add `name`, the 0-based place of each row by `order`.

    Every task sorts one range of the order; the counts of the ranges, one row
    per task, give the place at which each range begins.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    local = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("__row", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = local.groupBy(part.alias("__part")).count().select(
        "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return local.withColumn("__part", part).join(starts, "__part").withColumn(
        name, F.col("__start") + F.col("__row").bitwiseAND((1 << 33) - 1)).drop("__row", "__part", "__start")
