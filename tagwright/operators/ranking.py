"""Places in one order over all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint


def with_place(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1.

    Rows are range-partitioned and checkpointed, so each part is a stretch of the
    order; a row's place is that in its part plus the sizes of the parts before.
    ``order`` should tell all rows apart: equal ones get neighbouring places in any order.
    """
    parts = checkpoint(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("__part").count()  # one row for each part
    offsets = sizes.select("__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    placed = parts.join(F.broadcast(offsets), "__part").withColumn(name, own + F.col("__before"))
    return placed.drop("__part", "__before")


def running_sums(df: DataFrame, lane: str, order: Column, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` added up along ``order`` within each value of ``lane``, however many rows one has.

    Rows are laid out as in ``with_place``, and the sums of a lane's earlier parts are joined to each part.
    ``order`` should tell all rows of a lane apart.
    """
    parts = checkpoint(df.repartitionByRange(F.col(lane), order).withColumn("__part", F.spark_partition_id()))
    earlier = Window.partitionBy(lane).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(lane, "__part").agg(*[F.sum(c).alias(c) for c in columns])
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__{c}") for c in columns]
    within = Window.partitionBy(lane, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {c: F.sum(c).over(within) + F.col(f"__{c}") for c in columns}
    return parts.join(sums.select(lane, "__part", *before), [lane, "__part"]).withColumns(added).drop("__part", *[f"__{c}" for c in columns])
