"""Ordered delivery: positions under a unique order, pages, and concatenated batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order_by: list[str], seq_col: str = "seq") -> DataFrame:
    """Adds the 1-based position of every row under a unique order, without a one-task sort.

    Rows are range-partitioned and sorted on the order columns, then materialised through
    ``checkpoint()`` so the same layout is seen twice: once to count rows per partition (one
    small row per partition) and once to number them. A partition's offset is the number of
    rows in the partitions before it; the per-partition counts are bounded by the partition
    count, so they are broadcast.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = sorted_rows.withColumns({
        "_pid": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    local_index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        seq_col, (F.col("_offset") + local_index + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_mono", "_offset")


def page_slice(df: DataFrame, order_by: list[str], page: int, page_size: int) -> DataFrame:
    """Rows (page - 1) * page_size + 1 .. page * page_size of a unique order, with positions.

    Consecutive pages return every row exactly once; past the end a page is empty.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    first = (page - 1) * page_size + 1
    rows = df.orderBy(*order_by).offset(first - 1).limit(page_size)
    place = F.row_number().over(Window.orderBy(*order_by))  # of one page at most
    return rows.withColumn("seq", (place + first - 1).cast("bigint"))


def append_batches(*batches: DataFrame) -> DataFrame:
    """Concatenates batches by column name, keeping duplicates; absent columns are null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
