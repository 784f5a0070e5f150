"""Exact global positions without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.
That is fine for bounded sets (territories, channels, the product catalog,
monthly segment rows) but not for sets that grow with the data, such as
customers or product pairs.  ``global_row_number`` numbers rows in a total
order the way a distributed sort does: range-partition on the ordering
(Spark samples the keys, so even a value shared by a third of the rows is
spread over several partitions as long as the tie-breaker differs), sort
inside each partition, then add the number of rows in earlier partitions.
Only one count per partition travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir


def global_row_number(df: DataFrame, order_cols: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> tuple[DataFrame, int]:
    """Attach the 1-based position of each row in ``order_cols`` order.

    ``order_cols`` must be a total order (end with a unique key) so the result
    is deterministic.  Returns the numbered DataFrame and the row count.  The
    sorted rows are checkpointed to the session's checkpoint folder, so the
    partition counts and the final numbering see the very same partitions,
    also when executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_part"]: r["n"] for r in
              ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col("_part") + 1)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = ranged.withColumn(name, offset + local + 1).drop("_part", "_mono")
    return numbered, running


def ntile_of(position: Column, total: int, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based position among ``total`` rows.

    As SQL's NTILE: bucket sizes differ by at most one and the first
    ``total mod tiles`` buckets hold the extra rows.
    """
    if total <= 0:
        return F.lit(None).cast("int")
    size, extra = divmod(total, tiles)
    big = extra * (size + 1)
    if size == 0:
        return position.cast("int")
    return (
        F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
        .otherwise(F.floor((position - 1 - big) / size) + extra + 1)
    ).cast("int")
