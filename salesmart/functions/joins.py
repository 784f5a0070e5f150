"""Size-checked broadcast of lookup tables.

A lookup side is broadcast only after its row count has been measured and
found within a bound; beyond it the join is left to Spark's planner, which
shuffles both sides (and splits skewed keys when adaptive execution is on).
Broadcasting small dimensions also removes key skew from those joins: a
product on a tenth of all lines or a territory holding a third of all
orders never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; a few hundred bytes per row keeps
# the broadcast well under a hundred megabytes.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads no more than ``max_rows + 1`` rows, so the check stays
    cheap even when the lookup turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Stored bytes of compressed columns that one task takes: some 180,000 order lines.
BYTES_PER_TASK = 4 << 20
MAX_PARTITIONS = 20_000


def partitions_for(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Partitions to shuffle ``df`` into: the session's number, or more if Spark's
    estimate of its size calls for them.

    An estimate beyond ``MAX_PARTITIONS`` tasks says that the size is not known.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needed = -(-size // bytes_per_task)
    return max(usual, needed) if needed <= MAX_PARTITIONS else usual


# A key holding at least this share of the rows is joined on its own.
HOT_KEY_SHARE = 0.01


def skew_split_left_join(big: DataFrame, lookup: DataFrame, key: str,
                         hot_share: float = HOT_KEY_SHARE, spread_by: str | None = None) -> DataFrame:
    """``big LEFT JOIN lookup USING (key)`` with the rows of hot keys spread over many tasks.

    Keys holding at least ``hot_share`` of ``big``'s rows are found in one
    pass with a frequent-items sketch merged across tasks (its estimates only
    pick which keys to spread; the join itself is exact).  Their rows, and those
    without a key, are dealt into shares by the hash of ``spread_by`` (all other
    columns if not given), and every share meets its own copy of the key's
    lookup row.  There can be at most ``1 / hot_share`` such keys, so the copies
    are few.  ``lookup`` must hold at most one row per key.

    It is one join and not a union of two: a union of joins can pass for
    partitioned by a key while its two sides have different numbers of
    partitions, and then later steps on that key fail.
    """
    tracked = max(1000, int(10 / hot_share))
    stats = big.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({key}, {int(1 / hot_share) + 1}, {tracked})").alias("top"),
    ).first()
    hot = [t["item"] for t in (stats["top"] or [])
           if t["item"] is not None and t["count"] >= hot_share * stats["n"]]
    if not hot:
        return big.join(lookup, key, "left")
    is_hot = F.col(key).isin(hot)
    shares = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = [spread_by] if spread_by else [c for c in big.columns if c != key]
    dealt = big.withColumn("_share", F.when(F.col(key).isNull() | is_hot, F.pmod(F.xxhash64(*spread), F.lit(shares)).cast("int"))
                           .otherwise(0))
    copies = lookup.withColumn("_share", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies, [key, "_share"], "left").drop("_share")
