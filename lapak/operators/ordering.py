"""Dense positions in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-sorted across partitions, each row gets
``monotonically_increasing_id()`` (partition id in the high bits, index in the
partition in the low bits), and a table of per-partition counts, one row per
partition, turns that into a dense position. The sorted rows are
checkpointed first, so every use of them sees the same ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.session import materialize

_LOW_BITS = 33


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order`` (which must be total)."""
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: its size is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def with_group_position(df: DataFrame, groups: list[str], order: list, name: str = "position",
                        start: int = 0) -> DataFrame:
    """Add ``name``: the rank of each row within its group, from ``start``; null is a group like any other.

    A window partitioned by the group would sort a large group in one task.
    Instead rows get a global position in (groups, order) from a range sort,
    and each group's first position (one row per group) is subtracted.
    """
    ranked = with_position(df, [*[F.col(g).asc_nulls_first() for g in groups], *order], name="_gpos")
    keys = [f"_group{i}" for i in range(len(groups))]
    firsts = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(F.min("_gpos").alias("_gfirst"))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)))
    return ranked.join(firsts, same).withColumn(
        name, (F.col("_gpos") - F.col("_gfirst") + F.lit(start)).cast("bigint")).drop("_gpos", "_gfirst", *keys)
