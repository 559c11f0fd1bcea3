"""Joins.

Broadcasts happen only for sides with a proven size bound: either the bound is
structural (a top-k result has at most k rows) or it is measured before the
plan is fixed.  Everything else is left to the planner, where adaptive
execution turns a shuffle join into a broadcast once the measured shuffle size
is small and splits skewed partitions of large joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.aggregates import one_row_per_key

# Rows a measured side may have and still be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Bytes that a measured side may take and still be broadcast.
DEFAULT_BROADCAST_BYTES = 256 << 20

# Rows of one key on the large side from which the key is split over sub-keys.
DEFAULT_HOT_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows and
    ``DEFAULT_BROADCAST_BYTES`` bytes.

    Rows and the bytes of their texts are summed per task, so the check moves
    one row per task; other values count as 16 bytes.  Above either bound the
    frame is returned unchanged and joins with it stay shuffled.
    """
    if max_rows <= 0:
        return df
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    n, size = df.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(16 * len(df.columns))).cast("bigint"))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= DEFAULT_BROADCAST_BYTES else df


def lookup_join(left: DataFrame, dim: DataFrame, on: str, values: Sequence[str],
                order: Sequence[str] | None = None, fill: str = "",
                hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Left outer join from ``left`` to at most one ``dim`` row per key.

    Repeated dimension keys collapse to the row with the greatest ``order``
    columns (default: ``values``); missing matches and null values become
    ``fill``.  Every left row appears exactly once.  Keys with at least
    ``hot_rows`` left rows are split over several tasks (``hot_key_join``);
    ``hot_rows=None`` skips that check for a left side known to be small.
    """
    one = one_row_per_key(dim.select(on, *values), on, list(order or values))
    joined = left.join(one, on, "left") if hot_rows is None else hot_key_join(left, one, on, "left", hot_rows)
    return joined.select(*[c for c in left.columns],
                         *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


def broadcast_semi_join(left: DataFrame, keys: DataFrame, on: str | Sequence[str],
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``left`` with a key in ``keys`` (a left semi join: never
    multiplies rows).  The distinct key set is broadcast when it is measured to
    be small, so the large side is not shuffled; otherwise both sides shuffle."""
    cols = [on] if isinstance(on, str) else list(on)
    key_set = keys.select(*cols).distinct()
    return left.join(broadcast_if_small(key_set, max_broadcast_rows), cols, "left_semi")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join; the planner picks the strategy."""
    return left.join(right, on, "inner")


def enrich_top_k(top: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join of an already limited result (at most k rows) to a large
    table.  The small side is broadcast, so the large table is only scanned."""
    return dim.join(F.broadcast(top), on, "inner")


def hot_key_join(big: DataFrame, dim: DataFrame, on: str, how: str = "inner",
                 hot_rows: int = DEFAULT_HOT_ROWS, salts: int | None = None,
                 keys: DataFrame | None = None, rows: Column | None = None) -> DataFrame:
    """Equi-join that spreads keys holding many rows of ``big`` over several tasks.

    Keys with at least ``hot_rows`` rows in ``big`` are hot; there are at most
    ``rows(big) / hot_rows`` of them.  They are found with a partial
    aggregate, counted, and broadcast when at most ``DEFAULT_BROADCAST_ROWS``.  A hot key's ``big`` rows get a
    sub-key from a hash of the whole row (the same on every retry), and its
    ``dim`` rows are copied once per sub-key, so the join on (key, sub-key)
    splits it over ``salts`` tasks; other keys keep sub-key 0.  Needed where
    ``dim`` comes from an aggregate on the key: the join then reuses that
    partitioning and adaptive skew handling cannot split the partition.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  ``keys`` is
    a stored frame with the key of every row of ``big``, where counting it is
    cheaper than computing ``big`` twice.  ``rows`` is how many rows of ``big`` a
    key has at most, where ``dim`` (one row per key) knows that: nothing is
    counted then.
    """
    spark = big.sparkSession
    n = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if rows is None:
        counts = (big if keys is None else keys).groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    else:
        counts = dim.select(on, rows.alias("_rows"))
    hot = counts.filter(F.col("_rows") >= hot_rows).select(on, F.lit(True).alias("_hot"))
    found = hot.count()
    if found == 0:
        return big.join(dim, on, how)
    hot_b = F.broadcast(hot) if found <= DEFAULT_BROADCAST_ROWS else hot
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(n))).otherwise(0)
    b = big.join(hot_b, on, "left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    d = dim.join(hot_b, on, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return b.join(d, [on, "_salt"], how).drop("_salt")


def share_join(big: DataFrame, side: DataFrame, on: str, weight: str, total: int,
               how: str = "left", shares: int = 1000) -> DataFrame:
    """Add the columns of ``side`` (one row per key) to every row of ``big``.

    ``weight`` is the column of ``side`` that says how many rows of ``big``
    have the key, and ``total`` the number of rows of ``big``.  A key with at
    least ``total / shares`` rows is looked up in a broadcast, which has
    ``shares`` rows at most whatever the data; every other key goes through a
    shuffle in which it cannot hold more than that part of the rows.  ``how``
    is ``left`` or ``inner``; ``weight`` is not returned.
    """
    values = [c for c in side.columns if c not in (on, weight)]
    packed = side.select(F.col(on), F.col(weight), F.struct(*values).alias("_found"))
    heavy = packed.filter(F.col(weight) * shares >= F.lit(total))
    marked = big.join(F.broadcast(heavy.select(F.col(on), F.col("_found").alias("_heavy"))), on, "left")
    spread = F.when(F.col("_heavy").isNull() & F.col(on).isNotNull(), F.lit(0)) \
        .otherwise(F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(1 << 20)))
    light = packed.select(on, "_found", F.lit(0).cast("bigint").alias("_spread"))
    joined = marked.withColumn("_spread", spread.cast("bigint")).join(light, [on, "_spread"], "left")
    found = F.coalesce("_heavy", "_found")
    if how == "inner":
        joined = joined.filter(found.isNotNull())
    return joined.select(*big.columns, *[found[v].alias(v) for v in values])
