"""Deduplication and dense surrogate keys without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEY_BUCKETS = 1 << 18


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A hash aggregate of ``max(struct(order_col, ...))``: it combines map-side and
    needs no sort. Among rows tied on ``order_col`` the greatest full row wins,
    so the choice never depends on arrival order.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_m")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in [order_col, *others]])


#: Words of 64 bits in which :func:`split_repeated` marks hashes.
_MARKS = 1 << 19


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and the others.

    Only hashes of the keys are shuffled. Those that occur again are marked in a broadcast bitmap
    of fixed size. A key that shares its bit with one of them counts as repeated too, so the second
    part holds every repeated row and perhaps a few single ones.
    """
    key_hash = F.xxhash64(*[F.col(c) for c in keys])
    word, bit = F.pmod(F.col("_hash"), F.lit(_MARKS)), F.pmod(F.shiftright("_hash", 32), F.lit(64)).cast("int")
    again = df.select(key_hash.alias("_hash")).groupBy("_hash").count().where("count > 1")
    marks = again.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    tagged = df.withColumn("_hash", key_hash).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    repeated = F.coalesce(F.getbit(F.col("_marks"), bit) == 1, F.lit(False))
    return tagged.where(~repeated).select(*df.columns), tagged.where(repeated).select(*df.columns)


def with_group_ranks(df: DataFrame, rank: str, groups: Sequence[str], order_cols: Sequence[str], counted: Column) -> DataFrame:
    """Number the ``counted`` rows of each group from 1. Rows that already lie together by group aren't shuffled."""
    order = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(rank, F.when(counted, F.count_if(counted).over(order)))


def with_partition_ranks(df: DataFrame, rank: str, part: str, order_cols: Sequence[str], counted: Column) -> DataFrame:
    """Sort the rows of each partition and number its ``counted`` ones from 1; no row is shuffled.

    ``part`` gets the partition. Store the result before using the numbers, since partitions may differ next time.
    """
    first = df.withColumn("_counted", F.coalesce(counted, F.lit(False))).sortWithinPartitions(F.desc("_counted"), *order_cols)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return first.withColumns({part: F.spark_partition_id(), "_place": place}).withColumn(
        rank, F.when(F.col("_counted"), F.col("_place"))).drop("_counted", "_place")


def keys_from_ranks(df: DataFrame, key_name: str, rank: str, groups: Sequence[str]) -> DataFrame:
    """The rows that :func:`with_group_ranks` or :func:`with_partition_ranks` has numbered, with dense long keys 1..N.

    Group offsets are broadcast, so there should be far fewer groups than rows.
    """
    ranked = df.where(F.col(rank).isNotNull())
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).select(
        *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(F.broadcast(offsets), list(groups)).withColumn(
        key_name, (F.col("_offset") + F.col(rank)).cast("long")).drop("_offset", rank)


def with_dense_keys(
    df: DataFrame,
    key_name: str,
    order_cols: Sequence[str],
    buckets: int = DEFAULT_KEY_BUCKETS,
) -> DataFrame:
    """Add dense long keys 1..N, one per row, deterministic for the data.

    ``order_cols`` must identify a row. Rows are hashed into many buckets; each
    bucket is numbered by a window partitioned by bucket (so the work spreads
    over all shuffle partitions), and bucket offsets come from the per-bucket
    counts, a table of at most ``buckets`` rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    with_bucket = df.withColumn("_kb", bucket)
    counts = with_bucket.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    offsets = counts.select(
        "_kb",
        (F.sum("_kn").over(Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1))).alias("_ko"),
    ).fillna(0, ["_ko"])
    numbered = with_bucket.withColumn(
        "_kr", F.row_number().over(Window.partitionBy("_kb").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    )
    return (
        numbered.join(F.broadcast(offsets), "_kb")
        .withColumn(key_name, (F.col("_ko") + F.col("_kr")).cast("long"))
        .drop("_kb", "_ko", "_kr")
    )
