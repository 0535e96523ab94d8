"""Helpers shared by the text operators: exact column expressions and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.sources.stages import new_run_folder, work_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` is fast but also folds letters outside ASCII, so it serves only texts
    whose byte and character counts agree.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def utf8_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of a text's UTF-8 bytes; 0 for NULL, as for no bytes."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and steps that use the table more than once see the same rows.
    """
    spark = df.sparkSession
    path = new_run_folder(f"{work_root(spark).rstrip('/')}/text-stages", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered_within(df: DataFrame, by: str, to: str) -> DataFrame:
    """Number the rows of each ``by`` value from 0 without gaps, in column ``to``.

    Rows are ranked inside pieces of one scan partition each, and the pieces' row counts
    give every piece its first number. So one value that holds most rows is still
    numbered by many tasks. NULL is a value of its own.
    """
    rows = staged(df.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_piece", F.shiftright("_at", 33))
    before = Window.partitionBy(by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy(by, "_piece").count()
        .select(F.col(by).alias("_by"), F.col("_piece").alias("_p"),
                F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(by, "_piece").orderBy("_at")
    ranked = rows.withColumn("_rank", F.row_number().over(inside) - 1)
    return (
        ranked.join(first, ranked[by].eqNullSafe(first["_by"]) & (ranked["_piece"] == first["_p"]))
        .withColumn(to, F.col("_first") + F.col("_rank"))
        .drop("_at", "_piece", "_by", "_p", "_first", "_rank")
    )


def numbered_in_order(df: DataFrame, by: list[Column], to: str) -> DataFrame:
    """Number all rows from 0 without gaps in the order of ``by``, in column ``to``.

    Ranges of the order are sorted each on its own, and their row counts give every range its
    first number. Rows that tie keep the order of the input and can be split over ranges.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*by, F.col("_tie").asc()]
    rows = tied.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_tie")
    rows = staged(rows.withColumn("_nth", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_nth", 33)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(part.alias("_range")).count().select(  # one row per partition
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (
        rows.withColumn("_range", part).join(F.broadcast(first), "_range")
        .withColumn(to, F.col("_before") + F.col("_nth").bitwiseAND(F.lit((1 << 33) - 1))).drop("_range", "_before", "_nth")
    )
