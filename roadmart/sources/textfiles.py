"""Deliveries as text files: CSV whose headers differ from file to file, and XML listings.

Files are grouped by their header, so each layout is one scan however many files have it. Every
field is read as text and then converted, and a line that doesn't fit is returned with its file
and a reason instead of stopping the load or turning into NULLs.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.sources.stages import new_run_folder, work_root
from roadmart.sources.tables import RAW_SCHEMAS, read_raw

#: Stands for an unquoted empty field while reading, so that a quoted empty one stays ''.
_NOTHING = "\u0000nothing"
_BAD = "_malformed"

#: Headings of the station inventory that differ from the table's columns. Its plain latitude and
#: longitude are packed degrees, minutes and seconds.
STATION_HEADINGS = {"latitude (decimal degrees)": "latitude_dd", "longitude (decimal degrees)": "longitude_dd"}


_TEXT = r'[^"]*(?:""[^"]*)*'
_FIELDS = rf'(?:(?:"{_TEXT}"(?!")[^,]*|[^",][^,]*)?,)*'
#: CSV lines whose end lies in quoted text: those that start outside such text, and those that start inside.
_OPENS = re.compile(rf'{_FIELDS}"{_TEXT}')
_STAYS = re.compile(rf'{_TEXT}(?:"(?!")[^,]*,{_FIELDS}"{_TEXT})?')


def _ends_quoted(line: str, starts_quoted: bool) -> bool:
    last = line.rfind('"')
    if last < 0:
        return starts_quoted
    if starts_quoted:
        return _STAYS.fullmatch(line) is not None
    # the last quote of most lines closes a field, which the character before it tells
    return (last == 0 or line[last - 1] in ',"') and _OPENS.fullmatch(line) is not None


def _follow_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block of a file, and add the line where a line's record starts and whether its
    end lies in quoted text: ``outer`` if the block starts outside such text, ``inner`` if inside.

    A record that starts before the block has -1.
    """
    block = None
    for batch in batches:
        found = []
        for *here, line in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "value"))):
            if here != block:
                block, at, outer, inner = here, 0, (-1, False), (-1, True)
            same = outer == inner
            outer = (outer[0] if outer[1] else at, _ends_quoted(line, outer[1]))
            inner = outer if same else (inner[0] if inner[1] else at, _ends_quoted(line, inner[1]))
            found.append((at, *outer, *inner))
            at += 1
        if found:
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*found))], _LINE_COLUMNS)


_LINES = ("file string, block bigint, value string, at bigint, outer bigint, outer_open boolean, "
          "inner bigint, inner_open boolean")
_LINE_COLUMNS = [c.split()[0] for c in _LINES.split(", ")]


def _csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, dict[tuple[tuple[str, ...], bool], list[str]]]:
    """All records below ``path`` but the headings, as ``file`` and ``value``, and the files by their headings.

    Headings are in lower case, with whether the lines end in CR LF; a byte order mark is ignored. Many tasks
    share a file: each reads a block of lines, and what a block needs to know of the ones before it is
    whether it starts in quoted text. Only records with line breaks are then put together by a shuffle.
    """
    text = spark.read.text(path, recursiveFileLookup=True, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    kept = new_run_folder(f"{work_root(spark)}/text-lines")
    text.mapInArrow(_follow_quotes, _LINES).write.parquet(kept, compression="zstd")
    lines = spark.read.schema(_LINES).parquet(kept)
    heading = F.max(F.when((F.col("block") == 0) & (F.col("at") == 0), F.col("value")))
    blocks = lines.groupBy("file", "block").agg(
        heading.alias("heading"), F.max_by(F.struct("outer", "outer_open", "inner", "inner_open"), "at").alias("end"))
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    starts, begun = [], None  # the block and line of the record that is open where a block starts
    for row in blocks.orderBy("file", "block").collect():  # one row per block
        if row["block"] == 0:
            begun = None
            names = next(csv.reader([row["heading"].lstrip("﻿")]), [])
            layouts.setdefault((tuple(n.strip().lower() for n in names), row["heading"].endswith("\r")), []).append(row["file"])
        starts.append((row["file"], row["block"], *(begun or (None, None))))
        at, is_open = row["end"][2:] if begun else row["end"][:2]
        begun = ((row["block"], at) if at >= 0 else begun) if is_open else None
    if not starts:
        return lines.select("file", "value"), layouts
    starts = spark.createDataFrame(starts, "file string, block bigint, from_block bigint, from_at bigint")
    inside = F.col("from_block").isNotNull()
    start = F.when(inside, F.col("inner")).otherwise(F.col("outer"))
    lines = lines.join(F.broadcast(starts), ["file", "block"]).select(
        "file", "block", "at", "value", F.when(inside, F.col("inner_open")).otherwise(F.col("outer_open")).alias("open"),
        F.when(start < 0, F.col("from_block")).otherwise(F.col("block")).alias("in_block"),
        F.when(start < 0, F.col("from_at")).otherwise(start).alias("start"))
    lines = lines.where("in_block > 0 OR start > 0")
    whole = (F.col("in_block") == F.col("block")) & (F.col("start") == F.col("at")) & ~F.col("open")
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    broken = lines.where(~whole).groupBy("file", "in_block", "start").agg(F.array_join(pieces["value"], "\n").alias("value"))
    return lines.where(whole).select("file", "value").unionByName(broken.select("file", "value")), layouts


def _checked(rows: DataFrame, kinds: Mapping[str, T.DataType], malformed: Column, source: Column, record: Column) -> DataFrame:
    """Columns converted to their types, with ``_file``, ``_record`` and the ``_reason`` of rows that don't fit."""
    typed, reason = {}, F.when(malformed, F.lit("wrong number of fields"))
    for name, kind in kinds.items():
        typed[name] = F.col(name) if isinstance(kind, T.StringType) else F.col(name).try_cast(kind)
        if not isinstance(kind, T.StringType):
            reason = reason.when(F.col(name).isNotNull() & typed[name].isNull(), F.lit(f"{name} is not a {kind.simpleString()}"))
    return rows.select(*[c.alias(n) for n, c in typed.items()], source.alias("_file"), record.alias("_record"), reason.alias("_reason"))


def _split(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    rejects = rows.where(F.col("_reason").isNotNull())
    return rows.where(F.col("_reason").isNull()).select(*columns), rejects.select(
        F.col("_file").alias("file"), F.col("_record").alias("record"), F.col("_reason").alias("reason"))


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, headings: Mapping[str, str] | None = None,
    missing: str | None = None, file_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read all CSV files below ``path`` into one table; returns (rows, rejects).

    Headings name the schema's columns in any case and order; ``headings`` maps other ones, and a
    column that both name is taken from the mapped heading. Columns that a file lacks are NULL, and headings the schema
    doesn't know are ignored. An unquoted empty field is NULL, a quoted one ''; ``missing`` is a further text for
    NULL. ``file_col`` gets the file's name. Lines end in LF or CR LF; quoted text may hold line breaks.
    Lines with a wrong number of fields or a value of the wrong type go to rejects.
    """
    known = {f.name: f.dataType for f in schema}
    parts = []
    records, layouts = _csv_records(spark, path)
    for (names, cr), files in layouts.items():
        mapped = [(headings or {}).get(n) for n in names]
        columns = [m or (n if n in known and n not in mapped and n != file_col else f"_unused{i}")
                   for i, (n, m) in enumerate(zip(names, mapped))]
        layout = ", ".join(f"`{c}` string" for c in [*columns, _BAD])
        value = F.regexp_replace("value", r"\r\z", "") if cr else F.col("value")
        fields = F.from_csv(value, layout, {
            "multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": _NOTHING, "emptyValue": "", "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _BAD, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "maxCharsPerColumn": "-1"})
        # as the output of a generator, a record is parsed once and not again for each column that a filter needs
        rows = records.where(F.col("file").isin(files) & (value != "")).select(F.col("file").alias("_path"), F.inline(F.array(fields)))
        line = F.concat_ws(",", *columns)
        rows = rows.withColumn("_line", F.coalesce(F.nullif(F.col(_BAD), F.lit("")), line))
        if missing is not None:
            rows = rows.withColumns({c: F.nullif(F.col(c), F.lit(missing)) for c in columns})
        held = {c: F.col(c) if c in columns else F.lit(None).cast("string") for c in known}
        if file_col:
            held[file_col] = F.url_decode(F.replace(F.element_at(F.split("_path", "/"), -1), F.lit("+"), F.lit("%2B")))
        rows = rows.select(*[c.alias(n) for n, c in held.items()], "_path", "_line", F.col(_BAD).isNotNull().alias("_off"))
        parts.append(_checked(rows, known, F.col("_off"), F.col("_path"), F.col("_line")))
    if not parts:
        raise FileNotFoundError(f"no text files below {path}")
    return _split(reduce(DataFrame.unionByName, parts), schema.names)


def read_listing(
    spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "event", field_tag: str = "field",
) -> tuple[DataFrame, DataFrame]:
    """Read an XML listing whose rows have one equally named element per column, in the schema's order.

    Returns (rows, rejects). An empty element is NULL. Text keeps its accents and outer blanks.
    Rows with another number of elements or a value of the wrong type go to rejects.
    """
    rows = spark.read.schema(f"`{field_tag}` array<string>").option("rowTag", row_tag).option(
        "ignoreSurroundingSpaces", False).xml(path)
    fields = F.col(field_tag)
    texts = {f.name: F.nullif(F.get(fields, F.lit(i)), F.lit("")) for i, f in enumerate(schema)}
    rows = rows.select(*[c.alias(n) for n, c in texts.items()], F.col("_metadata.file_path").alias("_path"),
                       F.concat_ws(",", fields).alias("_line"), (F.coalesce(F.size(fields), F.lit(0)) != len(schema)).alias("_off"))
    kinds = {f.name: f.dataType for f in schema}
    return _split(_checked(rows, kinds, F.col("_off"), F.col("_path"), F.col("_line")), schema.names)


def read_collision_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the yearly collision files; ``source_file`` is the file's name."""
    return read_delimited(spark, path, RAW_SCHEMAS["collision_reports"], file_col="source_file")


def read_event_listing(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the city's event listing."""
    return read_listing(spark, path, RAW_SCHEMAS["city_events"])


def land_text_files(spark: SparkSession, files: str, tables: str, out: str) -> None:
    """Turn delivered text files into the raw tables that the mart is built from, in the new folder ``out``.

    ``files`` has the folders ``collisions``, ``weather``, ``stations`` and ``events``;
    ``tables`` the tables of roads and neighbourhoods. What doesn't fit goes to ``out/quarantine``.
    """
    read = {
        "collision_reports": read_collision_files(spark, f"{files}/collisions"),
        "weather_hourly": read_delimited(spark, f"{files}/weather", RAW_SCHEMAS["weather_hourly"], missing="NA"),
        "weather_stations": read_delimited(spark, f"{files}/stations", RAW_SCHEMAS["weather_stations"], STATION_HEADINGS),
        "city_events": read_event_listing(spark, f"{files}/events"),
    }
    for name, (rows, rejects) in read.items():
        rows.write.parquet(f"{out}/{name}.parquet")
        rejects.write.parquet(f"{out}/quarantine/{name}")
    for name in ("road_segments", "neighbourhoods"):
        read_raw(spark, tables, name).write.parquet(f"{out}/{name}.parquet")
