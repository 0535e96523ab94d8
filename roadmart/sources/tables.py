"""Explicit schemas and readers for the raw input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()
_XY = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "collision_reports": _schema(
        ("record", _S), ("source_file", _S), ("ingested_at", _TS), ("location", _S),
        ("x", _D), ("y", _D), ("latitude", _D), ("longitude", _D), ("date", _S), ("time", _S),
        ("environment", _S), ("road_surface", _S), ("traffic_control", _S), ("light", _S),
        ("impact_type", _S), ("pedestrian", _I), ("collision_location", _S),
        ("collision_classification", _S), ("year", _S), ("control_state", _S),
    ),
    "weather_hourly": _schema(
        ("station_name", _S), ("climate_id", _S), ("date_time", _TS), ("temp_c", _D), ("temp_flag", _S),
        ("dew_point_c", _D), ("rel_hum_pct", _I), ("wind_dir_10s_deg", _I), ("wind_spd_kmh", _I),
        ("visibility_km", _D), ("stn_press_kpa", _D), ("weather", _S),
    ),
    "weather_stations": _schema(
        ("station_id", _L), ("name", _S), ("province", _S), ("climate_id", _S), ("latitude_dd", _D),
        ("longitude_dd", _D), ("latitude", _L), ("longitude", _L), ("elevation_m", _D), ("first_year", _I),
        ("last_year", _I), ("hly_first_year", _I), ("hly_last_year", _I),
    ),
    "city_events": _schema(
        ("event_id", _L), ("category", _S), ("start_text", _S), ("end_text", _S), ("name", _S), ("venue", _S),
    ),
    "neighbourhoods": _schema(
        ("ons_id", _L), ("name", _S), ("name_fr", _S), ("population", _I), ("shape_length", _D),
        ("shape_area", _D), ("rings", T.ArrayType(T.ArrayType(_XY))),
    ),
    "road_segments": _schema(
        ("road_id", _L), ("road_name", _S), ("road_class", _S), ("path", T.ArrayType(_XY)),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The six raw inputs of the mart."""

    collisions: DataFrame
    weather: DataFrame
    stations: DataFrame
    events: DataFrame
    neighbourhoods: DataFrame
    roads: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(
            collisions=read_raw(spark, data_dir, "collision_reports"),
            weather=read_raw(spark, data_dir, "weather_hourly"),
            stations=read_raw(spark, data_dir, "weather_stations"),
            events=read_raw(spark, data_dir, "city_events"),
            neighbourhoods=read_raw(spark, data_dir, "neighbourhoods"),
            roads=read_raw(spark, data_dir, "road_segments"),
        )

    def paths(self, data_dir: str) -> list[str]:
        return [table_path(data_dir, n) for n in RAW_SCHEMAS]
