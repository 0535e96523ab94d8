"""Date, time, street and text parsing on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadmart.functions.streets import parse_streets
from roadmart.functions.text import utf8_as_latin1
from roadmart.functions.timeparse import compact_date, normalize_date, normalize_time
from roadmart.plans.staging import repair_roads

U = "00 - Unknown"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("9:05:00 AM", "09:05"), ("1:05:59 PM", "13:05"), ("12:15:00 PM", "12:15"), ("12:15:00 AM", "00:15"),
        ("09:30:00", "09:30"), ("13:30:00", "13:30"), ("17:45", "17:45"), ("0:05", "00:05"), ("noon", None),
        (" 17:45", None), ("17:45 ", None), ("24:00", None), ("13:05:00 PM", None), ("0:05:00 AM", None),
        ("7:60", None), ("7:5", None), ("", None), ("11:59:59 pm", None),
    ],
)
def test_normalize_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_time(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1/5/2014", dt.date(2014, 1, 5)), ("01/05/2014", dt.date(2014, 1, 5)), ("2014-01-05", dt.date(2014, 1, 5)),
        ("2014-1-5", dt.date(2014, 1, 5)), ("2/30/2015", None), ("2/29/2016", dt.date(2016, 2, 29)),
        ("13/1/2014", None), ("20140105", None), (" 1/5/2014", None), ("1/5/14", None), ("", None),
    ],
)
def test_normalize_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_date(F.col("t"))).first()[0]
    assert got == expected


def test_compact_date(spark):
    rows = spark.createDataFrame([("20140407T190000",), ("20171122",), ("20150230",), ("2015",), (None,)], "t string")
    got = [r[0] for r in rows.select(compact_date(F.col("t"))).collect()]
    assert got == [dt.date(2014, 4, 7), dt.date(2017, 11, 22), None, None, None]


STREETS = [
    ("BANK ST @ SOMERSET ST W", "bank st", "somerset st", None),
    ("BANK ST btwn FIRST AVE & SECOND AVE", "bank st", "first ave", "second ave"),
    ("ELGIN ST/QUEEN ELIZABETH DR @ HAWTHORNE AVE", "elgin st", "queen elizabeth dr", "hawthorne ave"),
    ("A ST btwn B ST & C ST/D ST", "a st", "b st", "c st"),
    ("CARLING AVENUE @ PRESTON STREET", "carling ave", "nue  preston st", None),
    ("BANK ST N @ ALBERT ST", "bank st", "n  albert st", None),
    ("MONTREAL RD @ ST. LAURENT BLVD", "montreal rd", "st", None),
    ("OLD STITTSVILLE RD @ MAIN ST", "old st", "ittsville rd", "main st"),
    ("HIGHWAY 417", U, U, None),
    ("TO BE DETERMINED", U, U, None),
]


@pytest.mark.parametrize("loc,road,i1,i2", STREETS)
def test_parse_streets(spark, loc, road, i1, i2):
    cols = parse_streets(F.col("l"))
    r = spark.createDataFrame([(loc,)], "l string").select(*[c.alias(k) for k, c in cols.items()]).first()
    assert (r.road_name, r.intersection1, r.intersection2) == (road, i1, i2)


@pytest.mark.parametrize(
    "row,expected",
    [
        ((U, "b st", None), ("main st", "b st", None)),
        (("st", "main st", "c st"), ("main st", "c st", None)),
        (("a st", "a st", None), ("a st", "a st", None)),
        (("a st", "a st", U), ("a st", "a st", U)),
        (("a st", "st", None), ("a st", "main st", None)),
        ((U, U, None), ("main st", "main st", None)),
    ],
)
def test_repair_roads(spark, row, expected):
    df = spark.createDataFrame([(*row, "MAIN ST")], "road_name string, intersection1 string, intersection2 string, layer_road string")
    r = repair_roads(df).first()
    assert (r.road_name, r.intersection1, r.intersection2) == expected


def test_repair_roads_without_layer_name(spark):
    df = spark.createDataFrame([(U, "st", None, None)], "road_name string, intersection1 string, intersection2 string, layer_road string")
    r = repair_roads(df).first()
    assert (r.road_name, r.intersection1, r.intersection2) == (U, "st", None)


def test_transcode(spark):
    df = spark.createDataFrame([("Fête",), ("Plain",), (" Gala Noël ",)], "n string")
    got = [r[0] for r in df.select(utf8_as_latin1(F.col("n"))).collect()]
    assert got == ["FÃªte", "Plain", " Gala NoÃ«l "]
