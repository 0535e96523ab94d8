"""Text deliveries with differing headers, and listings told apart by position."""

from pyspark.sql import functions as F

from roadmart.sources.tables import RAW_SCHEMAS
from roadmart.sources.textfiles import STATION_HEADINGS, read_collision_files, read_delimited, read_event_listing


def test_files_with_different_headers(spark, tmp_path):
    # made-up deliveries; the third line of the first file has a line break in its text
    (tmp_path / "2013 a.csv").write_text(
        'Record,Ingested_At,LOCATION,Pedestrian,Year\n1,2014-01-20 10:00:00,"A ST, ""old""",2,2013\n'
        '2,2014-01-20T10:00:00," two\nlines ",,\n3,soon,x,,\n4,2014-01-20 10:00:00,x\n5,2014-01-20 10:00:00,x,1,2013,more\n')
    (tmp_path / "2014.csv").write_text('﻿location,record,ingested_at,Surface\n"",6,2015-01-20 10:00:00,dry\n,7,2015-01-20 10:00:00,wet\n')
    rows, rejects = read_collision_files(spark, str(tmp_path))
    assert rows.schema.names == RAW_SCHEMAS["collision_reports"].names
    got = {r.record: (r.source_file, r.location, r.pedestrian, r.year, r.ingested_at.hour) for r in rows.collect()}
    assert got == {"1": ("2013 a.csv", 'A ST, "old"', 2, "2013", 10), "2": ("2013 a.csv", " two\nlines ", None, None, 10),
                   "6": ("2014.csv", "", None, None, 10), "7": ("2014.csv", None, None, None, 10)}
    assert sorted(r.reason for r in rejects.collect()) == ["ingested_at is not a timestamp_ntz"] + ["wrong number of fields"] * 2
    assert all(r.file.endswith(".csv") and r.record for r in rejects.collect())


def test_tasks_share_a_file_with_line_breaks_in_its_text(spark, tmp_path):
    # made-up texts: some of many lines, with commas, doubled quotes and lines that look like records
    texts = ['12" main', 'x\n"9","not a record"\n', "plain", "\n".join(f'{i},"a"' for i in range(300)), ' "\r\n" ', "", None] * 40
    with open(tmp_path / "a.csv", "w", newline="") as out:
        out.write("Record,Location,Light\n")
        for i, text in enumerate(texts):
            quoted = "" if text is None else text if text == '12" main' else '"' + text.replace('"', '""') + '"'
            out.write(f'{i},{quoted},"day"\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows, rejects = read_collision_files(spark, str(tmp_path))
        assert {int(r.record): (r.location, r.light) for r in rows.collect()} == {i: (t, "day") for i, t in enumerate(texts)}
        assert rows.count() == len(texts) and rejects.count() == 0
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_lines_that_end_in_cr_lf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'Record,Location,Light\r\n1,"a\r\nb",day\r\n\r\n2,c,\r\n')
    rows, rejects = read_collision_files(spark, str(tmp_path))
    assert sorted(tuple(r) for r in rows.select("record", "location", "light").collect()) == [("1", "a\r\nb", "day"), ("2", "c", None)]
    assert rejects.count() == 0


def test_mapped_headings_and_a_text_for_missing_values(spark, tmp_path):
    (tmp_path / "s.csv").write_text(
        "Name,Station_Id,Latitude,Latitude (Decimal Degrees),Longitude (Decimal Degrees),Longitude,Province\n"
        "A,5,452300,45.38,-75.7,-754200,NA\n")
    rows, rejects = read_delimited(spark, str(tmp_path), RAW_SCHEMAS["weather_stations"], STATION_HEADINGS, missing="NA")
    row = rows.first()
    assert (row.station_id, row.latitude_dd, row.longitude_dd, row.latitude, row.province) == (5, 45.38, -75.7, 452300, None)
    assert rejects.count() == 0


def test_listing_by_position(spark, tmp_path):
    def event(*fields):
        return "<event>" + "".join(f"<field>{f}</field>" if f else "<field/>" for f in fields) + "</event>"

    (tmp_path / "e.xml").write_text(
        "<events>" + event("1", "", "20140101", "", " Fête &amp; &lt;b&gt; ", "V") + event("1", "", "20140101", "", "x")
        + event("one", "", "", "", "", "") + "</events>", encoding="utf-8")
    rows, rejects = read_event_listing(spark, str(tmp_path))
    assert [tuple(r) for r in rows.collect()] == [(1, None, "20140101", None, " Fête & <b> ", "V")]
    assert sorted(r.reason for r in rejects.collect()) == ["event_id is not a bigint", "wrong number of fields"]
