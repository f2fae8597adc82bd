"""Choosing a look-back, noticing new API fields, and repairing quarantined lines."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from oracle import assert_same_rows, duck, spark_rows
from starsmith.plans import ingest, watermark
from starsmith.schemas import API_JSON_SCHEMA, CSV_LINES_SCHEMA
from starsmith.session import scratch_path
from starsmith.sources import api_json


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_lookback_choice_matches_reference_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_same_rows(watermark.lookback_choice(spark, root), duck(root), watermark.LOOKBACK_CHOICE_SQL)


def test_lookback_of_a_table_without_rows(spark, odd):
    assert spark_rows(watermark.lookback_costs(watermark.read_bronze(spark, odd).where("false"))) == [(0, 0, 0)]


def test_fields_of_made_up_responses(spark):
    # Responses made up for the test.
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, "e", day[1], 200, '{"records": [{"a": 1, "b": {"c": "x", "d": {}}, "n": null}, {"a": "1"}, 7]}'),
            (2, "e", day[0], 200, '{"records": [{"a": 2.5, "t": [{"u": 1}], "f": false}]}'),
            (3, "e", day[2], 500, '{"records": [{"z": 1}]}'), (4, "e", day[2], 200, '{"records": [{"z": 1}]'), (5, "e", day[2], 200, "[]"),
            (6, "e", day[2], 200, '{"records": [{"b.c": "y", "b": {"c": "x"}}]}')]
    found = {(r[0], r[1]): r[2:] for r in spark_rows(api_json.field_types(spark.createDataFrame(rows, API_JSON_SCHEMA)))}
    assert found == {
        ("a", "number"): (2, day[0], day[1]), ("a", "string"): (1, day[1], day[1]), ("b", "object"): (2, day[1], day[2]), ("b.c", "string"): (2, day[1], day[2]),
        ("b.d", "object"): (1, day[1], day[1]), ("n", "null"): (1, day[1], day[1]), ("t", "array"): (1, day[0], day[0]), ("f", "boolean"): (1, day[0], day[0])}


def test_every_loaded_record_has_its_fields_counted(spark, odd):
    found = {r["field"]: r["records"] for r in ingest.api_field_drift(spark, odd).where("field = 'branch'").collect()}
    assert sum(found.values()) == ingest.ingest_api_json(spark, odd).count()


def test_repaired_lines(spark):
    # Lines made up for the test.
    fields = "B1,D1,A-1,{},{},T1,{},3,2021,North,Ridge,Aurora"
    lines = [(1, "header"), (2, fields.format('"-1,234,567"', "N/A", "21ST")), (3, fields.format('"12,34"', 1, 1)), (4, fields.format(5, 1, "2 nd")),
             (5, fields.format(5, "1st", 1)), (6, fields.format(5, 1, 1)), (7, "too,few"), (2, fields.format('"-1,234,567"', "N/A", "21ST"))]
    landing = ingest.CsvLanding(spark, scratch_path(spark, "csv-repair-test"))
    landing.land(spark.createDataFrame([("f", n, line) for n, line in lines], CSV_LINES_SCHEMA))
    for _ in range(2):
        landing.repair()
        assert sorted(r["line_no"] for r in landing.rows().collect()) == [2, 2, 6]
        assert sorted(r["line_no"] for r in landing.quarantine().collect()) == [3, 4, 5, 7]
    repaired = landing.rows(landing.REPAIRED).first()
    assert (repaired["Revenue"], repaired["Units_Sold"], repaired["Day"]) == (-1234567, None, 21)


def test_repaired_lines_come_from_the_quarantine(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    repaired = {(r["file_name"], r["line_no"]) for r in ingest.reload_quarantined_lines(spark, root).collect()}
    bad = {(r["file_name"], r["line_no"]): r["line"] for r in ingest.csv_quarantine(spark, root).where("reason = 'bad_number'").collect()}
    assert repaired and repaired <= bad.keys()
    assert all(re.search(r"n/a|[0-9](st|nd|rd|th)\b|[0-9],[0-9]{3}", bad[line], re.I) for line in repaired)
