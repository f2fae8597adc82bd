"""Ingestion of uploaded CSV lines and saved API responses, checked against plain Python parsers."""

from __future__ import annotations

import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from starsmith.plans import ingest
from starsmith.schemas import SALE_FIELDS
from starsmith.sources import api_json, csv_lines

INT_FIELDS = {"Revenue": 2**63, "Units_Sold": 2**63, "Day": 2**31, "Month": 2**31, "Year": 2**31}


def py_split(text: str):
    """Split on commas outside double quotes; None when a quote is left open."""
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return None if inside else fields


def py_classify(line_no: int, line: str):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None, None
    if text.strip() == "" or re.fullmatch(r"\s*", text):
        return "blank", None, None
    fields = py_split(text)
    if fields is None:
        return "invalid", "unterminated_quote", None
    if len(fields) != 12:
        return "invalid", "field_count", None
    values = []
    for (name, _), raw in zip(SALE_FIELDS, fields):
        if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
            raw = raw[1:-1].replace('""', '"')
        value = raw if raw != "" else None
        if name in INT_FIELDS and value is not None:
            if not re.fullmatch(r"-?[0-9]+", value) or not (
                    -INT_FIELDS[name] <= int(value) < INT_FIELDS[name]):
                return "invalid", "bad_number", None
            value = int(value)
        values.append(value)
    return "valid", None, tuple(values)


@pytest.fixture(scope="module")
def csv_expected(sf001):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{sf001}/carsales_csv_lines.parquet'").fetchall()
    out = {}
    for file_name, line_no, line in rows:
        out[(file_name, line_no)] = (line,) + py_classify(line_no, line)
    return out


def test_csv_valid_rows_match_python_parser(spark, sf001, csv_expected):
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingest.ingest_csv_lines(spark, sf001).collect()}
    want = {k: v[3] for k, v in csv_expected.items() if v[1] == "valid"}
    assert got == want


def test_csv_quarantine_reasons(spark, sf001, csv_expected):
    got = {(r.file_name, r.line_no): (r.line, r.reason)
           for r in ingest.csv_quarantine(spark, sf001).collect()}
    want = {k: (v[0], v[2]) for k, v in csv_expected.items() if v[1] == "invalid"}
    assert got == want
    assert {v[1] for v in want.values()} >= {"field_count", "bad_number"}


def test_csv_manifest_adds_up(spark, sf001, csv_expected):
    rows = ingest.csv_file_manifest(spark, sf001).collect()
    for r in rows:
        kinds = [v[1] for k, v in csv_expected.items() if k[0] == r.file_name]
        assert r.lines == len(kinds)
        assert (r.valid, r.invalid, r.blank) == (
            kinds.count("valid"), kinds.count("invalid"), kinds.count("blank"))
        assert r.lines == r.valid + r.invalid + r.blank + 1
        file_lines = [v[0] for k, v in csv_expected.items() if k[0] == r.file_name]
        assert r.crlf == all(x.endswith("\r") for x in file_lines)
        first = csv_expected[(r.file_name, 1)][0]
        assert r.has_bom == first.startswith("\ufeff")


def test_csv_edge_lines(spark):
    # Made-up lines for the test: quoting, a BOM header, CRLF, blanks and bad numbers.
    lines = [
        ("f.csv", 1, "\ufeffBranch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,"
                     "Year,BranchName,DealerName,Product_Name\r"),
        ("f.csv", 2, 'B1,D1,Aur-M1,100,2,T1,1,3,2021,North,"Lake, Hill ""&"" Co",Aurora\r'),
        ("f.csv", 3, "   \r"),
        ("f.csv", 4, "B1,D1,Aur-M1,100,n/a,T1,1,3,2021,North,Ridge,Aurora\r"),
        ("f.csv", 5, 'B1,D1,Aur-M1,"1,234",2,T1,1,3,2021,North,Ridge,Aurora\r'),
        ("f.csv", 6, "B1,D1,Aur-M1,100,2,T1,1,3,2021,North,Ridge\r"),
        ("f.csv", 7, 'B1,D1,Aur-M1,100,2,T1,1,3,2021,North,"Ridge'),
        ("f.csv", 9, 'B1,D1,Aur-M1,"12\r",2,T1,1,3,2021,North,Ridge,Aurora'),
        ("f.csv", 8, ",D2,,-5,,T2,31,12,99999999999,,,\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = {r.line_no: r for r in csv_lines.classify_lines(df).collect()}
    assert classified[1].kind == "header" and classified[1].has_bom
    assert classified[2].kind == "valid" and classified[2].DealerName == 'Lake, Hill "&" Co'
    assert classified[3].kind == "blank"
    assert classified[4].reason == "bad_number"
    assert classified[5].reason == "bad_number"
    assert classified[6].reason == "field_count"
    assert classified[7].reason == "unterminated_quote"
    assert classified[9].reason == "bad_number"  # a line end is no part of a number
    assert classified[8].reason == "bad_number"  # the year does not fit an INT


def py_records(status, body):
    if status != 200:
        return None
    try:
        page = json.loads(body)
    except ValueError:
        return None
    if not isinstance(page, dict) or not isinstance(page.get("records"), list):
        return None
    out = []
    for rec in page["records"]:
        def num(v):
            if isinstance(v, bool) or v is None:
                return None
            if isinstance(v, int):
                return v
            if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                return int(v)
            return None
        b, d = rec.get("branch") or {}, rec.get("dealer") or {}
        out.append((b.get("id"), d.get("id"), rec.get("model_id"), num(rec.get("revenue")),
                    num(rec.get("units")), rec.get("date_id"), b.get("name"), d.get("name"),
                    rec.get("product")))
    return out


def test_api_records_match_python_json(spark, sf001):
    rows = duckdb.sql(f"SELECT response_id, http_status, body FROM "
                      f"'{sf001}/carsales_api_json.parquet'").fetchall()
    want, bad = {}, set()
    for rid, status, body in rows:
        recs = py_records(status, body)
        if recs is None:
            bad.add(rid)
            continue
        for i, rec in enumerate(recs):
            want[(rid, i)] = rec
    got_df = ingest.ingest_api_json(spark, sf001)
    got = {(r.response_id, r.record_no): (r.Branch_ID, r.Dealer_ID, r.Model_ID, r.Revenue,
                                          r.Units_Sold, r.Date_ID, r.BranchName, r.DealerName,
                                          r.Product_Name) for r in got_df.collect()}
    assert got == want
    quarantined = {r.response_id for r in ingest.api_response_quarantine(spark, sf001).collect()}
    assert quarantined == bad
    assert got_df.where(F.col("updated_at").isNull()).count() == 0


def test_api_escapes_and_strings(spark):
    # Made-up responses for the test: escaped text, string revenue, a truncated body.
    bodies = [
        (1, "/sales", 200, '{"page":0,"records":[{"branch":{"id":"B\\u00c5","name":"x"},'
                           '"revenue":"-12","units":3,"updated_at":"2021-01-03T02:32:02.5Z",'
                           '"sale_date":"2021-01-02","currency":"EUR"}]}'),
        (2, "/sales", 200, '{"page":0,"records":[{"branch":{"id":"BÅ"},"revenue":1.5}]}'),
        (3, "/sales", 200, '{"page":0,"records":[{"branch"'),
        (4, "/sales", 500, "<html>upstream error</html>"),
        (5, "/sales", 200, '{"page":0,"records":[]}'),
    ]
    df = spark.createDataFrame(
        [(i, e, "2021-01-01 00:00:00", s, b) for i, e, s, b in bodies],
        "response_id bigint, endpoint string, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    recs = {r.response_id: r for r in api_json.records(df).collect()}
    assert recs[1].Branch_ID == recs[2].Branch_ID == "BÅ"
    assert recs[1].Revenue == -12 and recs[2].Revenue is None
    assert str(recs[1].sale_date) == "2021-01-02"
    reasons = {r.response_id: r.reason for r in api_json.quarantined(df).collect()}
    assert reasons == {3: "malformed_body", 4: "http_status"}


def test_api_text_after_the_object_and_line_ends(spark):
    # Invented bodies: the second has text after its object, the third a line end after a number.
    record = '{"records": [{"revenue": "%s"}]}'
    responses = spark.createDataFrame(
        [(1, 200, record % "12"), (2, 200, record % "12" + " trailing"), (3, 200, record % r"12\n"), (4, 200, record % "1" + ", " + record % "2"),
         *((k, 200, record % "12" + after) for k, after in enumerate([" ]", "] more", "}", ', "page": 1', "] }", "\n"], 5))],
        "response_id long, http_status int, body string")
    found = {r["response_id"]: r["Revenue"] for r in api_json.records(responses).collect()}
    assert found == {1: 12, 3: None, 10: 12}
    assert {r["response_id"] for r in api_json.quarantined(responses).collect()} == {2, 4, 5, 6, 7, 8, 9}
