"""Saved responses of the sales API, one row per fetched page.

A response is loadable when its HTTP status is 200 and its body parses as a
JSON object holding a ``records`` array.  Bodies are parsed with a declared
schema by Spark's JSON reader (``from_json``), so escaped and raw forms of a
character give the same text and unknown fields are ignored.  Numbers that
may arrive as strings are read as text and converted with an explicit rule:
an optional minus sign and digits that fit a 64-bit integer, otherwise NULL.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MEMBER = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

RECORD_SCHEMA = T.StructType([
    T.StructField("branch", _MEMBER),
    T.StructField("dealer", _MEMBER),
    T.StructField("model_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA)),
    T.StructField("next", T.StringType()),
])

_INTEGER = r"\A-?[0-9]+\z"


def _integer(text) -> F.Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(T.LongType()))


def parsed_pages(responses: DataFrame) -> DataFrame:
    """Responses with the parsed page (NULL when the body is not one page object).

    The reader stops at the end of a value and ignores what follows it.  So the
    body is read twice, as the only item of an array and as the last value of an
    object: text after the page could close one of them, but not both.
    """
    items = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(PAGE_SCHEMA), {"mode": "PERMISSIVE"})
    inner = F.from_json(F.concat(F.lit('{"page":'), F.col("body"), F.lit("}")), "page struct<next: string>", {"mode": "PERMISSIVE"})
    return responses.withColumn("__page", F.when((F.size(items) == 1) & inner["page"].isNotNull(), F.element_at(items, 1)))


def loadable(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("__page.records").isNotNull())


def records(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of every loadable response, in bronze column names, with its response's columns ``keep``."""
    exploded = (loadable(parsed_pages(responses))
                .select("response_id", *keep, F.posexplode("__page.records").alias("record_no", "r")))
    r = F.col("r")
    return exploded.select(
        "response_id",
        F.col("record_no").cast("int").alias("record_no"),
        r["branch"]["id"].alias("Branch_ID"),
        r["dealer"]["id"].alias("Dealer_ID"),
        r["model_id"].alias("Model_ID"),
        _integer(r["revenue"]).alias("Revenue"),
        _integer(r["units"]).alias("Units_Sold"),
        r["date_id"].alias("Date_ID"),
        r["sale_date"].try_cast(T.DateType()).alias("sale_date"),
        r["branch"]["name"].alias("BranchName"),
        r["dealer"]["name"].alias("DealerName"),
        r["product"].alias("Product_Name"),
        r["updated_at"].try_cast(T.TimestampType()).alias("updated_at"),
        *keep,
    )


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses that give no records, with the reason."""
    pages = parsed_pages(responses)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("__page.records").isNull(), F.lit("malformed_body")))
    return (pages.select("response_id", "http_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def refetched(responses: DataFrame) -> DataFrame:
    """Successful responses whose body repeats an earlier fetch byte for byte.

    Groups by the body text (an aggregate: per body only the smallest id and the
    count travel), then joins the groups with more than one member back to the
    responses.
    """
    ok = responses.where(F.col("http_status") == 200).select("response_id", "body")
    groups = (ok.groupBy("body")
              .agg(F.min("response_id").alias("first_response_id"),
                   F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return (ok.join(groups, on="body", how="inner")
            .where(F.col("response_id") != F.col("first_response_id"))
            .select("response_id", "first_response_id", "copies"))


_TYPES = {str: "string", bool: "boolean", float: "number", type(None): "null", dict: "object", list: "array"}


def _fields(record: dict) -> set[tuple[str, str]]:
    """Each field of a record with its type; names inside an object follow its own name and a dot."""
    found, open_objects = set(), [("", record)]
    while open_objects:
        before, value = open_objects.pop()
        for name, inner in value.items():
            found.add((before + name, _TYPES[type(inner)]))
            if isinstance(inner, dict):
                open_objects.append((f"{before}{name}.", inner))
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _page_records(body: str) -> list[dict]:
    """The objects in a page's ``records``; none when the body is not such a page."""
    try:
        page = json.loads(body, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):  # broken, or nested deeper than any page
        return []
    records = page.get("records") if isinstance(page, dict) else None
    return [r for r in records if isinstance(r, dict)] if isinstance(records, list) else []


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str], list] = {}
        for body, fetched in zip(batch.column("body").to_pylist(), batch.column("fetched_at").to_pylist(), strict=True):
            for record in _page_records(body or ""):
                for field in _fields(record):
                    count, first, last = seen.get(field, (0, fetched, fetched))
                    seen[field] = [count + 1, min(first, fetched), max(last, fetched)]
        rows = [(*field, *numbers) for field, numbers in seen.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                         ["field", "type", "records", "first", "last"])


def field_types(responses: DataFrame) -> DataFrame:
    """Every field and value type that the records of successful responses carry, how many do, and since when.

    Fields are not known beforehand, so bodies are parsed in Arrow batches; only one
    row per field, type and batch is shuffled.
    """
    pages = responses.where("http_status = 200").select("body", F.unix_micros("fetched_at").alias("fetched_at"))
    found = pages.mapInArrow(_count_fields, "field string, type string, records long, first long, last long")
    return found.groupBy("field", "type").agg(F.sum("records").alias("records"), F.timestamp_micros(F.min("first")).alias("first_fetched"),
                                              F.timestamp_micros(F.max("last")).alias("last_fetched"))
