"""Uploaded CSV files held as one row per physical line.

Each file's line 1 is the header.  Per line, one trailing carriage return is
dropped, and on line 1 a leading byte-order mark.  Lines that are empty or
only white space are blank.  Fields split on commas outside double quotes; a
quoted field loses its enclosing quotes and doubled quotes become one; an
empty field is NULL; text is kept exactly.  A line is valid when its quotes
are closed, it has exactly twelve fields, and Revenue, Units_Sold, Day, Month
and Year are each empty or an optional minus sign and digits that fit the
column's type.  Invalid lines are set aside with the first reason that
applies: ``unterminated_quote``, ``field_count``, ``bad_number``.

Parsing is all built-in expressions (a comma split whose fragments are glued
back while a quote is open, then per-field unquoting), so it runs inside
whole-stage codegen on every partition with no Python in the path.  Lines are
independent; the header is recognised by its line number, so no file has to
be read in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.schemas import SALE_COLUMNS, SALE_FIELDS

BOM = "\ufeff"  # byte-order mark
N_FIELDS = len(SALE_FIELDS)
# Split on every comma, then glue fragments back while a quote is open: a
# comma separates fields exactly when an even number of quotes precede it.
# One pass over the fragments, so long lines cost linear time.
_SPLIT_OUTSIDE_QUOTES = """
aggregate(
  split(__text, ',', -1),
  named_struct('f', cast(array() AS array<string>), 'o', false),
  (acc, x) -> IF(acc.o,
    named_struct(
      'f', concat(slice(acc.f, 1, size(acc.f) - 1), array(concat(element_at(acc.f, -1), ',', x))),
      'o', acc.o != ((length(x) - length(replace(x, '"', ''))) % 2 = 1)),
    named_struct(
      'f', concat(acc.f, array(x)),
      'o', (length(x) - length(replace(x, '"', ''))) % 2 = 1)),
  acc -> acc.f)
"""
_INTEGER = r"\A-?[0-9]+\z"
_GROUPED = r"\A-?[0-9]{1,3}(,[0-9]{3})+\z"
_NOT_GIVEN = r"(?i)\An/a\z"
_ORDINAL = r"(?i)(?<=[0-9])(st|nd|rd|th)\z"
NUMBERS = [name for name, dtype in SALE_FIELDS if dtype.typeName() in ("long", "integer")]

KIND_HEADER, KIND_BLANK, KIND_VALID, KIND_INVALID = "header", "blank", "valid", "invalid"


def _typed(fields: str) -> tuple[dict[str, Column], Column]:
    """The sale columns from an array of field texts, and whether any number among them is bad."""
    typed, bad = {}, F.lit(False)
    for i, (name, dtype) in enumerate(SALE_FIELDS):
        text = F.col(fields).getItem(i)
        typed[name] = text
        if name in NUMBERS:
            typed[name] = F.when(text.rlike(_INTEGER), text.try_cast(dtype))
            bad = bad | (text.isNotNull() & typed[name].isNull())
    return typed, bad


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind, the invalid reason, and its typed fields when valid.

    Output columns: file_name, line_no, line (as stored), kind, reason,
    has_bom, has_cr, the twelve sale columns (NULL unless valid), then the
    fields' texts.
    """
    df = lines.select("file_name", "line_no", "line")
    df = df.withColumn("has_cr", F.col("line").endswith("\r"))
    df = df.withColumn("__nocr", F.when(F.col("has_cr"),
                                        F.expr("substring(line, 1, length(line) - 1)"))
                       .otherwise(F.col("line")))
    df = df.withColumn("has_bom", (F.col("line_no") == 1) & F.col("__nocr").startswith(BOM))
    df = df.withColumn("__text", F.when(F.col("has_bom"), F.expr("substring(__nocr, 2)"))
                       .otherwise(F.col("__nocr")))
    quotes = F.length("__text") - F.length(F.regexp_replace("__text", '"', ""))
    df = df.withColumn("__open", (quotes % 2) == 1)
    # The split and the unquoting are the costly steps.  Each is computed by a
    # one-row generator (inline of a one-element array): the optimizer does
    # not copy expressions across a generator, so every line is parsed once
    # even though later columns and filters refer to the result many times.
    df = df.select("*", F.inline(F.array(F.struct(F.expr(_SPLIT_OUTSIDE_QUOTES).alias("__parts")))))

    def unquote(raw):
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
        inner = F.regexp_replace(F.substring(raw, 2, 1 << 30), '"$', "")
        text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
        return F.when(text != "", text)

    # One expression unquotes every field; later columns refer to its result,
    # so no per-field expression is repeated in the generated code.
    df = df.select("*", F.inline(F.array(F.struct(F.transform("__parts", unquote).alias("__u")))))
    typed, any_bad = _typed("__u")
    df = df.withColumn("__bad", F.when(F.size("__parts") == N_FIELDS, any_bad)
                       .otherwise(F.lit(False)))

    blank = F.col("__text").rlike(r"^\s*$")
    reason = (F.when(F.col("__open"), F.lit("unterminated_quote"))
              .when(F.size("__parts") != N_FIELDS, F.lit("field_count"))
              .when(F.col("__bad"), F.lit("bad_number")))
    kind = (F.when(F.col("line_no") == 1, F.lit(KIND_HEADER))
            .when(blank, F.lit(KIND_BLANK))
            .when(reason.isNotNull(), F.lit(KIND_INVALID))
            .otherwise(F.lit(KIND_VALID)))
    df = df.withColumn("kind", kind)
    df = df.withColumn("reason", F.when(F.col("kind") == KIND_INVALID, reason))
    is_valid = F.col("kind") == KIND_VALID
    return df.select("file_name", "line_no", "line", "kind", "reason", "has_bom", "has_cr",
                     *[F.when(is_valid, typed[name]).alias(name) for name, _ in SALE_FIELDS], F.col("__u").alias("fields"))


def repaired(invalid: DataFrame) -> DataFrame:
    """Invalid lines whose numbers are merely written differently, with their sale columns filled.

    Commas leave numbers grouped in threes, ``n/a`` becomes NULL and a day loses its
    ordinal ending.  A line that is still invalid then is not returned.
    """
    def repair(text: Column, at: Column) -> Column:
        number = F.when(text.rlike(_GROUPED), F.replace(text, F.lit(","), F.lit(""))).when(~text.rlike(_NOT_GIVEN), text)
        number = F.when(at == SALE_COLUMNS.index("Day"), F.regexp_replace(number, _ORDINAL, "")).otherwise(number)
        return F.when(at.isin([SALE_COLUMNS.index(name) for name in NUMBERS]), number).otherwise(text)

    lines = invalid.where("reason = 'bad_number'").select("file_name", "line_no", "line", F.inline(F.array(F.struct(F.transform("fields", repair).alias("fields")))))
    typed, bad = _typed("fields")
    return lines.where(~bad).select("file_name", "line_no", "line", *[typed[name].alias(name) for name in SALE_COLUMNS])


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed sale rows of the valid lines, keyed by file and line number."""
    return (classified.where(F.col("kind") == KIND_VALID)
            .select("file_name", "line_no", *[name for name, _ in SALE_FIELDS]))


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines as stored, with the reason."""
    return (classified.where(F.col("kind") == KIND_INVALID)
            .select("file_name", "line_no", "line", "reason"))


def file_manifest(classified: DataFrame) -> DataFrame:
    """Per file: its lines split into valid, invalid and blank, plus its encoding quirks."""
    def count_kind(kind):
        return F.count(F.when(F.col("kind") == kind, 1)).cast("long")
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), count_kind(KIND_VALID).alias("valid"),
                 count_kind(KIND_INVALID).alias("invalid"), count_kind(KIND_BLANK).alias("blank"),
                 F.max(F.col("has_bom").cast("int")).cast("boolean").alias("has_bom"),
                 F.min(F.col("has_cr").cast("int")).cast("boolean").alias("crlf")))
