"""URL verdicts from host and path rules, found by equality instead of pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8  # hex digits of the digest that the join uses


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each page's host, path, the longest rule that fits it and its verdict.

    ``pages`` needs page_id and url; ``rules`` has host, path and verdict.  The
    host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased; the path follows up to ``?`` or ``#``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's.  Of the
    rules that fit, the longest host and path together wins, ``block`` on a tie.

    Every distinct host and path is expanded into its host suffixes combined
    with the path prefixes of the lengths that rules have.  These expressions
    meet the rules on the first digits of their digests; the full digests
    confirm a match.  A URL that is NULL or has no ``://`` has an empty host and
    path.  URLs that no rule fits get ``default`` and a NULL rule.
    """
    after = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    urls = pages.select(
        "page_id", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"))

    def digest(host, path):
        return F.sha2(F.concat(host, F.lit(" "), path), 256)

    listed = (rules.where("host is not null and path is not null").withColumn("full", digest(F.col("host"), F.col("path")))
              .groupBy("full").agg(F.max(F.struct("verdict", "host", "path")).alias("r"))
              .select("full", F.substring("full", 1, SHORT_DIGITS).alias("short"), F.concat("r.host", "r.path").alias("rule"), "r.verdict"))
    lengths = F.broadcast(rules.select(F.length("path").alias("n")).where("n is not null").groupBy().agg(F.collect_set("n").alias("lengths")))
    labels = F.split("host", r"\.")
    asked = (urls.select("host", "path").distinct().crossJoin(lengths)
             .withColumn("suffix", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))))
             .withColumn("n", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
             .withColumn("full", digest(F.col("suffix"), F.col("path").substr(F.lit(1), F.col("n"))))
             .select("host", "path", F.substring("full", 1, SHORT_DIGITS).alias("short"), F.col("full").alias("asked")))
    best = (asked.join(listed, "short").where("asked = full")
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
