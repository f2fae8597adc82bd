"""Groups of spelling variants: words one edit apart, found through a variable-length gram index.

Grams are beginnings and ends of words.  A gram that more than ``LIST_LENGTH``
words share is in the dictionary of frequent grams and is not indexed itself; a
word is listed under its shortest beginning and its shortest end that are not in
the dictionary.  So grams are as long as they must be for short lists.

One edit can't touch both grams unless it falls where they overlap.  For just
those places, of which each word has a bounded number, the lists of the frequent
grams on both sides are merged: words that share the text before and after the
edit meet there.  Every pair that shares a list is checked exactly.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LIST_LENGTH = 24
FAR_MORE = 5  # a form is so many times as frequent as its variant


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all words in ``docs`` (text) with so many letters and occurrences.

    A word is a longest run of Latin-1 letters; only A-Z are lower-cased.  NULL
    and empty texts have no words.
    """
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _longest_frequent(words: DataFrame, cut: Column, list_length: int) -> DataFrame:
    """(word, size): the letters of each word's longest frequent gram; ``cut`` takes ``size`` letters off its word."""
    grams = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("size")).withColumn("gram", cut)
    frequent = grams.groupBy("gram").count().where(F.col("count") > list_length).select("gram")
    return grams.join(frequent, "gram", "left_semi").groupBy("word").agg(F.max("size").alias("size"))


def gram_index(words: DataFrame, list_length: int = LIST_LENGTH) -> DataFrame:
    """The lists of ``words`` (word, n): (side, gram, word, n), side being start, end or both.

    The gram of side both is the word itself or the word without one letter.
    """
    head, tail = F.substring(F.col("word"), F.lit(1), F.col("size")), F.expr("right(word, size)")
    sized = (words.join(_longest_frequent(words, head, list_length).withColumnRenamed("size", "head"), "word", "left")
             .join(_longest_frequent(words, tail, list_length).withColumnRenamed("size", "tail"), "word", "left")
             .select("word", "n", F.length("word").alias("length"), F.coalesce("head", F.lit(0)).alias("head"), F.coalesce("tail", F.lit(0)).alias("tail")))

    def entry(side: str, gram: str) -> str:
        return f"struct('{side}' as side, {gram} as gram)"

    # Letter k + 1 lies in both grams if k <= head and length - 1 - k <= tail.
    return sized.select("word", "n", F.explode(F.expr(f"""array_distinct(concat(
        if(head < length, array({entry('start', 'left(word, head + 1)')}), array()),
        if(tail < length, array({entry('end', 'right(word, tail + 1)')}), array()),
        if(head + tail >= length, array({entry('both', 'word')}), array()),
        if(head + tail >= length - 1,
           transform(sequence(greatest(0, length - 1 - tail), least(head, length - 1)),
                     k -> {entry('both', 'concat(left(word, k), right(word, length - 1 - k))')}), array())))""")).alias("key")).select("key.side", "key.gram", "word", "n")


def near_words(words: DataFrame, list_length: int = LIST_LENGTH) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, both ways round: (word, n, other, other_n)."""
    index = gram_index(words, list_length)
    mates = index.select("side", "gram", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = (index.join(mates, ["side", "gram"]).where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n").distinct())
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_groups(words: DataFrame, list_length: int = LIST_LENGTH) -> DataFrame:
    """Each of ``words`` (word, n) with the more frequent spelling that it varies, if any.

    Returns word, form (the near word of largest n if that is ``FAR_MORE`` times
    the word's own, ties to the first in code-point order, else NULL), root (the
    last form that forms lead to, or the word itself), n, n_near (words one edit
    away) and form_n.  Words must be distinct; NULL words are left out.
    """
    words = words.where("word is not null").select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    best = (near_words(words, list_length).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")))
    found = (words.join(best, "word", "left").withColumn("form_n", -F.col("best.less")).withColumn("fits", F.col("form_n") >= FAR_MORE * F.col("n"))
             .select("word", F.expr("if(fits, best.other, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(fits, form_n, null)").alias("form_n"))
             .checkpoint())
    # n grows FAR_MORE times with every form, which bounds the way to the root; each round doubles the way gone.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = 1 + int(log(max(1, most or 1) / max(1, least or 1), FAR_MORE))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(steps, 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
