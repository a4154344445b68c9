"""Document quality rules as one projection of built-in functions.

``RULES`` is a table of ratios with their allowed range.  It is compiled into a
single boolean column, so all rules are evaluated while a document is scanned
once, without user functions and without a shuffle.

Null and empty texts have no words and fail the length rule.  A rule whose
denominator is zero does not reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import run_hashes, words

WINDOW = 8  # words per window when looking for repeated passages
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "it", "that", "for", "was", "with", "as", "be", "by",
    "this", "are", "on", "at", "or", "an",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine", "für",
    "el", "los", "las", "y", "en", "es", "por", "con", "una", "del", "se", "no",
)

#: (measure, divided by, lowest allowed, highest allowed); None leaves a side open.
RULES = (
    ("word_chars", "n_words", 2.0, 15.0),          # mean word length
    ("n_symbols", "n_words", None, 0.10),          # markup and table debris
    ("n_dup_lines", "n_lines", None, 0.30),        # menus, footers, boilerplate
    ("n_stop_words", "n_words", 0.02, None),       # running prose has function words
)


def statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the counts the rules use, one row per document."""
    t = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.col(doc_id).alias("doc_id"), t.alias("t"), words(t).alias("w"))
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stop = F.filter("w", lambda x: F.lower(x).isin(*STOP_WORDS))
    counted = base.select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.size(stop).cast("long").alias("n_stop_words"),
        run_hashes("w", WINDOW).alias("h"))  # a window is compared by its hash
    # Only documents that repeat a window pay for sorting their windows.
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    ordered = counted.withColumn("s", F.when(repeats, F.sort_array(F.transform(
        "h", lambda v, i: F.struct(v.alias("v"), i.alias("i"))))))

    def repeated(item: Column, k: Column) -> Column:
        before, after = F.get("s", k - 1)["v"], F.get("s", k + 1)["v"]
        return (F.coalesce(item["v"] == before, F.lit(False))
                | F.coalesce(item["v"] == after, F.lit(False)))

    starts = ordered.withColumn("p", F.when(F.col("s").isNotNull(), F.sort_array(
        F.transform(F.filter("s", repeated), lambda x: x["i"]))))
    # Each repeated window covers WINDOW words, or up to the next one's start.
    covered = F.aggregate(
        F.transform("p", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get("p", k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda total, x: total + x)
    return starts.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_stop_words")


def verdict(rules=RULES) -> Column:
    """The threshold table as one boolean expression: true when every rule holds."""
    holds = F.lit(True)
    for measure, divisor, low, high in rules:
        ratio = F.try_divide(F.col(measure), F.col(divisor))
        inside = F.lit(True)
        if low is not None:
            inside = inside & (ratio >= low)
        if high is not None:
            inside = inside & (ratio <= high)
        holds = holds & F.coalesce(inside, F.lit(True))
    return holds


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules=RULES) -> DataFrame:
    """The statistics of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words lie in
    8-word windows that occur twice or more.  ``kept`` also asks for ``rules``.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (statistics(docs, doc_id, text).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
