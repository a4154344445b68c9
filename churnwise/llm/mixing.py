"""Mix sources to target weights by copying or leaving out whole documents.

A source whose target is r times its size takes every document floor(r) times,
and the remaining fraction of each by *pivotal* rounding: two documents with
fractional shares exchange words until one share is 0 or 1, the direction drawn
so that every document's expected share stays r.  The exchange keeps the
source's total, so its taken words end within one document of the target.

Documents meet in small groups (about ``fan_in`` rows, by hash).  Each group
settles all but one share; the open ones meet again in groups on the next
level, a reduction tree over the cluster whose depth is the logarithm of the
largest source.  A source holding most rows just has more groups.

Null texts and texts without words have size 0 and take nothing; a null source
is a source of its own, ordered last.  Every draw hashes the document id, so
reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import words
from churnwise.sources.staging import stage

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
LONG = 4             # times its source's mean size, from which a document is settled first


def source_targets(sizes: dict, weights=WEIGHTS, most: int = MAX_COPIES) -> dict:
    """Target words per source.

    ``sizes`` maps each source to its words.  Sources, in code-point order with
    null last, get the repeating ``weights`` as shares of all words.  A target
    stops at ``most`` times its source; the excess is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            target.update({s: left * weight[s] / total for s in open_})
            break
        target.update({s: float(most * sizes[s]) for s in full})
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def _draw(level: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on the columns and the tree level only."""
    return F.pmod(F.xxhash64(F.lit(level), *cols), F.lit(1 << 40)) / float(1 << 40)


def _meet(state: Column, item: Column) -> Column:
    """One exchange between the open document and the next one of its group."""
    a, b = state["open"], item
    room_a, room_b = (1 - a["p"]) * a["size"], (1 - b["p"]) * b["size"]
    has_a, has_b = a["p"] * a["size"], b["p"] * b["size"]
    to_a, to_b = F.least(room_a, has_b), F.least(has_a, room_b)
    up = item["u"] * (to_a + to_b) < to_b          # words move from b to a
    words_a = F.when(up, has_a + to_a).otherwise(has_a - to_b)
    words_b = F.when(up, has_b - to_a).otherwise(has_b + to_b)
    a_done = F.when(up, room_a <= has_b).otherwise(has_a <= room_b)
    share_a = F.when(a_done, F.when(up, 1.0).otherwise(0.0)).otherwise(words_a / a["size"])
    share_b = F.when(a_done, words_b / b["size"]).otherwise(F.when(up, 0.0).otherwise(1.0))

    def row(x: Column, p: Column) -> Column:
        return F.struct(x["row_key"].alias("row_key"), x["size"].alias("size"),
                        x["u"].alias("u"), p.alias("p"))

    new_a, new_b = row(a, share_a), row(b, share_b)
    return F.struct(
        F.when(a_done, new_b).otherwise(new_a).alias("open"),
        F.concat(state["done"], F.array(F.when(a_done, new_a).otherwise(new_b))).alias("done"))


def pivotal_round(shares: DataFrame, largest: int, fan_in: int = 32) -> DataFrame:
    """Round shares in (0, 1) to 0 or 1, keeping each source's words.

    ``shares`` has source, row_key (long), size (> 0) and p; ``largest`` is the
    row count of its largest source.  Returns row_key and extra (0 or 1).
    """
    levels = max(1, math.ceil(math.log(max(largest, 2), fan_in)))
    open_, settled = shares, None
    for level in range(levels):
        groups = max(1, math.ceil(largest / fan_in ** (level + 1)))
        bucket = F.pmod(F.xxhash64(F.lit(level), F.lit("group"), "row_key"), F.lit(groups))
        item = F.struct("row_key", F.col("size").cast("double").alias("size"),
                        _draw(level, F.col("row_key")).alias("u"), "p")
        folded = (open_.groupBy("source", bucket.alias("bucket"))
                  .agg(F.sort_array(F.collect_list(item)).alias("items")))
        none = F.array().cast(
            "array<struct<row_key:bigint,size:double,u:double,p:double>>")
        first = F.struct(F.element_at("items", 1).alias("open"), none.alias("done"))
        rest = F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0)))
        folded = stage(folded.select("source", F.aggregate(rest, first, _meet).alias("r")),
                       "mix-level")
        done = folded.select(F.explode("r.done").alias("d")).select("d.row_key", "d.p")
        settled = done if settled is None else settled.unionByName(done)
        open_ = folded.select("source", "r.open.row_key", "r.open.size", "r.open.p")
    # At most a few open shares per source are left; each is drawn by its own probability.
    last = open_.select("row_key", F.when(_draw(levels, F.col("row_key")) < F.col("p"), 1.0)
                        .otherwise(0.0).alias("p"))
    return settled.unionByName(last).select("row_key", F.round("p").cast("long").alias("extra"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights=WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Per document: doc_id, size, source_size, target, copies and taken words.

    Rows that repeat both id and text share one decision.
    """
    sized = stage(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.col(source), F.col(text)).alias("row_key")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"),
                                         F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets({r["source"]: r["words"] for r in totals}, weights, most)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r["source"], int(r["words"]), r["n"], float(targets[r["source"]]),
          targets[r["source"]] / r["words"] if r["words"] else 0.0) for r in totals],
        "source string, source_size long, rows long, target double, ratio double")
    planned = (sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"]))
               .drop(plan["source"]))
    largest = max([r["n"] for r in totals], default=0)
    # Long documents first: the others then make up for what their rounding left over.
    long_ = F.col("size") > LONG * F.col("source_size") / F.col("rows")
    first = stage(_rounded(planned.where(long_), largest), "mix-long")
    used = first.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("used"),
                                       F.sum("size").alias("long_size"))
    rest = planned.where(~long_).join(
        F.broadcast(used.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")),
        "left").drop("s")
    left = F.col("target") - F.coalesce("used", F.lit(0))
    size = F.col("source_size") - F.coalesce("long_size", F.lit(0))
    ratio = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.try_divide(left, size)))
    second = _rounded(rest.withColumn("ratio", F.coalesce(ratio, F.lit(0.0))), largest)
    return first.unionByName(second).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "row_key")


def _rounded(planned: DataFrame, largest: int) -> DataFrame:
    """Whole copies per document for its source's ratio."""
    whole = F.floor(F.col("ratio") + 1e-12)
    share = F.greatest(F.col("ratio") - whole, F.lit(0.0))
    open_ = (planned.where((F.col("size") > 0) & (share > 1e-12))
             .select("source", "row_key", "size", share.alias("p")).dropDuplicates(["row_key"]))
    copies = F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0))).otherwise(0)
    return (planned.join(pivotal_round(open_, largest), "row_key", "left")
            .select("doc_id", "source", "size", "source_size", "target", "row_key",
                    copies.cast("int").alias("copies")))


def apply_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
              source: str = "source", weights=WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``docs`` with each document as often as the mix takes it (0 to ``most`` times)."""
    taken = (mix(docs, doc_id, text, source, weights, most).where("copies > 0")
             .select("row_key", "copies").dropDuplicates(["row_key"]))
    # The document's columns stay together, so that none can clash with those of the mix.
    rows = docs.select(F.struct("*").alias("doc"),
                       F.xxhash64(F.col(doc_id), F.col(source), F.col(text)).alias("row_key"))
    return (rows.join(taken, "row_key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
