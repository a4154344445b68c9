"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the
hashes of a text's word shingles (repeats included).  Documents link when their
fingerprints differ in at most ``max_bits`` bits.

* Equal fingerprints are one node, so thousands of copies cost one comparison.
* Fingerprints that can link agree in at least two of ``max_bits + 2`` bit blocks;
  each pair of blocks is a key that brings them into one bucket.
* In a bucket, a table holds every fingerprint's distances to fixed reference
  fingerprints (pivots).  By the triangle inequality two fingerprints whose
  distances to any pivot differ by more than ``max_bits`` cannot link; only the
  surviving pairs are compared bit by bit.
* A bucket returns links that span its groups, never all pairs of a group.

A text without words has fingerprint zero and links like any other.  Rows with a
null id take part, but their group's id is the smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import bound_batches
from churnwise.operators.components import connected_components
from churnwise.sources.staging import stage

SHINGLE, MAX_BITS, SEED = 3, 3, 42
PIVOTS = 24


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text as an unsigned integer."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # A-Z, ASCII white space
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in
                       zip(starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit integer."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), signed(F.col(text)).alias("fp"))


def pivot_table(values: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances of fingerprints (uint64) to the reference fingerprints."""
    reference = np.array([xxhash.xxh64_intdigest(b"pivot", k) for k in range(pivots)], np.uint64)
    return np.bitwise_count(values[:, None] ^ reference[None, :]).astype(np.int8)


def _near(values, table, one, many, max_bits):
    """Those of ``many`` within ``max_bits`` of ``one``: pivots first, then the bits."""
    kept = many[(np.abs(table[many] - table[one]) <= max_bits).all(axis=1)]
    return kept[np.bitwise_count(values[kept] ^ values[one]) <= max_bits]


def bucket_links(values: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect each group of near fingerprints of one bucket.

    The search starts at one fingerprint and follows near ones among those not
    reached yet.  A reached one is never compared with its own group again, so a
    dense group costs about one pass over the bucket, not one per member.
    """
    waiting, links = np.arange(len(values)), []
    while len(waiting) > 1:
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            one = front.pop()
            near = _near(values, table, one, waiting, max_bits)
            if len(near):
                links += [(int(one), int(x)) for x in near]
                front += near.tolist()
                waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_bits`` apart.

    ``distinct`` has one column fp.  The links connect the same groups as all
    pairs within the distance do.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]

    def part(i: int):
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("fp", edges[i]).bitwiseAND(F.lit((1 << width) - 1))

    keys = [F.struct(F.lit(k).alias("k"), part(i).alias("x"), part(j).alias("y"))
            for k, (i, j) in enumerate(combinations(range(blocks), 2))]
    keyed = distinct.select("fp", F.explode(F.array(*keys)).alias("key")).select(
        "fp", F.xxhash64("key").alias("bucket"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held).sort_values(["bucket", "fp"])
        bucket = rows["bucket"].to_numpy()
        values = rows["fp"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
        out = []
        for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            own = values[s:e]
            out += [(own[i], own[j]) for i, j in bucket_links(own, pivot_table(own), max_bits)]
        if out:
            pairs = np.array(out, dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    # A partition holds its buckets' fingerprints (16 bytes a row), not texts.
    return keyed.repartition("bucket").mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (smallest id reachable over links) per row."""
    marked = stage(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(distinct.select("fp"), max_bits))
    grouped = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
               .select("fp", "first_id", F.coalesce("component_id", "fp").alias("g")))
    smallest = grouped.groupBy("g").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(smallest, "g").select("fp", "component_id")
    return marked.join(by_print, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest id.

    Rows without an id cannot be told apart from their copies and stay.  Rows that share an id
    stay or go together.
    """
    found = near_duplicates(docs, doc_id, text, shingle, max_bits)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti")
