"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Each word gets its *form*, the most frequent near word that is at least twice as
frequent, and its *root*, where the chain of forms ends.

Two words one edit apart agree in everything before and after it.  So their common
prefix and common suffix together reach the longer word's length minus one, and one
of the two covers half of it.  Words therefore only meet words with the same first
half or the same last half.  Inside such a group, words become rows of padded
code-point matrices, and tiles of the matrix are compared with each other: dense
arithmetic without a row per pair.  A group too large for one task is dealt out as
pairs of blocks.

Null and empty texts have no words, and an empty table gives an empty result.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.sources.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = "[^A-Za-zÀ-ÿ]+"    # what stands between words
LEAST_LENGTH, LEAST_COUNT = 5, 3
BLOCK = 4096        # words of one group that are compared in one task
TILE = 256          # matrix rows compared at once
TILE_CELLS = 1 << 22


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, with only A-Z lower-cased."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAPS)


def word_counts(words: DataFrame, word: str = "word", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n: how often each long and frequent enough word occurs."""
    return (words.where(F.char_length(word) >= least_length).groupBy(F.col(word).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _half_groups(words: DataFrame) -> DataFrame:
    """Each word under its first and last half, as the longer and as the shorter of a pair."""
    def key(side: str, longer: Column) -> Column:
        half = F.floor((longer - 1) / 2).cast("int")
        part = (F.substring("word", F.lit(1), half) if side == "first"
                else F.right(F.col("word"), half))
        return F.struct(longer.alias("longer"), F.lit(side == "first").alias("first"),
                        part.alias("part"))

    size = F.char_length("word")
    return words.select("word", "n", F.explode(F.array(*(
        key(side, size + more) for side in ("first", "last") for more in (0, 1)))).alias("half"))


def _dealt(words: DataFrame, block: int) -> DataFrame:
    """The half groups, with those over ``block`` words as pairs (low, high) of blocks."""
    keyed = _half_groups(words)
    large = (keyed.groupBy("half").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > block)
             .select("half", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return (keyed.join(large, "half", "left").withColumn("own", own).withColumn("other", other)
            .select("half.*", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "own", "word", "n"))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points, one word a row, padded on the right with zeros."""
    cells = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return cells.astype(np.uint8) if cells.max(initial=0) < 256 else cells


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros(same.shape, dtype=np.int16 if a.shape[1] < 1 << 14 else np.int32)
    for k in range(a.shape[1]):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        length += same
    return length


def near_pairs(a: tuple, b: tuple, longer: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` are one edit apart and meet here and nowhere else.

    Each side is (matrix, reversed matrix, lengths).  ``longer`` and ``first`` describe
    the half that each row of ``a`` stands under.
    """
    prefix, suffix = common_prefix(a[0], b[0]), common_prefix(a[1], b[1])
    size = np.maximum(a[2][:, None], b[2][None, :])
    near = ((prefix + suffix >= size - 1) & (size == longer[:, None])
            & (np.abs(a[2][:, None] - b[2][None, :]) <= 1))
    # A pair with the same first half also meets under its last half.
    return near & (first[:, None] | (prefix < (longer[:, None] - 1) // 2))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word: near words found in this task, and the most frequent of them."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    keys = ["longer", "first", "part", "low", "high"]
    table = pa.Table.from_batches(held).sort_by([(k, "ascending") for k in keys])
    longer, own, first, low, high = (table[c].to_numpy() for c in ("longer", "own", "first", "low",
                                                                   "high"))
    new = np.ones(len(longer), dtype=bool)
    part = table["part"].combine_chunks()
    new[1:] = pc.not_equal(part[1:], part[:-1]).to_numpy(zero_copy_only=False)
    for column in (longer, first, low, high):
        new[1:] |= column[1:] != column[:-1]
    group = np.cumsum(new)
    # Among near words the one with the lowest rank is the form.
    rank = np.empty(len(group), dtype=np.int64)
    rank[pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()] = \
        np.arange(len(group))

    tiles, at = [], 0
    while at < len(group):  # tiles of long words have fewer rows
        end = at + max(2, min(TILE, TILE_CELLS // int(longer[min(at + TILE, len(group)) - 1])))
        words = table["word"].slice(at, end - at).to_pylist()
        size = np.array([len(w) for w in words])
        tiles.append((at, (_matrix(words, size.max()), _matrix([w[::-1] for w in words], size.max()),
                           size)))
        at = end
        while tiles and group[tiles[0][0] + len(tiles[0][1][2]) - 1] < group[tiles[-1][0]]:
            tiles.pop(0)   # its groups have ended
        yield from _tile_results(tiles, table, group, longer, first, own, low, high, rank)


def _tile_results(tiles, table, group, longer, first, own, low, high, rank):
    """Compare the newest tile with itself and with the earlier ones of its first group."""
    start, newest = tiles[-1]
    stop = start + len(newest[2])
    found = []
    for at, tile in tiles:
        a, b = slice(at, at + len(tile[2])), slice(start, stop)
        width = max(tile[0].shape[1], newest[0].shape[1])
        sides = [tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in side[:2]) + side[2:]
                 for side in (tile, newest)]
        near = near_pairs(*sides, longer[a], first[a])
        near &= group[a][:, None] == group[b][None, :]
        near &= (own[a][:, None] != own[b][None, :]) | (low[a] == high[a])[:, None]
        i, j = np.nonzero(np.triu(near, 1) if at == start else near)
        found.append(np.stack((i + at, j + start)))
    one, other = np.concatenate(found, axis=1)
    if not len(one):
        return
    row, near = np.concatenate((one, other)), np.concatenate((other, one))
    order = np.lexsort((rank[near], row))
    row, near = row[order], near[order]
    begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    best = table.take(pa.array(near[begin]))
    yield pa.RecordBatch.from_pydict({
        "word": table["word"].take(pa.array(row[begin])).combine_chunks(),
        "near": np.diff(np.append(begin, len(row))),
        "form": best["word"].combine_chunks(), "form_n": best["n"].combine_chunks()})


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """word, n_near, best (form_n and form of the most frequent near word), where there are any."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (_dealt(words, block).repartition(parts, "longer", "first", "part", "low", "high")
             .mapInArrow(_compare, "word string, near long, form string, form_n long"))
    order = F.struct((-F.col("form_n")).alias("minus"), "form")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(order).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of each chain of forms, by doubling the steps taken.

    A form is twice as frequent as its word, so a handful of rounds reaches every end.
    """
    links = stage(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")),
                  "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(links.join(ahead, "root", "left"), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """word, form, root, n, n_near, form_n for a table of words with their counts ``n``.

    ``form`` and ``form_n`` are null where no near word is twice as frequent; such a
    word is its own root.
    """
    words = stage(counts.select("word", "n"), "words")
    form_n = -F.col("best.minus")
    good = form_n >= 2 * F.col("n")
    forms = stage(words.join(near_words(words, block), "word", "left").select(
        "word", F.when(good, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, form_n).alias("form_n")), "variants")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
