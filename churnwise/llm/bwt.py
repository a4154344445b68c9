"""Merge Burrows-Wheeler transforms and read off repeated strings.

A transform lists, for all suffixes of a shard's text in sorted order, the symbols
before each.  Several shards are merged without sorting their suffixes again: an
interleave says in which order the merged list takes suffixes from the shards.  It
starts as "all of shard 0, then all of shard 1, ..."; each pass moves it stably by
the symbols before the suffixes, after which it is right for those leading symbols
too.  A border between neighbours that first shows in pass k separates suffixes
with fewer than k steps of symbols in common, so the passes also yield the common
prefixes: the runs between borders are intervals of suffixes with equal beginnings.

A step is two symbols, which halves the passes.  Texts are treated as rings;
callers ignore strings that run over a text's end.
"""

from __future__ import annotations

import numpy as np

STEP = 2


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.zeros(len(keys), dtype=np.uint64)
    rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return rank


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order by at least ``depth`` symbols, and the STEP symbols before each."""
    key, width = np.zeros(len(text), dtype=np.uint64), min(8, depth)
    for k in range(width):
        key = (key << np.uint64(8)) | np.roll(text, -k)
    while width < depth:
        rank, step = _ranks(key), min(width, depth - width)
        key = rank * np.uint64(len(text)) + np.roll(rank, -step)
        width += step
    order = np.argsort(key)
    before = np.roll(text, 2).astype(np.uint16) << 8 | np.roll(text, 1)
    return order, before[order]


def merge(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The interleave of the shards' transforms and the borders of equal prefixes.

    ``depth`` is a multiple of STEP.  The interleave holds places of the shards'
    concatenated transforms; a border is true where a suffix differs from the one
    before in its first ``depth`` symbols.
    """
    starts = np.cumsum([0, *(len(s) for s in shards)])
    # A shard's j-th suffix that begins with some symbols follows from the j-th place
    # with these symbols in its transform.
    follow = np.empty(starts[-1], dtype=np.int32)
    for start, shard in zip(starts, shards):
        follow[start + np.argsort(shard, kind="stable")] = start + np.arange(len(shard))
    symbols = np.concatenate(shards)
    interleave = np.arange(starts[-1], dtype=np.int32)
    interval = np.zeros(starts[-1], dtype=np.int32)    # of equal prefixes so far
    border = np.ones(starts[-1], dtype=bool)
    for _ in range(depth // STEP):
        before = symbols[interleave]
        move = np.argsort(before, kind="stable")
        before, interval = before[move], interval[move]
        interleave = follow[interleave[move]]
        np.logical_or(before[1:] != before[:-1], interval[1:] != interval[:-1], out=border[1:])
        interval = np.cumsum(border, dtype=np.int32)
    return interleave, border


def equal_strings(texts: list[np.ndarray], depth: int) -> list[np.ndarray]:
    """For each text, a number per position that equal ``depth``-symbol strings share."""
    parts = [transform(t, depth) for t in texts]
    interleave, border = merge([symbols for _, symbols in parts], depth)
    interval = np.empty(len(border), dtype=np.int64)
    interval[interleave] = np.cumsum(border)
    found, start = [], 0
    for order, _ in parts:
        number = np.empty(len(order), dtype=np.int64)
        number[order] = interval[start:start + len(order)]
        found.append(number)
        start += len(order)
    return found
