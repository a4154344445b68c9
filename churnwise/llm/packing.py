"""Pack token sequences into windows of fixed capacity with minimum bin slack.

Documents longer than the capacity are cut into full windows and one remainder;
shorter ones stay whole.  Only how many pieces have each length matters for
packing, and there are at most ``capacity`` lengths.  So the cluster counts
lengths, the driver plans on that small table, and the plan is joined back.

The plan takes the longest length left and asks a bitset subset-sum dynamic
program for the multiset of other lengths that fills the window closest to its
capacity.  Backtracking gives how many pieces of each length it uses.  The same
filling is repeated as often as the counts allow, so planning takes as long for
billions of pieces as for thousands.

A window is padded to the capacity, or to a smaller power of two if that holds
it.  Null and empty texts are packed as their single end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import arrow_rows
from churnwise.sources.staging import stage
from churnwise.llm.tokens import blocks_of, encoder, small_batches, texts_of

CAPACITY = 1024


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Pieces per length that fill one window closest to ``capacity``.

    The longest length is always used, so every window makes progress.
    """
    longest = max(counts)
    room = capacity - longest
    full = (1 << (room + 1)) - 1
    reach, steps = 1, []          # bit s: the lengths seen so far can sum to s
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """(length, first, last, per_window, first_window, offset, filled) per use.

    Pieces of ``length`` ranked ``first`` to ``last`` - 1 go ``per_window`` at a
    time into consecutive windows from ``first_window`` on, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    ranked, window, plan = dict.fromkeys(left, 0), 0, []
    while left:
        used = best_filling(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        filled = sum(length * n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            last = ranked[length] + n * times
            plan.append((length, ranked[length], last, n, window, offset, filled))
            ranked[length], offset = last, offset + length * n
            left[length] -= n * times
            if not left[length]:
                del left[length]
        window += times
    return plan


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY,
                 doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids per document, with their task and place in it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task = encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in small_batches(batches):
            data, offsets = texts_of(batch.column(1))
            for a, b in blocks_of(offsets):
                ids, lengths = code.encode(data[offsets[a]:offsets[b]],
                                           offsets[a:b + 1] - offsets[a])
                n = -(-lengths // capacity)
                row = np.repeat(np.arange(len(n)), n)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * capacity
                size = np.minimum(lengths[row] - start, capacity)
                begin = (np.cumsum(lengths) - lengths)[row] + start
                raw = ids.astype("<u4")
                parts = [raw[s:s + k] for s, k in zip(begin.tolist(), size.tolist())]
                place = np.zeros(len(row), np.int64)
                for i, k in enumerate(size.tolist()):
                    place[i] = seen[k]
                    seen[k] += 1
                columns = {
                    "doc_id": batch.column(0).slice(a, b - a).take(pa.array(row)),
                    "start": start, "length": size,
                    "ids_crc32": np.array([zlib.crc32(p) for p in parts], np.int64),
                    "doc_tokens": lengths[row], "task": np.full(len(row), task, np.int64),
                    "place": place}
                if with_ids:
                    columns["ids"] = pa.array([p.tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, "
             "place long" + ", ids binary" * with_ids)


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
         text: str = "text", with_ids: bool = False) -> DataFrame:
    """Every piece with its window (``sequence_id``), offset there and padded window length.

    ``definition`` is the tokenizer's JSON text.  ``with_ids`` adds the piece's
    token ids as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    with arrow_rows(docs.sparkSession):
        pieces = stage(token_pieces(docs, definition, capacity, doc_id, text, with_ids), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    first = per_task.select("length", "task",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = docs.sparkSession.createDataFrame(
        plan_windows(counts, capacity),
        "length long, first long, last long, per_window long, first_window long, at long, "
        "filled long")
    ranked = (pieces.join(first, ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("place")))
    inside = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
                         ).drop(plan["length"])
    power = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("filled").cast("double"))))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_window") + F.floor(inside / F.col("per_window"))).alias("sequence_id"),
        (F.col("at") + (inside % F.col("per_window")) * F.col("length")).alias("offset"),
        F.least(power, F.lit(capacity)).cast("long").alias("padded_length"),
        *(["ids"] if with_ids else []))
