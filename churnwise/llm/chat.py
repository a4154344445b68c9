"""Training text from chat logs: rebuild the final messages, then render them.

A chat service logs events, not messages: a message is opened, its text arrives in
deltas, the user edits it, or an answer is generated again.  ``final_messages`` sorts
each message's events by their sequence number and folds them into the text that
stood at the end.  ``render`` writes the conversations in one template::

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>

with the places of the assistant's texts as the loss mask.  ``###`` and ``</turn>``
inside a text are broken up by a backslash and backslashes are doubled, so no text can
pose as a turn, and ``read_back`` restores every text exactly.

A very long conversation is rendered as several numbered parts, each of whole turns.

Events: conv_id, seq, turn, kind, role, text.  An event delivered twice (equal in all
columns) counts once.  Null texts and roles are empty.  A message without an opening
event has an empty role.  An empty log gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of events: a new message, more text, text that replaces all before it, and a new
#: attempt that starts from nothing.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"

ENDS = "</turn>\n"
PART = 1 << 20      # characters after which a conversation goes on in another part


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, turn, role, text after all events.

    Events are brought together by conversation and turn, so one huge conversation is
    folded by many tasks.
    """
    log = F.sort_array(F.collect_set(F.struct(
        "seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn").agg(log.alias("log"))
    # Only what follows the last fresh start is left of the text.
    place = F.transform("log", lambda e, i: F.when(e["kind"] != DELTA, i).otherwise(F.lit(0)))
    left = F.slice("log", F.array_max(place) + 1, F.size("log"))
    opened = F.filter("log", lambda e: e["kind"] == OPEN)
    return folded.select("conv_id", "turn",
                         F.coalesce(F.try_element_at(opened, F.lit(-1))["role"], F.lit(""))
                         .alias("role"),
                         F.array_join(F.transform(left, lambda e: F.when(
                             e["kind"] != REGENERATE, e["text"]).otherwise(F.lit(""))), "")
                         .alias("text"))


def escaped(text: Column, more: str = "") -> Column:
    """``text`` without any control string; ``more`` is a further pattern to break up."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "#(?=##)|<(?=/turn>)" + more, "$0\\\\")


def restored(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\([\\#/ ])", r"\1", text)


def render(messages: DataFrame, part: int = PART) -> DataFrame:
    """conv_id, part, whole, text, loss: template text with the spans of the assistant's texts.

    Spans count characters from the part's beginning.  ``whole`` is true where the
    conversation has only this part.
    """
    head = F.concat(F.lit("### "), escaped(F.col("role"), "|:(?= )"), F.lit(": "))
    pieces = messages.select(
        "conv_id", "turn", (F.col("role") == "assistant").alias("learn"), head.alias("head"),
        escaped(F.col("text")).alias("body"))
    pieces = pieces.select(
        "conv_id", "turn", "learn", F.char_length("head").alias("head"),
        F.char_length("body").alias("body"), F.concat("head", "body", F.lit(ENDS)).alias("piece"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("at", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)))
    last = F.max("at").over(Window.partitionBy("conv_id"))
    rows = placed.withColumn("whole", last < part).groupBy(
        "conv_id", F.floor(F.col("at") / part).alias("part"), "whole").agg(
        F.sort_array(F.collect_list(F.struct("at", "learn", "head", "body", "piece"))).alias("rows"))
    begin = F.col("rows")[0]["at"]
    return rows.select(
        "conv_id", "part", "whole", F.array_join("rows.piece", "").alias("text"),
        F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: F.struct(
            (r["at"] - begin + r["head"]).alias("start"),
            (r["at"] - begin + r["head"] + r["body"]).alias("stop"))).alias("loss"))


def turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of rendered text."""
    rows = (piece.removeprefix("### ").split(": ", 1) for piece in text.split(ENDS)[:-1])
    return [(restored(role), restored(body)) for role, body in rows]


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests per conversation, read from its rendered parts.

    conv_id, n_turns, turns_sha256 (role and text of every turn, a line break after
    each), loss_chars and loss_sha256 (the texts under the loss mask), formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        rows.append(now)
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(),
                           "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
                for role, text in turns(row["text"]):
                    now["n_turns"] += 1
                    now["turns"].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = restored(row["text"][span["start"]:span["stop"]])
                    now["loss_chars"] += len(text)
                    now["loss"].update(text.encode())
                now["formatted_chars"] += len(row["text"])
            yield digests(rows)
            rows = []
        if now:
            yield digests([now])

    def digests(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [r | {"turns_sha256": r["turns"].hexdigest(), "loss_sha256": r["loss"].hexdigest()}
             for r in rows], schema=shape)

    shape = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                       ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    rows = rendered.select(F.col("conv_id").cast("long").alias("conv_id"), "part", "whole", "text", "loss")
    # Only the parts of long conversations have to be brought together.
    parts = rows.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    result = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    return rows.where("whole").mapInArrow(read, result).unionByName(parts.mapInArrow(read, result))
