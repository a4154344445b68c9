"""Remove passages that a document shares with an earlier one, byte for byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Suffix order answers this for whole texts, but a
corpus has too many suffixes to order in one place.  The work is split so that
equal strings always meet:

1. Copies of whole texts are found by digest; only the first of each goes on.
2. Every string of ``LENGTH`` bytes has an *anchor*, the smallest hash of the short
   grams inside it.  Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a text has one anchor for about every 14 bytes.  Anchors
   that occur in one document only cannot lie in a repeated string.
3. The texts around the other anchors are brought together by anchor.  Each task
   builds Burrows-Wheeler transforms of shards of them, merges the transforms (see
   :mod:`churnwise.llm.bwt`) and reads the intervals of suffixes with equal
   beginnings: the repeated strings, with the smallest id that has each.
   An anchor in very many documents would be too much for one task.  Its texts are
   reduced to the distinct ones and cut into single strings, which are spread over
   all tasks and keep their smallest id.
4. The spans go back to their documents and are cut out.

A null text is empty.  A null id counts as larger than any other.  Rows that repeat
id and text are treated alike.  Texts shorter than ``LENGTH`` bytes stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.bwt import equal_strings
from churnwise.llm.text import bound_batches
from churnwise.llm.tokens import blocks_of, texts_of

LENGTH = 50                # bytes; even, as transforms are merged two symbols a pass
GRAM = 24                  # bytes of an anchor's gram
BLOCK = 1 << 18            # text bytes handled at once
MERGE_BYTES = 1 << 18      # text bytes of one merge of transforms
SHARDS = 2
DEAL_BYTES = 1 << 24       # rows held by a task before they are dealt out
COMMON = 4_000             # documents with one anchor, from which its strings are spread
LAST_ID = (1 << 63) - 1


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    def join(a, a_len, b, b_len):
        n = len(data) - a_len - b_len + 1
        weight = np.uint64(pow(0x9E3779B97F4A7C15, b_len, 1 << 64))
        return a[:n] * weight + b[a_len:a_len + n], a_len + b_len

    power, size = _mix(data.astype(np.uint64) + np.uint64(1)), 1
    whole, done = None, 0
    while True:
        if length & size:
            whole, done = (power, size) if whole is None else join(whole, done, power, size)
        if 2 * size > length:
            return _mix(whole)
        power, size = join(power, size, power, size)


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the string of LENGTH bytes from each position on."""
    low, width, size = gram_hashes(data, GRAM), LENGTH - GRAM + 1, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    return np.minimum(low[:size - width], low[width - size:]) if size < width else low


def anchor_runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of string starts with one anchor: text number, first, end, anchor."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    found = anchors(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(found)]
    inside = np.arange(len(found)) + LENGTH <= offsets[1:][text]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    end = np.minimum(np.append(np.flatnonzero(new), len(found))[
        np.searchsorted(np.flatnonzero(new), first) + 1], offsets[1:][text[first]] - LENGTH + 1)
    return text[first], first, end, found[first]


def _concat(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held) if held else None


def _arrays(column, dtype) -> np.ndarray:
    """All numbers of a column of packed arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of packed arrays of 64-bit numbers, cut at ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(numbers.tobytes())])


def _places(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's bucket and low half, by which it is counted."""
    return ((anchor >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)
            | anchor & np.uint64(0xFFFFFFFF))


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each bucket as one compressed piece.

    Text and small numbers take half the room that they need as single shuffled rows.
    """
    def deal() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        bucket = rows["bucket"].to_numpy()
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows.drop_columns("bucket").take(order).combine_chunks(), bucket[order]
        firsts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        pieces = []
        for first, end in zip(firsts.tolist(), [*firsts[1:].tolist(), len(bucket)]):
            sink = pa.BufferOutputStream()
            with (pa.CompressedOutputStream(sink, "zstd") as out,
                  pa.ipc.new_stream(out, rows.schema) as writer):
                writer.write_table(rows.slice(first, end - first))
            pieces.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_pydict({"bucket": bucket[firsts],
                                           "rows": pa.array(pieces, pa.binary())})

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= DEAL_BYTES:
            yield deal()
            held, size = [], 0
    if held:
        yield deal()


def _received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`_dealt` packed."""
    for batch in batches:
        for piece in batch["rows"]:
            packed = pa.CompressedInputStream(pa.BufferReader(piece.as_buffer()), "zstd")
            with pa.ipc.open_stream(packed) as rows:
                yield from rows


PACKED = pa.schema([("bucket", pa.int32()), ("codes", pa.binary()), ("firsts", pa.binary()),
                    ("anchors", pa.binary())])


def _anchor_rows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all documents by bucket, packed with the codes of their documents."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        data, offsets = texts_of(batch["text"])
        found = []
        for a, b in blocks_of(offsets, BLOCK):
            text, _, _, anchor = anchor_runs(data[offsets[a]:offsets[b]],
                                             offsets[a:b + 1] - offsets[a])
            found.append(np.stack((a + text.astype(np.uint64), anchor)))
        text, anchor = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
        bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
        order = np.lexsort((anchor, text, bucket))
        text, anchor, bucket = text[order], anchor[order], bucket[order]
        new = np.ones(len(text), dtype=bool)  # an anchor counts once a document
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        text, anchor, bucket = text[new], anchor[new], bucket[new]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        rows = {"bucket": [], "codes": [], "firsts": [], "anchors": []}
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = text[cuts[k]:cuts[k + 1]].astype(np.int64)
            first = np.append(True, own[1:] != own[:-1])
            rows["bucket"].append(k)
            rows["codes"].append(codes[own[first]].tobytes())
            rows["firsts"].append(np.packbits(first).tobytes())
            rows["anchors"].append(anchor[cuts[k]:cuts[k + 1]].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_pydict(rows, schema=PACKED)


def _anchor_lists(texts: DataFrame, buckets: int, common: int) -> DataFrame:
    """Per document code, the anchors that other documents have too (packed), and the
    places of those that more than ``common`` documents have.

    Documents that happen to have one code get each other's anchors as well.  That does no
    harm: an anchor of theirs in the list is one that several documents have.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _concat(batches)
        if table is None:
            return
        for bucket in np.unique(table["bucket"].to_numpy()).tolist():
            own = table.filter(pa.compute.equal(table["bucket"], bucket))
            anchor = _arrays(own["anchors"], np.uint32)
            # One bit an anchor says where the next document's anchors begin.
            first = np.concatenate([
                np.unpackbits(np.frombuffer(bits, np.uint8), count=len(packed) // 4)
                for bits, packed in zip(own["firsts"].to_pylist(), own["anchors"].to_pylist())])
            code = _arrays(own["codes"], np.int32)[np.cumsum(first, dtype=np.int64) - 1]
            order = np.argsort(anchor, kind="stable")
            ordered = anchor[order]
            same = ordered[1:] == ordered[:-1]
            shared = np.append(same, False) | np.append(False, same)
            runs = np.diff(np.flatnonzero(np.concatenate(([True], ~same, [True]))))
            many = np.repeat(runs > common, runs)[shared]
            code, anchor = code[order][shared], ordered[shared]
            order = np.argsort(code, kind="stable")
            code, anchor, many = code[order], anchor[order], many[order]
            place = np.uint64(bucket << 32) | anchor.astype(np.uint64)
            starts = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else code
            ends = np.append(starts[1:], len(code))
            yield pa.RecordBatch.from_pydict(
                {"code": code[starts], "anchors": [anchor[s:e].tobytes() for s, e in
                                                 zip(starts.tolist(), ends.tolist())],
                 "common": [place[s:e][many[s:e]].tobytes() for s, e in
                            zip(starts.tolist(), ends.tolist())]},
                schema=lists)

    lists = pa.schema([("code", pa.int32()), ("anchors", pa.binary()), ("common", pa.binary())])
    # All columns, so that the exchange below equals the other passes' and is reused.
    return (texts.select("code", "key", "text", "doc_id", "rest")
            .mapInArrow(lambda b: _anchor_rows(b, buckets),
                        "bucket int, codes binary, firsts binary, anchors binary")
            .repartition(buckets, "bucket").mapInArrow(
                repeated, "code int, anchors binary, common binary")
            .groupBy("code").agg(F.collect_list("anchors").alias("anchors"),
                                F.collect_list("common").alias("common")))


def _surroundings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The text around each shared anchor, with the documents and places that have it."""
    pa.default_memory_pool().release_unused()   # what earlier tasks of this worker left
    for batch in batches:
        keys, ids = batch["key"].to_numpy(), batch["order_id"].to_numpy()
        data, offsets = texts_of(batch["text"])
        lists = [np.frombuffer(b"".join(x), np.uint32) for x in batch["anchors"].to_pylist()]
        common = np.unique(np.frombuffer(b"".join(
            x for row in batch["common"].to_pylist() for x in row), np.uint64))
        for a, b in blocks_of(offsets, BLOCK):
            block = data[offsets[a]:offsets[b]]
            text, first, end, anchor = anchor_runs(block, offsets[a:b + 1] - offsets[a])
            wanted = np.concatenate([np.uint64(i << 32) | x.astype(np.uint64)
                                     for i, x in enumerate(lists[a:b])])
            low = anchor & np.uint64(0xFFFFFFFF)
            hit = np.isin(text.astype(np.uint64) << np.uint64(32) | low, wanted)
            raw, found = block.tobytes(), {}
            start = first - (offsets[a:b] - offsets[a])[text]
            for i, h, s, e in zip(np.flatnonzero(hit).tolist(), anchor[hit].tolist(),
                                  first[hit].tolist(), (end[hit] + LENGTH - 1).tolist()):
                found.setdefault((h, raw[s:e]), []).append(i)
            rows = np.array([i for x in found.values() for i in x], np.int64)
            ends = np.cumsum([0, *map(len, found.values())])
            own = np.array([k[0] for k in found], np.uint64)
            key = keys[a + text[rows]]
            many = np.isin(_places(own, buckets), common)
            # Equal strings meet by anchor; rows of a common one are spread.
            spread = key[ends[:-1]].astype(np.uint64)
            bucket = _mix(np.where(many, own ^ spread, own)) % np.uint64(buckets)
            yield pa.RecordBatch.from_pydict({
                "bucket": bucket.astype(np.int32),
                "anchor": own.astype(np.uint32),
                "common": pa.array(many),
                "part": pa.array([k[1] for k in found], pa.binary()),
                "keys": _packed(key, ends), "ids": _packed(ids[a + text[rows]], ends),
                "starts": _packed(start[rows], ends)})


def smallest_ids(parts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string start in ``parts``, the smallest id whose part has the string.

    Returns the ids for all positions of the joined parts, and the parts' offsets.
    Positions that start no whole string, or one no other part has, keep LAST_ID.
    """
    offsets = np.cumsum([0, *map(len, parts)])
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), np.diff(offsets))
    whole = np.arange(len(data)) + LENGTH <= offsets[1:][owner]
    lowest = np.full(len(data), LAST_ID)
    # A string whose hash is unique has no equal, so it needs no place in a transform.
    starts = np.flatnonzero(whole)
    hashes = gram_hashes(data, LENGTH)[starts]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    candidate = np.zeros(len(data), dtype=bool)
    candidate[starts[order[np.append(same, False) | np.append(False, same)]]] = True
    if not candidate.any():
        return lowest, offsets
    reach = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(reach, np.flatnonzero(candidate), 1)
    np.add.at(reach, np.flatnonzero(candidate) + LENGTH, -1)
    kept = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
    # Shards are cut between parts, so no string lies across two of them.
    cuts = np.searchsorted(kept, offsets[owner[kept[[len(kept) * k // SHARDS
                                                     for k in range(1, SHARDS)]]]])
    shards = [s for s in np.split(kept, cuts) if len(s)]
    number = np.concatenate(equal_strings([data[s] for s in shards], LENGTH))
    # A string over a gap between the kept stretches is none of the text's.
    limit = np.concatenate([np.append(s[LENGTH - 1:], np.full(min(LENGTH - 1, len(s)), -1))
                            [:len(s)] for s in shards])
    good = candidate[kept] & (limit == kept + LENGTH - 1)
    place, number = kept[good], number[good]
    best = np.full(number.max(initial=0) + 1, LAST_ID)
    np.minimum.at(best, number, ids[owner[place]])
    lowest[place] = best[number]
    return lowest, offsets


def _spans(low: np.ndarray, key: np.ndarray, order_id: np.ndarray, start: np.ndarray
           ) -> list[np.ndarray]:
    """Spans to cut from the documents with one part, by its strings' smallest ids."""
    edges = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1, [len(low)]))
    out = []
    for s, e in zip(edges[:-1], edges[1:]):
        cut = order_id > low[s]
        if cut.any():
            out.append(np.stack((key[cut], start[cut] + s, start[cut] + e + LENGTH - 1)))
    return out


def _common_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts around common anchors, with the smallest id of each row."""
    for batch in _received(batches):
        own = batch.filter(batch["common"])
        low = [np.frombuffer(x, np.int64).min() for x in own["ids"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"low": pa.array(low, pa.int64())} | {
            c: own[c] for c in ("part", "keys", "ids", "starts")})


def _common_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to cut from parts whose strings' smallest ids are known."""
    for batch in batches:
        out = []
        for lows, *packed in zip(*(batch[c].to_pylist() for c in ("lows", "keys", "ids",
                                                                  "starts"))):
            out += _spans(np.array(lows), *(np.frombuffer(x, np.int64) for x in packed))
        if out:
            key, start, stop = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_pydict({"key": key, "start": start, "stop": stop})


def _common_repeats(around: DataFrame) -> DataFrame:
    """Spans to cut around common anchors, without bringing an anchor's texts together."""
    rows = around.mapInArrow(_common_parts, "low long, part binary, keys binary, ids binary, "
                                            "starts binary")
    at = F.explode(F.sequence(F.lit(0), F.octet_length("part") - LENGTH))
    strings = (rows.groupBy("part").agg(F.min("low").alias("low"))
               .select("part", "low", at.alias("at"))
               .withColumn("string", F.substring("part", F.col("at") + 1, F.lit(LENGTH))))
    lowest = strings.groupBy("string").agg(F.min("low").alias("best"))
    lows = (strings.join(lowest, "string").groupBy("part")
            .agg(F.sort_array(F.collect_list(F.struct("at", "best"))).alias("found")))
    return (rows.join(lows, "part").select(F.col("found.best").alias("lows"), "keys", "ids",
                                           "starts")
            .mapInArrow(_common_spans, "key long, start long, stop long"))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to cut: strings that a smaller id has as well."""
    table = _concat(b.filter(pa.compute.invert(b["common"])) for b in _received(batches))
    if table is None:
        return
    table = table.sort_by("anchor")
    anchor = table["anchor"].to_numpy()
    group_ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
    size = np.cumsum(pa.compute.binary_length(table["part"]).to_numpy())
    first = 0
    while first < len(anchor):
        limit = (size[first - 1] if first else 0) + MERGE_BYTES
        groups = np.searchsorted(size[group_ends - 1], limit, side="right")
        end = max(int(group_ends[max(groups - 1, 0)]),
                  int(group_ends[np.searchsorted(group_ends, first, side="right")]))
        own = table.slice(first, end - first)
        first = end
        part = own["part"].combine_chunks().dictionary_encode()
        number = part.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        own, number = own.take(order), number[order]
        key, order_id, start = (_arrays(own[c], np.int64) for c in ("keys", "ids", "starts"))
        member = np.repeat(number, pa.compute.binary_length(own["ids"]).to_numpy() // 8)
        ends = np.searchsorted(member, np.arange(len(part.dictionary) + 1))
        smallest = np.minimum.reduceat(order_id, ends[:-1])
        lowest, offsets = smallest_ids(part.dictionary.to_pylist(), smallest)
        # One part can still be in several documents: its own smallest id counts too.
        least = np.minimum(np.minimum.reduceat(lowest, offsets[:-1]), smallest)
        out = []
        for i in np.flatnonzero(np.maximum.reduceat(order_id, ends[:-1]) > least).tolist():
            low = np.minimum(lowest[offsets[i]:offsets[i + 1] - LENGTH + 1], smallest[i])
            mine = slice(ends[i], ends[i + 1])
            out += _spans(low, key[mine], order_id[mine], start[mine])
        if out:
            key, start, stop = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_pydict({"key": key, "start": start, "stop": stop})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in batches:
        data, offsets = texts_of(batch["text"])
        raw, n = data.tobytes(), np.diff(offsets)
        copy, spans = batch["copy"].to_pylist(), batch["spans"].to_pylist()
        removed, runs, kept = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if copy[i] and b - a >= LENGTH:
                removed[i], runs[i] = b - a, 1
                kept.append(b"")
                continue
            left, at = [], 0
            for span in sorted((x["start"], x["stop"]) for x in spans[i] or ()):
                if span[0] > at or not runs[i]:
                    runs[i] += 1
                    left.append(raw[a + at:a + span[0]])
                    removed[i] += span[1] - span[0]
                else:
                    removed[i] += max(0, span[1] - at)
                at = max(at, span[1])
            kept.append(b"".join([*left, raw[a + at:b]]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_bytes": n,
            "n_removed": removed, "n_spans": runs, "kept": pa.array(kept, pa.binary()),
            "rest": batch["rest"]})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   common: int = COMMON) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal runs cut out), the
    ``kept`` bytes, and ``rest``, a struct of the other columns of ``docs``."""
    bound_batches(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
        F.xxhash64(F.col(doc_id).cast("long"), F.coalesce(text, F.lit(""))).alias("key"),
        F.struct(*(c for c in docs.columns if c != text)).alias("rest"))
    # Texts lie by a short code of their key, which every list of anchors repeats.
    code = F.hash("key").alias("code")
    order_id = F.coalesce("doc_id", F.lit(LAST_ID))
    digests = rows.select("key", order_id.alias("order_id"),
                          F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("order_id").alias("first_id"),
                                          F.count(F.lit(1)).alias("n"))
    copies = (digests.join(first.where("n > 1"), "digest").where("order_id > first_id")
              .groupBy(code).agg(F.collect_set("key").alias("copies")))
    # One exchange of the texts serves all three passes over them.
    copy = F.coalesce(F.array_contains("copies", F.col("key")), F.lit(False))
    texts = (rows.select(code, "*").repartition(parts, "code").join(copies, "code", "left")
             .withColumn("copy", copy).drop("copies"))
    originals = texts.where(~F.col("copy"))
    around = (originals.join(_anchor_lists(originals, parts, common), "code")
              .select("key", order_id.alias("order_id"), "text", "anchors", "common",
                      "rest")
              .mapInArrow(lambda b: _dealt(_surroundings(b, parts)), "bucket int, rows binary")
              .repartitionById(parts, "bucket"))
    spans = (around.mapInArrow(_repeats, "key long, start long, stop long")
             .unionByName(_common_repeats(around))
             .groupBy(code).agg(F.collect_list(F.struct("key", "start", "stop")).alias("spans")))
    own_spans = F.filter("spans", lambda s: s["key"] == F.col("key"))
    result = (T.StructType().add("doc_id", "long").add("n_bytes", "long")
              .add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
              .add(rows.schema["rest"]))
    return (texts.join(spans, "code", "left")
            .select("doc_id", "text", "copy", own_spans.alias("spans"), "rest")
            .mapInArrow(_cut, result))


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts.

    Every document stays, even if nothing is left of its text.  Bytes of a
    character that a cut went through are dropped.  ``n_chars``, if there is such a
    column, is counted again.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))

    cut = (remove_repeats(docs, doc_id, text).select("rest", decoded("kept").alias("kept")))
    columns = {c: F.col("rest")[c] for c in docs.columns if c != text} | {text: F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))
