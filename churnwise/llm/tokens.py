"""Token ids of whole Arrow batches of texts with a byte-level BPE tokenizer.

Encoding dominates the cost of token output, and most words of a corpus repeat.
A byte-level tokenizer never joins characters across a single blank or line break
between two visible characters, nor across a letter and a following stop.  So a
text falls into pieces (" word", ".") whose ids only depend on the piece.  Each
distinct piece is encoded once and kept for the next batches; the ids of a text are
its pieces' ids in order, equal to encoding it whole.  Other kinds of tokenizer get
whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20       # text handled at once, which bounds a task's memory
BATCH_ROWS = 500            # rows of a batch whose texts are copied at once
KNOWN_PIECES = 400_000      # pieces remembered before starting afresh

#: Byte classes: visible ASCII, ASCII letters, and first bytes of visible characters.
_BYTE = np.arange(256)
_VISIBLE = (_BYTE > 0x20) & (_BYTE < 0x7F)
_LETTER = ((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A)
_OPENS = (_BYTE > 0x20) & ~np.isin(_BYTE, (0x7F, 0xC2, 0xE1, 0xE2, 0xE3))

_encoders: dict[int, "Encoder"] = {}


def encoder(definition: str) -> "Encoder":
    """The encoder of a tokenizer definition, shared by a worker's tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def _byte_widths(definition: str) -> np.ndarray:
    """Bytes of text that each id stands for (a byte is one letter in the vocabulary)."""
    spec = json.loads(definition)
    vocab = spec["model"]["vocab"]
    added = spec.get("added_tokens") or []
    widths = np.zeros(1 + max([*vocab.values(), *(t["id"] for t in added)]), dtype=np.int64)
    for token, i in vocab.items():
        widths[i] = len(token)
    for token in added:
        widths[token["id"]] = len(token["content"].encode("utf-8"))
    return widths


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch],
                  rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that only few texts are copied at once."""
    pa.default_memory_pool().release_unused()   # what earlier tasks of this worker left
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def blocks_of(offsets: np.ndarray, size: int = BLOCK_BYTES):
    """Row ranges whose texts together have about ``size`` bytes (one row at least)."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


class Encoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._width = _byte_widths(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        special = "".join(t["content"] for t in spec.get("added_tokens") or [])
        self._cuts = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                      and not split.get("add_prefix_space") and not spec.get("normalizer")
                      and not set(" \n") & set(special))
        self._stops = np.zeros(256, dtype=bool)
        self._stops[[ord(c) for c in ".,;:!?" if c not in special]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 12, dtype=np.int64)   # piece k: ids ends[k-1]..ends[k]
        self._count = 1                                  # piece 0: the end id 0
        self._ends[0] = 1

    def _store(self, pieces: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        n, used = self._count, int(self._ends[self._count - 1])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        while n + len(pieces) > len(self._ends):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        self._ids[used:used + len(ids)] = ids
        self._ends[n:n + len(pieces)] = used + np.cumsum(lengths)
        self._known.update(zip(pieces, range(n, n + len(pieces))))
        self._count += len(pieces)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces not met before."""
        def joins(p: bytes) -> bool:  # safe to encode with the next piece in one text
            return p[:1] == b" " and len(p) > 1 and (
                0x20 < p[-1] < 0x7F or 0xC3 <= p[-2] <= 0xDF)

        alone = [p for p in pieces if not joins(p)]
        together = [p for p in pieces if joins(p)]
        encode = self._tokenizer.encode_batch_fast
        if alone:
            rows = [e.ids for e in encode([p.decode("utf-8", "replace") for p in alone],
                                          add_special_tokens=False)]
            self._store(alone, np.array([i for r in rows for i in r], np.uint32),
                        np.array([len(r) for r in rows], np.int64))
        for k in range(0, len(together), 1000):
            some = together[k:k + 1000]
            ids = np.array(encode([b"".join(some).decode("utf-8")],
                                  add_special_tokens=False)[0].ids, np.uint32)
            # The ids' byte widths show where each piece ends.
            ends = 1 + np.searchsorted(np.cumsum(self._width[ids]), np.cumsum(
                np.fromiter(map(len, some), np.int64, len(some))))
            self._store(some, ids, np.diff(ends, prepend=0))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, each followed by id 0, and each text's id count."""
        if self._count > KNOWN_PIECES:
            self._forget()
        n, rows = len(data), len(offsets) - 1
        cut = np.zeros(n + 1, dtype=bool)
        if n > 2 and self._cuts:
            before, here, after = data[:-2], data[1:-1], data[2:]
            two_back = np.concatenate((np.zeros(1, np.uint8), data[:-3]))
            # Bytes that could belong to non-ASCII white space forbid a cut beside a blank.
            closed = _VISIBLE[before] | ((two_back > 0xC2) & (two_back < 0xE0))
            single = closed & _OPENS[after]
            cut[1:n - 1] = ((here == 0x20) & single) | (_LETTER[before] & self._stops[here])
            cut[2:n] |= (here == 0x0A) & single
        # Neighbours in another text say nothing: no cut at a text's first or last byte.
        cut[offsets[:-1]] = False
        cut[offsets[1:][offsets[1:] > 0] - 1] = False
        inner = np.flatnonzero(cut)
        filled = np.flatnonzero(np.diff(offsets))
        starts = np.sort(np.concatenate((inner, offsets[filled])))
        bounds = np.append(starts, n).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(
                np.ascontiguousarray(data))]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        missing = [p for p in distinct if p not in self._known]
        if missing:
            self._learn(missing)
        code = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        code = code[pieces.indices.to_numpy()] if len(starts) else np.zeros(0, np.int64)
        # The end id follows the last piece of every text.
        code = np.insert(code, np.searchsorted(starts, offsets[1:]), 0)
        first = np.where(code > 0, self._ends[code - 1], 0)
        length = self._ends[code] - first
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self._ids[np.repeat(first - total[:-1], length) + np.arange(total[-1])]
        row_end = total[1:][code == 0]
        return ids, np.diff(row_end, prepend=0) if rows else np.zeros(0, np.int64)
