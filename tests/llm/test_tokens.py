"""Token output against plain encoding of each text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnwise.llm import packing, tokenfiles
from churnwise.sources.staging import work_folder
from churnwise.llm.tokens import blocks_of, encoder, texts_of


def plain_ids(definition, text):
    ids = Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], dtype="<u4")


def test_pieces_encode_like_whole_texts(definition):
    rng, code = random.Random(1), encoder(definition)
    parts = ["a", "bc", " ", "  ", "\n", "é", "'s", "12", "!", ".", ",", "🙂", "<|endoftext|>",
             "\u0085", " ", "　", "\t", "the", " word", "ὕ", "×"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(4000))]
    whole = Tokenizer.from_str(definition)
    data, offsets = texts_of(pa.array(texts, pa.string()))
    found = []
    for a, b in blocks_of(offsets, 5000):
        ids, lengths = code.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        found += np.split(ids, np.cumsum(lengths)[:-1])
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]


def test_plan_uses_every_piece_once_with_little_padding():
    rng = random.Random(5)
    counts = {}
    for _ in range(5000):
        n = min(64, int(rng.expovariate(0.05)) + 1)
        counts[n] = counts.get(n, 0) + 1
    plan = packing.plan_windows(counts, 64)
    for length, n in counts.items():
        ranges = sorted((p[1], p[2]) for p in plan if p[0] == length)
        assert [r[0] for r in ranges] == [0, *(r[1] for r in ranges[:-1])] and ranges[-1][1] == n
    windows = max(p[4] + (p[2] - p[1]) // p[3] for p in plan)
    assert windows <= -(-sum(k * n for k, n in counts.items()) // 64) + 1


def test_best_filling_is_the_closest_sum():
    from itertools import product

    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 20): rng.randint(1, 3) for _ in range(4)}
        used = packing.best_filling(dict(counts), 20)
        longest = max(counts)
        sums = [sum(k * n for k, n in zip(counts, pick))
                for pick in product(*(range(n + 1) for n in counts.values()))
                if pick[list(counts).index(longest)]]
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 20)
        assert all(n <= counts[k] for k, n in used.items())


@pytest.mark.parametrize("capacity", [1024, 100])
def test_packed_pieces_hold_all_ids(documents, definition, capacity):
    rows = packing.pack(documents, definition, capacity, with_ids=True).collect()
    windows, by_doc = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.padded_length))
        by_doc.setdefault((r.doc_id, r.doc_tokens), {})[r.start] = bytes(r.ids)
    for pieces in windows.values():
        at = 0
        for offset, length, padded in sorted(pieces):
            assert offset == at
            at += length
        assert at <= padded <= capacity
    for row in documents.collect():
        want = plain_ids(definition, row.text)
        assert b"".join(v for _, v in sorted(by_doc[row.doc_id, len(want)].items())) == want.tobytes()
    filled = sum(r.length for r in rows)
    assert len(windows) <= filled / capacity * 1.02 + 2


def test_token_files_round_trip(spark, documents, definition):
    folder = work_folder(spark, "test-tokens")
    manifest = tokenfiles.write_token_files(documents, definition, folder)
    rows = tokenfiles.read_token_files(manifest, folder).collect()
    wanted = sorted((-1 if r.doc_id is None else r.doc_id, zlib.crc32(ids), len(ids))
                    for r in documents.collect() for ids in [plain_ids(definition, r.text)])
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32, r.n_tokens) for r in rows)
    assert found == wanted
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids)
    store, path = tokenfiles.open_folder(folder)
    with store.open_input_file(f"{path}/{manifest.first()['name']}.tokens.arrow") as f:
        batch = pa.ipc.open_file(f).get_batch(0)
    assert pa.types.is_fixed_size_list(batch.schema.field("ids").type)


def test_no_documents(spark, no_documents, definition):
    assert packing.pack(no_documents, definition).count() == 0
    folder = work_folder(spark, "test-tokens")
    manifest = tokenfiles.write_token_files(no_documents, definition, folder)
    assert tokenfiles.read_token_files(manifest, folder).count() == 0
