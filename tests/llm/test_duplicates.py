"""Near duplicates and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnwise.llm import bwt, passages, simhash, vectors
from churnwise.operators.components import connected_components


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60))
                                                     for _ in range(40)] + [(7, 7), (None, 3)]
    links += [(-5, i) for i in range(200, 260)]
    found = {r.node: r.component_id for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == smallest_reachable({x for e in real for x in e}, real)


def test_fingerprint_of_a_text():
    text = "One TWO\tthree  four É"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42)
              for s in ("one two three", "two three four", "three four É")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_fingerprints_connect_all_close_pairs(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(300)]
    for v in values[:60]:
        for _ in range(5):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                v ^= 1 << b
            values.append(v)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "fp long"))
    close = [(a, b) for i, a in enumerate(signed) for j, b in enumerate(signed[:i])
             if (values[i] ^ values[j]).bit_count() <= 3]
    assert smallest_reachable(signed, [(r.a, r.b) for r in links.collect()]) == \
        smallest_reachable(signed, close)


def test_near_duplicate_documents(documents, no_documents):
    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    texts = {r.doc_id: r.text for r in documents.collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items() if i is not None}
    close = [(a, b) for a in prints for b in prints
             if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(prints, close)
    assert all(r.component_id == want[r.doc_id] for r in rows if r.doc_id is not None)
    kept = simhash.keep_first(documents)
    assert {r.doc_id for r in kept.collect()} - {None} == set(want.values())
    assert kept.columns == documents.columns or set(kept.columns) == set(documents.columns)
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("depth", [2, 6, 50])
def test_merged_transforms_number_equal_strings(depth):
    rng = np.random.default_rng(depth)
    base = rng.integers(97, 100, 400, dtype=np.uint8)
    texts = [np.concatenate((base[50:220], rng.integers(97, 100, 50, dtype=np.uint8), base[:90])),
             base, np.concatenate((base[100:], base[:200]))]
    number = {}
    for text, found in zip(texts, bwt.equal_strings(texts, depth)):
        ring = np.concatenate((text, text)).tobytes()
        for i, n in enumerate(found):
            assert number.setdefault(ring[i:i + depth], n) == n
    assert len(set(number.values())) == len(number)


def brute_force_cut(rows, length=passages.LENGTH):
    first, out = {}, Counter()
    rows = [(passages.LAST_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, b in rows:
        for k in range(len(b) - length + 1):
            first[b[k:k + length]] = min(i, first.get(b[k:k + length], i))
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if first[b[k:k + length]] < i:
                gone[k:k + length] = b"\x01" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i, len(b), sum(gone), len(bytes(gone).split(b"\x00")) - bytes(gone).split(
            b"\x00").count(b""), kept] += 1
    return out


def test_repeated_passages(spark, documents, no_documents):
    rng = random.Random(3)
    words = ["the", "of", "thentin", "ouer", "é", "a", "🙂x", "ndthe", "ing"]
    shared = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(25)]
    made = [(1000 + i, "".join(rng.choice((rng.choice(shared), "x" * rng.randint(1, 120),
                                           " ".join(rng.choices(words, k=30))))
                               for _ in range(rng.randint(0, 6)))) for i in range(250)]
    docs = documents.select("doc_id", "text").union(
        spark.createDataFrame(made, "doc_id long, text string"))
    found = Counter((passages.LAST_ID if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed,
                     r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(docs).collect())
    assert found == brute_force_cut([(r.doc_id, r.text) for r in docs.collect()])
    cut = passages.cut_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()
    assert passages.remove_repeats(no_documents).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 16))
    x[300:600] = x[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.12
    x[600:640] = x[0]
    label = rng.integers(0, 3, 900)
    label[300:640] = 1
    label[:40] = 1
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    odd = [(901, None, 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1),
           (904, [None] * 16, 1), (905, x[0].tolist(), None), (906, [1.0, 2.0], 1), (907, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(900), zip(*np.nonzero(near)))
    for size in (8000, 150):
        found = {r.vec_id: r for r in vectors.near_vectors(frame, cell_nodes=size).collect()}
        assert len(found) == 907
        assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
        exact = sum(found[i].n_links for i in range(900))
        assert 0.97 * near.sum() <= exact <= near.sum()
        assert sum(found[i].component_id == want[i] for i in range(900)) >= 0.97 * 900
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_vector_links_across_cells(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 64))
    x[:1500] = x[0] + rng.normal(size=(1500, 64)) * 0.09      # one group larger than many cells
    x[1500:2000] = x[2000:2500] + rng.normal(size=(500, 64)) * 0.19
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(3000), zip(*np.nonzero(near)))
    found = {r.vec_id: r for r in vectors.near_vectors(frame, cell_nodes=50).collect()}
    assert near[:1500].sum() > 1500 * 1400 and near[1500:2000].sum() > 200
    assert sum(found[i].n_links for i in range(1500)) >= 0.99 * near[:1500].sum()
    assert sum(found[i].n_links for i in range(1500, 3000)) >= 0.99 * near[1500:].sum()
    assert sum(found[i].component_id == want[i] for i in range(3000)) >= 0.995 * 3000


def test_vectors_are_found_in_every_cell_of_their_links():
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(40, 16))
    x = vectors.unit(middle[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.15)
    centres = vectors.choose_centres(x[:200], 0.98)
    home, cells = vectors.cells_of(x, centres, 0.98)
    a, b = np.nonzero(x @ x.T >= 0.98)
    assert len(centres) > 10 and (home[a] != home[b]).any() and cells[b, home[a]].all()
    assert cells.sum() <= 2 * vectors.OVERLAP * len(x)


def test_graph_search_finds_the_links_of_a_large_cell():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 16))
    x[1500:] = x[:1500] + rng.normal(size=(1500, 16)) * 0.1
    unit = vectors.unit(x)
    near = unit @ unit.T >= 0.98
    table, entries = vectors.build_graph(unit)
    found = vectors.range_search(unit[:200], unit, table, entries, 0.98, 128)
    assert not (found & ~near[:200]).any() and found.sum() >= 0.95 * near[:200].sum()


def test_passages_of_very_many_documents(spark):
    rng = random.Random(12)
    shared = ["".join(rng.choices("abcdef ", k=n)) for n in (51, 90, 300)]
    rows = [(i, "".join(rng.choices("ghijkl ", k=rng.randint(0, 70))) + rng.choice(shared)
             + "".join(rng.choices("mnopqr ", k=rng.randint(0, 70)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for common in (0, 60):
        found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                        for r in passages.remove_repeats(docs, common=common).collect())
        assert found == brute_force_cut(rows)


def test_anchor_lists_stay_small_over_many_buckets(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=2000))) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").select(
        F.hash("doc_id").alias("code"), F.xxhash64("doc_id").alias("key"), "text", "doc_id",
        F.struct("doc_id").alias("rest"))
    sent = []
    for batch in passages._anchor_rows(iter(texts.toArrow().to_batches()), 600):
        sent += [len(x) for c in ("codes", "firsts", "anchors") for x in batch[c].to_pylist()]
    # Four bytes an anchor, four for its document in each bucket, and the bits between them.
    assert sum(sent) < 0.65 * sum(len(t) for _, t in rows)
