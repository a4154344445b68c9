"""Rules, classifier, mixing, sharding and licenses against plain Python."""

import re
import zlib
from collections import Counter

import pytest

from churnwise.llm import licenses, mixing, quality, rules, sharding
from churnwise.sources.staging import work_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_statistics(documents):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                     r.n_repeat_words, r.base_failed) for r in rules.judge(documents).collect())
    wanted = Counter()
    for r in documents.collect():
        text = r.text or ""
        w = WORD.findall(text)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        wanted[r.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
               len(lines) - len(set(lines)), len(repeated),
               len(w) < 20 or 100 * len(repeated) > 30 * len(w)] += 1
    assert found == wanted


def test_rules_keep_prose_and_drop_debris(documents):
    kept = {r.doc_id: r.kept for r in rules.judge(documents).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert kept[0] == (len(texts[0].split()) >= 20)
    assert not any(kept[i] for i, t in texts.items() if t and t.startswith(("menu", "# $")))


def test_rules_are_one_projection(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "'some text' as text")
    plan = rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_targets_stop_at_three_times_the_source():
    sizes = {"a": 10, "b": 1000, None: 5, "c": 1000, "d": 0}
    target = mixing.source_targets(sizes)
    assert target["a"] == 30 and target[None] == 15 and target["d"] == 0
    assert sum(target.values()) == pytest.approx(2015)
    assert mixing.source_targets({"a": 0}) == {"a": 0} and mixing.source_targets({}) == {}


def test_mix_meets_targets_with_whole_documents(documents):
    rows = mixing.mix(documents).collect()
    assert len(rows) == documents.count()
    sizes = Counter(len(WORD.findall(r.text or "")) for r in documents.collect())
    assert Counter(r["size"] for r in rows) == sizes
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
        largest = max(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3 * largest
    again = mixing.mix(documents.repartition(3)).collect()
    assert Counter(r.asDict()["taken"] for r in rows) == Counter(r.taken for r in again)
    assert mixing.apply_mix(documents).columns == documents.columns
    clashing = documents.selectExpr("*", "7 AS copies", "8 AS row_key", "9 AS copy", "doc_id AS doc")
    mixed = mixing.apply_mix(clashing)
    assert mixed.columns == clashing.columns and mixed.count() == sum(r.copies for r in rows)
    assert {tuple(r) for r in mixed.select("copies", "row_key", "copy").distinct().collect()} == {(7, 8, 9)}


def test_shares_keep_the_words_of_a_source(spark):
    rows = spark.range(5000).selectExpr(
        "'s' as source", "id as row_key", "1 + id % 97 as size", "0.37D as p")
    taken = mixing.pivotal_round(rows, 5000)
    assert taken.count() == 5000
    words = taken.join(rows, "row_key").selectExpr("sum(extra * size)").first()[0]
    total = rows.selectExpr("sum(size)").first()[0]
    assert abs(words - 0.37 * total) <= 97


def test_shards_are_even_and_gapless(spark, documents):
    folder = work_folder(spark, "test-map")
    rows = sharding.shard(documents, 4, folder).collect()
    assert len(rows) == documents.count()
    by = {s: [r for r in rows if r.shard == s] for s in range(4)}
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                   for r in documents.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    assert sharding.SlotMap.load(spark, folder, 1).shards == 4


def test_a_later_run_moves_few_records(spark):
    def bytes_of(rows):
        total = Counter()
        for r in rows:
            total[r.shard] += r["size"]
        return [total[s] for s in range(max(total) + 1)]

    texts = [(i, "w" * (50 + i * 37 % 200)) for i in range(6000)]
    first_docs, docs = (spark.createDataFrame(t, "doc_id long, text string") for t in (texts[:5000], texts))
    folder = work_folder(spark, "test-map")
    rows = sharding.shard(first_docs, 4, folder).collect()
    first = {r.doc_id: r.shard for r in rows}
    assert max(bytes_of(rows)) - min(bytes_of(rows)) <= 500
    later = sharding.shard(docs, 4, folder).collect()
    assert max(bytes_of(later)) - min(bytes_of(later)) <= 500
    assert sum(first[r.doc_id] != r.shard for r in later if r.doc_id in first) < 250
    grown = sharding.shard(docs, 5, folder).collect()
    before = {r.doc_id: r.shard for r in later}
    moved = [r for r in grown if before[r.doc_id] != r.shard]
    assert sum(r.shard == 4 for r in moved) > 0.95 * len(moved) and 1000 < len(moved) < 1400
    assert sharding.latest_map(spark, folder).version == 3


def test_new_shards_take_few_slots():
    sizes = {s: 100 + s % 7 for s in range(1000)}
    before = sharding.SlotMap.plan(sizes, 4)
    after = before.rebalanced(sizes, 5)
    moved = {s for s in sizes if before.owner[s] != after.owner[s]}
    assert all(after.owner[s] == 4 for s in moved) and 150 < len(moved) < 250
    totals = Counter()
    for s, o in after.owner.items():
        totals[o] += sizes[s]
    assert max(totals.values()) - min(totals.values()) <= 210 and after.version == 2


def test_licenses(spark, documents):
    notice = licenses.NOTICES[2][1]
    rows = [(1, "some text before. Released under the MIT License. and after"),
            (2, "x " * 50 + notice.replace("free", "FREE") + " y" * 40),
            (3, "the license of the work is unknown to us"), (4, None), (5, ""),
            (6, "a b " + notice.replace("charge", "cost") + " z"),
            (7, "licensed under cc by-nc 4.0"), (8, notice[:60])]
    found = {(r.doc_id, r.license): r.containment for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (7, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(documents).count() == 0


def test_standard_notices_name_their_license_only(spark):
    gnu = ("under the terms of the GNU {} as published by the Free Software Foundation, "
           "either version {}")
    texts = {"GPL-2.0": gnu.format("General Public License", "2 of the License, or later"),
             "GPL-3.0": gnu.format("General Public License", "3 of the License, or later"),
             "LGPL-2.1": gnu.format("Lesser General Public License", "2.1 of the License, or"),
             "LGPL-3.0": gnu.format("Lesser General Public License", "3 of the License, or"),
             "AGPL-3.0": gnu.format("Affero General Public License", "3 of the License, or"),
             "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 "
                          "International License."}
    rows = [(k, f"some words before {v} and after") for k, v in texts.items()]
    rows += [(k, f"some words before {v} and after") for k, v in licenses.NOTICES]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {(k, k) for k, _ in rows}


def test_classifier_orders_held_out_rows(spark, documents, no_documents):
    rows = [(i, ("plain words of the text " * (3 + i % 9) if i % 3 else "$$ ## | x " * (9 + i % 5)))
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows],
                                   "doc_id long, quality int")
    found = quality.quality_scores(docs, labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) > 0.97 * len(held)
    odd = quality.quality_scores(documents, labels).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in quality.quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(no_documents, labels).count() == 0


def test_no_documents(spark, no_documents):
    assert rules.judge(no_documents).count() == 0
    assert mixing.mix(no_documents).count() == 0
    assert sharding.shard(no_documents).count() == 0
    assert licenses.find_licenses(no_documents).count() == 0


def test_licenses_equal_comparing_every_window(spark):
    """Notices with some words replaced, against a scan of every window of every text."""
    import random

    rng = random.Random(9)
    texts = []
    for k in range(60):
        tokens = re.findall("[a-z0-9]+", licenses.NOTICES[k % len(licenses.NOTICES)][1].lower())
        for i in rng.sample(range(len(tokens)), k=min(len(tokens), rng.choice((0, 1, 1, 2, 4)))):
            tokens[i] = "word"
        texts.append(" ".join(["before"] * rng.randint(0, 9) + tokens + ["after"] * rng.randint(0, 9)))

    def shingles(tokens):
        return [tuple(tokens[i:i + licenses.SHINGLE]) for i in range(len(tokens) - licenses.SHINGLE + 1)]

    expected = {}
    for doc, text in enumerate(texts):
        own = shingles(text.split())
        for name, notice in licenses.NOTICES:
            wanted = shingles(re.findall("[a-z0-9]+", notice.lower()))
            best = max((len(set(wanted) & set(own[i:i + len(wanted)])) / len(set(wanted))
                        for i in range(len(own))), default=0)
            if best >= licenses.CONTAINMENT:
                expected[doc, name] = max(best, expected.get((doc, name), 0))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license): r.containment for r in licenses.find_licenses(frame).collect()}
    assert found == pytest.approx(expected) and 20 < len(found) < 120
