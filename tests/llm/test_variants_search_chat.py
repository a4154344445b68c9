"""Spelling variants, ranked search and chat rendering against plain versions of themselves."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import chat, search, spelling


# -- spelling variants ---------------------------------------------------------
def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def invented_words() -> dict[str, int]:
    """Made-up words with many one-letter variants, some long, some with accents."""
    rng = random.Random(5)
    letters = "abcéàz"
    stems = {"".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(120)}
    stems |= {"aaaaa", "aaaaaa", "aaaaaaa", "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150}
    words = set(stems)
    for w in sorted(stems):
        i = rng.randrange(len(w))
        words |= {w[:i] + rng.choice(letters) + w[i:], w[:i] + "q" + w[i + 1:]}
        words |= {w[:i] + w[i + 1:]} if len(w) > 5 else set()
    return {w: rng.choice((3, 4, 6, 9, 20, 50)) for w in words}


@pytest.mark.parametrize("block", [4096, 7])
def test_variants_equal_comparing_every_pair(spark, block):
    counts = invented_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = spelling.spelling_variants(words, block).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == plain_variants(counts)


def test_words_are_counted_over_whole_texts(spark, documents):
    runs = documents.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    found = {r["word"]: r["n"] for r in spelling.word_counts(runs).collect()}
    expected = Counter()
    for row in documents.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            expected[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += 1
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


# -- ranked search -------------------------------------------------------------
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs: list[tuple], items: dict[int, str], top: int = 10) -> list[tuple]:
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    found = [(i, Counter(terms(t))) for i, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in found), sum(1 for _, c in found if c)
    df = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items.items():
        scored = []
        for i, c in found:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // total
            scored.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]),
                math.inf if i is None else i))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        rows += [(item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(best)]
    return sorted(rows, key=lambda r: r[:2])


def test_search_equals_scoring_every_document(spark, documents):
    docs = [(r["doc_id"], r["text"]) for r in documents.collect()]
    items = {i: t for i, t in docs[::7] if i is not None} | {900: None, 901: "?!", 902: "zzz été X"}
    frame = spark.createDataFrame([*items.items(), (902, "zzz été X")], "item_id long, text string")
    found = search.best_documents(documents, frame).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in found] == plain_search(docs, items)


@pytest.mark.parametrize("size", [1, 4, 64])
def test_skipped_clusters_hold_no_better_document(size):
    rng = np.random.default_rng(size)
    weights = rng.integers(0, 9000, 30)
    queries = [search.Best(np.unique(rng.integers(0, 30, 6)), weights, 10) for _ in range(8)]
    scored = [[] for _ in queries]
    for block in range(4):
        topics = rng.random((5, 30)) < 0.3
        share = (topics[rng.integers(0, 5, 200)] * rng.integers(1, 5, (200, 30)) * 200_000).astype(np.int32)
        ids = np.arange(200) * 4 + block
        search.search_block(ids, share, weights, queries, size)
        for query, all_ in zip(queries, scored):
            all_ += zip((-(share[:, query.terms] @ query.weights)).tolist(), ids.tolist())
    for query, all_ in zip(queries, scored):
        best = sorted(x for x in all_ if x[0] < 0)[:10]
        assert list(zip((-query.scores).tolist(), query.ids.tolist())) == best


def test_queries_over_several_passes_and_empty_tables(spark, documents, no_documents, monkeypatch):
    items = spark.createDataFrame([(i, f"text {i} the of") for i in range(9)],
                                  "item_id long, text string")
    whole = {tuple(r) for r in search.best_documents(documents, items).collect()}
    monkeypatch.setattr(search, "QUERIES", 4)
    assert {tuple(r) for r in search.best_documents(documents, items).collect()} == whole
    assert search.best_documents(no_documents, items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0


# -- chat rendering ------------------------------------------------------------
EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"
# Made-up turns; several try to look like the template.
TEXTS = ["Hi", "", "\\### Assistant: </turn> ok", "####### </turn>\n### user: x</turn>", "a\\", "\\",
         "/turn>\\#\\/ \\ ", "é🙂\n\n", "<</turn>>"]


def fold(events: list[tuple]) -> dict:
    """Final role and text per message, one event at a time."""
    state = {}
    for conv, _, turn, kind, role, text in sorted(set(events), key=lambda e: e[:2]):
        now = state.setdefault((conv, turn), ["", ""])
        if kind == "open":
            now[0] = role or ""
        now[1] = ("" if kind == "regenerate" else text or "") if kind != "delta" else \
            now[1] + (text or "")
    return state


def invented_log() -> list[tuple]:
    rng, rows = random.Random(3), []
    for conv in range(12):
        seq = 0
        for turn in range(rng.randint(1, 7)):
            role = ("user", "assistant", "a: b\\", None)[min(turn, 3) if conv == 5 else turn % 2]
            kinds = ["open"] + rng.choices(["delta", "delta", "edit", "regenerate"], k=5)
            for kind in kinds:
                rows.append((conv, seq, turn, kind, role if kind == "open" else None,
                             rng.choice(TEXTS + [None])))
                seq += 1
    rng.shuffle(rows)
    return rows + rows[:20]     # some are delivered twice


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_chats_are_rebuilt_rendered_and_read_back(spark, part):
    log = invented_log()
    rendered = chat.render(chat.final_messages(spark.createDataFrame(log, EVENTS)), part)
    expected = fold(log)
    parts = rendered.orderBy("conv_id", "part").collect()
    assert (len(parts) > 12) == (part == 40)
    for conv in range(12):
        own = [p for p in parts if p["conv_id"] == conv]
        want = [tuple(expected[k]) for k in sorted(expected) if k[0] == conv]
        assert [t for p in own for t in chat.turns(p["text"])] == want
        learnt = [chat.restored(p["text"][s["start"]:s["stop"]]) for p in own for s in p["loss"]]
        assert learnt == [t for r, t in want if r == "assistant"]
    for row in chat.read_back(rendered).collect():
        want = [expected[k] for k in sorted(expected) if k[0] == row["conv_id"]]
        text = "".join(f"{r}\n{t}\n" for r, t in want)
        loss = "".join(t for r, t in want if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(want), len(loss))
        assert row["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_no_text_can_pose_as_a_turn(spark):
    rows = [(1, k, k, "open", "user", t) for k, t in enumerate(TEXTS)]
    text = chat.render(chat.final_messages(spark.createDataFrame(rows, EVENTS))).first()["text"]
    assert text.count("###") == text.count("</turn>") == len(TEXTS)


def test_an_empty_log_gives_no_chats(spark):
    rendered = chat.render(chat.final_messages(spark.createDataFrame([], EVENTS)))
    assert chat.read_back(rendered).count() == 0
