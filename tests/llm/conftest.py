import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place string"


@pytest.fixture(scope="session")
def definition():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def sample_texts():
    """Invented texts: prose, copies, near copies, long, empty and odd ones."""
    import random

    rng = random.Random(11)
    common = ["the", "of", "and", "a", "to", "in", "is"]
    rare = ["".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(rng.randint(4, 9)))
            for _ in range(500)]

    def prose(n):
        return " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))

    texts = [prose(rng.randint(1, 150)) + "." for _ in range(120)]
    texts += [texts[3]] * 5 + [texts[7] + " more", texts[7].upper(), prose(5000)]
    shared = prose(60)
    texts += [f"{prose(20)}\n{shared}\n{prose(20)}" for _ in range(6)]
    texts += ["menu | home\n" * 30, "", None, None, " \t\r\n", "x", "été là où    ß 🙂\x0b.", "a" * 3000,
              "# $ % & | < > *" * 9, "\x00null\x00 bytes"]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with null and repeated ids and a column whose name clashes."""
    rows = [(i, t, "en", f"s{i % 5}" if i % 11 else None, len(t or ""), "x")
            for i, t in enumerate(sample_texts())]
    rows += [(None, "no id here", "en", "s1", 10, "x"), rows[4], rows[4]]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
