"""A small corpus, made up for these tests, with rows that are hard to handle."""

import random

import pytest

SYLLABLES = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ing", "tion"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Texts by document id: null, empty, blank, repeated, near copies,
    shared lines and passages, other scripts and one very long text."""
    rng = random.Random(5)
    passage, line = sentence(rng, 70), sentence(rng, 12) + " repeated footer line"
    out = {1: None, 2: "", 3: " \n\t ", 4: "Ha", 5: "Ha", 6: "...", 7: "日本語 テキスト\nÜber Größe", 8: "a b <|endoftext|> c"}
    for i in range(10, 40):
        out[i] = "\n".join(sentence(rng, rng.randint(5, 60)).capitalize() for _ in range(3))
    for i in range(40, 46):
        out[i] = out[i - 30] + "\n  " + line.upper() + " \n" + sentence(rng, 5)
    for i in range(46, 50):
        out[i] = sentence(rng, 3) + " " + passage + " " + sentence(rng, i - 46)
    out[50], out[51] = out[20], out[20].upper()
    out[52] = out[21] + " more"
    out[60] = "\n".join(sentence(rng, 40) for _ in range(800)) + "\n" + passage
    out[61] = out[60]
    out[62] = "same " * 300
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with extra columns whose names the operators use too."""
    rows = [(i, t, "en", 0, "x", 1) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, n_dropped int, name string, n_words int"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
