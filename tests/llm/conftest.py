"""Small document tables with odd rows. All texts, addresses and keys here are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Size string, kept int"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") + str(rng.randint(0, 9)) for _ in range(n))


def rows():
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    for base in texts[20:30]:
        words = base.split(" ")
        for _ in range(4):
            at = rng.randrange(len(words))
            texts.append(" ".join([*words[:at], "new", *words[at + 1 :]]))
    texts += [texts[3], texts[3], None, "", "   \n\t ", "one", "one two", "A b C d E", "a B c D e", "long " * 30_000, "é" * 50_000, "line\nline\nline\nother\n"]
    out = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["s1", "s2", "s3", "s4", None]), None if t is None else len(t), "clash", 7) for i, t in enumerate(texts)]
    return out + [out[5], out[5], (None, "no id here", "xx", "s1", 10, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
