import random

import pytest

WORDS = [a + b + c for a in ("ka", "mo", "ti", "su", "re") for b in ("la", "ne", "pi", "do") for c in ("", "n", "s", "th")]


def invented_text(seed, words):
    """Made-up prose for the tests."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, an empty and a very long text, copies, repeated rows and
    columns whose names the operators use themselves."""
    long_text = invented_text(1, 60_000)
    near = invented_text(2, 400).split()
    rows = [
        (1, "The same text.", "en", "a"), (2, "The  same\ttext.", "en", "b"), (3, "The same text. ", None, "a"),
        (4, None, "en", "a"), (5, "", None, None), (6, " \n", "fr", None), (7, long_text, "en", "a"),
        (8, " ".join(near), "en", "b"), (9, " ".join(["changed", *near[1:]]), "en", "b"),
        (10, " ".join([*near[:-1], "changed"]), "en", "c"), (11, "12345 --- 678", "en", "c"),
        (12, "repeated row", "en", "c"), (12, "repeated row", "en", "c"), (13, "été à l'œuvre 漢字 🙂", None, "é"),
    ]
    return spark.createDataFrame([(*r, 0, 0, 0, "x", 0) for r in rows],
                                 "doc_id long, text string, lang string, source string, count long, repeats long, "
                                 "kept long, row string, id long")
