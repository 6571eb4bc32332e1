"""Small document tables for the tests; all texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=DOCUMENTS):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)], schema)


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeats, and columns with awkward names."""
    rnd = random.Random(5)
    long = " ".join(rnd.choices(["alpha", "beta,", "gamma.\n", "é", "😀", "delta"], k=60_000))
    rows = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27),
            (2, None, None, None, None), (None, "no id at all", "en", "b", 12), (None, None, None, None, None),
            (3, "", "en", "a", 0), (4, " \t\n ", "en", None, 4), (5, long, "en", "a", len(long)),
            (6, long, "en", "b", len(long)), (7, "x" * 30_000, "en", "b", 30_000), (1, "another text", "en", "b", 12)]
    extra = ", row long, text_hash string, size string, lines string, piece string, removed string, fingerprint string"
    return spark.createDataFrame([(*row, 9, "h", "s", "l", "p", "r", "f") for row in rows], DOCUMENTS + extra)


def corpus(seed, n=120, words="ab cd ef gh.".split()):
    """Texts from a few phrases, so that they share many runs, with some equal ones."""
    rnd = random.Random(seed)
    phrases = [" ".join(rnd.choices(words, k=rnd.randint(2, 15))) for _ in range(9)]
    texts = [rnd.choice([" ", "\n"]).join(rnd.choices(phrases, k=rnd.randint(0, 6))) for _ in range(n)]
    return texts + texts[:10] + ["ab " * k for k in (3, 30, 90)]
