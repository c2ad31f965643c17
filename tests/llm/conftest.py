import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, ids string, score int"


def invented_texts() -> list[str | None]:
    """Made-up texts: prose, near copies, shared passages, faults and odd characters."""
    rng = random.Random(5)
    syllables = ["ba", "ti", "on", "re", "lu", "mé", "ß", "the", "ing", "ko"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 160))) + "." for _ in range(24)]
    shared = " ".join(rng.choices(words, k=70))
    near = prose[3].replace(prose[3].split()[40], "changed", 1)
    return [
        *prose, prose[3], prose[3], near, f"{prose[5]}\n{shared} x", f"y {shared}\n{prose[6]}", shared,
        None, "", " \n\t ", "one", "Two Words", "ab" * 700, "é" * 300, "same " * 90, "THE END!! " * 30,
        "tab\tand\u3000wide  spaces \n x", "🙂 emoji 🙂🙂 你好 мир don't we'll 123 4.5", "a*** b### c$$$ " * 25,
        " ".join(rng.choices(words, k=30_000)),
    ]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(invented_texts(), 10))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts beside columns whose names clash with results of the operators."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None, "other", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
