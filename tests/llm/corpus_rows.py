"""Small tables of invented documents for the text operators."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _node string, row string"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, ids=None):
    """Documents with two columns that the operators do not know."""
    ids = ids or range(1, len(texts) + 1)
    rows = [(i, t, "en" if i is None or i % 2 else None, f"s{(i or 0) % 3}", None if t is None else len(t), "x", "y")
            for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, signs only, one word, repeats, and a very long text."""
    return [None, "", "  \n ", "?!?!", "word", prose(1), prose(1), prose(2), prose(3, 30_000)]
