"""Documents that the tests make up."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "light", "märz", "étude", "garden", "winter", "copper", "silent", "orange", "window", "letter", "mountain", "paper",
         "shadow", "engine", "forest", "signal", "velvet", "harbor", "candle", "meadow", "thunder", "basket", "mirror"]
SCHEMA = "doc_id long, text string, made string, fingerprint int, n_tokens int, slice int, part int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    """A table with more columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "x", 1, 2, 3, 4) for i, text in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "no id, but text"), (5, "a  b\n\nc \n d"),
       (6, prose(1, 9000)), (7, prose(2, 300)), (8, prose(2, 300)), (9, "日本語の文 🙂 è")]
