"""Small made-up corpora for the tests, with brute-force counterparts of what operators compute."""

from __future__ import annotations

import random

#: Columns whose names operators might use themselves.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, region long, score double, size long, _id long"

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zy".split()


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def split_words(text: str | None) -> list[str]:
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    return [word for word in lower(text).split(" ") if word]


def sentence(rng: random.Random, length: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, a long text and repeated rows; all made up for the tests."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "Ünï çödé…", "a" * 5000, sentence(rng, 30_000), "same text here now", "same text here now"]
    rows = [(i, text, "en", "site", 1, 1, 1.0, 1, 1) for i, text in enumerate(texts)]
    return [*rows, rows[7], (None, "no id at all", None, None, None, None, None, None, None)]


def rows_of(texts: list[str | None], source: str = "site", lang: str = "en") -> list[tuple]:
    return [(i, text, lang, source, len(text or ""), None, None, None, None) for i, text in enumerate(texts)]
