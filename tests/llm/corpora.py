"""Small corpora that the tests build."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, lang string, kept string, key int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def odd_rows() -> list[tuple]:
    """Texts made up for the tests: null and empty ones, copies, a row given
    twice, near copies, a very long word and wide characters, with extra
    columns whose names the operators use themselves."""
    base = prose(1, 300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [
        None, "", " \t\n", "one two", base, base.replace(" ", "\n"), " ".join(near), prose(2, 80), prose(3, 40) + " " + base[:900],
        "x" * 50_000, "größer　weiß 🙂 ﬁn é " * 30, "Ab!! " * 100, base,
    ]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "k", i) for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, prose(2, 80), None, None, None, None)]
