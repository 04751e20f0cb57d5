"""Made-up documents for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def corpus() -> list[tuple]:
    base, passage = prose(1, 120), prose(2, 80)
    near = base.split()
    near[60] = "changed"
    texts = {
        5: base, 9: base.upper(), 12: " ".join(near), 3: "", 4: None, 6: " \n\t ", 7: "one two", 8: "One  two", 10: "ééé x " + prose(3, 60),
        20: prose(4, 50) + " " + passage + " " + prose(5, 50), 21: prose(6, 70) + " " + passage, 22: passage, 23: passage,
        30: "ab " * 400, 31: "\n".join([prose(7, 9)] * 30), 32: "x" * 3000,
    }
    rows = [(i, t, None if i % 3 == 0 else "en", "hot" if i % 2 else None, len(t or "")) for i, t in texts.items()]
    return rows + [rows[0], (None, base, "en", "hot", 0), (None, None, None, None, None)]
