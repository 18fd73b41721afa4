"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, digest string, row string"


def documents(seed: int = 7) -> list[tuple]:
    """Random prose with copies, near copies, odd texts, null columns and columns named like inner ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [prose(draw.randint(3, 120)) for _ in range(40)]
    texts += texts[:6] + [texts[0]]
    for text in texts[10:20]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    shared = prose(60)
    texts += [f"{prose(20)} {shared} {prose(20)}" for _ in range(3)]
    texts += [None, None, "", "   ", "\n", "one", "One", "ä ö", "a" * 450, "ab " * 4000, "!!!", "x\x00y"]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", None, "y") for i, t in enumerate(texts)]
