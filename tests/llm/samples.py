"""Small made-up documents for the tests, with repeats, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot int, spans string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Invented texts: new ones, exact copies, copies with a few changed words, and odd values."""
    random.seed(seed)
    words = ["".join(random.choices("abcdeéß", k=random.randint(1, 7))) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "A b c D", "x " * 400, "né" * 500, "\u0000 <|endoftext|> 's 12",
             "same line\n" * 60, "don't  stop\r\n\r\n   now "]
    while len(texts) < n:
        old = random.choice(texts) or ""
        if random.random() < 0.5 and len(old.split()) > 20:
            changed = old.split()
            for _ in range(random.randint(0, 3)):
                changed[random.randrange(len(changed))] = random.choice(words)
            texts.append(" ".join(changed))
        else:
            texts.append(" ".join(random.choices(words, k=random.randint(1, 160))).capitalize())
    return [(i * 3, text, random.choice(["en", "fr", None]), random.choice(["a", "b", "b", "b", None]),
             len(text or ""), i, None) for i, text in enumerate(texts)]
