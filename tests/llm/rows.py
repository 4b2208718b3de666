"""Small made-up documents with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, row_key string"


def made_up_text(draw: random.Random, words: int) -> str:
    made = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(words)]
    return "".join(w + draw.choice([" ", " ", " ", " ", " ", "\n", " \t "]) for w in made)


def documents() -> list[tuple]:
    draw = random.Random(3)
    base = [made_up_text(draw, draw.choice([1, 2, 30, 80, 200])) for _ in range(60)]
    passage = made_up_text(draw, 70)
    texts = list(base)
    for text in base[:25]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts += [text, " ".join(words), text[:40] + passage + text[40:]]
    texts += ["", " \n ", None, None, "!? 12", "Ünï çødé ß " * 30, made_up_text(draw, 9000)]
    rows = [(i * 3, t, "xx" if i % 2 else None, f"s{i % 4}" if i % 9 else None, "k", "z", "r") for i, t in enumerate(texts)]
    return rows + rows[5:8] + [(None, texts[0], None, None, "k", "z", "r"), (6, "same id, other text", None, "s1", "k", "z", "r")]


def table(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
