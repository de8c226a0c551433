"""Small documents that the tests make up, and readers of the test data."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, result string, bucket int"


def made_up(seed: int = 1, rows: int = 120) -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared passages, repeats within a text, odd characters, empty and null ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(200)]

    def words(n: int) -> list[str]:
        return [draw.choice(vocabulary) for _ in range(n)]

    passage, base = words(60), words(150)
    texts: list[str | None] = [None, "", " ", "\t\n", "a", "A b", "x " * 90, "Ünï ©ode\u2003wide\u00a0space \x1c end", "<|endoftext|> twice<|endoftext|>", "!!!" * 30]
    while len(texts) < rows:
        kind = draw.randrange(6)
        if kind == 0:
            texts.append(draw.choice(texts))
        elif kind == 1:
            near = list(base)
            for _ in range(draw.randint(1, 9)):
                near[draw.randrange(len(near))] = draw.choice(vocabulary)
            texts.append(" ".join(near))
        elif kind == 2:
            texts.append(" ".join(words(draw.randint(0, 80)) + passage + words(draw.randint(0, 80))))
        elif kind == 3:
            texts.append("  ".join(words(30) * 3) + "\n")
        else:
            texts.append(draw.choice([" ", "\n", "\t "]).join(words(draw.randint(1, 200))).capitalize())
    draw.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def frame(spark, docs, partitions: int = 5):
    """The documents with more columns, some named as operators name their own."""
    rows = [(i, t, "en", f"s{i % 3}" if i and i % 7 else None, None, "r", "x", 0) for i, t in docs]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def stored(spark, root: str) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
