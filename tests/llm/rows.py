"""Small invented documents with the oddities that the operators must bear."""

from __future__ import annotations

import random

DOC_TYPE = "doc_id long, text string, lang string, source string, n_chars long, words string, n string, key long, id string"


def invented_texts(n: int, seed: int = 1) -> list[str | None]:
    """Made-up texts: fresh ones, exact copies, near copies, shared passages, blanks, nulls and one very long text."""
    rng = random.Random(seed)
    vocabulary = [f"{rng.choice(['ka', 'Lo', 'mi', 'É', 'zu'])}{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts: list[str | None] = [None, "", " \t\n", "One", "two words"]
    while len(texts) < n:
        kind, words = rng.random(), rng.choices(vocabulary, k=rng.randint(1, 120))
        if kind < 0.2 and len(texts) > 6:
            texts.append(rng.choice(texts[5:]))
        elif kind < 0.4 and len(texts) > 6:
            near = rng.choice(texts[5:]).split(" ")
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
        elif kind < 0.6:
            texts.append(" ".join(words[:20]) + rng.choice(["\n", "  ", "\r\n"]) + passage + " " + " ".join(words[20:]))
        else:
            texts.append(" ".join(words))
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    return texts


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """A table of documents with extra columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, text, ["en", "fr", None][k % 3], ["a", "b", None, "b"][k % 4], len(text or ""), "x", "y", 7, "z") for k, (i, text) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOC_TYPE).repartition(5)
