"""Made-up texts for the corpus tests: copies, near copies, shared passages, and odd rows."""

import random

SCHEMA = "doc_id long, text string, row string, n_words string"


def rows(seed=5, n=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiourstné", k=rng.randint(2, 7))) for _ in range(300)]
    write = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage = write(45)
    texts = []
    for i in range(n):
        lines = [write(rng.randint(3, 60)) for _ in range(rng.randint(1, 5))]
        if i % 6 == 0:
            lines.insert(0, f"{write(i % 4)} {passage} {write(2)}")
        texts.append("\n".join(lines))
    texts += texts[:8]  # copies
    for text in texts[10:25]:  # near copies
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "One", "two words", "\x0b\x1c   x", "Ünï ΑΣ <|endoftext|> é", write(6000), "ab " * 400]
    return [(i, text, "taken", None) for i, text in enumerate(texts)] + [(None, "row without an id", None, None)]


def frame(spark):
    return spark.createDataFrame(rows(), SCHEMA)
