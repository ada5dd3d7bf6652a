"""Small made-up corpora for the tests."""

import random

KIND = "doc_id long, text string, source string, lang string, row string, size int"


def prose(seed: int, n: int, syllables: str = "ba ke lo mi ru ta ve zo shan dri pol quen") -> str:
    draw, parts = random.Random(seed), syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def documents(spark):
    """Prose with exact and near copies, a shared passage, null, empty and long texts, a
    repeated row, and columns named like the operators' own."""
    shared = prose(99, 60)
    texts = [prose(i, 40 + 7 * i) for i in range(20)]
    texts += [texts[3], texts[3].replace(" ", "\n ", 5), texts[5].rsplit(" ", 3)[0], texts[6] + " one more", None, "", "  \t",
              "word", "Word", "a b c", prose(50, 8000), f"{prose(51, 30)} {shared} {prose(52, 30)}", f"{prose(53, 50)} {shared}"]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "xx", "r", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], KIND)
