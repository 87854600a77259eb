"""Made-up texts for the tests of the text operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
#: Invented syllables per invented language.
SYLLABLES = {"aa": ["ka", "mo", "ti", "re"], "bb": ["schu", "gel", "wirf", "ond"], "cc": ["дом", "лес", "вод", "мир"]}


def words(rng: random.Random, n: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(n))


def documents(spark, rows: list[tuple]):
    """Rows of (doc_id, text) or (doc_id, text, lang) as a documents table."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, "made up", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCS)
