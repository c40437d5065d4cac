"""Small tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "the of and to in that was for with river stone cloud paper green window letter morning silver garden".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


#: doc_id and text, with null and empty texts, copies, near copies, ties, odd white space and one long text.
TEXTS = [
    (1, "One short text."),
    (2, None),
    (3, ""),
    (4, "One short text."),
    (5, "one short text."),
    (6, "  \n\t "),
    (7, prose(1, 120)),
    (8, prose(1, 119) + " other"),
    (9, prose(1, 120)),
    (10, "É́ ﬁne… 你好　世界 \x1c\x85 don't 's 123 <|endoftext|>"),
    (11, prose(2, 30_000)),
    (12, "x" * 5000),
    (13, "aaaa aaaaaaa  bab\n\n bab "),
    (14, prose(3, 4)),
]

#: Columns that documents may also have, under names that operators use inside.
CLASHING = ("fingerprint", "size", "node", "component", "same", "twin", "text_sha256", "grade", "packing_group")


def documents(spark, rows=TEXTS):
    data = [(i, text, "en", "web", len(text or ""), *range(len(CLASHING))) for i, text in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{name} int" for name in CLASHING)
    return spark.createDataFrame(data, schema)
