"""Spelling variants against a comparison of every pair of words.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm.spelling_variants import count_words, group_variants, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= 10 * n else None
        forms[word] = form and form[1]
        out[word] = [forms[word], None, n, len(others), form and -form[0]]
    for word, row in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        row[1] = root
    return {word: tuple(row) for word, row in out.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(600)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa"}
    counts = {word: draw.choice([2, 2, 3, 25, 30, 300, 3000]) for word in words}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_pairs(counts)


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Élanion élanion ÉLANION sevenths Sevenths-SEVENTHS short x"), (2, None), (3, ""), (3, "sevenths " * 5000),
            (None, "aéioubc×d")]
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, word string")
    expected = Counter(w for _, t in rows for w in re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 7)
    assert dict(count_words(docs, least=1).collect()) == expected
    assert {r["word"] for r in spelling_variants(docs).collect()} == {w for w, n in expected.items() if n > 1}
    assert spelling_variants(docs.limit(0)).count() == 0
