"""Removal of repeated passages against a search of every window.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

from salesmart.llm.repeated_passages import remove_repeated

WINDOW = 50


def by_search(rows):
    split = [(doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - WINDOW + 1):
            if doc_id is not None:
                window = tuple(words[at:at + WINDOW])
                first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = {i for at in range(len(words) - WINDOW + 1) if doc_id is not None
                and first[tuple(words[at:at + WINDOW])] < doc_id for i in range(at, at + WINDOW)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "n") for row in rows], "doc_id long, text string, spans string")
    order = lambda found: sorted(found, key=repr)
    assert order(map(tuple, remove_repeated(docs).collect())) == order(by_search(rows))


def test_removal_matches_a_search_of_every_window(spark):
    draw = random.Random(11)
    prose = lambda n, words=5000: [f"w{draw.randrange(words)}" for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 120, 400)]
    rows = []
    for i in range(120):
        words = prose(draw.choice([0, 3, 60, 200]))
        for passage in draw.choices(shared, k=draw.randrange(4)):
            passage = passage[draw.randrange(20):]
            if draw.random() < 0.4:
                passage = passage.copy()
                passage[draw.randrange(len(passage))] = "changed"
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((draw.randrange(1000), draw.choice([" ", "\n", " \t "]).join(words)))
    rows += rows[:5]
    check(spark, rows)


def test_odd_texts(spark):
    long = " ".join(f"é{i % 977}" for i in range(60_000))
    rows = [(1, None), (2, ""), (None, "a b " * 40), (3, "a b " * 40), (4, "b a " * 300), (4, "a b " * 30), (5, "a\xa0b\x1c " * 60),
            (6, "a\xa0b\x1c " * 55), (7, long), (8, long), (9, "x " + long[:3000]), (None, long[:900])]
    check(spark, rows)
    check(spark, [])
