"""License notices in texts: fixed phrases, and an exact set-similarity join.

Every document is compared with a list of notice templates.  A notice stands
where so many words in a row as twice the template's length hold at least a set
share of its different words (containment); line breaks do not matter.  The
join finds all such places without comparing all: texts are cut into
overlapping blocks of words, so that each place lies within one; words are
ordered from rare to frequent over the whole corpus, and a template can only
match blocks that hold one of its first words in that order (prefix filter),
enough of its words at all (length filter), and enough of them from the shared
word on (positional filter).  Candidates are then counted exactly.

Everything runs as built-in Spark expressions.  Templates are constants of
the library, so their words are small literals.

Defined cases: NULL texts count as empty; empty texts have no words, no
labels and score 0; repeated rows are scanned each on their own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import read_table

# Everything in ASCII but digits and letters separates words.
SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution international license"),
    ("no-warranty", "the software is provided as is without warranty of any kind express or implied"),
]
# Words that tell one license from another; a notice must hold those of its template.
NAMES = {"apache", "mit", "gnu", "bsd", "mozilla", "creative", "commons", "attribution"}


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per ``doc_id``: ``n_words`` and where the phrases stand: ``n_base``, ``first_word``,
    ``last_word`` (word numbers from 0) and their labels in ``base_labels``."""
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SEPARATOR}]+", " "))
    padded = docs.select("doc_id", F.concat(F.lit(" "), plain, F.lit(" ")).alias("_padded"))
    n_words = F.greatest(spaces(F.col("_padded")) - 1, F.lit(0))
    n_words = F.when(F.col("_padded") == "  ", 0).otherwise(n_words)
    # Cutting at the space before each place keeps places that overlap.
    # (?i) ignores case for A-Z alone.
    parts = [F.when(F.col("_padded").rlike(f"(?i) {phrase} "),
                    F.split("_padded", f"(?i) (?={phrase} )")).alias(f"_parts{i}")
             for i, phrase in enumerate(phrases)]
    cut = padded.select("*", n_words.cast("long").alias("n_words"), *parts).drop("_padded")
    cols = [F.col(f"_parts{i}") for i in range(len(phrases))]
    places = [F.coalesce(F.size(c) - 1, F.lit(0)) for c in cols]
    # The first part holds a space before each of its words.
    first = [F.when(c.isNotNull(), spaces(c[0])) for c in cols]
    last = [F.when(c.isNotNull(), F.col("n_words") - spaces(F.element_at(c, -1))) for c in cols]
    labels = F.array_compact(F.array(*[F.when(c.isNotNull(), label) for c, label in zip(cols, phrases.values())]))
    return cut.select(
        "doc_id", "n_words", reduce(Column.__add__, places).cast("long").alias("n_base"),
        F.least(*first, F.lit(None)).cast("long").alias("first_word"),
        F.greatest(*last, F.lit(None)).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base_labels"))


def plain_words(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.split(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), " ")


def word_blocks(docs: DataFrame, longest: int) -> DataFrame:
    """``(doc_id, block, text_words)``: any ``longest`` words in a row lie within one block."""
    step = 2 * longest
    last = F.greatest(F.ceil((F.size("_all") - longest) / step) - 1, F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("_all", i * step + 1, step + longest))
    return (docs.where("text IS NOT NULL").select("doc_id", plain_words(F.col("text")).alias("_all"))
            .select("doc_id", F.posexplode(blocks).alias("block", "text_words")))


def global_order(docs: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The templates' words by the number of documents that hold them, rare ones first."""
    words = sorted({word for _, text in templates for word in text.split()})
    held = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, words)), plain_words(F.col("text")))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def template_matches(docs: DataFrame, threshold: float = 0.8,
                     templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(doc_id, block, label, containment)`` for every block of words with a notice."""
    order = global_order(docs, templates)
    place = {word: i for i, word in enumerate(order)}
    index, known = [], []
    for number, (label, text) in enumerate(templates):
        words = sorted(set(text.split()), key=place.get)
        needed = math.ceil(threshold * len(words) - 1e-9)
        known.append((number, label, words, needed, 2 * len(text.split()), [word for word in words if word in NAMES]))
        index += [(word, number, at) for at, word in enumerate(words[:len(words) - needed + 1])]
    spark = docs.sparkSession
    prefixes = spark.createDataFrame(index, "word string, template int, at int")
    sets = spark.createDataFrame(known, "template int, label string, words array<string>, needed int, "
                                       "width int, names array<string>")
    prefixes = F.broadcast(prefixes.join(F.broadcast(sets), "template"))
    least = min(needed for _, _, _, needed, _, _ in known)
    longest = max(width for *_, width, _ in known)
    blocks = (word_blocks(docs, longest)
              .select("*", F.array_intersect(F.array(*map(F.lit, order)), "text_words").alias("held"))
              .where(F.size("held") >= least))
    own, theirs = F.size("held") - F.col("from"), F.size("words") - F.col("at")
    found = (blocks.select("*", F.posexplode("held").alias("from", "word")).join(prefixes, "word")
             .where((F.size("held") >= F.col("needed"))
                    & (F.least(own, theirs) + F.least("from", "at") >= F.col("needed")))
             .withColumn("shared", F.array_intersect("held", "words"))
             # Of a pair's shared words only the first one reports it.
             .where((F.size("shared") >= F.col("needed")) & (F.col("shared")[0] == F.col("word"))
                    & (F.size(F.array_intersect("names", "shared")) == F.size("names"))))

    def held_from(start: Column) -> Column:
        here = F.array_intersect("words", F.slice("text_words", start, F.col("width")))
        return F.when(F.size(F.array_except("names", here)) == 0, F.size(here)).otherwise(0)

    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("text_words")), held_from))
    return (found.withColumn("most", best).where("most >= needed")
            .select("doc_id", "block", "label", (F.col("most") / F.size("words")).alias("containment")).distinct())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document.

    ``score`` is 1 where a fixed phrase stands, else the best containment.
    """
    # Id and text together name a row, also where ids are missing or repeated.
    docs = read_table(spark, folder, "documents").select(
        F.struct("doc_id", F.xxhash64("text").alias("content")).alias("doc_id"), "text")
    found = (template_matches(docs).groupBy("doc_id")
             .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    base = phrase_places(docs)
    return base.join(found, "doc_id", "left").select(
        "doc_id.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(
            "base_labels", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
