"""Groups spelling variants by the permuterm rotations of their words.

A word is marked with a terminator and turned so that every letter comes last
once.  Two words that differ by one letter then have rotations that are equal up
to that letter: a replaced letter gives two rotations of one length, and a
missing letter gives one that is the whole beginning of the other.  Sorted
rotations therefore hold all words at one edit from each other in ranges of a
common beginning, and one scan finds them without comparing words in pairs.
A range holds one word per letter of the alphabet, so none can grow large.

A word's *form* is its most frequent near word, if that is ``ratio`` times as
frequent as the word itself; following forms leads to its *root*.

Defined cases: NULL and empty texts hold no words, an empty table gives no rows,
repeated documents count each time, and of near words that are equally frequent
the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.documents import stored, texts

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST = 7
END = "\0"  # marks the end of a word; sorts before every letter
HELD_WORDS = 300_000  # distinct words a task counts before it hands them on


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """``(word, n)``: words of ``text`` with A-Z in lower case, at least ``shortest`` long and ``least`` times found."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": list(found), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return batch

        for batch in batches:
            for text in texts(batch):
                # Bytes change only A-Z; text would change accented letters too.
                found.update(word for word in WORD.findall(text.encode().lower().decode()) if len(word) >= shortest)
                if len(found) >= HELD_WORDS:
                    yield counted()
        if found:
            yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def neighbours(words: list[tuple[str, str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """For rotations ``(rotation, word, n)`` that begin alike: a word, how many near words one range
    adds to it, and the most frequent of those with its count."""
    ranges: dict[str, list[tuple[int, str, str]]] = {}
    for rotation, word, n in words:
        ranges.setdefault(rotation, []).append((-n, word, ""))
        ranges.setdefault(rotation[:-1], []).append((-n, word, rotation[-1]))
    for shared, members in ranges.items():
        if len(members) > 1:
            members.sort()
            # A letter put into a run of itself gives the same word at every place of the run;
            # that pair counts only in the range where the letter stands first.
            inserted = any(not letter for *_, letter in members)
            again = inserted and any(letter == shared[-1] for *_, letter in members)
            for n, word, letter in members:
                best_n, best, _ = members[1] if members[0][1] == word else members[0]
                yield word, len(members) - 1 - (again and letter in ("", shared[-1])), -best_n, best


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``words(word, n)`` plus ``n_near`` and the most frequent near word, ``near`` with its count ``near_n``.

    Every word must have at least ``shortest`` letters: rotations meet in the
    task that their first ``shortest`` characters name, which all words of a
    range share.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held = None, []

        def found() -> pa.RecordBatch:
            columns = list(zip(*(row for group in done for row in neighbours(group)))) or [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])],
                ["word", "n_near", "near_n", "near"])

        for batch in batches:
            done = []
            for rotation, n in zip(batch.column("rotation").to_pylist(), batch.column("n").to_pylist()):
                if rotation[:shortest] != start:
                    done.append(held)
                    start, held = rotation[:shortest], []
                after, before = rotation.split(END)
                held.append((rotation, before + after, n))
            yield found()
        done = [held]
        yield found()

    places = F.sequence(F.lit(0), F.length("word"))
    rotations = words.select("n", F.explode(F.transform(places, lambda at: F.concat(
        F.substr("word", at + 1), F.lit(END), F.substr("word", F.lit(1), at)))).alias("rotation"))
    found = (rotations.repartition(F.substring("rotation", 1, shortest)).sortWithinPartitions("rotation")
             .mapInArrow(scan, "word string, n_near long, near_n long, near string"))
    alone = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("struct<less:bigint,near:string>").alias("best"))
    return (alone.unionByName(found.select(
                "word", F.lit(None).cast("bigint").alias("n"), "n_near",
                F.struct((-F.col("near_n")).alias("less"), "near").alias("best")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def group_variants(words: DataFrame, ratio: int = 10, shortest: int = SHORTEST) -> DataFrame:
    """``words(word, n)`` plus ``form``, ``root``, ``n_near`` and ``form_n``."""
    is_form = F.col("near_n") >= ratio * F.col("n")
    near = stored(near_words(words, shortest)
                  .withColumns({"form": F.when(is_form, F.col("near")), "form_n": F.when(is_form, F.col("near_n"))}))
    # Each form is at least ``ratio`` times as frequent as its word, so chains are short;
    # every round doubles the steps that a root is away.
    roots = stored(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(ahead, "root", "left"))
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            break
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` with their near words, forms and roots."""
    return group_variants(stored(count_words(docs)))
