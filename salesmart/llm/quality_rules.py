"""Quality rules: repeated text, symbols, and lines that a whole site repeats.

Each line is normalised (lower case, single spaces, every digit as 0) and
hashed.  A line found in a set number of a host's documents is boilerplate: it
is cut from the text, and a document that loses most of its words that way is
rejected.  Copies of a text count as one document, also those with a few words
changed, so a page that was crawled a thousand times is not taken for
boilerplate.  Near copies share at least 0.8 of their three-word shingles;
different pages stay well below that even where most of their words are
boilerplate.  Which texts are near copies follows from the texts alone, not
from how rows are dealt to tasks.

Defined cases: a NULL or empty text has no words and fails the base rules;
documents without a source share one host; repeated rows keep their own rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast
from salesmart.llm.components import connected_components
from salesmart.llm.documents import change_documents, map_arrow, read_table, start_work, stored, texts

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
# Odd 64-bit multipliers, one per place in a window.
PLACES = (np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
# Lines of fewer words are short.
SHORT_LINE = 3
# Texts that must hold a line before it can be boilerplate in a small host.
FEW_DOCUMENTS = 3
SHINGLE = 3
# Share of shingles that makes two texts near copies.
SIMILAR = 0.8
# Hashes that stand for a text when it is compared with others.
SKETCH = 128
# Texts meet for comparison where one of BANDS keys is equal; each key joins MINIMA smallest hashes.
BANDS, MINIMA = 8, 3
ORDERS = np.random.default_rng(9).integers(1, 2**63, (BANDS, MINIMA, 1), dtype=np.uint64) | np.uint64(1)


def host() -> Column:
    return F.coalesce("source", F.lit(""))


def content() -> Column:
    """Equal for equal texts."""
    return F.xxhash64("text")


def line_hashes(text: str) -> list[int | None]:
    """One signed hash for each line of ``text``; None for a line without words."""
    lines = text.lower().encode().translate(DIGITS_AS_ZERO).split(b"\n")
    return [xxhash.xxh64_intdigest(b" ".join(words)) - 2**63 if (words := line.split()) else None
            for line in lines]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for place, factor in enumerate(PLACES):
        windows += ids[place:place + n] * factor
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not repeated.size:
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def sketch(text: str) -> bytes:
    """The smallest hashes of a text's three-word shingles, digits as 0, in order."""
    words = text.lower().encode().translate(DIGITS_AS_ZERO).split()
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - SHINGLE + 1, min(len(words), 1))
    shingles = np.zeros(n, np.uint64)
    for place, factor in enumerate(PLACES[:min(SHINGLE, len(words))]):
        shingles += ids[place:place + n] * factor
    return np.unique((shingles >> np.uint64(32)).astype(np.uint32))[:SKETCH].tobytes()


def near_copies(a: bytes, b: bytes) -> bool:
    """Whether two texts share enough of their shingles, judged by their sketches."""
    a, b = set(memoryview(a).cast("I")), set(memoryview(b).cast("I"))
    smallest = sorted(a | b)[:SKETCH]
    return sum(value in a and value in b for value in smallest) >= SIMILAR * len(smallest)


def meeting_keys(own: bytes) -> list[int]:
    """Keys of which near copies have at least one in common, but for about one pair in a thousand."""
    hashes = np.frombuffer(own, np.uint32).astype(np.uint64) + np.uint64(1)
    if not hashes.size:
        return []
    # The upper half of each product puts the hashes in another order.
    least = ((hashes * ORDERS) >> np.uint64(32)).min(axis=2)
    return [xxhash.xxh64_intdigest(row.tobytes(), band) - 2**63 for band, row in enumerate(least)]


def host_lines(docs: DataFrame) -> DataFrame:
    """``(host, content, line, short, sketch)`` for each different line of each document.

    ``short`` marks lines of under three words.  One row with a NULL line
    stands for the document itself and has its sketch.
    """
    def run(batches):
        start_work("host lines")
        for batch in batches:
            rows, lines, short, sketches = [], [], [], []
            for row, text in enumerate(texts(batch)):
                found = {None: False} | {key: len(line.split(None, SHORT_LINE)) < SHORT_LINE for key, line
                                         in zip(line_hashes(text), text.encode().split(b"\n")) if key is not None}
                rows += [row] * len(found)
                lines += found
                short += found.values()
                sketches += [sketch(text)] + [None] * (len(found) - 1)
            kept = batch.select(["host", "content"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(lines, pa.int64()), pa.array(short, pa.bool_()), pa.array(sketches, pa.binary())],
                ["host", "content", "line", "short", "sketch"])

    return (docs.select(host().alias("host"), content().alias("content"), "text")
            .mapInArrow(run, "host string, content long, line long, short boolean, sketch binary"))


def near_copy_groups(sketches: DataFrame) -> DataFrame:
    """``(content, root)`` for each text of ``sketches(content, sketch)`` that has near copies.

    Texts with an equal key are compared with the first text of that key, so
    a page crawled a million times costs a million comparisons, not pairs.
    """
    def keys(batch):
        return [[meeting_keys(own) for own in batch.column("sketch").to_pylist()]]

    def compare(batch):
        return [[near_copies(*pair) for pair in zip(*(batch.column(c).to_pylist() for c in ("sketch", "first_sketch")))]]

    keyed = stored(map_arrow(sketches, ["content"], "keys array<long>", keys)
                   .select("content", F.explode("keys").alias("key")))
    first = (keyed.groupBy("key").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    pairs = keyed.join(bounded_broadcast(stored(first)), "key").where("content != first").select("content", "first").distinct()
    firsts = sketches.select(F.col("content").alias("first"), F.col("sketch").alias("first_sketch"))
    compared = map_arrow(pairs.join(sketches, "content").join(firsts, "first"), ["content", "first"], "near boolean", compare)
    return (connected_components(compared.where("near").select(F.col("content").alias("a"), F.col("first").alias("b")))
            .select(F.col("node").alias("content"), "root"))


def boilerplate_lines(docs: DataFrame, max_share: float = 0.1, min_documents: int = 10) -> DataFrame:
    """``(host, content, lines)``: for each text that holds boilerplate, the hashes of those lines.

    A line is boilerplate when at least ``min_documents`` of the host's texts
    hold it, however large the host is; in a small host, more than
    ``max_share`` of the texts and at least three are enough.  Lines of one or
    two words recur by chance, so they need both ``min_documents`` and the
    share.  Near copies of each other count as one text.
    """
    lines = stored(host_lines(docs))
    few = min(FEW_DOCUMENTS, min_documents)
    counts = stored(lines.groupBy("host", "line", "short").agg(F.count_distinct("content").alias("documents"))
                    .where(F.col("line").isNull() | (F.col("documents") >= few)))
    hosts = counts.where("line IS NULL").select("host", F.col("documents").alias("of"))
    over_share = F.floor(max_share * F.col("of")) + 1
    needed = (F.when(F.col("short"), F.greatest(F.lit(min_documents), over_share))
              .otherwise(F.least(F.lit(min_documents), F.greatest(F.lit(few), over_share))))
    common = stored(counts.where("line IS NOT NULL").join(bounded_broadcast(hosts), "host")
                    .where(F.col("documents") >= needed)
                    .select("host", "line", F.least(needed, F.lit(min_documents)).alias("needed")))
    held = stored(lines.where("line IS NOT NULL").join(bounded_broadcast(common.drop("needed")), ["host", "line"])
                  .groupBy("host", "content").agg(F.collect_set("line").alias("lines")))
    sketches = stored(lines.where("line IS NULL").select("content", "sketch")
                      .join(held.select("content"), "content", "left_semi").dropDuplicates(["content"]))
    different = (held.join(near_copy_groups(sketches), "content", "left")
                 .select("host", F.coalesce("root", "content").alias("root"), F.explode("lines").alias("line"))
                 .groupBy("host", "line").agg(F.count_distinct("root").alias("different")))
    cut = stored(different.join(common, ["host", "line"]).where("different >= needed").select("host", "line"))
    return (held.select("host", "content", F.explode("lines").alias("line"))
            .join(bounded_broadcast(cut), ["host", "line"])
            .groupBy("host", "content").agg(F.collect_list("line").alias("lines")))


def apply_quality_rules(docs: DataFrame, max_share: float = 0.1, min_documents: int = 10,
                        max_removed_share: float = 0.5) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus measures and verdict.

    Measures are those of the text as it came: ``n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words``; ``n_removed_words`` were cut.
    ``base_failed`` marks texts under 20 words or with over 30 % of their
    words in repeated windows.  ``kept`` is false for those and for texts that
    lost more than ``max_removed_share`` of their words.
    """
    lines = bounded_broadcast(stored(boilerplate_lines(docs, max_share, min_documents)).select(
        F.col("host").alias("_host"), F.col("content").alias("_content"), F.col("lines").alias("_lines")))
    joined = docs.join(lines, (host() == F.col("_host")) & (content() == F.col("_content")), "left")

    def work(batch):
        out = []
        for text, cut in zip(batch.column("text").to_pylist(), batch.column("_lines").to_pylist()):
            measures = text_measures(text or "")
            clean, removed = text, 0
            if text and cut:
                cut = set(cut)
                pairs = list(zip(text.split("\n"), line_hashes(text)))
                removed = sum(len(line.encode().split()) for line, key in pairs if key in cut)
                if removed:
                    clean = "\n".join(line for line, key in pairs if key not in cut)
            n_words, repeated = measures[0], measures[-1]
            failed = n_words < 20 or 100 * repeated > 30 * n_words
            out.append((clean, *measures, removed, failed,
                        not failed and removed <= max_removed_share * n_words))
        return list(zip(*out)) or [[]] * 9

    return map_arrow(joined, docs.columns,
                     "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, n_removed_words long, base_failed boolean, kept boolean", work)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, without boilerplate lines."""
    return change_documents(docs, lambda own: apply_quality_rules(own).where("kept")
                            .withColumn("n_chars", F.length("text").cast("long")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")
