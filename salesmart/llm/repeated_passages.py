"""Removes long passages that an earlier document already holds.

Word sequences form a de Bruijn graph whose edges are runs of ``KMER`` words.
The smallest edge within every window of ``WINDOW`` words, by hash, is its
anchor: equal windows have equal anchors wherever they stand, and neighbouring
windows mostly share one.  Such windows form a path.

1. Anchors are counted over all documents; the rest happens only where an anchor
   is found in several.
2. The coordinates of those places lead back to the texts, where the words of
   the whole path are read and digested: a repeated anchor alone proves nothing.
3. Joins bring equal paths together.  Where all paths through an anchor are equal
   the graph does not branch, and the path is judged as one; where they differ,
   each of its windows is judged on its own.

A window is repeated if a document with a smaller ``doc_id`` holds it too.  Keys
that many documents share are joined apart from the others.

Defined cases: NULL and empty texts, and those shorter than a window, lose
nothing.  Documents without ``doc_id`` come neither before nor after others, so
they lose nothing and nothing is removed because of them.  Rows with equal
``doc_id`` do not remove each other's passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import ROWS, map_arrow, read_table
from salesmart.session import checkpoint_dir

WINDOW = 50
KMER = 10
HOT_KEYS = 100
HELD_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, remembered for words met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # bytes split at ASCII white space only


def sliding(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``size`` values, from overlapping runs of half the length."""
    held = 1
    while held < size:
        step = min(held, size - held)
        values = join(values[:-step], values[step:]) if len(values) > step else values[:0]
        held += step
    return values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


class Paths:
    """The windows of a batch of texts, grouped into paths of one anchor."""

    def __init__(self, texts: list[str | None], hashes: WordHashes):
        split = list(map(words_of, texts))
        self.words = [word for words in split for word in words]
        self.ends = np.cumsum([len(words) for words in split], dtype=np.int64)
        self.begins = self.ends - [len(words) for words in split]
        self.hashed = np.fromiter(map(hashes.__getitem__, self.words), np.uint64, len(self.words))
        least = sliding(sliding(self.hashed, KMER, mixed), WINDOW - KMER + 1, np.minimum)
        whole = np.concatenate([np.arange(b, max(e - WINDOW + 1, b)) for b, e in zip(self.begins, self.ends)] or [[]])
        whole = whole.astype(np.int64)  # windows that lie in one text
        anchors = least[whole]
        new = np.ones(len(whole), bool)
        new[1:] = (np.diff(whole) != 1) | (anchors[1:] != anchors[:-1])
        first = np.flatnonzero(new)
        self.start = whole[first]
        self.size = np.diff(np.append(first, len(whole)))  # in windows
        self.anchor = anchors[first].view(np.int64)
        self.text = np.searchsorted(self.ends, self.start, side="right")

    def digest(self, path: int) -> bytes:
        start = self.start[path]
        return xxhash.xxh3_128_digest(b" ".join(self.words[start:start + self.size[path] + WINDOW - 1]))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/passages-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, keys: list[str], where: Column, *measures: Column) -> DataFrame:
    """``rows`` with the ``measures`` of their group, for groups that fulfil ``where``.

    The ``HOT_KEYS`` largest groups are joined by a broadcast of just those, so
    no other group can hold a large share of the rows that are shuffled.
    """
    groups = written(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"), *measures).where(where))
    hot = F.broadcast(groups.orderBy(F.desc("members"), *keys).limit(HOT_KEYS))
    rest = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(groups, keys)).drop("members")


def anchors_of(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, copy, text)`` as ``doc_id, copy`` and the ``anchors`` and ``starts`` of its paths."""
    hashes = WordHashes()

    def work(batch: pa.RecordBatch) -> list:
        paths = Paths(batch.column("text").to_pylist(), hashes)
        counts = np.bincount(paths.text, minlength=batch.num_rows)
        return [lists(paths.anchor, counts), lists((paths.start - paths.begins[paths.text]).astype(np.int32), counts)]

    return map_arrow(docs, ["doc_id", "copy"], "anchors array<long>, starts array<int>", work)


def paths_at(places: DataFrame) -> DataFrame:
    """The paths of ``places(doc_id, copy, text, starts)`` that begin at ``starts``, one row each."""
    hashes = WordHashes()
    doc_id = places.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            paths = Paths(batch.column("text").to_pylist(), hashes)
            wanted = batch.column("starts")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            found = np.flatnonzero(np.isin(paths.start, wanted.flatten().to_numpy() + paths.begins[owner]))
            windows = sliding(paths.hashed, WINDOW, mixed).view(np.int64)
            size, owner = paths.size[found], paths.text[found]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), batch.column("copy").take(pa.array(owner)),
                pa.array((paths.start[found] - paths.begins[owner]).astype(np.int32)), pa.array(paths.anchor[found]),
                pa.array(map(paths.digest, found), pa.binary()),
                lists(windows[np.repeat(paths.start[found], size) + within], size)],
                ["doc_id", "copy", "start", "anchor", "path", "windows"])

    return places.mapInArrow(
        run, f"doc_id {doc_id}, copy long, start int, anchor long, path binary, windows array<long>")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, spans``: the word ranges of ``docs(doc_id, copy, text)`` that an earlier document holds."""
    several = F.col("first_doc") != F.col("last_doc")
    owners = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")

    found = written(anchors_of(docs.where("doc_id IS NOT NULL"))).select(
        "doc_id", "copy", F.explode(F.arrays_zip("anchors", "starts")).alias("at")).select("doc_id", "copy", "at.*")
    places = (join_groups(found.withColumnsRenamed({"anchors": "anchor", "starts": "start"}), ["anchor"], several, *owners)
              .groupBy("doc_id", "copy").agg(F.collect_set("start").alias("starts")))
    paths = written(paths_at(docs.join(places, ["doc_id", "copy"])))

    # One row per different path, with the first document that holds it.
    different = written(paths.groupBy("path", "anchor").agg(
        F.min("doc_id").alias("doc_id"), F.first("windows").alias("windows")))
    branching = join_groups(different, ["anchor"], F.col("members") > 1)
    windows = written(branching.select("path", "anchor", "doc_id", F.posexplode("windows").alias("at", "window")))
    opened = (join_groups(windows, ["anchor", "window"], several, *owners)
              .where("first_doc < doc_id").select("path", "doc_id", "at"))

    # A path is repeated as a whole outside its first document; there, only some windows may be.
    places = paths.select("doc_id", "copy", "path", "start", F.size("windows").alias("size"))
    whole = join_groups(places, ["path"], several, *owners).where("first_doc < doc_id")
    single = places.join(opened, ["path", "doc_id"]).withColumns({"start": F.col("start") + F.col("at"), "size": F.lit(1)})
    span = F.struct("start", (F.col("start") + F.col("size") + (WINDOW - 1)).alias("end"))
    return (whole.select("doc_id", "copy", span.alias("span")).union(single.select("doc_id", "copy", span.alias("span")))
            .groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``n_words``, ``n_removed`` and, as ``text``, the words left, joined by one space."""
    def work(batch: pa.RecordBatch) -> list:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words, kept, at = words_of(text), [], 0
            for span in spans or ():
                kept += words[at:span["start"]]
                at = max(at, span["end"])
            kept += words[at:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return list(zip(*out)) or [[]] * 3

    own = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    marked = own.join(repeated_spans(own), ["doc_id", "copy"], "left")
    return map_arrow(marked, ["doc_id"], "n_words long, n_removed long, text string", work)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal: words, words removed and a digest of those left."""
    return remove_repeated(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
