"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds all substrings of a labelled
sample.  A text is parsed from left to right into the longest phrases that
occur in the sample; text in the sample's language needs few, long phrases.
The phrase count is normalised to an entropy estimate (phrases times the log
of the sample size, per byte) and the language with the lowest one wins.

Texts are lower-cased and read as UTF-8 bytes, every ASCII character but
letters as a space.  Phrases end at borders of 1024-byte blocks, so that a batch parses all
its blocks side by side in a few array operations per step.

Defined cases: a NULL text and a text without letters give ``und`` and score
0; with a single learned language every other text gets it with score 1, and
with none ``und``.  Ties go to the language that sorts first.
"""

from __future__ import annotations

import functools

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.documents import learnable, map_arrow, read_table, release_with, texts

BLOCK = 1024
ROOT = 1
LETTER = regex.compile(r"\p{L}")
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def normalised(text: str) -> bytes:
    return text.lower().encode().translate(SPACED)


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions per state of the minimal automaton of all substrings.

    State 0 is unused and state ``ROOT`` is the empty string.
    """
    step: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], ROOT
    for symbol in data:
        new = len(step)
        step.append({})
        link.append(ROOT)
        length.append(length[last] + 1)
        at = last
        while at and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                split = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = split
                while at and step[at].get(symbol) == target:
                    step[at][symbol] = split
                    at = link[at]
        last = new
    return step


class CrossParser:
    """Counts phrases of texts against the samples of several languages."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.langs = [lang for lang, _ in samples]
        self.cost = np.array([np.log2(max(len(sample), 2)) for _, sample in samples])
        known = sorted(set(b"".join(sample for _, sample in samples)))
        self.width = len(known) + 1  # symbol 0 stands for bytes that no sample has
        self.symbol = np.zeros(256, np.uint8)
        self.symbol[known] = np.arange(1, self.width)
        moves, first, base = [], np.zeros((len(samples), self.width), np.int32), 0
        for k, (_, sample) in enumerate(samples):
            step = suffix_automaton(sample)
            table = np.zeros((len(step), self.width), np.int32)
            for state, out in enumerate(step):
                if out:
                    table[state, self.symbol[list(out)]] = list(out.values())
            table = np.where(table > 0, (table + base) * self.width, 0).astype(np.int32)
            # A byte that starts no phrase is one of its own: unused state 0 leads nowhere.
            first[k] = np.where(table[ROOT] > 0, table[ROOT], base * self.width)
            moves.append(table)
            base += len(step)
        self.moves, self.first = np.concatenate(moves).ravel(), first

    def phrases(self, data: list[bytes]) -> np.ndarray:
        """Phrases per text and language."""
        flat = self.symbol[np.frombuffer(b"".join(data), np.uint8)].astype(np.int32)
        sizes = np.array([len(d) for d in data], np.int64)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(data)), blocks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = np.repeat(np.cumsum(sizes) - sizes, blocks) + place * BLOCK
        length = np.minimum(sizes[owner] - place * BLOCK, BLOCK)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than each step
        counts = np.zeros((len(self.langs), len(owner)), np.int32)
        state = None
        for step in range(BLOCK):
            n = active[step]
            if not n:
                break
            symbols = flat[start[:n] + step]
            begin = self.first[:, symbols]
            if state is None:
                state = begin
                counts += 1
                continue
            state = state[:, :n]
            follow = self.moves[state + symbols]
            ended = follow == 0
            counts[:, :n] += ended
            state = np.where(ended, begin, follow)
        return np.stack([np.bincount(owner, weights=c, minlength=len(data)) for c in counts], axis=1)

    def predict(self, batch: list[str]) -> tuple[list[str], list[float]]:
        data = [normalised(text) for text in batch]
        sizes = np.array([max(len(d), 1) for d in data])
        entropy = self.phrases(data) * self.cost / sizes[:, None]
        best = np.argmin(entropy, axis=1)
        ordered = np.sort(entropy, axis=1)
        score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if len(self.langs) > 1 else np.ones(len(batch))
        named = [bool(LETTER.search(text)) for text in batch]
        return ([self.langs[b] if ok else "und" for b, ok in zip(best, named)],
                [float(min(max(s, 0), 1)) if ok else 0.0 for s, ok in zip(score, named)])


@functools.lru_cache(maxsize=1)
def parser_of(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """One parser per Python worker, kept between tasks of the same work."""
    release_with(parser_of.cache_clear)
    return CrossParser(samples)


def language_samples(docs: DataFrame, rows: int = 40, chars: int = 4000) -> tuple[tuple[str, bytes], ...]:
    """Labelled text per language: at most ``rows`` whole texts.

    Rows are drawn by a hash of ``doc_id``, those longer than ``chars`` only where
    there are too few others.  The ranking runs within each language and keeps
    ``rows`` rows per task before anything is shuffled.
    """
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy(
        F.length("text") > chars, F.xxhash64("doc_id"), "doc_id", "text"))
    sample = (docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "doc_id", "text")
              .withColumn("drawn", drawn).where(F.col("drawn") <= rows)
              .groupBy("lang").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")))
    return tuple((r["lang"], normalised(r["text"])) for r in sample.orderBy("lang").collect())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the margin over the runner-up (0 to 1)."""
    def work(batch):
        found = texts(batch)
        if not samples:
            return [["und"] * len(found), [0.0] * len(found)]
        return list(parser_of(samples).predict(found))

    return map_arrow(docs, docs.columns, "lang_pred string, score double", work)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    samples = language_samples(docs.where(learnable()))
    return (identify_languages(docs.select("doc_id", "text"), samples)
            .select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score"))
