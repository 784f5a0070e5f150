"""Benchmark decontamination with a suffix automaton of all test items.

Items and documents are lower-cased (A-Z) and cut into words of digits,
letters and non-ASCII characters.  One automaton holds every run of words of
every item; each document streams through it and the automaton reports, at
each word, the longest run ending there that some item contains.  Runs of at
least ten words, and whole items shorter than that, are hits.

Test items are a published, bounded set: the automaton is built once per
Python worker from their words, and item sets over ``MAX_ITEM_WORDS`` words
are matched in several passes of bounded size.

Defined cases: NULL or empty texts and items have no words and never match;
items with equal text are all reported, repeated item ids once, and items
without an id are matched but not reported.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import change_documents, map_arrow, read_table, release_with, stored

WINDOW = 10
MAX_ITEM_WORDS = 2_000_000
# Lower case for A-Z, and a space for every ASCII byte that is in no word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


@dataclass
class Match:
    """What one text shares with the items."""

    n_words: int = 0
    n_hit: int = 0
    longest: int = 0
    items: set[str] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)  # word ranges, end exclusive


class ItemAutomaton:
    """Suffix automaton over the words of all items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...]):
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words_of(text)])
                     for item, text in items]
        last = 0
        for number, (_, sequence) in enumerate(sequences):
            for symbol in sequence:
                last = self.extend(last, symbol)
            last = self.extend(last, -1 - number)  # a border that no text contains
        # Windows of items end in these states: state -> [(length, items)].
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, sequence in sequences:
            size = min(len(sequence), WINDOW)
            state = 0
            for at, symbol in enumerate(sequence):
                state = self.step[state][symbol]
                while self.length[self.link[state]] >= size > 0 and state:
                    state = self.link[state]
                if at + 1 >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        # The nearest state with windows at or above each state, along the links.
        self.marked = [-1] * len(self.step)
        for state in sorted(range(len(self.step)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.windows else self.marked[self.link[state]] if state else -1

    def extend(self, last: int, symbol: int) -> int:
        step, link, length = self.step, self.link, self.length
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                split = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = split
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = split
                    at = link[at]
        return new

    def match(self, text: str) -> Match:
        words = words_of(text)
        found = Match(len(words))
        step, link, length, marked = self.step, self.link, self.length, self.marked
        state = size = 0
        seen: set[tuple[int, int]] = set()
        for at, symbol in enumerate(map(self.vocabulary.get, words), 1):
            if symbol is None:
                state = size = 0
                continue
            while symbol not in step[state]:
                state = link[state]
                if state < 0:
                    state = size = 0
                    break
                size = length[state]
            else:
                state = step[state][symbol]
                size += 1
                if marked[state] >= 0:
                    self.record(found, seen, at, state, size)
        found.n_hit = sum(end - start for start, end in found.spans)
        return found

    def record(self, found: Match, seen: set[tuple[int, int]], at: int, state: int, size: int) -> None:
        """Notes the item windows that end at word ``at``."""
        covered = 0
        if size >= WINDOW:
            covered = size
        mark = self.marked[state]
        while mark >= 0:
            for window, items in self.windows[mark].items():
                if window <= size:
                    covered = max(covered, window)
                    if (mark, window) not in seen:
                        seen.add((mark, window))
                        found.items |= items
            mark = self.marked[self.link[mark]] if mark else -1
        if covered:
            found.longest = max(found.longest, covered)
            start = at - covered
            while found.spans and found.spans[-1][1] >= start:
                start = min(start, found.spans.pop()[0])
            found.spans.append((start, at))


@functools.lru_cache(maxsize=1)
def automaton_of(items: tuple[tuple[str | None, str], ...]) -> ItemAutomaton:
    """One automaton per Python worker, kept between tasks of the same work."""
    release_with(automaton_of.cache_clear)
    return ItemAutomaton(items)


def item_groups(items: DataFrame, max_words: int = MAX_ITEM_WORDS) -> list[tuple[tuple[str | None, str], ...]]:
    """The items in groups of at most ``max_words`` words, each small enough for one automaton."""
    groups, used = [[]], 0
    for row in (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
                .where("text IS NOT NULL").distinct()
                .orderBy("item_id", "text").toLocalIterator()):
        size = len(words_of(row["text"]))
        if size and used + size > max_words and groups[-1]:
            groups.append([])
            used = 0
        if size:
            groups[-1].append((row["item_id"], row["text"]))
            used += size
    return [tuple(group) for group in groups]


def cut_spans(text: str | None, spans: list[dict[str, int]]) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not spans:
        return text
    places = [word.span() for word in WORD.finditer(text)]
    pieces, at = [], 0
    for span in spans:
        pieces.append(text[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join([*pieces, text[at:]])


def match_items(docs: DataFrame, items: DataFrame, max_words: int = MAX_ITEM_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` plus ``n_words``, the hit ``spans`` (word ranges) and ``item_ids`` found.

    Items without an id are matched too but not named.  ``cut`` also removes the
    spans from ``text`` and counts ``n_chars`` anew.
    """
    groups = item_groups(items, max_words)
    found = docs
    for number, group in enumerate(groups):
        cutting = cut and number == len(groups) - 1

        def work(batch, group=group, first=number == 0, cutting=cutting):
            automaton, out = automaton_of(group), []
            before = [((), ())] * batch.num_rows if first else zip(
                batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())
            for text, (spans, ids) in zip(batch.column("text").to_pylist(), before):
                match = automaton.match(text or "")
                merged: list[tuple[int, int]] = []
                for start, end in sorted([*match.spans, *((s["start"], s["end"]) for s in spans)]):
                    if merged and start <= merged[-1][1]:
                        merged[-1] = merged[-1][0], max(end, merged[-1][1])
                    else:
                        merged.append((start, end))
                hit = [{"start": s, "end": e} for s, e in merged]
                row = match.n_words, hit, sorted(match.items.union(ids) - {None})
                if cutting:
                    left = cut_spans(text, hit)
                    row += left, None if left is None else len(left)
                out.append(row)
            return list(zip(*out)) or [[]] * (5 if cutting else 3)

        found = map_arrow(found, found.columns, "n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>"
                          + ", text string, n_chars long" * cutting, work)
        if len(groups) > 1:
            found = stored(found)
    return found


def hit_words() -> Column:
    return F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"])


def remove_items(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with the items.

    A document is dropped when more than ``max_coverage`` of its words are hit.
    """
    def change(own):
        return match_items(own, items, cut=True).where(hit_words() <= max_coverage * F.col("n_words"))

    return change_documents(docs, change)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = match_items(docs, read_table(spark, folder, "benchmark")).drop("text")
    hit = hit_words()
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
