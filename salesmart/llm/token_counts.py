"""Token counts that follow edits without encoding the whole text again.

A document is kept as a segment tree.  Its leaves hold short runs of
pre-tokens with their text and token count; every node knows the characters
and tokens below it.  ``build_trees`` encodes each text once; its result is
meant to be stored.  ``edit_trees`` takes stored trees: an edit finds its leaf
from the character sums, encodes the leaves it touches and as much of their
surroundings as can change with them, and updates the sums on the way up.  It
returns the changed trees, which the next call takes.

Edits are applied in order; places are code points in the text as edited so
far, and places outside the text stand for its nearest end.

Defined cases: NULL texts and NULL replacements count as empty, NULL places as
0; a document without edits keeps its count; repeated rows have their own trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.llm.byte_bpe import INNER_SPACE, BytePairEncoder, encoder_of
from salesmart.llm.documents import map_arrow, texts

LEAF = 64  # pre-tokens per leaf at first
LEAVES = "leaves array<struct<text:string,tokens:int>>"


def leaves_of(encoder: BytePairEncoder, text: str) -> list[tuple[str, int]]:
    """The text cut into runs of whole pre-tokens, each with its number of tokens."""
    if INNER_SPACE.search(text):
        parts = encoder.split.findall(text)
        packed = list(map(encoder.piece_ids, parts))
    else:  # no pre-token crosses the border before a space
        parts = text.split(" ")
        packed = [b"".join(map(encoder.piece_ids, encoder.split.findall(parts[0]))),
                  *map(encoder.words.__getitem__, parts[1:])]
        parts[1:] = [" " + word for word in parts[1:]]
    return [("".join(parts[at:at + LEAF]), sum(map(len, packed[at:at + LEAF])) // 4)
            for at in range(0, len(parts), LEAF)]


class TokenTree:
    """Token sums over the leaves of one text."""

    def __init__(self, encoder: BytePairEncoder, leaves: list[tuple[str, int]]):
        self.encoder = encoder
        self.encoded = 0  # characters encoded by edits
        self.grow(leaves)

    def grow(self, leaves: list[tuple[str, int]]) -> None:
        """Builds the sums over ``leaves``; encodes nothing."""
        leaves = leaves or [("", 0)]
        self.leaves = [text for text, _ in leaves]
        self.size = 1 << (len(leaves) - 1).bit_length()
        unused = [0] * (self.size - len(leaves))
        self.chars = [0] * self.size + [len(text) for text, _ in leaves] + unused
        self.tokens = [0] * self.size + [tokens for _, tokens in leaves] + unused
        for node in range(self.size - 1, 0, -1):
            self.add_up(node)

    def stored(self) -> list[tuple[str, int]]:
        """The leaves that hold text, with their token counts."""
        return [(text, tokens) for text, tokens in zip(self.leaves, self.tokens[self.size:]) if text]

    def count(self, pieces: list[str]) -> int:
        return sum(len(self.encoder.piece_ids(piece)) for piece in pieces) // 4

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def put(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self.add_up(node)

    def edit(self, start: int, end: int, new: str) -> None:
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        # A pre-token depends on two characters after it, or on the rest of its white space.
        first, at = self.find(max(start - 3, 0))
        last, _ = self.find(end)
        region = "".join(self.leaves[first:last + 1])
        while first and not region[:start - at].strip():
            first -= 1
            at -= len(self.leaves[first])
            region = self.leaves[first] + region
        region = region[:start - at] + new + region[end - at:]
        while True:
            ahead, following = "", last + 1
            while following < len(self.leaves) and len(ahead.lstrip()) < 3:
                ahead += self.leaves[following]
                following += 1
            pieces, size = [], 0
            for match in self.encoder.split.finditer(region + ahead):
                if size >= len(region):
                    break
                pieces.append(match[0])
                size += len(match[0])
            if size == len(region):
                break
            last += 1  # the border after the region is gone: take in the next leaf
            region += self.leaves[last]
        self.encoded += len(region)
        held = last - first + 1
        step = -(-len(pieces) // held) if len(pieces) <= 2 * LEAF * held else LEAF
        parts = [pieces[at:at + step] for at in range(0, len(pieces), step or 1)]
        made = [("".join(part), self.count(part)) for part in parts]
        if len(made) > held:  # a long insertion gets leaves of its own
            leaves = list(zip(self.leaves, self.tokens[self.size:]))
            self.grow(leaves[:first] + made + leaves[last + 1:])
        else:
            for leaf, (own, tokens) in enumerate(made + [("", 0)] * (held - len(made)), first):
                self.put(leaf, own, tokens)


def build_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with the ``leaves`` of each document's token tree in place of ``text``."""
    def work(batch):
        return [[leaves_of(encoder_of(ranks), text) for text in texts(batch)]]

    return map_arrow(docs, [c for c in docs.columns if c != "text"], LEAVES, work)


def edit_trees(trees: DataFrame, ranks: bytes) -> DataFrame:
    """``trees`` after their ``edits``, with token counts.

    ``edits`` is an array of ``(start, end, text)``: the characters from start
    to end are replaced.  New columns are ``leaves``, ``n_tokens_before``,
    ``n_tokens`` and ``n_chars_encoded``, the characters encoded for the edits.
    """
    def work(batch):
        out = []
        for leaves, edits in zip(batch.column("leaves").to_pylist(), batch.column("edits").to_pylist()):
            tree = TokenTree(encoder_of(ranks), [(leaf["text"], leaf["tokens"]) for leaf in leaves or []])
            before = tree.total
            for edit in edits or []:
                if edit is not None:
                    tree.edit(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
            out.append((tree.stored(), before, tree.total, tree.encoded))
        return list(zip(*out)) or [[]] * 4

    return map_arrow(trees, [c for c in trees.columns if c != "edits"],
                     LEAVES + ", n_tokens_before long, n_tokens long, n_chars_encoded long", work)
