"""Exact byte-level BPE encoding in linear time, and decoding.

Text is split by the tokenizer's pattern and each piece is encoded on its own.
An Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1
characters, finds the longest token starting at each byte.  Encoding takes the
longest token that is compatible with the one before it, tries its shorter
prefixes next, and steps back when none fits.  Two tokens are compatible when
merging their joined bytes by rank gives those two tokens again; a row of
tokens whose neighbours are all compatible is the one that repeated merging
yields.  What fits after a token, and whole pieces, are memoised.

Defined cases: NULL and empty texts have no tokens and decode to empty text.
Text that looks like a special token is ordinary text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import map_arrow, read_table, release_with, texts

# The split pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = (1 << 24) - 1  # stands for no token; ids are smaller
PAIR = 1 << 24
INNER_SPACE = re.compile(r"\s (?!\S)")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@functools.lru_cache(maxsize=1)
def vocabulary_of(rank_lines: bytes) -> list[bytes]:
    """The bytes of each token by its id."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return [ranks.get(rank, b"") for rank in range(max(ranks) + 1)]


class BytePairEncoder:
    """Encodes text by a table of token bytes and merge ranks."""

    MAX_PIECES = 50_000
    MAX_WORDS = 400_000
    MAX_PAIRS = 500_000

    def __init__(self, rank_lines: bytes):
        self.ranks = {token: rank for rank, token in enumerate(vocabulary_of(rank_lines)) if token}
        self.longest = max(map(len, self.ranks))
        self.window = 4 * self.longest  # bytes matched at once
        self.split = regex.compile(SPLIT)
        self.pieces = Memo(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes(),
                           self.MAX_PIECES)
        self.words = Memo(self.encode_word, self.MAX_WORDS)
        self.vocabulary = vocabulary_of(rank_lines)
        self.sizes = list(map(len, self.vocabulary))
        self.fits: dict[int, int] = {}
        # Tokens that merging makes, as Latin-1 text, and the halves each was merged from.
        self.tokens: dict[str, int] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            parts = self.merge(token, 2)
            if len(parts) <= 2:
                self.tokens[token.decode("latin-1")] = rank
                self.matcher.add_word(token.decode("latin-1"), rank)
                if len(parts) == 2:
                    self.halves[token] = parts[0], parts[1]
        self.matcher.make_automaton()
        self.shorter = [self.longest_start(token.decode("latin-1")) for token in self.vocabulary]

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merges the lowest-ranked neighbours while any can be and over ``until`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        none = len(self.ranks) + 256
        ranks = [self.ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while len(parts) > until and (rank := min(ranks)) != none:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is merged, and the rank that ends each state."""
        states, until = [], float("inf")
        while True:
            states.append((token, until))
            if token not in self.halves:
                break
            until = self.ranks[token]
            token = self.halves[token][side]
        latest, ordered = -1.0, []
        for part, until in reversed(states):
            latest = max(latest, until)
            ordered.append((part, latest))
        return ordered

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging the joined bytes keeps the border between two tokens.

        The border falls if, at some moment, the parts on its two sides merge
        with each other before either merges away from it; of equal ranks the
        leftmost merges first.
        """
        ours, theirs, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while i < len(ours) and j < len(theirs):
            (a, a_until), (b, b_until) = ours[i], theirs[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_until <= b_until:
                i += 1
            else:
                j += 1
        return True

    def longest_start(self, text: str) -> int:
        """The longest token, shorter than ``text``, that it starts with, or NONE."""
        return next((self.tokens[text[:size]] for size in range(len(text) - 1, 0, -1) if text[:size] in self.tokens),
                    NONE)

    def fitting(self, last: int, token: int) -> int:
        """``token``, or the longest token it starts with, that may follow ``last``; else NONE."""
        key = last * PAIR + token
        fit = self.fits.get(key)
        if fit is None:
            fit = token
            while fit != NONE and last != NONE and not self.compatible(self.vocabulary[last], self.vocabulary[fit]):
                fit = self.shorter[fit]
            if len(self.fits) >= self.MAX_PAIRS:
                self.fits.clear()
            self.fits[key] = fit
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        """Takes longest matches while they fit; where one does not, a shorter one, or steps back."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, fits, sizes, matches = piece.decode("latin-1"), self.fits, self.sizes, self.matcher.iter_long
        found: list[int] = []
        blocked: set[int] = set()  # places where no encoding of the whole piece has a border
        at, last, size = 0, NONE, len(text)
        while at < size:
            start = at
            # A match that starts later could be cut short by the end of the window.
            safe = size if size - start <= self.window else start + self.window - self.longest
            for end, token in matches(text[start:start + self.window]):
                if at > safe:
                    break
                fit = fits.get(last * PAIR + token)
                if fit is None:
                    fit = self.fitting(last, token)
                if fit == token and start + end + 1 not in blocked:
                    found.append(token)
                    at, last = start + end + 1, token
                    continue
                while fit == NONE or at + sizes[fit] in blocked:
                    if fit == NONE:
                        blocked.add(at)
                        fit = found.pop()
                        at -= sizes[fit]
                        last = found[-1] if found else NONE
                    else:
                        fit = self.fitting(last, self.shorter[fit])
                found.append(fit)
                at, last = at + sizes[fit], fit
                break
        return found

    def encode_word(self, word: str) -> bytes:
        """Packed ids of a space and the word after it."""
        if word.isalpha():
            pieces = [" " + word]
        elif word[:-1].isalpha() and word.isascii():
            pieces = [" " + word[:-1], word[-1]]
        else:
            pieces = self.split.findall(" " + word)
        if len(pieces) == 1:
            return array("i", self.encode_piece(pieces[0].encode())).tobytes()
        return b"".join(map(self.piece_ids, pieces))

    def piece_ids(self, piece: str) -> bytes:
        return self.words[piece[1:]] if piece[0] == " " else self.pieces[piece]

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers.

        A space belongs to the word after it, so no piece crosses the border
        before a space, unless that space stands inside a run of white space.
        """
        if INNER_SPACE.search(text):
            return b"".join(map(self.piece_ids, self.split.findall(text)))
        first, *words = text.split(" ")
        return b"".join([*map(self.piece_ids, self.split.findall(first)), *map(self.words.__getitem__, words)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()


class Memo(dict):
    """Values computed on first use.

    When ``limit`` are held they become the old generation; of the former old
    one, those not used since are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.old: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.old = self.copy()
                self.clear()
            self[key] = value
        return value


@functools.lru_cache(maxsize=1)
def encoder_of(rank_lines: bytes) -> BytePairEncoder:
    """One encoder per Python worker, kept between tasks of the same work."""
    release_with(encoder_of.cache_clear)
    return BytePairEncoder(rank_lines)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def packed_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` without ``text``, plus ``token_ids``."""
    def work(batch):
        return [packed_lists([encoder_of(ranks).encode_packed(text) for text in texts(batch)])]

    return map_arrow(docs, [c for c in docs.columns if c != "text"], "token_ids array<int>", work)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``encode_documents`` plus ``decoded``, in one pass that keeps the encoder's memos in fewer workers."""
    def work(batch):
        encoder, token = encoder_of(ranks), vocabulary_of(ranks).__getitem__
        packed = [encoder.encode_packed(text) for text in texts(batch)]
        return [packed_lists(packed), [b"".join(map(token, np.frombuffer(ids, np.int32).tolist())) for ids in packed]]

    return map_arrow(docs, [c for c in docs.columns if c != "text"], "token_ids array<int>, decoded binary", work)


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` plus ``decoded``, the UTF-8 bytes that ``token_ids`` stand for."""
    def work(batch):
        column, token = batch.column("token_ids"), vocabulary_of(ranks).__getitem__
        ids, ends = column.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in pc.list_value_length(column).to_pylist())])
        return [[b"".join(map(token, ids[start:end].tolist())) for start, end in zip(ends, ends[1:])]]

    return map_arrow(tokens, tokens.columns, "decoded binary", work)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoding."""
    ranks = read_ranks()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
