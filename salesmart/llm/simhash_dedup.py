"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64
hashes of all four-word shingles.  Documents whose fingerprints differ in at
most four bits are linked, and linked documents form a group.

Equal fingerprints are collapsed first.  Two fingerprints that differ in four
bits or fewer agree on at least one of five blocks of bits, so each meets its
possible partners under the key of one block.  Within a key, fingerprints are
sorted by Gray rank, which puts those with common bit patterns side by side,
and a tree is built over the sorted list: a node holds the bits that all
fingerprints below it share and that its ancestors do not hold yet.  A query
walks down the tree adding up differences against those masked patterns, and
drops a node with all below it once the sum exceeds the limit.  Each key
reports one link per fingerprint to its local group, not all pairs.

Defined cases: a text without words has fingerprint zero and is linked like
any other; repeated rows and exact copies fall into one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.documents import change_documents, map_arrow, read_table, stored, texts

SHINGLE = 4
MAX_BITS = 4
FANOUT = 8
# Fingerprints of one key that one task compares; larger keys are cut into pairs of parts.
PART_ROWS = 20_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:max(len(words) - size, 0)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist() or [len(joined)])],
                      "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row."""
    return map_arrow(docs.select("doc_id", "text"), ["doc_id"], "fingerprint long",
                     lambda batch: [[fingerprint(text, size) for text in texts(batch)]])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Tree of shared masked bit patterns over fingerprints sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        ones, zeros = [codes], [~codes]
        while len(ones[-1]) > FANOUT:
            cuts = np.arange(0, len(ones[-1]), FANOUT)
            ones.append(np.bitwise_and.reduceat(ones[-1], cuts))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], cuts))
        self.levels = []  # from the top: (pattern, mask of bits fixed here first)
        above = np.zeros(1, np.uint64)  # nothing is fixed over the top level
        for one, zero in zip(reversed(ones), reversed(zeros)):
            fixed = one | zero
            self.levels.append((one, fixed & ~above[np.arange(len(one)) // FANOUT]))
            above = fixed

    def pairs(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (query, code) within ``limit`` bits of each other."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(query), np.int64)
        for depth, (pattern, mask) in enumerate(self.levels):
            if depth:
                size = len(pattern)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                inside = node < size
                query, node, differing = query[inside], node[inside], differing[inside]
            differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differing <= limit
            query, node, differing = query[near], node[near], differing[near]
        return query, node


def local_groups(codes: np.ndarray, limit: int) -> np.ndarray:
    """For each code (sorted by Gray rank) the place of its group's first code."""
    index, root = GrayIndex(codes), np.arange(len(codes))
    step = max(1, 4_000_000 // len(codes))
    for start in range(0, len(codes), step):
        a, b = index.pairs(codes[start:start + step], limit)
        a = a + start
        while True:
            low = np.minimum(root[a], root[b])
            differ = root[a] != root[b]
            if not differ.any():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(codes: DataFrame, limit: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``limit`` bits.

    ``codes`` holds each ``fingerprint`` once.  Keys with over ``part_rows``
    fingerprints are cut into parts, and every pair of parts is compared in a
    task of its own.
    """
    blocks, at = [], 0
    for number in range(limit + 1):
        width = (64 - at) // (limit + 1 - number)
        blocks.append(F.struct(F.lit(number).alias("block"),
                               F.expr(f"shiftrightunsigned(fingerprint, {at}) & {(1 << width) - 1}L").alias("bits")))
        at += width
    keyed = (codes.select("fingerprint", F.explode(F.array(*blocks)).alias("key"))
             .select("fingerprint", "key.block", "key.bits"))
    large = (keyed.groupBy("block", "bits").count().where(F.col("count") > part_rows)
             .select("block", "bits", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    spread = (keyed.join(large, ["block", "bits"], "left").fillna(1, ["parts"])
              .select("fingerprint", "block", "bits", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("fingerprint", "block", "bits", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    keys = ["block", "bits", "low", "high"]

    def link(batches):
        """Rows come sorted by key, so a task holds the rows of one key and one batch."""
        held, key = [], None
        for batch in batches:
            if batch.num_rows:
                own = [batch.column(name).to_numpy() for name in keys]
                last = [values[-1] for values in own]
                if key == last:
                    held.append(batch)
                    continue
                start = int(np.argmax(np.all([values == end for values, end in zip(own, last)], axis=0)))
                yield from links_of([*held, batch.slice(0, start)])
                held, key = [batch.slice(start)], last
        yield from links_of(held)

    def links_of(parts):
        """Links within each of the keys that ``parts`` hold in full."""
        table = pa.Table.from_batches(parts) if parts else None
        if not table:
            return
        found = table.column("fingerprint").to_numpy().view(np.uint64)
        own = [table.column(name).to_numpy() for name in reversed(keys)]
        order = np.lexsort((gray_rank(found), *own))
        found = found[order]
        new = np.zeros(len(found), bool)
        for values in own:
            new[1:] |= values[order][1:] != values[order][:-1]
        cuts, links = [0, *np.flatnonzero(new).tolist(), len(found)], []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                codes_ = found[start:end]
                root = local_groups(codes_, limit)
                linked = np.flatnonzero(root != np.arange(len(root)))
                links.append((codes_[linked], codes_[root[linked]]))
        if links:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)], ["a", "b"])

    return spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, limit: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint`` and ``component_id``, the group's smallest ``doc_id``."""
    marked = stored(fingerprints(docs, size))
    roots = connected_components(near_links(marked.select("fingerprint").distinct(), limit))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = stored(first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, limit: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group; of repeated rows, one.

    A document is known by its id and text, so different texts under one id
    are judged apart.  One without an id stays if no other of its group has one.
    """
    own = {"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_unnamed": F.col("doc_id").isNull(),
           "_content": F.xxhash64("text")}
    keys = docs.select("doc_id", "text", *[column.alias(name) for name, column in own.items()])
    marked = stored(map_arrow(keys, ["doc_id", *own], "fingerprint long",
                              lambda batch: [[fingerprint(text, size) for text in texts(batch)]]))
    roots = connected_components(near_links(marked.select("fingerprint").distinct(), limit))
    first = (marked.groupBy("fingerprint").agg(F.min(F.struct("_unnamed", "doc_id", "_content", "_id")).alias("first"))
             .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
             .select(*[F.col(f"first.{name}") for name in own]))
    # Join and removal of repeated rows share their keys, so texts are shuffled once.
    return change_documents(docs, lambda rows: rows.withColumns(own).join(first, list(own), "left_semi")
                            .dropDuplicates(list(own)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
