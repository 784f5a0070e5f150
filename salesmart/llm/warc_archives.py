"""WARC archives: writing pages as records, and finding the records again.

Archives are split among tasks at any byte, and a payload may itself contain
the line that starts a record.  So each task first reports every candidate
record in its block with the offset at which its successor should start,
taken from the record's stated length.  The first record of a file starts at
offset 0; only candidates on the chain of successors from there are records.
Within a block the chain is followed locally, so what is left to link up is
one hop per block; pointer jumping doubles the hops it follows each round.
Size and digest of a payload come from its bytes as read back, so that a
damaged payload shows by a digest other than the one its header states.

Defined cases: a NULL or empty page is a record with an empty payload; a page
without an id is a record with an empty id, which reads back as NULL; a page
table without rows makes no archives and no records; records that a damaged
length field cuts off from the chain are not returned.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast
from salesmart.llm.documents import read_table, stored
from salesmart.session import checkpoint_dir

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
# Bytes of an archive that share a key when pieces are put together.
STRETCH = 1 << 16
HEADER = re.compile(r"^([\w-]+): *(.*?)\r?$", re.MULTILINE)


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1, as WARC digests are written.

    Five hexadecimal digits hold the same twenty bits as four base-32 digits.
    """
    digest = F.sha1(data.cast("binary"))
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload(record: Column) -> Column:
    """The payload in a record's text from its header to its closing blank line."""
    def after_header(text: Column) -> Column:
        return F.substr(text, F.char_length(F.substring_index(text, END, 1)) + len(END) + 1)

    body = after_header(after_header(record))
    return F.substr(body, F.lit(1), F.char_length(body) - len(END))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes one WARC record per page into files under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest ``page_id`` is written in full; the others become revisit
    records that name it and have no payload of their own.  A page without a
    ``page_id`` gets an empty id.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"),
                         F.octet_length(html).alias("size"))
    copies = (known.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = known.join(bounded_broadcast(stored(copies)), "digest", "left")
    revisit = (F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
               & (F.col("size") >= min_bytes))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                     F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("_block"),
        F.lit(END), F.col("_block"))
    records.withColumn("_block", block).select(record).write.option("lineSep", END).text(path)


def scan(spark: SparkSession, path: str) -> DataFrame:
    """The texts between magic lines, in order within each block of each archive."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    (F.octet_length("value") + len(MAGIC)).alias("size"), "value"))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per block of each archive, with its candidate records.

    Text between two magic lines is one row of the scan, in order, so running
    lengths give each candidate's offset from the block's first one.  A
    candidate whose payload ends with its row has that payload's size and
    digest.
    """
    own = payload(F.col("value"))
    rows = scan(spark, path).select("file", "block", "size", F.substring_index("value", END, 1).alias("header"),
                                    F.octet_length(own).alias("payload_bytes"), base32_sha1(own).alias("payload_digest"))

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, at, found = None, 0, []
        def row():
            return pd.DataFrame({"file": [key[0]], "block": [key[1]], "bytes": [at], "candidates": [found]})
        for frame in frames:
            for file, block, size, header, payload_bytes, digest in frame.itertuples(index=False):
                if (file, block) != key:
                    if key is not None:
                        yield row()
                    key, at, found = (file, block), 0, []
                # The magic line before this text starts the record; a file's first text has none.
                fields = dict(HEADER.findall(header)) if header else {}
                length = fields.get("Content-Length", "")
                if length.isascii() and length.isdigit():
                    start = at - len(MAGIC)
                    body = len(MAGIC) + len(header.encode()) + len(END)
                    whole = size == body + int(length) + len(END)
                    found.append({"start": start, "next": start + body + int(length) + len(END), "fields": fields,
                                  "payload_bytes": payload_bytes if whole else None,
                                  "payload_digest": digest if whole else None})
                at += size
        if key is not None:
            yield row()

    return rows.mapInPandas(gather, "file string, block long, bytes long, candidates "
                                    "array<struct<start:long,next:long,fields:map<string,string>,"
                                    "payload_bytes:long,payload_digest:string>>")


def local_exits(candidates: list) -> list[tuple[int, int]]:
    """``(start, exit)``: where the chain from each candidate leaves the block."""
    exits: dict[int, int] = {}
    for candidate in reversed(candidates):
        exits[candidate["start"]] = exits.get(candidate["next"], candidate["next"])
    return list(exits.items())


def joined_payloads(spark: SparkSession, path: str, records: DataFrame, bases: DataFrame) -> DataFrame:
    """``(file, offset, payload_bytes, payload_digest)`` of ``records`` whose payload holds magic lines.

    The rows of the scan that lie inside such a record are put together again;
    both sides meet by file and stretch of bytes.
    """
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, at = None, 0
        for frame in frames:
            starts = []
            for file, block, size in zip(frame["file"], frame["block"], frame["size"]):
                if (file, block) != key:
                    key, at = (file, block), 0
                starts.append(at - len(MAGIC))
                at += size
            yield frame.assign(start=starts)[["file", "block", "start", "value"]]

    stretch = lambda at: F.floor(at / STRETCH)
    pieces = (scan(spark, path).mapInPandas(place, "file string, block long, start long, value string")
              .join(bounded_broadcast(bases), ["file", "block"]).withColumn("start", F.col("base") + F.col("start"))
              .select("file", "start", "value", stretch(F.col("start")).alias("stretch")))
    end = F.col("offset") + F.col("length")
    covered = records.select("file", "offset", end.alias("end"),
                             F.explode(F.sequence(stretch(F.col("offset")), stretch(end))).alias("stretch"))
    texts = (pieces.join(bounded_broadcast(covered), ["file", "stretch"]).where("start >= offset AND start < end")
             .groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts")))
    own = payload(F.array_join(F.col("parts.value"), MAGIC))
    return texts.select("file", "offset", F.octet_length(own).cast("long").alias("payload_bytes"),
                        base32_sha1(own).alias("payload_digest"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(file, offset, length, fields, payload_bytes, payload_digest)`` for each record of the archives under ``path``."""
    blocks = stored(read_blocks(spark, path))
    # A block's first text starts where the texts of earlier blocks end.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    placed = stored(blocks.join(bases, ["file", "block"]))

    def hops(frames):
        for frame in frames:
            for file, base, candidates in frame.itertuples(index=False):
                found = local_exits(candidates)
                yield pd.DataFrame({"file": file, "start": [base + s for s, _ in found], "to": [base + e for _, e in found]})

    chains = placed.select("file", "base", "candidates").mapInPandas(hops, "file string, start long, to long")
    # Blocks are entered at offset 0 or where a chain of another block leads.
    entries = chains.select("file", F.col("to").alias("start")).union(
        placed.select("file", F.lit(0).cast("long").alias("start"))).distinct()
    jump = stored(chains.join(entries, ["file", "start"]))
    reached = stored(jump.where("start = 0").select("file", "start"))
    count = reached.count()
    while True:
        ahead = reached.join(jump, ["file", "start"]).select("file", F.col("to").alias("start"))
        ahead = ahead.join(jump.select("file", "start"), ["file", "start"], "left_semi")
        reached = stored(reached.union(ahead).distinct())
        if (now := reached.count()) == count:
            break
        count = now
        farther = jump.select("file", F.col("start").alias("to"), F.col("to").alias("end"))
        jump = stored(jump.join(farther, ["file", "to"], "left")
                      .select("file", "start", F.coalesce("end", "to").alias("to")))

    names = ["file", "offset", "length", "fields", "payload_bytes", "payload_digest"]

    def walk(frames):
        for frame in frames:
            for file, base, candidates, entered in frame.itertuples(index=False):
                by_start = {base + c["start"]: c for c in candidates}
                kept = []
                for at in sorted(entered):
                    while at in by_start:
                        record = by_start.pop(at)
                        after = base + record["next"]
                        kept.append((file, at, after - at, dict(record["fields"]),
                                     record["payload_bytes"], record["payload_digest"]))
                        at = after
                yield pd.DataFrame(kept, columns=names).astype({"payload_bytes": "Int64"})

    inside = reached.withColumnRenamed("start", "entry")
    entered = (placed.select("file", "block", (F.col("base") - len(MAGIC)).alias("first"), "bytes")
               .join(inside, "file").where("entry >= first AND entry < first + bytes")
               .groupBy("file", "block").agg(F.collect_set("entry").alias("entered")))
    records = stored(placed.join(entered, ["file", "block"]).select("file", "base", "candidates", "entered")
                     .mapInPandas(walk, "file string, offset long, length long, fields map<string,string>, "
                                        "payload_bytes long, payload_digest string"))
    parted = records.where("payload_digest IS NULL")
    return records.where("payload_digest IS NOT NULL").unionByName(
        parted.drop("payload_bytes", "payload_digest")
        .join(joined_payloads(spark, path, parted, placed.select("file", "block", "base")), ["file", "offset"], "left"))


def with_referred_payloads(records: DataFrame) -> DataFrame:
    """``records`` in which a revisit has size and digest of the payload it refers to.

    They are NULL where no response with that id has the payload that the
    revisit's header states.
    """
    fields = F.col("fields")
    stated = F.substring_index(fields["WARC-Payload-Digest"], ":", -1)
    keyed = records.withColumns({"_revisit": fields["WARC-Type"] == "revisit", "_stated": stated,
                                 "_refers_to": fields["WARC-Refers-To"]})
    revisits = keyed.where("_revisit").drop("payload_bytes", "payload_digest")
    wanted = revisits.select("_refers_to", "_stated").distinct()
    responses = (keyed.where("NOT _revisit")
                 .select(fields["WARC-Record-ID"].alias("_refers_to"), F.col("payload_digest").alias("_stated"),
                         "payload_bytes", "payload_digest").distinct().join(wanted, ["_refers_to", "_stated"], "left_semi"))
    found = revisits.join(bounded_broadcast(stored(responses)), ["_refers_to", "_stated"], "left")
    return keyed.where("NOT _revisit").select(records.columns).unionByName(found.select(records.columns))


def page_id(field: str) -> Column:
    """The id in a header field; NULL for an empty one."""
    return F.regexp_extract(F.col("fields")[field], r"<urn:page:(-?\d*)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into archives and returns what reading these gives per page."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    fields = F.col("fields")
    return with_referred_payloads(read_archives(spark, path)).select(
        page_id("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        fields["WARC-Type"].alias("record_type"), page_id("WARC-Refers-To").alias("refers_to"))
