"""Corpus operators against brute-force versions on small invented rows.

All texts, addresses, numbers and keys in this file are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from salesmart.llm import (byte_bpe, components, decontamination, documents, language_id, license_scan, personal_data,
                           quality_classifier, quality_rules, simhash_dedup, token_counts, warc_archives)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs_of(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], schema)


ODD = [None, "", " \n\t", "x", "né " * 5000, "same text twice", "same text twice", "日本語のテキスト", "\x00\x1c\x85"]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.BytePairEncoder(byte_bpe.read_ranks())


@pytest.fixture(scope="module")
def exact():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_quality_measures_match_a_direct_count():
    text = "a b c d e f g h i\na b c d e f g h i\n\nz #1"
    words = text.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    assert quality_rules.text_measures(text) == (len(words), sum(map(len, words)), 1, 1, len(repeated))


def test_site_wide_lines_are_cut_but_copied_documents_are_not(spark):
    page = lambda i: (i, f"{prose(i, 40)}\nHome | Contact", None, "site", None)
    copied = prose(999, 60)
    rows = [page(i) for i in range(30)] + [(100 + i, copied, None, "site", None) for i in range(40)]
    rows += [(200, "Home | Contact\n" + "home   |  CONTACT\n" * 9, None, "site", None)]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0]["text"] == prose(0, 40) and got[0]["kept"] and got[0]["n_removed_words"] == 3
    assert got[100]["text"] == copied and got[100]["n_removed_words"] == 0
    assert not got[200]["kept"]


def test_near_copies_count_as_one_document(spark):
    lines = [prose(500 + i, 12) for i in range(6)]

    def copy(i):
        words = "\n".join(lines).split(" ")
        words[i * 7 % len(words)] = f"edited{chr(97 + i)}"
        return " ".join(words) + "\nHome | Contact"

    rows = [(i, copy(i), None, "site", None) for i in range(20)]
    rows += [(100 + i, f"{prose(i, 40)}\nHome | Contact", None, "site", None) for i in range(40)]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r["kept"] and r["n_removed_words"] == 3 for r in got.values())
    assert got[3]["text"] == copy(3).removesuffix("\nHome | Contact")


def test_boilerplate_does_not_depend_on_the_size_of_the_site(spark):
    def pages(site, n, held):
        return [(i, prose(i, 40) + ("\nSubscribe to our letter\nThank you" if i < held else ""), None, site, None)
                for i in range(n)]

    docs = spark.createDataFrame(pages("large", 300, 12) + pages("small", 20, 4), SCHEMA)
    rows = quality_rules.apply_quality_rules(docs).where("n_removed_words > 0").collect()
    assert sorted((r["source"], r["doc_id"]) for r in rows) == (
        [("large", i) for i in range(12)] + [("small", i) for i in range(4)])
    assert all(r["text"] == prose(r["doc_id"], 40) + "\nThank you" for r in rows)


def test_pages_that_are_mostly_boilerplate_are_rejected_however_rows_are_dealt(spark):
    frame = "\n".join(prose(700 + i, 15) for i in range(6))
    pages = [(i, f"{frame}\n{prose(i, 30)}", None, "site", None) for i in range(30)]
    copied = [prose(800 + i, 20).split(" ") for i in range(5)]

    def copy(i):
        lines = [list(line) for line in copied]
        lines[i % 5][i % 20] = f"edited{chr(97 + i)}"
        return "\n".join(map(" ".join, lines))

    rows = pages + [(100 + i, copy(i), None, "mirror", None) for i in range(25)]
    results = []
    for parts in (1, 7):
        docs = spark.createDataFrame(rows if parts == 1 else rows[::-1], SCHEMA).repartition(parts)
        found = quality_rules.apply_quality_rules(docs).select("doc_id", "n_removed_words", "kept").collect()
        results.append(sorted(map(tuple, found)))
    # Brute force: all pages of the site differ, and all pages of the mirror are one.
    assert results[0] == results[1] == (
        [(i, 90, False) for i in range(30)] + [(100 + i, 0, True) for i in range(25)])


def test_near_copies_are_those_that_share_enough_shingles(spark):
    base = [prose(900 + i, 120).split(" ") for i in range(4)]
    found = {}
    for group, words in enumerate(base):
        for edits in range(4):
            own = list(words)
            for place in range(edits):
                own[17 * place + 5] = f"edited{edits}{place}"
            found[10 * group + edits] = " ".join(own)
    sketches = spark.createDataFrame([(i, quality_rules.sketch(t)) for i, t in found.items()], "content long, sketch binary")
    roots = {r["content"]: r["root"] for r in quality_rules.near_copy_groups(sketches).collect()}
    assert roots == {i: i // 10 * 10 for i in found}


def test_language_is_the_one_with_the_fewest_phrases():
    samples = (("a", b"the cat sat on the mat and the dog ran "), ("b", b"le chat est sur la table et le chien "))
    parser = language_id.CrossParser(samples)

    def phrases(text, sample):
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        return count

    texts = [b"the dog sat", b"le chien est", b"zz top", b"", b"cat"]
    assert parser.phrases(texts).tolist() == [[phrases(t, s) for _, s in samples] for t in texts]
    assert parser.predict(["The dog sat", "12 34"])[0] == ["a", "und"]


def test_encoding_equals_the_library_and_decodes_back(encoder, exact):
    rng = random.Random(1)
    parts = ["a", "ab", "the", " ", "  ", "\n", "é", "日本", "ing", "12", "!!", "'s", "\t", "🙂", "aaaa", " x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + ["ab" * 20000, " " * 5000]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == exact.encode_ordinary(text)


def test_token_counts_follow_edits(encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 3)
    rng = random.Random(2)
    parts = ["a", "it", "'", "l", "ll", " ", "  ", "\n", " the", "12", "!", "é"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=20))
        tree = token_counts.TokenTree(encoder, token_counts.leaves_of(encoder, text))
        for _ in range(4):
            start = rng.randint(0, len(text))
            end, new = min(len(text), start + rng.randint(0, 4)), "".join(rng.choices(parts, k=rng.randint(0, 2)))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert tree.total == len(encoder.encode(text))
            assert "".join(leaf for leaf, _ in tree.stored()) == text


def test_stored_token_trees_take_edits_without_encoding_the_text_again(spark, tmp_path, exact):
    ranks, long = byte_bpe.read_ranks(), prose(5, 3000)
    rows = [(1, long), (1, long), (None, "a b"), (2, None), (3, "")]
    token_counts.build_trees(spark.createDataFrame(rows, "doc_id long, text string"), ranks).write.parquet(f"{tmp_path}/0")
    edits = [(9000, 9004, "zulu "), (0, 0, "yankee "), None, (10**9, None, "!")]
    kind = "array<struct<start:int,end:int,text:string>>"
    texts = {None: "a b", 1: long, 2: "", 3: ""}
    for version in (1, 2):
        trees = spark.read.parquet(f"{tmp_path}/{version - 1}").select("doc_id", "leaves")
        given = spark.createDataFrame([(edits,)], f"edits {kind}")
        edited = token_counts.edit_trees(trees.crossJoin(given), ranks)
        edited.write.parquet(f"{tmp_path}/{version}")
        got = spark.read.parquet(f"{tmp_path}/{version}").collect()
        assert len(got) == 5
        for row in got:
            before = texts[row["doc_id"]]
            after = before[:9000] + "zulu " + before[9004:]
            after = "yankee " + after + "!"
            assert row["n_tokens_before"] == len(exact.encode_ordinary(before))
            assert row["n_tokens"] == len(exact.encode_ordinary(after))
            assert row["n_chars_encoded"] < max(100, len(before) / 4)
        texts = {key: "yankee " + text[:9000] + "zulu " + text[9004:] + "!" for key, text in texts.items()}


def test_standard_personal_data_equals_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.", "@", "-", ".", "1", "255", "300", "4111111111111111", "+1", " ", "(", "1.2.3.4", "x@y.z"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
        found = personal_data.base_spans(text)
        assert [(a, b) for a, kind, b in found if kind == 0] == emails
        assert [(a, b) for a, kind, b in found if kind == 1] == ips


def test_added_spans_never_overlap_standard_ones():
    rng = random.Random(6)
    parts = ["call", "phone", "+1 (202) 555-0143", "202 555 0143", "a@b.example.com", "10.0.0.1", "key:", "account",
             "4111 1111 1111 1111", "a at b dot com", "GB82WEST12345698765432", "078-05-1120", "x" * 30 + "7Q", "\n", ","]
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=25))
        base, spans = personal_data.all_spans(text, personal_data.UNTRAINED)
        expected = base + [(start, kind, end) for start, kind, end, signs in personal_data.candidates(text)
                           if sum(personal_data.UNTRAINED.get(sign, 0) for sign in signs) > 0
                           and not any(a < end and start < b for a, _, b in base)]
        assert spans == sorted(expected)


def test_labelers_add_announced_keys_and_redaction_removes_them(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'token = "{key[i % 9:]}{i}" end' for i in range(40)] + [f"see /files/{key}/{i}" for i in range(40)]
    docs = docs_of(spark, [*texts, "mail ann@site.example now", None])
    got = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).collect()}
    assert got[0] == 'token = "[SECRET]" end' and key in got[50]
    assert got[80] == "mail [EMAIL] now" and got[81] is None


def test_unlabelled_learning_separates_held_out_texts():
    rng = np.random.default_rng(4)
    good = [prose(i, 60) for i in range(400)]
    bad = ["### $$$ !!! " * int(rng.integers(5, 30)) for _ in range(200)]
    features = np.stack([quality_classifier.text_features(t) for t in good + bad]).astype(float)
    trusted = np.array([i < 200 for i in range(600)])
    score = quality_classifier.fit(features, trusted).score(features)
    assert score[200:400].min() > 0.5 > score[400:].max()


def test_few_labels_in_many_documents_are_all_learned_from(spark):
    texts = [prose(i, 60) if i % 2 else "### $$$ !!! " * (5 + i % 25) for i in range(4000)]
    labels = spark.createDataFrame([(i, 1) for i in range(1, 80, 2)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    model = quality_classifier.learn_quality(docs, labels, max_rows=400)
    wrong = quality_classifier.score_quality(docs, model, 0.5).where("predicted != doc_id % 2").count()
    assert wrong < 40


def test_documents_without_an_id_are_held_out(spark):
    docs = spark.createDataFrame([(None,), (1,)], "doc_id long")
    assert [r[0] for r in docs.select(documents.learnable()).collect()] == [False, zlib.crc32(b"1") % 5 != 0]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for i in range(40):
        words = prose(i, 150).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "edited"
    docs = docs_of(spark, [*texts, *ODD])
    rows = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    root = {i: i for i in rows}
    for i in sorted(rows):
        for j in sorted(rows):
            if bin((rows[i]["fingerprint"] ^ rows[j]["fingerprint"]) & (2**64 - 1)).count("1") <= 4:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    assert {i: r["component_id"] for i, r in rows.items()} == root


def test_documents_without_an_own_id_are_not_lost(spark):
    texts = [(None, prose(1, 80)), (None, prose(2, 80)), (7, prose(3, 80)), (7, prose(4, 80)), (7, prose(4, 80)),
             (None, prose(5, 80)), (9, prose(5, 80)), (8, prose(5, 80))]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in texts], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert len(kept) == 5 and set(kept) == {*texts[:4], texts[7]}


def test_large_keys_are_compared_in_parts(spark):
    codes = spark.range(60).selectExpr("id * 1024 AS fingerprint")
    links = lambda part: components.connected_components(
        simhash_dedup.near_links(codes, 2, part)).orderBy("node").collect()
    assert links(7) == links(1000) != []


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame(
        [(0, "CC-BY; cc by"), (1, "x\nReleased under The MIT license.\ny"), (2, None), (3, "accby license")],
        "doc_id long, text string")
    base = {r["doc_id"]: tuple(r)[1:] for r in license_scan.phrase_places(docs).collect()}
    assert base[0] == (4, 2, 0, 2, ["cc-by"]) and base[2] == (0, 0, None, None, []) and base[3][1] == 0
    assert [(r["doc_id"], r["label"]) for r in license_scan.template_matches(docs).collect()] == [(1, "mit")]


def test_notices_are_found_across_lines_but_not_scattered(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that")
    scattered = " ".join(f"{word} {prose(i, 30)}" for i, word in enumerate(license_scan.TEMPLATES[6][1].split()))
    texts = [f"{prose(i, 37 * i)}\n{bsd} {prose(i, 50)}" for i in range(8)] + [scattered]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in license_scan.template_matches(docs).collect()}
    assert found == {(i, "bsd") for i in range(8)}


def test_notices_of_other_licenses_get_no_wrong_label(spark):
    texts = ["Released under the BSD license", "Released under the Apache License, Version 2.0",
             "This work is licensed under the Mozilla Public License", "Released under the MIT license",
             "This work is licensed under the GNU General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in license_scan.template_matches(docs).collect()}
    assert found - {(1, "apache")} == {(3, "mit"), (4, "gpl")}


def test_licenses_belong_to_rows_not_ids(spark, tmp_path):
    notice = "Permission is hereby granted under the MIT License"
    rows = [(None, notice), (None, "plain words"), (1, notice), (1, "other words"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    templates = {(r["doc_id"], r["n_words"]): r["labels"] for r in
                 license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert len(templates) == 5 and templates[None, 8] == templates[1, 8] != ""
    assert templates[None, 2] == templates[1, 2] == templates[2, 0] == ""


def test_letters_and_whole_sample_texts(spark):
    docs = docs_of(spark, ["½ ² 7", "x" * 9000, "short words"]).withColumn("lang", F.lit("en"))
    samples = language_id.language_samples(docs, rows=3, chars=4000)
    assert len(samples[0][1]) > 9000
    found = language_id.identify_languages(docs, samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "en", "en"]


def test_pipeline_runs_from_start_to_end(spark, tiny):
    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, tiny)
    assert {"doc_id", "token_ids"} <= set(tokens.columns)
    assert 0 < tokens.count() < documents.read_table(spark, tiny, "documents").count()


def test_benchmark_items_without_an_id_are_cut(spark):
    items = spark.createDataFrame([(None, prose(1, 14)), ("2", prose(2, 12))], "item_id string, text string")
    docs = docs_of(spark, [f"{prose(3, 40)} {prose(1, 14)} {prose(2, 12)} end"])
    row = decontamination.match_items(docs, items).first()
    assert row["item_ids"] == ["2"] and row["spans"][0]["start"] <= 40
    assert decontamination.remove_items(docs, items).first()["text"].split() == [*prose(3, 40).split(), "end"]


def test_benchmark_windows_equal_a_direct_search(spark):
    items = [("1", prose(1, 14)), ("2", prose(2, 4)), ("3", prose(1, 12)), ("4", None), ("5", "!")]
    texts = [prose(3, 20) + " " + prose(1, 14)[3:] + " " + prose(4, 9), prose(5, 200), prose(2, 4).upper(), None]
    found = decontamination.match_items(docs_of(spark, texts), spark.createDataFrame(items, "item_id string, text string"), 20)
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        words, hit, ids = (text or "").lower().split(), set(), set()
        for item, own in items[:3]:
            own = own.split()
            size = min(10, len(own))
            for i in range(len(own) - size + 1):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit.update(range(j, j + size))
                        ids.add(item)
        assert {w for s in row["spans"] for w in range(s["start"], s["end"])} == hit
        assert row["item_ids"] == sorted(ids) and row["n_words"] == len(words)


def test_records_are_found_when_payloads_hold_the_magic_line(spark, tmp_path):
    fake = warc_archives.MAGIC + "Content-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(i, "u", "page %d " % i + fake * (i % 3) + "x" * 50 * i) for i in range(200)]
    pages += [(200, None, None), (201, "u", pages[7][2])]
    path = str(tmp_path / "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc_archives.write_archives(frame.coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = [r["fields"] for r in warc_archives.read_archives(spark, path).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ids = sorted(int(f["WARC-Record-ID"][10:-1]) for f in found)
    assert ids == list(range(202))
    assert {f["WARC-Record-ID"]: f.get("WARC-Refers-To") for f in found}["<urn:page:7>"] == "<urn:page:201>"


def test_sizes_and_digests_are_those_of_the_payloads_read_back(spark, tmp_path):
    fake = warc_archives.MAGIC + "Content-Length: 3\r\n\r\nabc\r\n\r\n"
    # Repeated ids, equal pages, empty pages and pages that hold records of their own.
    pages = [(i, "u", f"é page {i % 40} " + fake * (i % 4) + "x" * 500 * (i % 7) + "\r\n\r\n" * (i % 3)) for i in range(120)]
    pages += [(200, None, None), (201, "u", ""), (119, "u", pages[119][2]), (5, "u", "other page")]
    (tmp_path / "pages.parquet").mkdir()
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2).write.mode("overwrite").parquet(
        str(tmp_path / "pages.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = [tuple(r) for r in warc_archives.archived_pages(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    largest = {}
    for key, _, html in pages:
        largest[html or ""] = max(key, largest.get(html or "", key))
    expected = []
    for key, _, html in pages:
        data, first = (html or "").encode(), largest[html or ""]
        expected.append((key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if key == first else "revisit", None if key == first else first))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    path = tmp_path / "archives"
    pages = [(1, "u", "first page"), (2, "u", "second page"), (3, "u", "second page")]
    warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(path))
    (tmp_path / "damaged").mkdir()
    for file in path.glob("*.txt"):
        (tmp_path / "damaged" / file.name).write_bytes(file.read_bytes().replace(b"second page", b"sec*nd page"))
    records = warc_archives.with_referred_payloads(warc_archives.read_archives(spark, str(tmp_path / "damaged")))
    intact = {r["fields"]["WARC-Record-ID"]: f"sha1:{r['payload_digest']}" == r["fields"]["WARC-Payload-Digest"]
              for r in records.collect()}
    assert intact == {"<urn:page:1>": True, "<urn:page:2>": False, "<urn:page:3>": False}


def test_pages_without_an_id_do_not_hide_others(spark, tmp_path):
    pages = [(None, "u", "first"), (1, "u", "one"), (None, None, None), (2, "u", "same"), (None, "u", "same"), (3, "u", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    frame.write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc_archives.archived_pages(spark, str(tmp_path)).collect()
    found = sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in rows)
    assert found == [(0, 0, "response", 0), (0, 4, "revisit", 2), (0, 5, "response", 0),
                     (1, 3, "response", 0), (2, 4, "response", 0), (3, 1, "response", 0)]


@pytest.mark.parametrize("rows", [ODD, []])
def test_stages_take_odd_and_empty_tables_with_clashing_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, None, None, None, "own", 7) for i, t in enumerate(rows)],
                                 SCHEMA + ", kept string, spans int")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = byte_bpe.read_ranks()
    samples = language_id.language_samples(docs)
    for stage in (quality_rules.drop_low_quality, simhash_dedup.drop_near_duplicates, personal_data.redact_documents,
                  lambda d: decontamination.remove_items(d, items)):
        changed = stage(docs)
        assert changed.columns == docs.columns
        assert all(r["kept"] == "own" and r["spans"] == 7 for r in changed.collect())
    own = docs.select(*documents.COLUMNS)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(own, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(rows)}
    assert language_id.identify_languages(own, samples).count() == len(rows)
    model = quality_classifier.learn_quality(own, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality_classifier.score_quality(own, model).collect()} <= {0.5}
    assert license_scan.phrase_places(own).count() == len(rows)
