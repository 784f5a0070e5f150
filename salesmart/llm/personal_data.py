"""Personal data in texts: exact patterns plus a weakly supervised classifier.

Emails, IP addresses, card and phone numbers in their standard forms are
found by fixed patterns.  Looser candidates (numbers without a country code,
spelled-out addresses, account and identity numbers, long keys) go to three
labelers that each vote yes, no or nothing: a strict format check, a
gazetteer of words that announce such data or rule it out, and the signs
around the candidate.  Nobody labels the data: expectation-maximisation
estimates from the votes alone how reliable each labeler is and how likely
each candidate is personal data.  A logistic classifier on the candidate's
shape and votes is trained on those likelihoods and takes the decision.

Only counts of equal votes and shapes leave the tasks; there are a few
thousand kinds of them at most, whatever the size of the corpus.

Defined cases: NULL texts count as empty; without any candidates the labelers
keep their initial reliabilities.  Places are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import change_documents, map_arrow, read_table, texts

KINDS = ("email", "ip", "card", "phone", "iban", "identity", "secret")
EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = {c: None for c in map(ord, " ().+-")}

CANDIDATES = {
    "email": re.compile(r"(?<![\w.])[\w.]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,63}+)+"),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+-])[A-Za-z0-9_+-]{20,}+"),
}
# Words before a candidate that announce its kind, and words that rule it out.
ANNOUNCED = {
    "email": {"email", "mail", "contact", "write", "reach"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "contact"},
    "iban": {"iban", "account", "bank", "transfer"},
    "identity": {"ssn", "social", "security", "insurance", "identity"},
    "secret": {"token", "key", "secret", "password", "passwd", "apikey", "auth", "credential", "bearer"},
}
RULED_OUT = {"isbn", "issn", "doi", "order", "version", "part", "serial", "commit", "sha", "sha256", "md5",
             "checksum", "hash", "page", "model", "example"}
YES, NO, NONE = "y", "n", "-"


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of data in standard form, in order."""
    found = []
    at = text.find("@")
    free = 0  # neither an earlier match nor an earlier @ can be part of a name
    while at >= 0:
        start = free + len(text[free:at].rstrip(EMAIL_NAME))
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, 0, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].translate(NOT_DIGITS)
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= len(m[0].translate(NOT_DIGITS)) <= 15]
    return sorted(found)


def strict_format(kind: str, value: str) -> str:
    """The format labeler: whether the candidate keeps to the rules of its kind."""
    if kind == "email":
        return YES if re.search(r"[a-z]{2,}$", value) else NO
    if kind == "phone":
        digits = re.sub("[^0-9]", "", value)
        return YES if digits[0] not in "01" and digits[3] not in "01" else NO
    if kind == "iban":
        plain = value.replace(" ", "")
        return YES if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else NO
    if kind == "identity":
        return NO if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" else YES
    # Keys have no fixed form; the check can only rule out plain words and numbers.
    return NONE if 3 <= sum(c.isdigit() for c in value) < len(value) and len(set(value)) >= 8 else NO


def candidates(text: str) -> Iterator[tuple[int, int, int, tuple[str, ...]]]:
    """``(start, kind number, end, signs)``; the first three signs are the votes."""
    digits = DIGIT.search(text)
    for kind, pattern in CANDIDATES.items():
        if not digits if kind != "email" else "at)" not in text and "at]" not in text:
            continue
        for m in pattern.finditer(text):
            value, before = m[0], text[max(0, m.start() - 40):m.start()]
            words = {word.lower() for word in re.findall(r"\w+", before)[-4:]}
            gazetteer = YES if words & ANNOUNCED[kind] else NO if words & RULED_OUT else NONE
            left, right = before.rstrip(" \"'")[-1:], text[m.end():m.end() + 1]
            context = YES if left in ("=", ":") else NO if left in ("/", "#", "_") or right in ("/", "_") else NONE
            digits_share = 4 * sum(c.isdigit() for c in value) // len(value)
            yield m.start(), KINDS.index(kind), m.end(), (
                f"format {strict_format(kind, value)}", f"gazetteer {gazetteer}", f"context {context}",
                f"kind {kind}", f"length {min(len(value) // 8, 8)}", f"digits {digits_share}",
                f"quoted {right in (chr(34), chr(39))}", f"case {value.islower()} {value.isupper()}")


def estimate_votes(groups: list[tuple[str, ...]], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood that each group of candidates is personal data, from its three votes.

    Each labeler has a rate of right votes on true and on false candidates,
    starting from 0.8 with the weight of twenty observations.
    """
    votes = np.array([[{YES: 1, NO: 0, NONE: np.nan}[sign[-1]] for sign in group[:3]] for group in groups])
    cast, yes = ~np.isnan(votes), np.nan_to_num(votes)
    right, prior = np.full((2, 3), 0.8), 0.5
    for _ in range(rounds):
        if_true = np.log(prior) + (cast * np.where(yes, np.log(right[1]), np.log(1 - right[1]))).sum(axis=1)
        if_false = np.log(1 - prior) + (cast * np.where(yes, np.log(1 - right[0]), np.log(right[0]))).sum(axis=1)
        likely = 1 / (1 + np.exp(if_false - if_true))
        true, false = (likely * counts)[:, None] * cast, ((1 - likely) * counts)[:, None] * cast
        right = np.stack([((false * (1 - yes)).sum(axis=0) + 16) / (false.sum(axis=0) + 20),
                          ((true * yes).sum(axis=0) + 16) / (true.sum(axis=0) + 20)])
        prior = ((likely * counts).sum() + 10) / (counts.sum() + 20)
    return likely


def train_classifier(groups: list[tuple[str, ...]], counts: np.ndarray, likely: np.ndarray,
                     steps: int = 400) -> dict[str, float]:
    """Weights per sign of a logistic classifier, fitted to the likelihoods."""
    names = sorted({sign for group in groups for sign in group})
    column = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(groups), len(names)))
    for row, group in enumerate(groups):
        x[row, [column[sign] for sign in group]] = 1
    share, weights = counts / counts.sum(), np.zeros(len(names))
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-x @ weights)) - likely
        weights -= x.T @ (wrong * share) + 1e-4 * weights
    return dict(zip(names, weights.tolist()))


# Decides where a corpus gives nothing to learn from.
UNTRAINED = {"format y": 1.4, "format n": -1.4, "gazetteer y": 1.4, "gazetteer n": -1.4,
             "context y": 1.4, "context n": -1.4}


def learn_labelers(docs: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, learned from all candidates in ``docs``."""
    def count(batches):
        for batch in batches:
            seen = Counter("|".join(signs) for text in texts(batch) for *_, signs in candidates(text))
            yield pa.RecordBatch.from_pydict({"signs": pa.array(list(seen), pa.string()),
                                              "n": pa.array(list(seen.values()), pa.int64())})

    rows = (docs.select("text").mapInArrow(count, "signs string, n long")
            .groupBy("signs").agg(F.sum("n").alias("n")).orderBy("signs").collect())
    if not rows:
        return UNTRAINED
    groups, counts = [tuple(row["signs"].split("|")) for row in rows], np.array([row["n"] for row in rows], float)
    return train_classifier(groups, counts, estimate_votes(groups, counts))


def all_spans(text: str, weights: dict[str, float]) -> tuple[list, list]:
    """Spans in standard form, and those together with the classifier's."""
    base = base_spans(text)
    found, taken = list(base), sorted((start, end) for start, _, end in base)
    starts = [start for start, _ in taken]
    # The farthest end among the first spans tells whether any of them reaches past a place.
    reach = [0, *accumulate((end for _, end in taken), max)]
    for start, kind, end, signs in candidates(text):
        if sum(weights.get(sign, 0) for sign in signs) > 0 and reach[bisect_left(starts, end)] <= start:
            found.append((start, kind, end))
    return base, sorted(found)


def find_personal_data(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` plus ``base`` and ``spans``, arrays of ``(kind, start, end)``."""
    def work(batch):
        pairs = [all_spans(text, weights) for text in texts(batch)]
        return [[[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in pair[side]]
                 for pair in pairs] for side in (0, 1)]

    span = "array<struct<kind:string,start:int,end:int>>"
    return map_arrow(docs, docs.columns, f"base {span}, spans {span}", work)


def redact(text: str, weights: dict[str, float]) -> str:
    """``text`` with each span replaced by its kind, overlapping ones by the first one's."""
    pieces, at = [], 0
    for start, kind, end in all_spans(text, weights)[1]:
        if start >= at:
            pieces += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]`` and the like."""
    weights = learn_labelers(docs)

    def work(batch):
        found = [text and redact(text, weights) for text in batch.column("text").to_pylist()]
        return [found, [None if text is None else len(text) for text in found]]

    return change_documents(docs, lambda own: map_arrow(own, own.columns, "text string, n_chars long", work))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; counts are of the standard forms."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_labelers(docs)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
