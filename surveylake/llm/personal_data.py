"""Find personal data in texts: fixed patterns, and secrets learned from weak labelers.

E-mail addresses, IP addresses, payment cards and phone numbers have exact patterns and are always
reported. Passwords, keys and tokens have none. For them, every longer value that holds digits is a
candidate, and labelers vote on it: its shape (regular expression), the word before it (gazetteer)
and its surroundings (context). Expectation-maximisation over the votes of all documents estimates
how reliable each labeler is and how likely each combination of votes is a secret; a logistic
classifier of the candidate's own features learns from that and decides.

Texts are read once. What is learned from is counts of vote and feature combinations, of which there
are a few thousand at most, whatever the number of documents.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.session import fresh_path
from surveylake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SECRET_WORDS = ("api", "apikey", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pin", "pwd",
                "secret", "token")
MIN_SECRET = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_VALUE = re.compile(r"[^\s\"'=:,;()<>]+")
_VALUE_ENDS = frozenset(" \t\n\r\x0b\x0c\"'=:,;()<>")
_HEX = re.compile(r"[0-9a-fA-F]{16,}")
_MIXED = re.compile(r"(?=.*[A-Za-z])[A-Za-z0-9+/_.-]{12,}")
_BEFORE = re.compile(r"([A-Za-z]*)\s*([=:]?)\s*[\"']?$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield m.span()


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything with an exact pattern, by kind, then place."""
    return [(kind, *span) for kind, find in zip(KINDS, (_emails, _ips, _cards, _phones), strict=True) for span in find(text)]


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """start, end, votes and features of values that may be secrets."""
    taken, done, digit = sorted(span[1:] for span in taken), 0, _DIGIT.search(text)
    next_taken = 0
    while digit:
        start = digit.start()
        while start > done and text[start - 1] not in _VALUE_ENDS:
            start -= 1
        done = _VALUE.match(text, start).end()
        value = text[start:done].rstrip(".!?")
        end = start + len(value)
        while next_taken < len(taken) and taken[next_taken][1] <= start:
            next_taken += 1
        free = next_taken == len(taken) or taken[next_taken][0] >= end
        if free and end - start >= MIN_SECRET:
            word, assigned = _BEFORE.search(text[max(0, start - 24):start]).groups()
            named = word.lower() in SECRET_WORDS
            # Votes: 1 for, 2 against, 0 none.
            shape = 1 if _HEX.fullmatch(value) or _MIXED.fullmatch(value) and len(set(value)) >= 8 else 2
            gazetteer = 1 if named else 0
            context = 1 if assigned else 2
            letters = sum(c.isalpha() for c in value) / len(value)
            features = (min(5, int(math.log2(end - start))) | min(3, int(4 * letters)) << 3
                        | min(3, len(set(value)) // 5) << 5 | named << 7 | bool(assigned) << 8)
            yield start, end, shape + 3 * gazetteer + 9 * context, features
        digit = _DIGIT.search(text, done)


_FOUND = ("row {row}, fixed array<string>, counts array<long>, base_sha256 string, "
          "candidates array<struct<start:int,end:int,votes:int,features:int>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    candidate = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "votes", "features")]))
    for batch in batches:
        fixed, counts, hashes, others = [], [], [], []
        for text in batch["text"].to_pylist():
            spans = fixed_spans(text or "")
            fixed.append([f"{k}:{a}:{b}" for k, a, b in spans])
            counts.append([sum(s[0] == k for s in spans) for k in KINDS])
            hashes.append(hashlib.sha256(",".join(fixed[-1]).encode()).hexdigest())
            others.append([dict(zip(("start", "end", "votes", "features"), c, strict=True)) for c in _candidates(text or "", spans)])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(fixed, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64())), pa.array(hashes, pa.string()),
             pa.array(others, candidate)], ["row", "fixed", "counts", "base_sha256", "candidates"])


def label_votes(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes (rows of 0, 1, 2) marks a secret.

    Expectation-maximisation with labelers that err independently. It begins with every labeler right
    more often than not.
    """
    belief = np.clip(0.5 + 0.2 * ((votes == 1).sum(1) - (votes == 2).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        log = []
        for p in (belief, 1 - belief):
            weight = p * count
            given = np.stack([((votes == v) * weight[:, None]).sum(0) + 0.5 for v in range(3)])
            given /= given.sum(0)
            log.append(np.log(weight.sum() + 1) + np.log(np.take_along_axis(given, votes, 0)).sum(1))
        belief = 1 / (1 + np.exp(np.clip(log[1] - log[0], -30, 30)))
    return belief


def _inputs(features: np.ndarray) -> np.ndarray:
    """One column for each value of each feature."""
    parts = [(features & 7, 6), (features >> 3 & 3, 4), (features >> 5 & 3, 4), (features >> 7 & 1, 2), (features >> 8 & 1, 2)]
    return np.concatenate([np.eye(n)[p] for p, n in parts], axis=1)


def train_classifier(features: np.ndarray, belief: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier fitted to soft labels (Newton steps with a small penalty)."""
    x, beta = _inputs(features), np.zeros(18)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (count * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(18)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (count * (belief - p)) - 0.1 * beta), -2, 2)
    return beta


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Spans of personal data in every document, as ``kind:start:end`` in characters, end exclusive.

    Returns ``row`` (a struct of the columns ``keep``, all by default), ``fixed`` (spans with exact
    patterns by kind and place), ``counts`` (their number by kind), ``base_sha256`` and ``secrets``.
    A null text is empty.
    """
    spark = docs.sparkSession
    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    source = docs.select(F.struct(*own).alias("row"), docs[f"`{text}`"].alias("text"))
    schema = _FOUND.format(row=source.schema["row"].dataType.simpleString())
    path = fresh_path(spark, "personal-data")
    source.mapInArrow(_scan, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)

    seen = found.select(F.inline("candidates")).groupBy("votes", "features").count().collect()
    secret: list[int] = []
    if seen:
        votes, features, count = (np.array(c) for c in zip(*seen, strict=True))
        belief = label_votes(np.stack([votes % 3, votes // 3 % 3, votes // 9], 1), count)
        beta, distinct = train_classifier(features, belief, count), np.unique(features)
        secret = distinct[_inputs(distinct) @ beta > 0].tolist()
    accepted = F.filter("candidates", lambda c: c["features"].isin(secret))
    name = F.transform(accepted, lambda c: F.concat_ws(":", F.lit("secret"), c["start"], c["end"]))
    return found.select("row", "fixed", "counts", "base_sha256", name.alias("secrets"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans and n_secret."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("row.doc_id", *(F.col("counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)), "base_sha256",
                        F.array_join(F.concat("fixed", "secrets"), ",").alias("spans"), F.size("secrets").alias("n_secret"))
