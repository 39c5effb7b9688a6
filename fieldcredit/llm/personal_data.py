"""Personal data: patterns, and a skip-chain conditional random field that keeps labels consistent.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual forms. The
field then labels every word that holds a digit or an at sign. Its potentials join a word to the
one beside it and to its last repetition in the document, however distant, so that what is clear
in one place decides the others. It learns from the patterns' own finds in a sample of texts.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fitting import fit_in_task

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 4000
FEATURES = 1 << 14
MIN_PROBABILITY = 0.95
SWEEPS = 10
SAME_LABEL = 2.0

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first one, so that long runs cost no more than their length.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_SIGNS = re.compile(r"[0-9@]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    return sum(_DOUBLED[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses around each at sign, the longest to the left."""
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, 0, floor
        at = text.find("@", max(at + 1, floor))


def patterns(text: str) -> list[Span]:
    """Personal data in its usual forms, by start and then kind."""
    found = list(emails(text))
    found += ((m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m.groups()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += ((m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return sorted(found)


class Nodes:
    """The words with digits or at signs of several texts: their features and the links between them."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, int, int]] = []  # text, start, end
        self.features: list[list[int]] = []
        self.beside: list[tuple[int, int]] = []
        self.repeats: list[tuple[int, int]] = []

    def add(self, number: int, text: str) -> None:
        words = [(m[0], m.start(), m.end()) for m in _WORD.finditer(text)]
        last: dict[str, int] = {}
        previous = -2
        for k, (word, start, end) in enumerate(words):
            if not _SIGNS.search(word):
                continue
            node = len(self.spans)
            shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "9", word))[:40]
            around = [re.sub(r"[0-9]", "9", words[j][0].lower()) if 0 <= j < len(words) else "" for j in (k - 1, k + 1)]
            names = (f"shape {shape}", f"size {min(len(word), 30)}", f"digits {min(len(_digits(word)), 20)}",
                     f"at {'@' in word}", f"before {around[0]}", f"after {around[1]}", "any")
            self.spans.append((number, start, end))
            self.features.append([zlib.crc32(x.encode()) % FEATURES for x in names])
            if previous == k - 1:
                self.beside.append((node - 1, node))
            key = _digits(word) if len(_digits(word)) > 3 else word.lower()
            if key in last:
                self.repeats.append((last[key], node))
            last[key], previous = node, k


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_field(texts: pa.Array, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features by label, and potentials of labels side by side; label 0 is anything else."""
    nodes, labels = Nodes(), []
    for number, text in enumerate(texts.to_pylist()):
        known, size = patterns(text), len(nodes.spans)
        nodes.add(number, text)
        labels += [next((kind + 1 for s, kind, e in known if s < end and start < e), 0) for _, start, end in nodes.spans[size:]]
    weights, counts = np.zeros((FEATURES, len(KINDS) + 1)), np.ones((len(KINDS) + 1,) * 2)
    if not labels:
        return weights, np.zeros_like(counts)
    features, truth = np.array(nodes.features), np.eye(len(KINDS) + 1)[labels]
    seen = np.full_like(weights, 1e-8)
    for _ in range(40):
        error = _softmax(weights[features].sum(1)) - truth
        slope = np.stack([np.bincount(features.ravel(), np.repeat(e, features.shape[1]), FEATURES) for e in error.T], 1)
        slope = slope / len(labels) + 1e-5 * weights
        seen += slope * slope
        weights -= 0.3 * slope / np.sqrt(seen)
    for a, b in nodes.beside:
        counts[labels[a], labels[b]] += 1
    share = counts / counts.sum()
    return weights, np.log(share / (share.sum(1, keepdims=True) * share.sum(0)))


def propagate(own: np.ndarray, links: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Marginals by loopy message passing; ``potentials`` holds one table per link (from, to)."""
    if not len(links):
        return _softmax(own)
    start, end = np.concatenate([links, links[:, ::-1]]).T
    tables = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(start)), len(links))
    messages = np.zeros((len(start), own.shape[1]))
    total = lambda: own + np.stack([np.bincount(end, m, len(own)) for m in messages.T], 1)
    for _ in range(SWEEPS):
        sent = (total()[start] - messages[back])[:, :, None] + tables
        top = sent.max(1)
        new = np.log(np.exp(sent - top[:, None]).sum(1)) + top
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
    return _softmax(total())


def further(model: tuple[np.ndarray, np.ndarray], texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field adds: runs of words of one likely label that no pattern has touched."""
    weights, beside = model
    nodes, added = Nodes(), [[] for _ in texts]
    for number, text in enumerate(texts):
        if _SIGNS.search(text):
            nodes.add(number, text)
    if not nodes.spans:
        return added
    links = np.array([*nodes.beside, *nodes.repeats], np.int64).reshape(-1, 2)
    repeated = np.broadcast_to(SAME_LABEL * np.eye(len(beside)), (len(nodes.repeats), *beside.shape))
    tables = np.concatenate([np.broadcast_to(beside, (len(nodes.beside), *beside.shape)), repeated])
    odds = propagate(weights[np.array(nodes.features)].sum(1), links, tables)
    joined = {b for _, b in nodes.beside}
    open_run = None
    for node in np.flatnonzero((odds[:, 1:] >= MIN_PROBABILITY).any(1)).tolist():
        number, start, end = nodes.spans[node]
        if any(s < end and start < e for s, _, e in known[number]):
            continue
        kind = int(odds[node, 1:].argmax())
        if open_run == (node - 1, kind) and node in joined:
            start = added[number].pop()[0]
        added[number].append((start, kind, end))
        open_run = node, kind
    return added


def find_personal_data(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` without text, with ``base`` and ``spans``: arrays of (start, kind number, end).

    ``base`` holds the patterns' finds, ``spans`` also what the field adds. Positions count
    characters, the end excluded. A null text is empty. The field learns from ``sample_rows``
    documents with a digit or an at sign, picked by a hash; columns of the results' names are replaced.
    """
    key = F.xxhash64("doc_id", F.length("text"))
    picked = documents.where(F.col("text").rlike("[0-9@]")).select(key.alias("key"), "text").orderBy("key").limit(sample_rows)
    model = fit_in_task(picked.withColumn("label", F.lit(0)), fit_field)
    own = documents.drop("base", "spans")
    spans = "array<struct<start:int,kind:int,end:int>>"
    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in own.schema if f.name != "text"]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    listed = lambda rows: pa.array([[dict(zip(("start", "kind", "end"), s)) for s in r] for r in rows], kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [patterns(t) if _SIGNS.search(t) else [] for t in texts]
            every = [sorted(b + more) for b, more in zip(base, further(model.value, texts, base))]
            rest = batch.drop_columns(["text"])
            yield pa.record_batch([*rest.columns, listed(base), listed(every)], names=[*rest.schema.names, "base", "spans"])

    return own.mapInArrow(search, ", ".join([*columns, f"base {spans}", f"spans {spans}"]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the usual forms of personal data in every document, and the places of all finds."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
