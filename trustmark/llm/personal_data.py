"""Finding personal data: patterns, then a skip-chain conditional random field for mentions that patterns miss.

A document often writes a number in full once and loosely elsewhere, as a phone number without its country code. The
field links each mention to its neighbours and to the last similar one, however far back, and message passing makes
their labels agree. Pattern matches are certain; looser mentions take the label that the links and their form suggest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.llm.words import chunks
from trustmark.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: none, then the kinds.
LABELS = 1 + len(KINDS)
#: The log potential of similar mentions with the same label, where training texts have none.
AGREE = 6.0

_DIGIT = re.compile(r"[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Loosely written: digits with the marks used between them, or something with an at sign that is no full address.
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,3}[0-9])++(?![0-9A-Za-z])")
_HOST = re.compile(r"[A-Za-z0-9-]+")

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    double = [2 * int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in double)) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int, bool]]:
    """What stands around each at sign: from, to, and whether it is a full address."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        full = _DOMAIN.match(text, at + 1)
        if start < at and (found := full or _HOST.match(text, at + 1)):
            yield start, found.end(), bool(full)
            end = found.end() if full else end
        done, at = end, text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Every match of the patterns that also passes its kind's test, by start and kind. Kinds may overlap."""
    found = [(a, 0, b) for a, b, full in _addresses(text) if full]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(x := _digits(m[0])) <= 19 and passes_luhn(x)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def mentions(text: str, known: list[Span]) -> list[tuple[int, int, int]]:
    """The nodes of a document's field in order: start, end and label (0 where no pattern matched)."""
    nodes = [(a, b, 1 + kind) for a, kind, b in known]
    loose = [(a, b) for a, b, full in _addresses(text) if not full]
    if _DIGIT.search(text):
        loose += [m.span() for m in _NUMBER.finditer(text) if 7 <= len(_digits(m[0])) <= 19]
    taken, at, free = sorted(nodes), 0, []
    end = 0
    for a, b in sorted(loose):
        while at < len(taken) and taken[at][0] < b:
            end, at = max(end, taken[at][1]), at + 1
        if a >= end:
            free.append((a, b, 0))
    return sorted(nodes + free)


def links(text: str, nodes: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, and pairs of each mention with the last similar one before it.

    Similar: the same last seven digits, or the same name before the at sign.
    """
    last: dict[str, int] = {}
    skips = []
    for i, (a, b, _) in enumerate(nodes):
        name, sign, _ = text[a:b].lower().partition("@")
        key = name + sign if sign else _digits(name)[-7:]
        if key in last:
            skips.append((last[key], i))
        last[key] = i
    near = [(i, i + 1) for i in range(len(nodes) - 1)]
    return np.array(near, int).reshape(-1, 2), np.array(skips, int).reshape(-1, 2)


def form(text: str) -> list[float]:
    """What a mention looks like, whichever pattern it matches."""
    own = _digits(text)
    digits = len(own)
    return [1, 14 <= digits <= 19 and passes_luhn(own), "@" in text, text.count(".") == 3, "(" in text, "-" in text, " " in text, digits / 10, *(digits == n for n in (7, 8, 9, 10, 11, 12, 16))]


@dataclass
class SkipChainField:
    """Log potentials: of a form and a label, of neighbours' labels, and of similar mentions that have the same label."""

    forms: np.ndarray
    near: np.ndarray
    agree: float

    def labels(self, text: str, nodes: list[tuple[int, int, int]], rounds: int = 20) -> np.ndarray:
        """The probability of each label of each mention, by loopy message passing with pattern matches held."""
        own = np.array([form(text[a:b]) for a, b, _ in nodes], float) @ self.forms
        for i, (_, _, label) in enumerate(nodes):
            if label:
                own[i] = np.where(np.arange(LABELS) == label, 0, -50)
        near, skip = links(text, nodes)
        pairs = np.concatenate([near, near[:, ::-1], skip, skip[:, ::-1]])
        weights = np.concatenate([np.broadcast_to(w, (2 * len(e), LABELS, LABELS)) for w, e in ((self.near, near), (self.agree * np.eye(LABELS), skip))])
        back = np.concatenate([np.arange(len(near)) + len(near), np.arange(len(near)), np.arange(len(skip)) + len(skip) + 2 * len(near), np.arange(len(skip)) + 2 * len(near)])
        sent = np.zeros((len(pairs), LABELS))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, pairs[:, 1], sent)
            new = np.logaddexp.reduce((total[pairs[:, 0]] - sent[back])[:, :, None] + weights, axis=1) if len(pairs) else sent
            new -= new.max(1, keepdims=True) if len(pairs) else 0
            moved, sent = np.abs(new - sent).max(initial=0), (new + sent) / 2
            if moved < 1e-3:
                break
        total = own.copy()
        np.add.at(total, pairs[:, 1], sent)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def _labelled(label: np.ndarray, skips: np.ndarray) -> np.ndarray:
    """Which mentions have a known label: all but those that no pattern matches though one matches a similar mention."""
    matched = label > 0
    for a, b in (*skips, *skips[::-1]):
        matched[a] = matched[b] = matched[a] or matched[b]
    return (label > 0) | ~matched


def train(texts: list[str], steps: int = 300, rate: float = 0.5) -> SkipChainField:
    """Fit to what the patterns find in ``texts``, by pseudo-likelihood: each label given those it is linked to.

    A loose repeat of a match has no known label, so it teaches nothing. One weight makes similar mentions agree,
    whatever their kind, so a kind that is never repeated in ``texts`` has it too. It is ``AGREE`` unless similar
    mentions in them show otherwise.
    """
    forms, near, similar, gold = [], [], [], []
    for text in texts:
        nodes = mentions(text, pattern_spans(text))
        if not nodes:
            continue
        label, seen = np.array([n[2] for n in nodes], int), np.zeros((2, len(nodes), LABELS))
        linked = links(text, nodes)
        known = _labelled(label, linked[1])
        shown = np.eye(LABELS)[label] * known[:, None]
        for own, pairs in zip(seen, linked):
            np.add.at(own, pairs[:, 0], shown[pairs[:, 1]])
            np.add.at(own, pairs[:, 1], shown[pairs[:, 0]])
        forms += [form(text[a:b]) for (a, b, _), sure in zip(nodes, known) if sure]
        near.append(seen[0][known])
        similar.append(seen[1][known])
        gold.append(label[known])
    size = len(form(""))
    weights, agree = np.zeros((size + LABELS, LABELS)), AGREE
    if forms:
        x, same, y = np.hstack([np.array(forms, float), np.concatenate(near)]), np.concatenate(similar), np.eye(LABELS)[np.concatenate(gold)]
        for _ in range(steps):
            p = x @ weights + agree * same
            p = np.exp(p - p.max(1, keepdims=True))
            missed = y - p / p.sum(1, keepdims=True)
            weights += rate * (x.T @ missed / len(x) - 1e-3 * weights)
            agree += rate * ((same * missed).sum() / len(x) - 1e-2 * (agree - AGREE))
    pair = weights[size:]
    return SkipChainField(weights[:size], (pair + pair.T) / 2, agree)


def training_texts(docs: DataFrame, each: int, doc_id: str = "doc_id", text: str = "text") -> list[str]:
    """The texts of at most ``each`` documents with a pattern match and as many with loose mentions only.

    All documents are searched, so rare matches are among them; the choice goes by a hash of the id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [mentions(t, pattern_spans(t)) if t and ("@" in t or _DIGIT.search(t)) else [] for t in batch.column("text").to_pylist()]
            certain = pa.array([any(label for *_, label in x) if x else None for x in found], pa.bool_())
            yield pa.record_batch([batch.column("doc_id"), certain], ["doc_id", "certain"]).filter(certain.is_valid())

    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    having = rows.mapInArrow(run, f"doc_id {kind}, certain boolean").checkpoint()
    picked = [having.where(F.col("certain") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each).select("doc_id") for x in (True, False)]
    return [r["text"] or "" for r in rows.join(F.broadcast(picked[0].union(picked[1])), "doc_id", "left_semi").orderBy("doc_id").collect()]


def find(text: str, field: SkipChainField, least: float = 0.5) -> list[tuple[int, int, int, bool]]:
    """All spans by start and kind: start, kind, end, and whether a pattern found it."""
    known = pattern_spans(text)
    out = [(*span, True) for span in known]
    nodes = mentions(text, known)
    if any(not label for *_, label in nodes):
        for (a, b, label), p in zip(nodes, field.labels(text, nodes)):
            if not label and p[1:].max() >= least:
                out.append((a, int(p[1:].argmax()), b, False))
    return sorted(out)


def personal_data(docs: DataFrame, field: SkipChainField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of each row: ``kind, start, end`` in characters, end exclusive, and ``certain``.

    A null or empty text has none. Spans of different kinds may overlap.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b, "certain": c} for a, k, b, c in find(t or "", field)] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind string, start long, end long, certain boolean>>")
