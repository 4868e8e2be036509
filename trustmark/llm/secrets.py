"""Finding leaked secrets: long mixed strings and values assigned to telling names, and a random forest that tells credentials from look-alikes.

The forest reads a candidate's length, how its characters follow each other, how much of it is made of common letter
groups, whether it looks like a path, and the words around it. It is fitted to labelled findings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.llm.words import chunks, text_bytes

#: A run of characters that keys and tokens are made of, with a digit; equals signs only fill up its end.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{14,}+(?:={1,2}(?![A-Za-z0-9+/_=.-]))?")
#: The least length of a candidate that isn't assigned to a telling name.
LEAST = 16
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
#: Names that secrets are commonly assigned to, with the sign after them.
_SIGN = r"(?:secret|token|passw(?:or)?d|api_?key|access_?key|private_?key|credential)s?[\"']?\s*[:=]{1,2}>?"
_NAMES = re.compile(_SIGN + r"\s*[\"']?\Z", re.IGNORECASE)
#: What is assigned to them: all between quotes, or else up to white space, a quote or the next field of a query string.
_ASSIGNED = re.compile(_SIGN + r"""[ \t]*(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'|["']?((?:(?!&[\w.-]+=)[^\s"'])++))""", re.IGNORECASE)
#: A part of each name, to pass over texts without any.
_PARTS = ("secret", "token", "passw", "key", "credential")
#: Values that are as likely words or amounts as secrets.
_PLAIN = re.compile(r"[\W\d_]{1,15}|[^\d_]*")
#: Characters before a candidate that are looked at, and buckets for the words there.
CONTEXT, BUCKETS = 40, 12


def candidates(text: str) -> list[tuple[int, int]]:
    """Where each candidate begins and ends: long mixed strings, and whatever is assigned to a telling name."""
    assigned = []
    lower = text.lower()
    if any(x in lower for x in _PARTS):
        for m in _ASSIGNED.finditer(text):
            a, b = m.span(m.lastindex)
            if m.lastindex == 3:  # marks after a bare value belong to the sentence or list around it
                b = a + len(m[3].rstrip(",;.)]}>"))
            if a < b:
                assigned.append((a, b))
    found, at = [], 0
    for a, b in (m.span() for m in _CANDIDATE.finditer(text)) if _DIGIT.search(text) else ():
        while at < len(assigned) and assigned[at][1] <= a:
            at += 1
        if b - a >= LEAST and (at == len(assigned) or assigned[at][0] >= b):
            found.append((a, b))
    return sorted(found + assigned)


def common_groups(texts: list[str], most: int = 3000) -> frozenset[str]:
    """The dictionary: groups of three letters that the texts' words have most often."""
    counts: dict[str, int] = {}
    for text in texts:
        for word in _WORD.findall(text.lower()):
            for i in range(len(word) - 2):
                counts[word[i : i + 3]] = counts.get(word[i : i + 3], 0) + 1
    return frozenset(sorted(counts, key=lambda x: (-counts[x], x))[:most])


def table_groups(docs: DataFrame, text: str = "text", most: int = 3000) -> frozenset[str]:
    """The dictionary of a whole table, of the letters a to z; each task returns one count for each group at most."""
    place = np.full(256, -1)
    place[ord("a") : ord("z") + 1] = place[ord("A") : ord("Z") + 1] = np.arange(26)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(26**3, np.int64)
        for batch in chunks(batches):
            data, bounds = text_bytes(batch.column("text"))
            letter = place[data]
            fits = (letter[:-2] >= 0) & (letter[1:-1] >= 0) & (letter[2:] >= 0)
            for back in (1, 2):  # not from one text into the next
                cut = bounds[1:-1] - back
                fits[cut[(cut >= 0) & (cut < len(fits))]] = False
            counts += np.bincount((letter[:-2] * 676 + letter[1:-1] * 26 + letter[2:])[fits], minlength=26**3)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["letters", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "letters").limit(most).collect()
    return frozenset("".join(chr(97 + r["letters"] // n % 26) for n in (676, 26, 1)) for r in top)


def features(text: str, start: int, end: int, common: frozenset[str]) -> list[float]:
    """What the forest knows of a candidate."""
    own, before = text[start:end], text[max(0, start - CONTEXT) : start]
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "." for c in own]
    follows = [kinds[i] + kinds[i + 1] for i in range(len(own) - 1)]
    groups = [own[i : i + 3].lower() for i in range(len(own) - 2)]
    share = np.array([own.count(c) for c in set(own)]) / len(own)
    near = [0.0] * BUCKETS
    for word in _WORD.findall(before.lower())[-2:]:
        near[zlib.crc32(word.encode()) % BUCKETS] = 1.0
    return [
        len(own), sum(x[0] != x[1] for x in follows) / max(1, len(follows)), *(follows.count(x) / max(1, len(follows)) for x in ("aa", "AA", "00", "a0", "0a", "..")),
        sum(x in common for x in groups) / max(1, len(groups)), own.count("/") + own.count("."), -float(share @ np.log2(share)),
        before.rstrip(" \"'")[-1:] in (":", "="), text[end : end + 1] in ("'", '"'), *near,
    ]


@dataclass
class Forest:
    """Trees as tables: the feature and bound of each node, its two followers, and the share of secrets in it."""

    trees: list[np.ndarray]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := tree[at, 0] >= 0).any():
                above = rows[np.arange(len(rows)), np.maximum(tree[at, 0], 0).astype(int)] > tree[at, 1]
                at = np.where(inner, np.where(above, tree[at, 3], tree[at, 2]).astype(int), at)
            total += tree[at, 4]
        return total / max(1, len(self.trees))


def train(rows: np.ndarray, secret: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 0) -> Forest:
    """A forest over features and labels (0 or 1); each tree sees a resample, each split a few features."""
    pick, grown = np.random.default_rng(seed), []
    for _ in range(trees if len(rows) else 0):
        nodes: list[list[float]] = []

        def grow(at: np.ndarray, left: int) -> int:
            own, here = secret[at], len(nodes)
            nodes.append([-1, 0, 0, 0, float(own.mean())])
            best = (own.mean() * (1 - own.mean()) * len(own) - 1e-9, -1, 0.0)
            if left and 0 < own.mean() < 1:
                for f in pick.choice(rows.shape[1], max(1, round(rows.shape[1] ** 0.5)) + 1, replace=False):
                    for bound in np.unique(np.quantile(rows[at, f], np.linspace(0.05, 0.95, 12))):
                        above = rows[at, f] > bound
                        if above.any() and not above.all():
                            a, b = own[above], own[~above]
                            best = min(best, (a.mean() * (1 - a.mean()) * len(a) + b.mean() * (1 - b.mean()) * len(b), int(f), float(bound)))
            if best[1] >= 0:
                above = rows[at, best[1]] > best[2]
                nodes[here][:4] = [best[1], best[2], grow(at[~above], left - 1), grow(at[above], left - 1)]
            return here

        grow(pick.integers(0, len(rows), len(rows)), depth)
        grown.append(np.array(nodes))
    return Forest(grown)


def _labelled(text: str) -> Iterator[tuple[int, int, int]]:
    for a, b in candidates(text):
        if _NAMES.search(text[max(0, a - CONTEXT) : a]):
            if not _PLAIN.fullmatch(text, a, b):
                yield a, b, 1
            elif re.match(r"[a-z]+ [a-z]", text[a : b + 2]):  # a sentence goes on
                yield a, b, 0
        elif not re.search("[A-Za-z]", text[a:b]) or re.fullmatch(r"[A-Za-z./_-]+[0-9]{1,4}", text[a:b]):
            yield a, b, 0


def labelled_findings(texts: list[str]) -> pd.DataFrame:
    """``text, start, end, secret`` for candidates that can be labelled by rule, for want of reviewed findings.

    A candidate assigned to a name such as ``api_key`` is a secret, unless it could be a plain word or amount; the first
    word of a sentence isn't. Elsewhere one of digits and marks alone, or made of letters with a number at its end,
    isn't. Others are left out.
    """
    return pd.DataFrame([(text, *found) for text in texts for found in _labelled(text)], columns=["text", "start", "end", "secret"])


def labelled_features(docs: DataFrame, common: frozenset[str], each: int, doc_id: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """``features, secret`` of at most ``each`` findings of either label, out of all that the rule labels in the table.

    They are chosen by a hash of their place, so a rare label is found however large the table is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, texts = batch.column("key").to_pylist(), batch.column("text").to_pylist()
            found = [(k, a, label, features(t, a, b, common)) for k, t in zip(keys, texts) for a, b, label in _labelled(t or "")]
            key, start, label, own = zip(*found) if found else [()] * 4
            columns = [pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(label, pa.int32()), pa.array(own, pa.list_(pa.float64()))]
            yield pa.record_batch(columns, ["key", "start", "secret", "features"])

    rows = docs.select(F.xxhash64(doc_id).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, "key long, start long, secret int, features array<double>")
    picked = [found.where(F.col("secret") == k).orderBy(F.xxhash64("key", "start"), "key", "start").limit(each) for k in (0, 1)]
    return picked[0].union(picked[1]).toPandas().sort_values(["key", "start"], ignore_index=True)[["features", "secret"]]


@dataclass
class SecretFinder:
    forest: Forest
    common: frozenset[str]

    @classmethod
    def fit(cls, findings: pd.DataFrame, texts: list[str]) -> SecretFinder:
        """``findings``: text, start, end, secret (0 or 1). ``texts`` give the dictionary."""
        common = common_groups(texts)
        rows = np.array([features(r.text, r.start, r.end, common) for r in findings.itertuples()], float)
        return cls(train(rows, findings["secret"].to_numpy(float)), common)

    @classmethod
    def fit_table(cls, docs: DataFrame, each: int, doc_id: str = "doc_id", text: str = "text") -> SecretFinder:
        """Fitted to at most ``each`` findings of either label, with the dictionary of all texts."""
        common = table_groups(docs, text)
        rows = labelled_features(docs, common, each, doc_id, text)
        return cls(train(np.array(rows["features"].tolist(), float), rows["secret"].to_numpy(float)), common)

    def scores(self, text: str) -> list[tuple[int, int, float]]:
        found = candidates(text)
        if not found:
            return []
        return [(a, b, s) for (a, b), s in zip(found, self.forest(np.array([features(text, a, b, self.common) for a, b in found], float)).tolist())]


def find_secrets(docs: DataFrame, finder: SecretFinder, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row for each candidate: ``doc_id, start, end`` (characters, end exclusive), ``score``, ``secret`` (score at
    least ``least``) and ``value_sha256``, which tells repeats apart without showing the value. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [(i, a, b, s, t[a:b]) for i, t in enumerate(batch.column("text").to_pylist()) for a, b, s in finder.scores(t or "")]
            own, start, end, score, value = zip(*found) if found else [()] * 5
            columns = [batch.column("doc_id").take(pa.array(own, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(score, pa.float64()), pa.array(value, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "start", "end", "score", "value"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, start long, end long, score double, value string")
    return found.select("doc_id", "start", "end", "score", (F.col("score") >= least).alias("secret"), F.sha2("value", 256).alias("value_sha256"))
