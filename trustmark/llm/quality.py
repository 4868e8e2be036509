"""A text-quality classifier: naive Bayes features with a linear support vector machine.

Each n-gram that a text has counts once, scaled by how much more often good texts have it than bad ones. The n-grams
run over words, and over the words' shapes: their case, what follows them, and whether they repeat the word before.
Junk such as shouting, symbol noise, tables or stuttering shows in the shapes whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from trustmark.llm.labels import LEAST, add_up, calibration, set_aside, tested_margins
from trustmark.llm.words import chunks, mix, slices, split_words

#: N-grams are hashed to 2 ** BITS features.
BITS = 18
#: Bytes of text in which support vectors are searched at once.
PART_BYTES = 8 << 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text, each once and in order, and where each text's begin."""
    words = split_words(texts)
    own, text, size = words.hashes(), words.owner(), 1 << BITS
    upper = ((words.data >= 65) & (words.data <= 90)).astype(np.uint64)
    second = np.minimum(words.start + 1, words.end - 1)
    repeated = np.append(False, own[1:] == own[:-1])[: len(own)].astype(np.uint64)
    shape = mix(words.gaps() + upper[words.start] + np.uint64(2) * upper[second] + np.uint64(4) * repeated)
    found = [text * size + _feature(own)]
    for n in (1, 3):
        fits = words.fits(n)
        found.append(text[fits] * size + _feature(words.grams(shape, n)[fits]))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & (size - 1), np.searchsorted(keys, np.arange(len(texts) + 1) * size)


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        found, first = features(texts)
        sums, sizes = np.zeros(len(texts)), np.diff(first)
        if len(found):
            sums[sizes > 0] = np.add.reduceat(self.weights[found], first[:-1][sizes > 0])
        return sums / np.sqrt(np.maximum(1, sizes))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; a text without words gets what its missing features leave."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def train(rows: pd.DataFrame | DataFrame, smoothing: float = 1.0, cost: float = 1.0, passes: int = 12, seed: int = 0) -> QualityModel:
    """Fit to every row of ``text, label``. A fifth of the texts calibrates the probabilities and isn't fitted to.

    Features are counted over all rows. Support vectors are found in parts of PART_BYTES, and each feature has its mean
    weight in the parts that use it.
    """
    counts = add_up(rows, _counts, ((1 << BITS) + 1, 4))
    fitted, tested = counts[:, :2], counts[:, 2:]
    if not counts[-1].any():
        return QualityModel(np.zeros(1 << BITS), 1.0, 0.0)
    every = not fitted[-1].all()
    share = smoothing + (fitted + tested if every else fitted)[:-1]
    ratio = np.log(share[:, 1] / share[:, 1].sum()) - np.log(share[:, 0] / share[:, 0].sum())

    def fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((1 << BITS, 2))
        for part in chunks(batches, size=PART_BYTES):
            part = part if every else part.filter(pa.array(~set_aside(part.column("text"))))
            if part.num_rows:
                found, first = _all_features(part.column("text"))
                label = np.where(part.column("label").to_numpy() == 1, 1.0, -1.0)
                weights = _support_vectors(ratio[found], found, first, label, cost, passes, seed)
                total += np.column_stack([weights, weights != 0]) * part.num_rows
        return total

    total = add_up(rows, fit, (1 << BITS, 2))
    model = QualityModel(ratio * total[:, 0] / np.maximum(1, total[:, 1]), 1.0, 0.0)
    found = tested_margins(rows, model.margins, tested[-1].min() < LEAST)
    model.slope, model.offset = calibration(*(found[x].to_numpy() for x in ("margin", "label", "weight")))
    return model


def _all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``features`` of more texts than are handled in one go."""
    parts = [features(x) for x in slices(texts)]
    return np.concatenate([x for x, _ in parts]).astype(np.int32), np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in parts])))


def _counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How many texts have each feature, and in the last line how many there are: fitted ones of label 0 and 1, then those set aside."""
    counts = np.zeros(((1 << BITS) + 1, 4))
    for rows in chunks(batches):
        group = 2 * set_aside(rows.column("text")) + rows.column("label").to_numpy()
        found, first = features(rows.column("text"))
        np.add.at(counts, (found, np.repeat(group, np.diff(first))), 1)
        counts[-1] += np.bincount(group, minlength=4)
    return counts


def _support_vectors(values: np.ndarray, found: np.ndarray, first: np.ndarray, label: np.ndarray, cost: float, passes: int, seed: int) -> np.ndarray:
    """Weights that minimise the hinge loss, by dual coordinate descent: one row's multiplier at a time."""
    weights, alpha, order = np.zeros(1 << BITS), np.zeros(len(label)), np.random.default_rng(seed)
    rows = [(found[a:b], values[a:b] / np.sqrt(max(1, b - a))) for a, b in zip(first[:-1], first[1:])]
    norms = [float(x @ x) for _, x in rows]
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            if norms[i] > 0:
                new = min(cost, max(0.0, alpha[i] - (label[i] * float(weights[at] @ x) - 1) / norms[i]))
                weights[at] += (new - alpha[i]) * label[i] * x
                alpha[i] = new
    return weights
