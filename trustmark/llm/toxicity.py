"""A toxicity classifier: a convolutional network over hashed word embeddings, trained by Spark tasks in numpy.

Each word is the sum of the vectors of its own hash and of its beginnings, so forms of an abusive word share what is
learnt. Filters of several widths slide over the words, and the strongest response of each in the text counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmark.llm.labels import LEAST, add_up, calibration, set_aside, tested_margins
from trustmark.llm.words import Words, chunks, split_words

#: Words and their beginnings (of so many bytes) are hashed to 2 ** BITS vectors of SIZE numbers.
BITS, SIZE, BEGINNINGS = 17, 8, (4, 5, 6, 7)
#: Words that a filter spans, and filters of each width.
WIDTHS, FILTERS = (1, 2, 3), 8
#: How often the tasks' models are averaged, and up to how many texts training goes through them most often.
ROUNDS, FEW = 3, 3200


def pieces(words: Words) -> np.ndarray:
    """The vectors that make up each word, one row for each kind."""
    return np.stack([(h >> np.uint64(64 - BITS)).astype(np.int32) for h in words.hashes(*BEGINNINGS)])


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    filters: list[np.ndarray]  # for each width: word x size x filter
    biases: np.ndarray
    output: np.ndarray
    middle: float = 1.0
    slope: float = 1.0
    offset: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def threshold(self, lang: Column) -> Column:
        """The score from which on a text in this language counts as toxic."""
        found = F.lit(self.thresholds[None])
        for name, value in self.thresholds.items():
            if name is not None:
                found = F.when(lang == name, value).otherwise(found)
        return found

    def responses(self, found: np.ndarray, words: Words, places: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Each text's strongest response of each filter, if asked for the words at which they begin, and all words' vectors."""
        vectors = self.vectors[found[0]]
        for x in found[1:]:
            vectors += self.vectors[x]
        filled = np.flatnonzero(words.counts)
        best = np.zeros((len(words.counts), len(self.output)), np.float32)
        place = np.zeros(best.shape, np.int64) if places else None
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            out = vectors @ weights[0]
            for j in range(1, width):
                out[:-j] += vectors[j:] @ weights[j]
            out += self.biases[own]
            out[~words.fits(width)] = 0
            if len(filled):
                top = np.maximum.reduceat(out, words.first[filled], axis=0)
                best[filled, own] = np.maximum(top, 0)
                if places:
                    at = np.where(out == np.repeat(top, words.counts[filled], axis=0), np.arange(len(out))[:, None], -1)
                    place[filled, own] = np.maximum.reduceat(at, words.first[filled], axis=0)
        return best, place, vectors

    def numbers(self) -> np.ndarray:
        """Everything that is learnt from rows of texts, in lines of SIZE numbers."""
        arrays = (self.vectors, *self.filters, self.biases, self.output, np.full(SIZE, self.middle))
        return np.concatenate([x.ravel() for x in arrays]).astype(np.float32).reshape(-1, SIZE)

    def with_numbers(self, numbers: np.ndarray) -> ToxicityModel:
        """The same model with other ``numbers``, in arrays of its own."""
        arrays = (self.vectors, *self.filters, self.biases, self.output)
        parts = np.split(numbers.astype(np.float32).ravel(), np.cumsum([x.size for x in arrays]))
        vectors, *filters, biases, output = (part.reshape(x.shape) for part, x in zip(parts, arrays))
        return replace(self, vectors=vectors, filters=filters, biases=biases, output=output, middle=float(parts[-1][0]))

    def margins(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        return self.responses(pieces(words), words)[0] @ self.output

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets that of no response at all."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts).astype(float) + self.offset, -30, 30)))


def train(rows: pd.DataFrame | DataFrame, passes: int = 15, rate: float = 0.1, batch: int = 32, seed: int = 0) -> ToxicityModel:
    """Fit to every row of ``text, label, lang``. A fifth of the texts isn't fitted to: it calibrates the probabilities,
    and for each language the threshold with the best F1. Languages with few such texts take the threshold of all.

    Each of ROUNDS times, every task goes on from the same model with its own rows, and what they learnt is averaged.
    ``passes`` is how often few rows are gone through; many need fewer.
    """
    pick = np.random.default_rng(seed)
    model = ToxicityModel(
        pick.normal(0, 0.05, (1 << BITS, SIZE)).astype(np.float32),
        [pick.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        np.full(len(WIDTHS) * FILTERS, 0.2, np.float32),
    )
    counts = add_up(rows, _counts, ((1 << BITS) + 1, 4))
    fitted, tested = counts[:, :2], counts[:, 2:]
    if not counts[-1].any():
        return model
    every = not fitted[-1].all()
    if every:
        fitted = fitted + tested
    # One of the numbers starts as how much more often toxic texts have the word, which the filters begin by reading.
    model.vectors[:, 0] = _log_odds(fitted)
    for weights in model.filters:
        weights[0, 0] = np.abs(weights[0, 0]) + 0.3
    share = min(0.99, max(0.01, float(fitted[-1, 1] / fitted[-1].sum())))
    each = math.ceil(min(1, FEW / fitted[-1].sum()) * passes / ROUNDS)
    for done in range(0, ROUNDS * each, each):
        rates = [rate / (1 + step / 5) for step in range(done, done + each)]
        numbers = model.numbers()
        moved = add_up(rows, _learner(model, every, share, rates, batch, seed + done), (len(numbers), SIZE + 1))
        model = model.with_numbers(numbers + moved[:, :SIZE] / np.maximum(1, moved[:, SIZE:]))
    found = tested_margins(rows, model.margins, tested[-1].min() < LEAST, "lang")
    margins, label, weight = (found[x].to_numpy() for x in ("margin", "label", "weight"))
    model.slope, model.offset = calibration(margins, label, weight)
    score = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))
    model.thresholds = {None: _threshold(score, label, weight, 0.5)}
    for lang in found["lang"].dropna().unique():
        own = (found["lang"] == lang).to_numpy()
        model.thresholds[lang] = _threshold(score[own], label[own], weight[own], model.thresholds[None])
    return model


def _counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How many texts have each vector, and in the last line how many there are: fitted ones of label 0 and 1, then those set aside."""
    counts = np.zeros(((1 << BITS) + 1, 4))
    for rows in chunks(batches):
        words, group = split_words(rows.column("text")), 2 * set_aside(rows.column("text")) + rows.column("label").to_numpy()
        keys = np.unique(words.owner() << BITS | pieces(words))
        np.add.at(counts, (keys & ((1 << BITS) - 1), group[keys >> BITS]), 1)
        counts[-1] += np.bincount(group, minlength=4)
    return counts


def _log_odds(counts: np.ndarray, smoothing: float = 2.0) -> np.ndarray:
    share = (counts[:-1] + smoothing) / (counts[-1] + 2 * smoothing)
    return np.log(share[:, 1] / share[:, 0]) / 2


def _learner(model: ToxicityModel, every: bool, share: float, rates: list[float], batch: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], np.ndarray]:
    """What a task's rows add to the model's numbers, times their count, and this count where a number changed."""

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        before, pick, count = model.numbers(), np.random.default_rng(seed), 0
        own = model.with_numbers(before)
        for rows in chunks(batches):
            chosen = np.arange(rows.num_rows) if every else np.flatnonzero(~set_aside(rows.column("text")))
            pick.shuffle(chosen)
            data = []
            for i in range(0, len(chosen), batch):
                part = rows.take(pa.array(chosen[i : i + batch]))
                words = split_words(part.column("text"))
                data.append((pieces(words), words, part.column("label").to_numpy().astype(np.float32)))
            for rate in rates:
                for i in pick.permutation(len(data)):
                    _learn(own, *data[i], share, rate)
            count += len(chosen)
        moved = own.numbers() - before
        return np.column_stack([moved, moved.any(axis=1)]) * float(count)

    return learn


def _learn(model: ToxicityModel, found: np.ndarray, words: Words, label: np.ndarray, share: float, rate: float) -> None:
    """One step down the gradient of the logistic loss. Only the words with the strongest responses take part."""
    best, place, vectors = model.responses(found, words, places=True)
    error = (label - 1 / (1 + np.exp(-np.clip(best @ model.output - model.middle, -30, 30)))) / len(label)
    error *= np.where(label == 1, 0.5 / share, 0.5 / (1 - share))  # either label weighs the same
    model.middle -= rate * float(error.sum())
    active = error[:, None] * model.output * (best > 0)
    model.output = np.maximum(0, model.output + rate * error @ best)  # no word makes a text less toxic
    for i, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        push, at = active[:, own], place[:, own]
        model.biases[own] += rate * push.sum(0)
        for j in range(width):
            where = np.minimum(at + j, max(0, len(vectors) - 1))
            moved = push[:, :, None] * weights[j].T[None]
            weights[j] += rate * np.einsum("tf,tfs->sf", push, vectors[where]) if len(vectors) else 0
            if len(vectors):
                for kind in found:
                    np.add.at(model.vectors, kind[where].ravel(), rate * moved.reshape(-1, SIZE))


def _threshold(score: np.ndarray, label: np.ndarray, weight: np.ndarray, otherwise: float, least: int = LEAST) -> float:
    """The score from which on calling texts toxic gives the best F1, if there are ``least`` texts of either label."""
    if min(weight[label == 0].sum(), weight[label == 1].sum()) < least:
        return otherwise
    order = np.argsort(-score, kind="stable")
    right, called = np.cumsum((weight * label)[order]), np.cumsum(weight[order])
    at = int(np.argmax(right / (called + right[-1])))
    following = score[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((score[order[at]] + following) / 2)
