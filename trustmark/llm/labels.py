"""Labelled rows for training text classifiers, and turning their margins into probabilities."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmark.llm.key_filter import KeyFilter
from trustmark.llm.words import chunks, slices, text_bytes
from trustmark.session import checkpoint_root

#: Texts of either label that are needed to test a classifier on a part of the rows. With fewer, all rows test it.
LEAST = 10


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fixed fold of each document: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, *more: str) -> DataFrame:
    """``text, label`` and ``more`` of every labelled document, in an order that depends on ids alone. Null labels don't count.

    The rows are stored under the checkpoint folder, because a classifier reads them several times. Most unlabelled texts
    are left out before texts are shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    key = F.xxhash64(F.col("doc_id").cast("string")).alias("__key")
    labelled = KeyFilter(known.select(key), "__key")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(labelled(batch.column("__key").to_numpy())))

    rows = docs.select(*dict.fromkeys(["doc_id", "text", *more]), key)
    rows = rows.mapInArrow(likely, rows.schema).join(known, "doc_id").repartition("doc_id")
    path = f"{checkpoint_root(docs.sparkSession)}/training-{uuid.uuid4().hex}"
    rows.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "label", *more).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def set_aside(texts: pa.Array) -> np.ndarray:
    """Whether each text belongs to the fifth that tests a classifier. Equal texts stay together."""
    data, bounds = text_bytes(texts)
    return np.array([crc32(data[a:b]) % 5 == 0 for a, b in zip(bounds[:-1], bounds[1:])], bool)


def add_up(rows: pd.DataFrame | DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the arrays of this shape that ``part`` makes of each task's ``text`` and ``label``.

    Tasks send only the lines of their array that aren't zero, and Spark adds them up in whole 2 ** -24ths, so the sum
    doesn't depend on their order. Rows in pandas are one part.
    """
    if isinstance(rows, pd.DataFrame):
        types = pa.schema([("text", pa.string()), ("label", pa.int32())])
        return part(iter([pa.RecordBatch.from_pandas(rows[["text", "label"]], types, preserve_index=False)]))
    names = [f"value{i}" for i in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.rint(part(batches) * 2.0**24).astype(np.int64)
        line = np.flatnonzero(own.any(axis=1))
        yield pa.record_batch([line, *own[line].T], ["line", *names])

    sent = rows.select("text", "label").mapInArrow(run, ", ".join(f"{x} long" for x in ("line", *names)))
    sums = sent.groupBy("line").agg(*(F.sum(x).alias(x) for x in names)).toPandas()
    total = np.zeros(shape)
    total[sums["line"].to_numpy(np.int64)] = sums[names].to_numpy(float) / 2.0**24
    return total


def tested_margins(rows: pd.DataFrame | DataFrame, margins: Callable[[pa.Array], np.ndarray], every: bool, *more: str) -> pd.DataFrame:
    """``margin, label`` and ``more`` of the texts set aside, or of ``every`` text, and as ``weight`` how many have the same.

    Margins are rounded to 256ths between -50 and 50, so the number of rows doesn't grow with the texts.
    """

    def rounded(texts: pa.Array) -> np.ndarray:
        chosen = np.full(len(texts), True) if every else set_aside(texts)
        found = np.full(len(texts), np.nan)
        if chosen.any():
            found[chosen] = np.rint(np.clip(margins(texts.filter(pa.array(chosen))), -50, 50) * 256) / 256
        return found

    by = ["margin", "label", *more]
    if isinstance(rows, pd.DataFrame):
        found = np.concatenate([rounded(x) for x in slices(pa.array(rows["text"], pa.string()))])
        counts = rows.assign(margin=found).dropna(subset="margin").groupby(by, dropna=False).size().reset_index(name="weight")
    else:
        scored = add_score(rows, rounded, "label", *more, name="margin")
        counts = scored.where(~F.isnan("margin")).groupBy(*by).agg(F.count("*").alias("weight")).toPandas()
    return counts.sort_values(by, ignore_index=True)


def calibration(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The slope and offset of the logistic curve that fits the labels best; a weak prior keeps the slope finite.

    A weight is the number of texts that a margin and label stand for.
    """
    scale = float(np.sqrt(np.cov(margins, aweights=weights, ddof=0))) or 1.0
    x, w = np.column_stack([margins / scale, np.ones(len(margins))]), weights.astype(float)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (w * (labels - p)) - 0.1 * fit * [1, 0]
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-3]), slope)
        fit += np.clip(step, -2, 2)
    return float(fit[0] / scale), float(fit[1])


def add_score(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], *kept: str, name: str = "score") -> DataFrame:
    """The ``kept`` columns and ``name``, a number for each text; memory doesn't follow the batch size.

    No rows give no rows. ``name`` must not be among the kept columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch([*(batch.column(x) for x in kept), pa.array(score(batch.column("text")), pa.float64())], [*kept, name])

    rows = docs.select(*dict.fromkeys([*kept, "text"]))
    fields = ", ".join(f"`{x}` {rows.schema[x].dataType.simpleString()}" for x in kept)
    return rows.mapInArrow(run, f"{fields}, `{name}` double")
