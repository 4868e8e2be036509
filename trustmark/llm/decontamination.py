"""Finding benchmark passages in training documents by winnowing.

Of every run of neighbouring K-grams that fills a window, winnowing keeps the one with the smallest hash. Two texts
that share a window's words in a row therefore keep a common K-gram of them, though each is read on its own. Equal
fingerprints are joined and extended word by word, so only true matches count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmark.llm.key_filter import KeyFilter
from trustmark.llm.words import Words, chunks, split_words
from trustmark.session import checkpoint_root

#: Words in a fingerprint.
K = 5

#: size: words that a match must have; key: hash of the fingerprint; at: its first word; before: words of
#: ``passage`` that stand before it. The passage holds every match of ``size`` words with this fingerprint.
_PRINT = pa.struct([("size", pa.int32()), ("key", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("passage", pa.string())])
_FIELDS = [x.name for x in _PRINT]
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def winnow(grams: np.ndarray, fits: np.ndarray, span: int) -> np.ndarray:
    """Which grams are the smallest of some ``span`` neighbours, ties included. ``fits``: neighbours from here on count."""
    kept, size = np.zeros(len(grams), bool), len(grams) - span + 1
    if size > 0:
        least = grams[:size].copy()
        for j in range(1, span):
            np.minimum(least, grams[j : size + j], out=least)
        for j in range(span):
            kept[j : size + j] |= fits[:size] & (least == grams[j : size + j])
    return kept


def _prints(words: Words, sizes: list[int], window: int, wanted: KeyFilter | None = None) -> list[list[tuple]]:
    """The fingerprints of each text. Below ``window`` words, every run of a size is a fingerprint of its own."""
    hashes, out = words.hashes(), [[] for _ in words.counts]
    for size in sizes:
        k = K if size == window else size
        keys = words.grams(hashes, k)
        found = wanted(keys) if wanted else np.ones(len(keys), bool)
        if not found.any():
            continue
        fits = words.fits(size)
        found &= winnow(keys, fits, size - k + 1)
        at = np.flatnonzero(found)
        text = np.searchsorted(words.first, at, "right") - 1
        first = np.maximum(words.first[text], at - (size - k))
        last = np.minimum(words.first[text + 1], at + size) - 1
        for t, key, a, f, z in zip(text.tolist(), keys[at].view(np.int64).tolist(), at.tolist(), first.tolist(), last.tolist()):
            out[t].append((size, key, a - int(words.first[t]), a - f, words.text(f, z)))
    return out


def _scan(texts: DataFrame, name: str, window: int, sizes: list[int] | None = None, wanted: KeyFilter | None = None) -> DataFrame:
    """``name, n_words, prints`` of each row. Without ``sizes``, a text shorter than the window is one fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for part in [batch] if sizes else [batch.slice(i, 1) for i in range(batch.num_rows)]:
                words = split_words(part.column("text"))
                own = sizes or [n for n in [min(window, int(words.counts[0]))] if n]
                prints = [[dict(zip(_FIELDS, x)) for x in row] for row in _prints(words, own, window, wanted)]
                yield pa.record_batch([part.column(name), pa.array(words.counts, pa.int64()), pa.array(prints, pa.list_(_PRINT))], [name, "n_words", "prints"])

    kind = texts.schema[name].dataType.simpleString()
    return texts.mapInArrow(run, f"{name} {kind}, n_words long, prints array<struct<size int, key long, at int, before int, passage string>>")


def matched(size: int, before: int, passage: str, item_before: int, item_passage: str, window: int) -> tuple[int, int] | None:
    """Words by which a common fingerprint's match begins before it and ends after its start; None if it's too short."""
    own, item, k = _WORD.findall(passage.translate(_LOWER)), _WORD.findall(item_passage.translate(_LOWER)), K if size == window else size
    if own[before : before + k] != item[item_before : item_before + k]:
        return None
    left, right = 0, k
    while left < min(before, item_before) and own[before - left - 1] == item[item_before - left - 1]:
        left += 1
    while before + right < len(own) and item_before + right < len(item) and own[before + right] == item[item_before + right]:
        right += 1
    return (left, right) if left + right >= size else None


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each document, the words that lie in a passage of ``window`` words or more which a benchmark item has too.

    An item of fewer words counts where all of it occurs. Columns: ``doc_id, n_words, n_hit`` (words in such
    passages), ``item_ids`` (sorted as strings; items with a null id are left out), ``spans`` (from which word to
    which, end exclusive; they may overlap). Texts without words match nothing. Repeated items count once for each id,
    repeated document rows are told apart by nothing but their id, so ids should be unique. No documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    items = _scan(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "item_id", window)
    items = items.select("item_id", F.explode("prints").alias("i")).select("item_id", "i.*").checkpoint()
    sizes = sorted((r["size"] for r in items.select("size").distinct().collect()), reverse=True)  # window different ones at most
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    read = _scan(rows, "doc_id", window, sizes or [window], KeyFilter(items, "key")).checkpoint()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if found := matched(r["size"], r["before"], r["passage"], r["item_before"], r["item_passage"], window):
                    out.append((r["doc_id"], r["item_id"], r["at"] - found[0], r["at"] + found[1]))
            names = ["doc_id", "item_id", "first", "last"]
            kinds = [batch.schema.field("doc_id").type, batch.schema.field("item_id").type, pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)

    prints = read.select("doc_id", F.explode("prints").alias("d")).select("doc_id", "d.*")
    pairs = prints.join(items.withColumnsRenamed({"before": "item_before", "passage": "item_passage"}).drop("at"), ["size", "key"])
    doc_kind, item_kind = (x.schema[n].dataType.simpleString() for x, n in ((rows, "doc_id"), (items, "item_id")))
    hits = pairs.mapInArrow(extend, f"doc_id {doc_kind}, item_id {item_kind}, first long, last long")
    hits = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"), F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans")
    )
    return read.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans",
    )


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda done, x: F.struct(
        F.greatest(done["end"], x["last"]).alias("end"), (done["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(done["end"], x["first"]))).alias("n")
    )
    return F.aggregate(spans, start, add, lambda done: done["n"])
