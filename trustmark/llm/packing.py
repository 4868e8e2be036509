"""Packing tokenised documents into training sequences of one length with little padding.

Full windows are cut off each document first. What remains is cut into quarters of a window at most, and these
pieces are divided over as few windows as can hold them by Karmarkar-Karp differencing, which makes their fill nearly
equal. Uncut remainders would leave three times as much padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmark.llm.encode import encoder
from trustmark.llm.words import chunks

#: Pieces that are divided together.
GROUP = 4096
#: Bytes of text that a task packs on average at least; each task may leave a window half full.
TASK_BYTES = 4 << 20


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each length, by Karmarkar-Karp multiway differencing.

    Each partial division starts as one length alone. The two with the largest imbalance are merged again and
    again, the fullest windows of one with the emptiest of the other.
    """
    joined = np.arange(len(lengths))  # each item points to the item whose window it joined
    heap = [(-int(x), i, np.array([x], np.int64), np.array([i])) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, items = heapq.heappop(heap)  # sums from large to small; empty windows are left out
        _, _, more, others = heapq.heappop(heap)
        both = max(0, len(sums) + len(more) - windows)
        if both:
            joined[others[-both:][::-1]] = items[-both:]
            sums = sums.copy()
            sums[-both:] += more[-both:][::-1]
        sums, items = np.append(sums, more[: len(more) - both]), np.append(items, others[: len(others) - both])
        rank = np.argsort(-sums, kind="stable")
        sums, items = sums[rank], items[rank]
        heapq.heappush(heap, (int(sums[-1] if len(sums) == windows else 0) - int(sums[0]), order, sums, items))
    while (joined[joined] != joined).any():
        joined = joined[joined]
    return np.unique(joined, return_inverse=True)[1]


def divide(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length, with as few windows as differencing can keep within ``capacity``."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        found = difference(lengths, windows)
        over = int(np.bincount(found, lengths).max()) - capacity
        if over <= 0:
            return found
        windows += max(1, windows * over // capacity)


def pack(
    docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1, group: int = GROUP
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    ``definition``: a tokenizer's JSON. Each document's ids end with ``end_id``; a null or empty text is that id alone.
    Columns: ``doc_id, start`` (ids of the document before the piece), ``length, doc_tokens, sequence_id, offset``
    (ids of the sequence before the piece), ``token_ids`` (binary, little-endian unsigned 32-bit). Each task packs
    the rows it reads, so no token is shuffled; a task that runs again gives the same rows. Small partitions are read
    together, so that padding stays low in any partitioning. No rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence, rest = encoder(definition), TaskContext.get().partitionId() << 36, []

        def divided() -> list[tuple]:
            nonlocal sequence
            window, rows, filled = divide(np.array([x[2] for x in rest]), capacity), [], {}
            for at, (doc, start, length, tokens, ids) in zip(window.tolist(), rest):
                rows.append((doc, start, length, tokens, sequence + at, filled.get(at, 0), ids))
                filled[at] = filled.get(at, 0) + length
            sequence += len(filled)
            rest.clear()
            return rows

        for batch in chunks(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist(), end_id)):
                tokens = len(ids) // 4
                full = tokens - tokens % capacity
                for start in range(0, full, capacity):
                    rows.append((doc, start, capacity, tokens, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                    sequence += 1
                for start in range(full, tokens, capacity // 4):
                    end = min(tokens, start + capacity // 4)
                    rest.append((doc, start, end - start, tokens, ids[4 * start : 4 * end]))
                if len(rest) >= group:
                    rows += divided()
            yield from _batch(rows, batch.schema.field("doc_id").type)
        if rest:
            yield from _batch(divided(), batch.schema.field("doc_id").type)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return rows.coalesce(max(1, size // TASK_BYTES)).mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def _batch(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        kinds = [kind, *[pa.int64()] * 5, pa.binary()]
        doc, start, length, tokens, sequence, offset, ids = zip(*rows)
        columns = (doc, start, length, tokens, sequence, offset, ids)
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
