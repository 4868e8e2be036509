"""Token ids as ORC files in document order, for training readers that want any range of documents.

ORC run-length encodes the integers, keeps an index of each row group and, here, a Bloom filter on the document ids.
Readers take stripes in parallel and skip those that can't hold the documents they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustmark.llm.encode import encoder
from trustmark.llm.words import chunks

#: Bytes of text encoded in one go: the more, the fewer words are merged again.
_ENCODED_BYTES = 8 << 20


def write_tokens(docs: DataFrame, path: str, definition: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1) -> None:
    """Write ``doc_id, token_ids`` to a new folder, in ascending order of ids. Each file holds a range of them.

    ``definition``: a tokenizer's JSON. Each document's ids end with ``end_id``; a null or empty text is that id alone.
    Rows that share an id stay next to each other. The texts are shuffled, being smaller than their ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in chunks(batches, size=_ENCODED_BYTES):
            ids = encode(batch.column("text").to_pylist(), end_id)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "token_ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = ordered.mapInArrow(run, f"doc_id {kind}, token_ids array<int>")
    tokens.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("orc.compress", "zstd").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, token_ids``; a filter on ``doc_id`` skips files, stripes and row groups by their metadata."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole run of ids, read back from the files.

    Columns: ``doc_id, start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers). Sums are taken within each file, and over one row a file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ends = lists.offsets.to_numpy().astype(np.int64)
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(crc, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "token_ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    sizes = rows.mapInArrow(run, f"file string, doc_id {kind}, n_tokens long, ids_crc32 long").checkpoint()
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"))
    files = files.select("file", (F.sum("total").over(Window.orderBy("least")) - F.col("total")).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("within", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(files, "file")
    return placed.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
