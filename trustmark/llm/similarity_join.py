"""Finding documents with much the same word sequences, by a forest of MinHash prefix trees.

A document is the set of its runs of five words. Equal sets are settled first and stand for one another. In each tree
the others have a signature of minima; two documents meet where they share a prefix of it. Long prefixes are shared by
near copies alone, so the prefix has the greatest length, the same for all documents, with which the trees together are
expected to find the wanted share of pairs at the threshold. Documents that meet are compared exactly, set by set, in blocks of bounded size. A pair counts in the first
tree where it meets, so links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.llm.components import components
from trustmark.llm.key_filter import KeyFilter
from trustmark.llm.words import Words, chunks, mix, split_words
from trustmark.session import checkpoint_root

#: Words in a run, trees in the forest, and the longest prefix of a tree's signature.
RUN, TREES, DEPTH = 5, 16, 12
#: Documents of a prefix that are compared at once with as many others.
BLOCK = 512


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix with which the forest finds this share of pairs at the threshold."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin. A shorter text is one run."""
    hashes = words.hashes()
    keys, fits = words.grams(hashes, RUN), words.fits(RUN)
    for text in np.flatnonzero((words.counts > 0) & (words.counts < RUN)):
        first, size = words.first[text], words.counts[text]
        keys[first] = mix(np.array([int(hashes[first : first + size] @ np.arange(3, 3 + 2 * size, 2, dtype=np.uint64))], np.uint64))[0]
        fits[first] = True
    return keys[fits], np.append(0, np.cumsum(fits))[words.first]


def _distinct(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same, sorted and each once within its text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)]
    return keys[new], np.searchsorted(text[new], np.arange(len(first)))


def _signatures(docs: DataFrame, length: int, kind: str) -> DataFrame:
    """``doc_id, set_key`` and ``prefixes``: one hash for each tree. Both are null for a text without words."""
    factors = np.random.default_rng(11).integers(1, 2**63, (TREES, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, first = _distinct(*runs(split_words(batch.column("text"))))
            filled = np.diff(first) > 0
            at = first[:-1][filled]
            prefixes = np.zeros((filled.sum(), TREES), np.uint64)
            sums = np.zeros((2, filled.sum()), np.uint64)
            if len(keys):
                sums[0], sums[1] = np.add.reduceat(keys, at), np.add.reduceat(mix(keys), at)
                for tree in range(TREES):
                    for factor in factors[tree]:
                        prefixes[:, tree] = mix(prefixes[:, tree] * np.uint64(3) + np.minimum.reduceat(keys * factor, at) + np.uint64(tree))
            row = np.full(len(filled), -1)
            row[filled] = np.arange(filled.sum())
            take = pa.array(row, mask=~filled)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(prefixes.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))
            sets = pa.array([a.tobytes() for a in np.ascontiguousarray(sums.T)], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), sets.take(take), lists.take(take)], ["doc_id", "set_key", "prefixes"])

    return docs.mapInArrow(run, f"doc_id {kind}, set_key binary, prefixes array<long>")


def _sets(docs: DataFrame, wanted: KeyFilter, kind: str) -> DataFrame:
    """``doc_id, runs``: the sets of the documents that are to be compared, and few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            batch = batch.filter(pa.array(wanted(batch.column("key").to_numpy())))
            if batch.num_rows:
                keys, first = _distinct(*runs(split_words(batch.column("text"))))
                yield pa.record_batch([batch.column("doc_id"), pa.array([keys[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["doc_id", "runs"])

    return docs.withColumn("key", F.xxhash64("doc_id")).mapInArrow(run, f"doc_id {kind}, runs binary")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of a prefix to pairs of blocks, so that any two of them meet in one group: tree, prefix, low, high."""
    count = F.ceil(F.col("size") / BLOCK).cast("int")
    own = members.withColumn("block", F.pmod(F.hash("doc_id"), count))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _meeting(table: pa.Table) -> np.ndarray:
    """Which rows of a group meet for the first time in this tree, across its two blocks or within its one."""
    tree, size = table["tree"][0].as_py(), table.num_rows
    prefixes = table["prefixes"].combine_chunks().values.to_numpy().reshape(size, TREES)
    first = np.ones((size, size), bool)
    for t in range(tree):
        first &= prefixes[:, None, t] != prefixes[None, :, t]
    np.fill_diagonal(first, False)
    if table["low"][0] != table["high"][0]:
        block = table["block"].to_numpy()
        first &= block[:, None] != block[None, :]
    return first


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sets have in common."""
    sizes = [len(x) for x in sets]
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, kept = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column, total = row[kept], place[column[kept]], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int((count > 1).sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with what is similar to it: a Jaccard index of ``threshold`` or more.

    Columns: ``doc_id, class_id`` (the smallest id that similar documents connect it to, or its own), ``n_links``
    (documents similar to it, copies included) and ``same_set_id`` (the smallest id with exactly its runs of words).
    Ids must be unique. A text of fewer than five words is one run; one without words is similar to nothing. The
    forest misses at most a share ``1 - recall`` of pairs right at the threshold; no link between unlike texts is made.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = _signatures(rows, prefix_length(threshold, recall), kind).checkpoint()
    sets = signed.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("prefixes").alias("prefixes")).checkpoint()

    met = sets.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    met = met.withColumn("size", F.count("*").over(Window.partitionBy("tree", "prefix"))).where(F.col("size") > 1).checkpoint()
    group = ["tree", "prefix", "low", "high"]

    def needed(table: pa.Table) -> pa.Table:
        return table.select(["tree", "prefix", "size", "doc_id"]).filter(pa.array(_meeting(table).any(1)))

    kinds = f"tree int, prefix long, size long, doc_id {kind}"
    signatures = sets.select("doc_id", "copies", "prefixes")
    compared = _blocks(met).join(signatures, "doc_id").groupBy(*group).applyInArrow(needed, kinds).distinct().checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in table["runs"].to_pylist()]
        size, shared = np.array([len(x) for x in own]), _shared(own)
        similar = _meeting(table) & (shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6)
        ids = table["doc_id"].to_numpy()
        root = np.argsort(np.argsort(ids, kind="stable"), kind="stable")  # ranks, so that ids of any type compare
        order = np.argsort(root)
        while True:
            least = np.minimum(root, np.where(similar, root[None, :], len(root)).min(1))
            if (least == root).all():
                break
            root = least
        found = similar.any(1)
        links = similar @ table["copies"].to_numpy()
        return pa.table({"a": table["doc_id"], "b": table["doc_id"].take(pa.array(order[root])), "links": pa.array(links, pa.int64())}).filter(pa.array(found))

    wanted = KeyFilter(compared.select(F.xxhash64("doc_id").alias("key")), "key")
    members = _blocks(compared).join(signatures, "doc_id").join(_sets(rows, wanted, kind), "doc_id")
    links = members.groupBy(*group).applyInArrow(compare, f"a {kind}, b {kind}, links long").checkpoint()

    counts = links.groupBy(F.col("a").alias("same_set_id")).agg(F.sum("links").alias("links"))
    roots = components(links.select("a", "b")).select(F.col("node").alias("same_set_id"), "root")
    classes = sets.select("set_key", F.col("doc_id").alias("same_set_id"), "copies").join(counts, "same_set_id", "left").join(roots, "same_set_id", "left")
    return signed.select("doc_id", "set_key").join(classes, "set_key", "left").select(
        "doc_id", F.coalesce("root", "same_set_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("same_set_id", "doc_id").alias("same_set_id"),
    )


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents whose class has no smaller id, with all their columns."""
    gone = similar_documents(docs, threshold).where(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
