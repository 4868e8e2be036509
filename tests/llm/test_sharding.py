from collections import Counter, defaultdict
from zlib import crc32

import pytest
from helpers import documents
from pyspark.sql import functions as F

from trustmark.llm.sharding import assign_shards, best_shard, write_shards


def test_sizes_checksums_and_slots_without_gaps(spark):
    texts = [None, "", "é", "a" * 40000] + ["same"] * 50 + [f"text {i}" for i in range(400)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 9")).repartition(7)
    rows, slots = assign_shards(docs, [1, 2, 1], [1]).collect(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, crc32(data))
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) + 9 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {r.doc_id: r.shard for r in rows} == {r.doc_id: r.shard for r in assign_shards(docs.coalesce(1), [1, 2, 1]).collect()}


def test_another_shard_takes_rows_only_for_itself(spark):
    keys = spark.range(40000).withColumn("key", F.col("id").cast("string"))
    rows = keys.select(best_shard(F.col("key"), [1.0] * 9)["shard"], best_shard(F.col("key"), [1.0] * 10)["shard"], best_shard(F.col("key"), [3, 0, 1])["shard"]).collect()
    assert all(now in (9, before) for before, now, _ in rows)
    assert all(abs(n - 4000) < 400 for n in Counter(now for _, now, _ in rows).values())
    weighted = Counter(x for _, _, x in rows)
    assert set(weighted) == {0, 2} and abs(weighted[0] - 30000) < 600
    grown = assign_shards(documents(spark, ["x"] * 200), [1] * 9, [1]).collect()
    assert {r.grown_shard in (9, r.shard) for r in grown} == {True} and any(r.grown_shard == 9 for r in grown)


def test_written_shards_hold_every_row_with_its_columns(spark, tmp_root):
    docs = documents(spark, [None, "", "a", "b"] * 5)
    write_shards(docs, f"{tmp_root}/shards", [1, 1])
    back = spark.read.parquet(f"{tmp_root}/shards")
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect())) and "shard" in back.columns


def test_no_rows_and_wrong_weights(spark):
    assert assign_shards(documents(spark, ["a"]).limit(0), [1]).count() == 0
    for weights in ([], [0], [1, -1]):
        with pytest.raises(ValueError):
            best_shard(F.col("x"), weights)
