import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_the_smallest_tables(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = kept = spark.read.parquet(f"{base}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, base).checkpoint()
        assert kept.schema.names == docs.schema.names and dict(kept.dtypes) == dict(docs.dtypes), name
        counts.append(kept.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > counts[0] / 2
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == counts[4]
    assert packed.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens")).where("NOT `(sum(length) = max(doc_tokens))`").count() == 0


def test_odd_texts_empty_tables_and_clashing_columns(spark, tmp_root):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(30)
    odd = docs.limit(4).withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.when(F.col("doc_id") % 2 == 0, ""), "lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    more = docs.union(odd).withColumns({x: F.lit(1) for x in ("score", "key", "host", "label", "weight", "class_id", "n_hit")})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, more, base)
        assert stage(spark, more.limit(0), base).count() == 0, name
        assert name == "packing" or kept.columns == more.columns, name
        assert 0 < kept.select("doc_id").distinct().count() <= more.count(), name
