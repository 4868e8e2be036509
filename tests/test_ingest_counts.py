"""An ingest run reports the rows that it stored."""

from trustmark import sinks
from trustmark.plans import ingest
from trustmark.sources.tables import read_table


def test_reported_counts_are_those_of_the_stored_rows(spark, data_dir, tmp_root):
    base = f"{data_dir}/sf0.001"
    _, counts = ingest.run_ingest(spark, base, out_root=tmp_root)
    tables = ingest.RAW_TABLES | {"seed": ingest.SEED_TABLE}
    assert min(counts.values()) > 0 and counts == {name: sinks.read(spark, f"{tmp_root}/{table}").count() for name, table in tables.items()}
    assert [r.asDict() for r in sinks.read(spark, f"{tmp_root}/{ingest.RUN_TABLE}").drop("ingested_at").collect()] == [counts]


def test_an_empty_feed_stores_nothing(spark, data_dir, tmp_root):
    log = read_table(spark, f"{data_dir}/sf0.001", "response_log").where("source = 'catalog'")
    log.write.parquet(f"{tmp_root}/in/response_log.parquet")
    _, counts = ingest.run_ingest(spark, f"{tmp_root}/in", out_root=f"{tmp_root}/out")
    assert counts["monitors"] == counts["alerts"] == 0 < counts["assets"]
    stored = [sinks.table_exists(spark, f"{tmp_root}/out/{ingest.RAW_TABLES[x]}") for x in ("monitors", "alerts", "assets")]
    assert stored == [False, False, True]
