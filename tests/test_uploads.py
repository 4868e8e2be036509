"""Status documents: CSV quoting and rejections, JSON arrays and rejections (documents made up for the test)."""

from datetime import datetime, timezone

T = datetime(2026, 12, 1, tzinfo=timezone.utc)
SCHEMA = "upload_id long, env string, uploaded_at timestamp, uploaded_by string, format string, document string"


def test_payload_round_trip(spark, tmp_root):
    from trustmark import sinks

    recs = spark.createDataFrame([("a", 1, None)], "name string, n int, owner string")
    path = f"{tmp_root}/payloads"
    assert not sinks.append_payloads(recs.limit(0), path)
    assert sinks.append_payloads(recs, path)
    rows = spark.read.parquet(path).collect()
    assert [r.payload for r in rows] == ['{"name":"a","n":1}']
