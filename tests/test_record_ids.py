"""Records are told apart by their ids as written."""

import datetime as dt

from trustmark.operators.evidence import newest_versions, repeat_report

# Made-up payloads: numbers that are equal as doubles, ids within strings and nested objects, and no id at all.
IDS = {
    '{"dataset": "d", "id": 1.50}': "1.50",
    '{"dataset": "d", "id": 1.5, "x": {"id": 7.50}}': "1.5",
    '{"dataset": "d", "id": "1.500", "note": "\\"id\\": 1.50"}': "1.500",
    '{"dataset": "d", "id" : 0.10000000000000000001}': "0.10000000000000000001",
    '{"dataset": "d", "id": 1e2}': "1e2",
    '{"dataset": "d", "id": 100}': "100",
    '{"dataset": "d", "id": -0}': "-0",
    '{"dataset": "d", "id": ""}': "",
    '{"dataset": "d", "id": null}': None,
    '{"dataset": "d"': None,
}


def test_ids_are_compared_as_written(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 12, 1), p) for p in [*IDS, None]], "ingested_at timestamp, payload string")
    assert {r.payload: r.record_id for r in newest_versions(raw, "id").collect()} == {p: i for p, i in IDS.items() if i is not None}
    (row,) = repeat_report(raw.limit(0), raw).collect()
    assert (row.rows, row.records) == (8, 8)
