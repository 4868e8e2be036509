"""Hand-computed dataset scores, band boundaries and staging edge cases (inputs made up for the test)."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from trustmark.operators import quality, staging

AS_OF = datetime(2026, 12, 31, tzinfo=timezone.utc)
RAW = "ingested_at timestamp, payload string"


def raw(spark, rows):
    return spark.createDataFrame([(t, p if p is None or isinstance(p, str) else json.dumps(p)) for t, p in rows], RAW)


def score_for(spark, monitors=0, alerts=0, asset=None):
    t = AS_OF - timedelta(days=1)
    inv = raw(spark, [(t, {"dataset_id": "D1", "dataset_name": "X", "domain_name": "d"})])
    mon = raw(spark, [(t, {"dataset_name": "x"})] * monitors)
    alr = raw(spark, [(t, {"dataset": "x"})] * alerts)
    ast = raw(spark, [(t, dict({"name": "x"}, **asset))] if asset is not None else [])
    d360 = quality.dataset_360(
        staging.stage_critical_datasets(inv),
        staging.stage_monitors(mon),
        staging.stage_alerts(alr),
        staging.stage_assets(ast),
        AS_OF,
    )
    row = quality.dataset_scores(quality.metric_scores(d360)).first()
    return row.dataset_score, row.dataset_status


FULL = {"endorsed": True, "owner": "a", "steward": "b", "lineage_present": True}


@pytest.mark.parametrize(
    "kwargs, score, band",
    [
        ({}, 44.0, "Red"),
        ({"monitors": 1, "asset": FULL}, 100.0, "Green"),
        ({"monitors": 1, "alerts": 1, "asset": {"endorsed": True, "owner": "a", "lineage_present": True}}, 91.0, "Green"),
        ({"monitors": 1, "asset": dict(FULL, lineage_present=False)}, 90.0, "Green"),
        ({"monitors": 1, "alerts": 3, "asset": {"owner": "a", "steward": ""}}, 75.0, "Yellow"),
        ({"monitors": 1, "alerts": 4, "asset": {"owner": "a", "steward": ""}}, 70.0, "Red"),
        ({"alerts": 4}, 36.0, "Red"),
    ],
)
def test_dataset_score_cases(spark, kwargs, score, band):
    assert score_for(spark, **kwargs) == (pytest.approx(score), band)


def test_alert_window_includes_its_lower_bound(spark):
    edge = AS_OF - timedelta(days=7)
    rows = raw(spark, [(edge, {"dataset_name": "a"}), (edge - timedelta(microseconds=1), {"dataset_name": "b"})])
    got = {r.dataset_name: r.alert_count_7d for r in quality.recent_alert_counts(staging.stage_alerts(rows), AS_OF).collect()}
    assert got == {"a": 1}


def test_names_trim_only_ascii_spaces(spark):
    t = AS_OF
    rows = raw(spark, [(t, {"dataset_name": "  A "}), (t, {"dataset_name": "\tA"}), (t, {"dataset_name": "", "dataset": "B"})])
    got = sorted(r.dataset_name for r in staging.stage_monitors(rows).collect())
    assert got == ["", "\ta", "a"]


def test_newest_asset_row_wins_whole(spark):
    old, new = AS_OF - timedelta(days=3), AS_OF - timedelta(days=1)
    rows = raw(spark, [(old, {"name": "a", "owner": "o", "endorsed": "yes"}), (new, {"name": "a", "endorsed": "maybe"})])
    r = quality.latest_assets(staging.stage_assets(rows)).first()
    assert (r.owner, r.endorsed, r.lineage_present) == (None, None, False)


def test_inventory_activity(spark):
    t = AS_OF
    rows = raw(
        spark,
        [
            (t, {"dataset_id": "1", "is_active": False}),
            (t, {"dataset_id": "2"}),
            (t, {"dataset_id": "3", "is_active": "maybe"}),
            (t, {"dataset_id": "4", "is_active": " TRUE "}),
            (t, None),
            (t, "[1]"),
        ],
    )
    kept = staging.active_datasets(staging.stage_critical_datasets(rows)).collect()
    assert sorted(str(r.dataset_id) for r in kept) == ["2", "3", "4", "None", "None"]


def test_payload_defects(spark):
    from trustmark.operators.evidence import bad_payloads

    t = AS_OF
    mon = raw(spark, [(t, None), (t, '{"dataset_name": "x"'), (t, "null"), (t, "[1]"), (t, '"s"'), (t, "{}"), (t, '{"table":""}')])
    empty = raw(spark, [])
    got = sorted(r.reason for r in bad_payloads(mon, empty, empty).collect())
    assert got == ["invalid_json", "no_name", "not_object", "not_object", "not_object", "null_payload"]


def test_quarantine_and_usable_rows_partition_the_feed(spark, data_dir):
    from trustmark.operators.evidence import bad_payloads, usable_payloads

    sf = f"{data_dir}/odd"
    feeds = {n: spark.read.parquet(f"{sf}/{t}.parquet") for n, t in
             [("monitors", "monitor_feed"), ("alerts", "alert_feed"), ("assets", "asset_feed")]}
    bad = bad_payloads(feeds["monitors"], feeds["alerts"], feeds["assets"])
    for name, raw in feeds.items():
        usable = usable_payloads(raw, name)
        assert usable.count() + bad.where(bad.feed == name).count() == raw.count()
