"""Long notes and repeated JSON keys; the documents are made up for the tests."""

from trustmark.plans import gate, maturity
from trustmark.sources.tables import read_table


def test_baseline_returns_its_batch_on_an_existing_log(spark, data_dir, tmp_root):
    sf = f"{data_dir}/sf0.001"
    sizes = [maturity.load_baseline_statuses(spark, sf, status_path=f"{tmp_root}/log").count() for _ in range(2)]
    assert sizes[0] == sizes[1] and spark.read.parquet(f"{tmp_root}/log").count() == 2 * sizes[0]


def test_recent_runs_are_the_newest_stored_ones(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    recent = {(r.env, r.position): r for r in maturity.recent_maturity_runs(spark, sf, 2).collect()}
    runs = {}
    for r in sorted(read_table(spark, sf, "deploy_requests").collect(), key=lambda r: (r.requested_at, r.request_id), reverse=True):
        runs.setdefault(r.env or "unknown", []).append(r.request_id)
    assert {k: r.request_id for k, r in recent.items()} == {(e, i + 1): x for e, ids in runs.items() for i, x in enumerate(ids[:2])}


def test_checklist_is_numbered_in_order(spark, data_dir):
    rows = maturity.numbered_checks(spark, f"{data_dir}/odd").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and [r.check_id for r in rows] == sorted(r.check_id for r in rows)


def test_seeding_keeps_every_row(spark, data_dir):
    config = read_table(spark, f"{data_dir}/odd", "gate_config")
    assert gate.seed_gate_config(spark, f"{data_dir}/odd").count() in (config.count(), config.count() + 1)
