"""Hand-computed maturity cases on a small checklist built by the test."""

from datetime import datetime, timezone

import pytest

from trustmark.operators import maturity

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 11, 2, tzinfo=timezone.utc)

# (check_id, dimension, weight, baseline status)
CHECKS = [
    ("DBX-01", "Standards", 6, "Pass"),
    ("DBX-02", "Standards", 7, "Partial"),
    ("DBX-03", "Standards", 8, "Partial"),
    ("DBX-04", "Standards", 7, "Partial"),
    ("DBX-05", "Performance", 12, "Partial"),
    ("DBX-06", "Performance", 10, "Partial"),
    ("DBX-07", "Performance", 18, "Fail"),
    ("DBX-08", "Reliability", 7, "Partial"),
    ("DBX-09", "Security", 20, "Partial"),
    ("DBX-10", "Observability", 5, "Partial"),
]
LOG_SCHEMA = "check_id string, status string, notes string, env string, updated_at timestamp, updated_by string"


@pytest.fixture()
def catalog(spark):
    rows = [(c, d, f"check {c}", w, "", "", T0) for c, d, w, _ in CHECKS]
    return spark.createDataFrame(
        rows,
        "check_id string, dimension string, check_name string, weight int, pass_criteria string, "
        "evidence_source string, updated_at timestamp",
    )


def verdict(spark, catalog, rows):
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    scored = maturity.scored_checks(catalog, log)
    return {r.env: r for r in maturity.summarize(scored, ["env"]).collect()}


def test_baseline_gives_44_and_ready(spark, catalog):
    rows = [(c, s, None, "dev", T0, "loader") for c, _, _, s in CHECKS]
    v = verdict(spark, catalog, rows)["dev"]
    assert v.total_score == pytest.approx(44.0)
    assert v.overall_status == "Ready"
    assert v.blocked_reasons == [] and v.warned_reasons == []


def test_security_fail_blocks_at_80(spark, catalog):
    rows = [(c, "Fail" if c == "DBX-09" else "Pass", None, "dev", T0, "x") for c, *_ in CHECKS]
    v = verdict(spark, catalog, rows)["dev"]
    assert v.total_score == pytest.approx(80.0)
    assert v.overall_status == "Not Ready"
    assert v.blocked_reasons == ["Security check failed"]


def test_newer_global_fail_loses_to_older_scoped_pass(spark, catalog):
    rows = [(c, "Pass", None, "dev", T0, "x") for c, *_ in CHECKS] + [("DBX-09", "Fail", None, None, T1, "x")]
    v = verdict(spark, catalog, rows)["dev"]
    assert v.total_score == pytest.approx(100.0)
    assert v.overall_status == "Ready"


def test_stored_lowercase_pass_scores_zero_but_is_not_unknown(spark, catalog):
    rows = [(c, "pass" if c == "DBX-09" else "Pass", None, "dev", T0, "x") for c, *_ in CHECKS]
    v = verdict(spark, catalog, rows)["dev"]
    assert v.total_score == pytest.approx(80.0)
    assert v.overall_status == "Ready" and v.warned_reasons == []


def test_missing_statuses_warn(spark, catalog):
    rows = [("DBX-01", "Pass", None, "dev", T0, "x")]
    v = verdict(spark, catalog, rows)["dev"]
    assert v.warned_reasons == ["9 checks missing status"]
    assert v.total_score == pytest.approx(6.0)


def test_details_json_sorted_and_omits_null_notes(spark, catalog):
    import json

    rows = [(c, "Pass", "ok" if c == "DBX-02" else None, "dev", T0, "x") for c, *_ in reversed(CHECKS)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    doc = json.loads(maturity.details_json(maturity.scored_checks(catalog, log)).first().details_json)
    ids = [c["check_id"] for c in doc["checks"]]
    assert ids == sorted(ids)
    assert "notes" not in doc["checks"][0] and doc["checks"][1]["notes"] == "ok"
    assert doc["scorecard_source"] == "embedded" and doc["scorecard_path"] == ""


def test_definition_violations(spark):
    rows = [("A", "Security", "x", 50), ("A", " ", "y", 30), (None, "Standards", "z", None)]
    cat = spark.createDataFrame(rows, "check_id string, dimension string, check_name string, weight int")
    def key(t):
        return tuple("" if v is None else v for v in t)

    got = sorted(((r.rule, r.subject, r.detail) for r in maturity.definition_violations(cat).collect()), key=key)
    assert got == sorted(
        [
            ("missing_field", "A", "dimension"),
            ("missing_field", None, "check_id"),
            ("missing_field", None, "weight"),
            ("duplicate_id", "A", "2"),
            ("weight_total", None, "80"),
        ],
        key=key,
    )


def test_status_words_normalise(spark):
    from pyspark.sql import functions as F

    from trustmark.functions import normalize_status

    words = ["pass", " PASSED\t", "Partially", "partial", "FAILED", "fail", "n/a", "", None, "part ial", " Pass"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.n for r in df.select(normalize_status(F.col("s")).alias("n")).collect()]
    assert got == ["Pass", "Pass", "Partial", "Partial", "Fail", "Fail", "Unknown", "Unknown", "Unknown", "Unknown", "Pass"]
    again = df.select(normalize_status(normalize_status(F.col("s"))).alias("n")).collect()
    assert [r.n for r in again] == got


def test_details_json_matches_scored_rows(spark, data_dir):
    import json

    from trustmark.plans import maturity as jobs

    sf = f"{data_dir}/odd"
    scored = {}
    for r in jobs.scored_checks(spark, sf).collect():
        item = {
            "check_id": r.check_id, "dimension": r.dimension, "check_name": r.check_name, "weight": r.weight,
            "status_norm": r.status_norm, "weighted_score": r.weighted_score,
        }
        if r.notes is not None:
            item["notes"] = r.notes
        scored.setdefault(r.env, []).append(item)
    docs = {r.env: json.loads(r.details_json) for r in jobs.maturity_details_json(spark, sf).collect()}
    assert set(docs) == set(scored)
    for env, doc in docs.items():
        want = sorted(scored[env], key=lambda c: c["check_id"])
        assert doc == {"checks": want, "scorecard_source": "embedded", "scorecard_path": ""}


def test_dimension_history_adds_up_to_the_daily_total(spark, data_dir):
    from pyspark.sql import functions as F

    from trustmark.plans import maturity as jobs

    sf = f"{data_dir}/sf0.01"
    dims = jobs.maturity_dimension_history(spark, sf).groupBy("env", "report_date").agg(F.sum("dimension_score").alias("s"))
    totals = jobs.maturity_score_history(spark, sf)
    joined = totals.join(dims, ["env", "report_date"], "full")
    assert joined.where(F.col("s").isNull() | F.col("total_score").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s") - F.col("total_score")) > 1e-9).count() == 0
