"""Definition documents in JSON and YAML (documents made up for the test)."""

import os

import pytest

from trustmark.plans import maturity
from trustmark.sources.definitions import read_definitions, read_yaml_definitions


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_json_keeps_non_objects_and_missing_key_gives_nothing(spark, tmp_root):
    path = write(f"{tmp_root}/j", "d.json", '{"metrics": [{"metric_id": "A", "weight": 20}, "x", null, 3]}')
    rows = [(r.position, r.is_object, r.item) for r in read_definitions(spark, path, "metrics").orderBy("position").collect()]
    assert rows == [(0, True, '{"metric_id":"A","weight":20}'), (1, False, '"x"'), (2, False, "null"), (3, False, "3")]
    assert read_definitions(spark, path, "datasets").count() == 0


def test_json_non_list_fails(spark, tmp_root):
    path = write(f"{tmp_root}/bad", "d.json", '{"metrics": {"a": 1}}')
    with pytest.raises(Exception):
        read_definitions(spark, path, "metrics").collect()


def test_yaml_drops_non_objects(spark, tmp_root):
    doc = "version: 1\ndatasets:\n  - dataset_id: DS1\n    is_active: true\n  - just text\n  - dataset_id: DS2\n"
    path = write(f"{tmp_root}/y", "d.yaml", doc)
    rows = [(r.position, r.item) for r in read_yaml_definitions(spark, path, "datasets").orderBy("position").collect()]
    assert rows == [(0, '{"dataset_id":"DS1","is_active":true}'), (1, '{"dataset_id":"DS2"}')]


def test_stored_history_reports(spark, data_dir, tmp_root):
    sf = f"{data_dir}/sf0.001"
    maturity.evaluate_and_store(spark, sf, tmp_root)
    recent = maturity.recent_results(spark, f"{tmp_root}/scorecard_results", n=2)
    assert recent.groupBy("env").count().where("count > 2").count() == 0
    env = recent.first().env
    hist = maturity.check_history(spark, f"{tmp_root}/scorecard_check_results", env)
    assert hist.count() > 0 and {r.env for r in hist.collect()} == {env}
    ids = [r.check_id for r in maturity.list_checks(spark.read.parquet(f"{sf}/check_catalog.parquet"), 3).collect()]
    assert ids == sorted(ids) and len(ids) == 3
