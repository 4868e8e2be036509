"""A run that is repeated, or stopped half-way and started again, leaves each row once."""

import pytest

from trustmark import sinks
from trustmark.plans import maturity


@pytest.mark.parametrize("job", [maturity.check_result_rows, maturity.recent_maturity_runs, maturity.maturity_check_history])
def test_stored_tables_are_opened_once(spark, data_dir, monkeypatch, job):
    """Each opening lists the folders of all environments."""
    opened, read = [], sinks.read
    monkeypatch.setattr(sinks, "read", lambda spark, path, *schema: opened.append(path) or read(spark, path, *schema))
    assert job(spark, f"{data_dir}/sf0.001").count() > 0
    assert opened and len(opened) == len(set(opened))
