"""How the status history is planned; its rows are compared elsewhere."""

from trustmark.plans import maturity


def ancestors(plan, wanted):
    """The plan's steps that take in the output of the first step with the ``wanted`` text."""
    above = []
    for line in plan.splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        above = [(d, s) for d, s in above if d < depth]
        if wanted in step:
            return [s for _, s in above]
        above.append((depth, step))
    raise AssertionError(f"no {wanted} in the plan")


def test_the_product_is_not_shuffled_or_sorted(spark, data_dir, capsys):
    """Every environment gets every shared report, which makes far too many rows to store on the way."""
    maturity.check_status_history(spark, f"{data_dir}/sf0.001").explain()
    after = ancestors(capsys.readouterr().out, "Join [_part")
    assert after and not [s for s in after if s.startswith(("Exchange", "Sort", "Window", "HashAggregate"))]
