"""Nearest names against a comparison of every pair."""

import random

import pytest

from trustmark.operators.names import CROWD, LONG, nearest_names, part_keys
from trustmark.plans import quality


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(names, listed, most=2):
    found = set()
    for name in names:
        text = name.strip()
        near = [(edits(text, x.strip()), x) for x in listed if text and x.strip() and abs(len(text) - len(x.strip())) <= most]
        least = min((d for d, _ in near), default=most + 1)
        found |= {(name, x, d) for d, x in near if d == least <= most}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unlisted_names(spark, data_dir, folder):
    base, counts = f"{data_dir}/{folder}", {}
    for row in quality.unlisted_evidence_names(spark, base).collect():
        counts[row.dataset_name] = counts.get(row.dataset_name, 0) + row.evidence_rows
    listed = {r.dataset_name for r in quality.stage_critical_datasets(spark, base).collect() if r.dataset_name is not None}
    rows = quality.match_unlisted_names(spark, base).collect()
    assert sorted(tuple(r) for r in rows) == sorted((*m, counts[m[0]]) for m in nearest(counts, listed))


@pytest.mark.parametrize("most", [1, 2])
def test_random_names(spark, most):
    """Short, long and non-ASCII names with up to three random edits, all made up for the test."""
    rnd = random.Random(5)
    alphabet = "abé\U0001f600"
    listed = {"".join(rnd.choice(alphabet) for _ in range(n)) for n in [1, 2, 3, 4, 5, 6, 7, 9, 12] * 6}
    listed |= {"".join(rnd.choice(alphabet) for _ in range(LONG + n)) for n in range(-4, 5)} | {"", " \t", " ab ", "aaaa"}
    names = {"", " ", "ab "}
    for text in sorted(listed):
        letters = list(text)
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(letters) + 1)
            letters[at:at + rnd.randrange(2)] = rnd.choice(["", "a", "é"])
        names.add("".join(letters))
    found = nearest_names(
        spark.createDataFrame([(n,) for n in names], "evidence_name string"),
        spark.createDataFrame([(n,) for n in listed], "dataset_name string"), most,
    )
    assert sorted(tuple(r) for r in found.collect()) == sorted(nearest(names, listed, most))


def test_a_name_has_few_keys():
    """Two edits leave most parts whole, so a long name needs no more keys than a short one."""
    assert len(part_keys(2, 0)("sales.orders.budget_lines_hourly")) == 15 == len(part_keys(2, 0)("abcdefghi" * 14))


def test_many_names_with_the_same_beginning(spark):
    """More listed names than may share a key, all made up for the test."""
    listed = {f"warehouse.sales.orders_{i * 7:04d}" for i in range(3 * CROWD)}
    names = {f"warehouse.sales.orders_{i:04d}"[i % 3:] for i in range(0, 900, 23)} | {"warehouse.sale.orders_0008"}
    found = nearest_names(
        spark.createDataFrame([(n,) for n in names], "evidence_name string"),
        spark.createDataFrame([(n,) for n in listed], "dataset_name string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == sorted(nearest(names, listed))
