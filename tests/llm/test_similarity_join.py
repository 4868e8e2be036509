import random

import numpy as np
import pytest
from helpers import documents, prose, words

from trustmark.llm import similarity_join
from trustmark.llm.components import components
from trustmark.llm.similarity_join import one_of_each, prefix_length, similar_documents


def brute_force(texts, threshold=0.8):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b) - 1e-9] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    return {i: (root[i], len(near[i])) for i in range(len(texts))}


def changed(text, edits, seed):
    r, w = random.Random(seed), text.split(" ")
    for _ in range(edits):
        w[r.randrange(len(w))] = f"new{r.randrange(10**6)}"
    return " ".join(w)


@pytest.mark.parametrize("block", [512, 7])
def test_same_as_comparing_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    texts = [None, "", "--", "short", "Short!", "one two three four", prose(50, 12000)]
    texts += [changed(prose(50, 12000), 20, 1)] + [prose(i, 120) for i in range(20)]
    texts += [changed(prose(i % 3, 120), i % 4, i) for i in range(60)] + [prose(1, 120)] * 9
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(documents(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, "", prose(1, 50) + " more"])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert similar_documents(docs.limit(0)).count() == 0


def test_prefix_is_shortened_for_recall():
    assert prefix_length(0.8, 0.9) > prefix_length(0.8, 0.999) > prefix_length(0.5, 0.999) >= 1


def test_components_of_chains_stars_and_loops(spark):
    pick = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, 7)] + [(200, j) for j in range(201, 260)] + pick.integers(300, 420, (70, 2)).tolist()
    root = {x: x for p in pairs for x in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = components(spark.createDataFrame([tuple(map(int, p)) for p in pairs], "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == root
