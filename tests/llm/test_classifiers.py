import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from helpers import documents, prose, words

from trustmark.llm import labels, quality, toxicity
from trustmark.llm.words import split_words


def labelled(n, spoil):
    """Made-up prose, every third text spoilt; the label tells the clean ones."""
    rows = [(prose(i, 30 + i % 50), 1) if i % 3 else (spoil(prose(i, 30 + i % 50), i), 0) for i in range(n)]
    return pd.DataFrame(rows, columns=["text", "label"]).assign(weight=1.0, lang="en")


def insult(text, i):
    w = text.split(" ")
    w.insert(random.Random(i).randrange(len(w)), f"gronk{i % 4}")  # an invented insult in several forms
    return " ".join(w)


SPOILERS = {"shouting": lambda t, i: t.upper().replace(" ", "!! "), "stutter": lambda t, i: " ".join(w for w in t.split() for _ in range(6)), "noise": lambda t, i: t.replace(" ", "%%% ")}


@pytest.mark.parametrize("kind", SPOILERS)
def test_quality_on_unseen_texts(kind):
    rows = labelled(450, SPOILERS[kind])
    score = quality.train(rows[:300])(pa.array(rows["text"][300:]))
    assert ((score > 0.5) == (rows["label"][300:] == 1)).mean() > 0.97


def test_toxicity_on_unseen_texts():
    rows = labelled(900, insult).assign(label=lambda x: 1 - x["label"])
    model = toxicity.train(rows[:700])
    score = model(pa.array(rows["text"][700:]))
    assert ((score > model.thresholds["en"]) == (rows["label"][700:] == 1)).mean() > 0.95
    long = prose(1, 15000)
    clean, bad = model(pa.array([long, f"{long} gronk1 {long}"]))
    assert bad > clean + 0.2


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_texts_and_tables(spark, module):
    rows = labelled(60, insult)
    odd = [None, "", "...", "a", prose(0, 9000), prose(0, 9000)]
    for train in (rows, rows[:0], rows[rows["label"] == 1]):
        score = module.train(train)
        got = labels.add_score(documents(spark, odd), score, "doc_id").orderBy("doc_id").toPandas()["score"]
        assert len(got) == 6 and got.between(0, 1).all() and got[0] == got[1] == got[2] and got[4] == got[5]
        # A text's score doesn't depend on its neighbours.
        assert np.allclose(got, [score(pa.array([t], pa.string()))[0] for t in odd])


def test_training_rows_are_bounded_and_weighted(spark):
    docs = documents(spark, [None, *(f"t{i}" for i in range(1, 40))])
    known = spark.createDataFrame([(i, None if i == 5 else int(i % 4 == 0)) for i in range(50)], "doc_id long, q int")
    rows = labels.training_rows(docs, known, "q", "doc_id").toPandas()
    assert sorted(zip(rows["doc_id"], rows["label"])) == [(i, int(i % 4 == 0)) for i in range(40) if i != 5]
    assert labels.training_rows(docs, known.limit(0), "q").isEmpty()


@pytest.mark.parametrize("module", [quality, toxicity])
def test_every_labelled_row_counts(spark, module):
    """Tasks with rows of their own learn one model together."""
    rows = labelled(600, insult)[["text", "label", "lang"]].assign(label=lambda x: x["label"] if module is quality else 1 - x["label"])
    model = module.train(spark.createDataFrame(rows).repartition(3))
    score = model(pa.array(rows["text"]))
    assert ((score > 0.5) == (rows["label"] == 1)).mean() > 0.95
    tasks = labels.add_up(spark.createDataFrame(rows).repartition(3), lambda x: np.array([[sum(b.num_rows for b in x), 1.5]]), (1, 2))
    assert tasks.tolist() == [[600, 4.5]]


def test_words_and_gaps():
    texts = ["É b--c", None, "", "!", "c b", "É-"]
    found = split_words(pa.array(texts))
    assert found.counts.tolist() == [len(words(t)) for t in texts]
    h, beginnings = found.hashes(2)
    assert h[1] == h[4] and h[2] == h[3] and h[0] == h[5] and len(set(h.tolist())) == 3 and beginnings[1] == h[1]
    gap = found.gaps()
    assert gap[0] == gap[3] and gap[2] == gap[4] and len(set(gap.tolist())) == 4
