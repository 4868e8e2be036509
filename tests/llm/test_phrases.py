import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from helpers import lower

from trustmark.llm import phrases
from trustmark.llm.words import chunks


def brute_force(rows, top, least):
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {s for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[s := p[i : i + k]] <= a}
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def found(spark, rows, **settings):
    table = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, n long, phrase string")
    return sorted(map(tuple, phrases.top_phrases(table.repartition(3), **settings).collect()))


def corpus(seed, size):
    """Made-up texts in which some runs of words come again and again."""
    pick = random.Random(seed)
    words = [f"{x}{i}" for i in range(40) for x in ("a", "É", "x#", "\x01")]
    runs = [[pick.choice(words) for _ in range(pick.randrange(2, 9))] for _ in range(25)]
    for _ in range(size):
        text = ""
        while pick.random() < 0.95:
            text += pick.choice([" ", "\t ", " ", ". ", "\x0b", "  "]) + " ".join(pick.choice(runs) if pick.random() < 0.4 else [pick.choice(words[: pick.choice([4, 160])])])
        yield pick.choice(["en", "de", None, "und"]), text


def test_same_as_counting_everything(spark):
    rows = [*corpus(1, 400), ("fr", None), ("fr", ""), (None, " . "), ("fr", "le mot " * 9), ("long", "ab cd " * 30000)]
    assert found(spark, rows, top=50, least=4) == brute_force(rows, 50, 4)


def test_words_are_opened_until_the_last_score_is_settled(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FIRST", 0.02)
    rows, opened = [*corpus(2, 500)], []
    choose = phrases._Opened
    monkeypatch.setattr(phrases, "_Opened", lambda *x: opened.append(1) or choose(*x))
    for top in (3, 20):
        assert found(spark, rows, top=top, least=5) == brute_force(rows, top, 5)
    assert len(opened) > 2


def test_no_rows(spark):
    assert found(spark, [("en", "a b c"), ("en", None)]) == [] == found(spark, [("en", None)])


def test_large_counts_are_exact(spark):
    words = spark.createDataFrame([("en", "a b", 2, 3 * 10**12 + 1, 0, 0)], "lang string, phrase string, size int, n long, before long, after long")
    counts = spark.createDataFrame([("en", "a", 10**13 + 7), ("en", "b", 5 * 10**12 + 3)], "lang string, phrase string, n long")
    total = spark.createDataFrame([("en", 9 * 10**14 + 1)], "lang string, n long")
    (row,) = phrases._weakest_cuts(words, counts, total).collect()
    assert row.score == 1000 * (3 * 10**12 + 1) * (9 * 10**14 + 1) // ((10**13 + 7) * (5 * 10**12 + 3))


def test_a_task_needs_little_memory():
    """However many texts come at once, their phrases are counted in 150 MB."""
    pick = random.Random(3)
    texts = pa.array([" ".join(str(pick.randrange(5000)) for _ in range(400)) for _ in range(4000)])
    languages = pa.array(["en"] * len(texts))
    tracemalloc.start()
    try:
        for batch in chunks(iter([pa.record_batch([texts, languages], ["text", "lang"])]), size=phrases.BATCH_BYTES):
            tokens = phrases.Tokens(batch.column("text"), np.zeros(batch.num_rows, np.uint64))
            phrases._counted(tokens, np.flatnonzero(tokens.rest >= 5), 5, batch.column("lang"))
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
