import random
import re
from collections import Counter

from helpers import documents

from trustmark.llm.spelling import spelling_variants


def edits(word, letters):
    """Every word that differs by one letter, by trying them all."""
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            if i < len(word):
                yield word[:i] + c + word[i + 1 :]
        if i < len(word):
            yield word[:i] + word[i + 1 :]


def brute_force(texts, length, count, ratio):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= length and k >= count}
    near = {w: {x for x in edits(w, {c for v in n for c in v}) if x in n and x != w} for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, texts, *settings):
    rows = spelling_variants(documents(spark, texts), "text", *settings).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_same_as_trying_every_edit(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abé") for _ in range(pick.randrange(1, 6))) for _ in range(150)]
    texts = [" ".join(pick.choice(words[: pick.choice([3, 20, 150])]) for _ in range(pick.randrange(60))) for _ in range(80)]
    for settings in ((1, 1, 2), (3, 2, 3)):
        assert found(spark, texts, *settings) == brute_force(texts, *settings)


def test_runs_of_one_letter_case_and_odd_texts(spark):
    texts = [None, "", "...", "Aaaaaaa aaaaaa aaaaaaaa " * 5, "ÀB÷çde×ÿz àb÷çde×ÿz Wörterbuch wörterbuch WÖrterbuchœletters一letters " * 30, "worterbuch " * 6]
    assert found(spark, texts, 6, 5, 5) == brute_force(texts, 6, 5, 5)
    long = ["ab" * 40, "ab" * 40 + "a", "ab" * 31 + "c", "ab" * 31, "ab" * 30 + "ac"]
    assert found(spark, long, 1, 1, 2) == brute_force(long, 1, 1, 2)


def test_very_long_words(spark):
    got = found(spark, ["x" * 4000 + " " + "x" * 3999 + " ", "x" * 4000], 6, 1, 2)
    assert got["x" * 3999] == ("x" * 4000, "x" * 4000, 1, 1, 2)


def test_forms_are_followed_to_the_last(spark):
    texts = [f"{'lettering ' * 600} {'letterin ' * 100} {'letteri ' * 15} {'letter ' * 3}"]
    got = found(spark, texts, 6, 1, 5)
    assert got["letter"][:2] == ("letteri", "lettering") and got["lettering"][:2] == (None, "lettering")


def test_no_rows(spark):
    assert found(spark, [None, ""]) == {} and spelling_variants(documents(spark, ["a"]).limit(0)).count() == 0
