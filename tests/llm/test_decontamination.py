import random

from helpers import documents, prose, words

from trustmark.llm.decontamination import contamination


def brute_force(texts, items, window=10):
    out = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(window, len(w))
            grams = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if n else set()
            at = [j for j in range(len(own) - n + 1) if tuple(own[j : j + n]) in grams] if n else []
            hit.update(j + x for j in at for x in range(n))
            found.update([str(item)] if at else [])
        out[i] = (len(own), len(hit), sorted(found))
    return out


def test_same_as_comparing_every_window(spark):
    pick = random.Random(4)
    item = [prose(100 + i, pick.choice([10, 11, 30, 60])) for i in range(12)]
    items = [*enumerate(item), (2, item[3]), (77, item[0]), (20, "Solo"), (21, "two  Words"), (22, "a b c d e"), (23, ""), (24, None), (25, "ha " * 14), (26, "in nine words this one is found as a")]
    texts = [None, "", "...", "solo", "two words two-words", "ha " * 40, "ha " * 9, "x a b c d e y a b c d", "b c d e f", prose(5, 15000) + " " + item[1]]
    for i in range(60):
        w = pick.choice(item).split()
        a = pick.randrange(len(w))
        texts.append(f"{prose(i, pick.randrange(9))} {' '.join(w[a : a + pick.randrange(5, 40)]).upper()} {prose(i, 5)} {' '.join(w[:9])}")
    texts += [item[0]] * 20
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in got} == brute_force(texts, items) and len(got) == len(texts)


def test_empty_tables(spark):
    docs, none = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_hit, r.item_ids) for r in contamination(docs, none).collect()] == [(0, [])] * 2
    assert contamination(docs.limit(0), none).count() == 0
