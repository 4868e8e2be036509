import itertools
import random
import re

import numpy as np
import pytest
from helpers import documents, prose

from trustmark.llm.personal_data import KINDS, LABELS, SkipChainField, find, form, links, mentions, pattern_spans, personal_data, train, training_texts

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    return {"email": True, "card": 14 <= len(digits) <= 19 and luhn(digits or "0"), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text):
    return sorted((m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0]))


def test_patterns_on_random_text():
    pick = random.Random(8)
    texts = ["".join(pick.choice("0123456789" * 2 + "..@@ab-+ ()%é\n") for _ in range(pick.randrange(60))) for _ in range(20000)]
    texts += ["a@b@c.de@f.gh", "x..y@a-b.c.d.", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "4242 4242-4242 4242 ", "+1 (434) 555-2368.", "1" * 50_000, "a" * 50_000 + "@b.c"]
    for text in texts:
        assert pattern_spans(text) == expected(text), text[:80]


@pytest.mark.parametrize("loose", [0, 1, 3])
def test_repeated_loose_number_takes_the_certain_label(loose):
    pick = random.Random(1)
    texts = []
    for i in range(300):
        phone = f"({pick.randrange(100, 999)}) 555-{pick.randrange(1000, 9999)}"
        texts.append(f"call +1 {phone} or +1 {phone}, order {pick.randrange(10**7, 10**8)} {prose(i, 4)}" + f" again {phone}" * loose)
    field = train(texts)
    text = "call +1 (434) 555-2368 today. Not 31415926. Again: (434) 555-2368 or 434 555 2368."
    found = {text[a:b]: (KINDS[k], certain) for a, k, b, certain in find(text, field)}
    assert found.pop("+1 (434) 555-2368") == ("phone", True)
    assert found and set(found.values()) == {("phone", False)} and not any("31415926" in x for x in found)


def test_loose_numbers_are_found_without_a_certain_one():
    pick = random.Random(2)
    phone = lambda: f"({pick.randrange(100, 999)}) 555-{pick.randrange(1000, 9999)}"
    field = train([f"call +1 {phone()} or +1 {phone()}, order {pick.randrange(10**7, 10**8)} {prose(i, 4)}" for i in range(300)])
    text = "call (434) 555-2368 today. Not 31415926. Again: (434) 555-2368."
    assert [(text[a:b][-8:], KINDS[k], certain) for a, k, b, certain in find(text, field)] == [("555-2368", "phone", False)] * 2


def test_a_number_that_fails_the_checksum_is_no_card():
    pick = random.Random(3)
    numbers = [str(pick.randrange(10**15, 10**16)) for _ in range(4000)]
    cards, others = [x for x in numbers if luhn(x)], [x for x in numbers if not luhn(x)]
    field = train([f"paid {x}" for x in cards[:200]] + [f"order {x}" for x in others[:150]])
    assert not any(find(f"order {x} or {x}", field) for x in others[150:250])


def test_odd_rows(spark):
    texts = [None, "", "@", "no data", prose(0, 15000) + " a@b.cd", "a@b.cd", "a@b.cd"]
    for field in (train([]), train(["", "a@b.cd 1.2.3.4"])):
        got = {r.doc_id: [x.kind for x in r.spans] for r in personal_data(documents(spark, texts), field).collect()}
        assert got == {i: ["email"] * (i > 3) for i in range(7)}
    assert personal_data(documents(spark, ["a"]).limit(0), train([])).count() == 0


def test_rare_matches_are_learnt_from(spark):
    texts = [prose(i, 8) for i in range(3000)]
    texts[1234] += " call +1 (434) 555-2368 "
    texts[77] += " order 31415926 "
    chosen = training_texts(documents(spark, texts), 5)
    assert chosen == [texts[77], texts[1234]]
    text = "call +1 (212) 555-0199 or 212-555-0199"
    assert [(text[a:b], KINDS[k]) for a, k, b, _ in find(text, train(chosen))] == [("+1 (212) 555-0199", "phone"), ("212-555-0199", "phone")]
    assert training_texts(documents(spark, [None, ""]), 5) == []


def enumerated(field, text, nodes):
    """Each mention's label probabilities, from the weight of every labelling."""
    near, skip = links(text, nodes)
    own = [np.array(form(text[a:b]), float) @ field.forms for a, b, _ in nodes]
    total = np.zeros((len(nodes), LABELS))
    for labels in itertools.product(range(LABELS), repeat=len(nodes)):
        if all(not n[2] or n[2] == x for n, x in zip(nodes, labels)):
            score = sum(own[i][x] for i, x in enumerate(labels)) + sum(field.near[labels[a], labels[b]] for a, b in near)
            total[range(len(nodes)), labels] += np.exp(score + sum(field.agree * (labels[a] == labels[b]) for a, b in skip))
    return total / total.sum(1, keepdims=True)


def test_messages_give_the_marginals_of_all_labellings():
    random_numbers = np.random.default_rng(4)
    near = random_numbers.normal(0, 0.7, (LABELS, LABELS))
    field = SkipChainField(random_numbers.normal(0, 0.5, (len(form("")), LABELS)), near + near.T, 0.8)
    chain = "call 31415926 or 27182818, a@b.cd, 1.2.3.4 and x@y"
    nodes = mentions(chain, pattern_spans(chain))
    assert len(nodes) == 5 and np.allclose(field.labels(chain, nodes, 200), enumerated(field, chain, nodes), atol=1e-2)
    loop = "call +1 434 555 2368, 31415926, a@b, 434 555 2368"  # with loops, messages give nearly the marginals
    nodes = mentions(loop, pattern_spans(loop))
    assert len(links(loop, nodes)[1]) == 1 and np.allclose(field.labels(loop, nodes, 200), enumerated(field, loop, nodes), atol=0.1)
