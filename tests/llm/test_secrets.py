import random

from helpers import documents, prose
from pyspark.sql import functions as F

from trustmark.llm.queries import TRAINING_ROWS, secret_findings
from trustmark.llm.secrets import SecretFinder, candidates, common_groups, find_secrets, labelled_findings, table_groups

HEX = "0123456789abcdef"


def made_up(i):
    """Invented secrets and look-alikes in invented prose."""
    r = random.Random(i)
    key, number = "".join(r.choice(HEX) for _ in range(40)), "".join(r.choice("0123456789") for _ in range(16))
    return f'{prose(i, 6)} token = "{key}" {prose(i + 1, 5)} {number} see docs/guide/part.chapter{i % 9} end', key


def test_secrets_are_told_from_look_alikes():
    texts = [made_up(i)[0] for i in range(150)]
    finder = SecretFinder.fit(labelled_findings(texts), texts)
    for i in range(200, 260):
        text, key = made_up(i)
        found = {text[a:b]: s >= 0.5 for a, b, s in finder.scores(text)}
        assert len(found) == 3 and [x for x, secret in found.items() if secret] == [key]


def test_candidates_are_whole_and_long_texts_are_fast():
    assert [("x" * 15 + "1")[a:b] for a, b in candidates("x" * 15 + "1")] == ["x" * 15 + "1"]
    assert candidates("x" * 14 + "1") == candidates("abcdefghijklmnopqrstu") == []
    assert candidates("a" * 300_000 + " 1") == [] and len(candidates("a1" * 100_000)) == 1


def test_odd_rows(spark):
    text, key = made_up(1)
    texts = [None, "", "plain", text, text, prose(3, 12000) + " " + text]
    training = [made_up(i)[0] for i in range(60)]
    finder = SecretFinder.fit(labelled_findings(training), training)
    rows = find_secrets(documents(spark, texts), finder).collect()
    assert sorted(r.doc_id for r in rows if r.secret) == [3, 4, 5] and len({r.value_sha256 for r in rows if r.secret}) == 1
    untrained = SecretFinder.fit(labelled_findings([]), [])
    assert find_secrets(documents(spark, texts), untrained).where("secret").count() == 0
    assert find_secrets(documents(spark, texts).limit(0), finder).count() == 0


def test_rare_secrets_are_learnt_from_the_whole_table(spark, tmp_root):
    order = [r.id for r in spark.range(TRAINING_ROWS + 300).orderBy(F.xxhash64("id"), "id").collect()]
    rare = set(order[-20:])
    texts = [made_up(i)[0] if i in rare else f"{prose(i, 4)} {10**15 + i} end" for i in range(len(order))]
    documents(spark, texts).write.parquet(f"{tmp_root}/documents.parquet")
    assert {r.doc_id for r in secret_findings(spark, tmp_root).where("secret").collect()} == rare


def test_letter_groups_of_a_table(spark):
    texts = [None, "", "ab", "cde", "Abc abd", "x", "yz", "été abcd"]
    assert table_groups(documents(spark, texts)) == {x for x in common_groups([t or "" for t in texts]) if x.isascii()}


def test_assigned_values_are_candidates_without_their_name():
    # All values here are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    values = {
        f"API_KEY={key}": key, f"see /x?token={key}&page=2": key, f"{key[:22]}== ok": f"{key[:22]}==", f"id={key}": key,
        'password: "Tr0ub4dor3x"': "Tr0ub4dor3x", "passwd = pa$$wörd!, then": "pa$$wörd!", "'secret': 'two words'": "two words", "Password:x": "x",
    }
    for text, value in values.items():
        assert [text[a:b] for a, b in candidates(text)] == [value], text
    assert candidates("token=" * 50_000) and candidates("a token of thanks") == []
    texts = [made_up(i)[0] + f' password: "Tr0ub{i}dor" or secret: never tell' for i in range(100)]
    finder = SecretFinder.fit(labelled_findings(texts), texts)
    assert all(len(finder.scores(text)) == 1 for text in values)
    for text, secret in ((f"API_KEY={key}", True), ('password: "Tr0ub4dor3x"', True), ("the secret: never stop", False)):
        assert [s >= 0.5 for *_, s in finder.scores(text)] == [secret], text
