import hashlib

from helpers import documents, prose

from trustmark.llm.exact_dedup import drop_exact_duplicates, duplicate_groups


def expected(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_groups_match_a_direct_grouping(spark):
    texts = [None, "", "a", "a ", "A", "é", "é", prose(1, 9000)] + ["hot"] * 60 + [prose(i % 7, 20) for i in range(30)] + [prose(1, 9000)]
    for frequent in (0.001, 0.3):
        got = duplicate_groups(documents(spark, texts), frequent=frequent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(texts) and len(got) == len(texts)


def test_kept_rows_keep_their_columns_and_an_empty_table_stays_empty(spark):
    docs = documents(spark, ["a", "b", "a", None, ""])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_count_each(spark):
    docs = documents(spark, ["a", "b"])
    assert sorted((r.doc_id, r.group_size, r.kept) for r in duplicate_groups(docs.union(docs)).collect()) == [(0, 2, True)] * 2 + [(1, 2, True)] * 2
