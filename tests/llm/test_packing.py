import random
from collections import defaultdict

import numpy as np
from helpers import documents, prose

from trustmark.llm.encode import encoder, tokenizer_file
from trustmark.llm.packing import difference, divide, pack

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def test_differencing_example():
    # Known steps for two windows: 8 7 6 5 4 ends with a difference of 2.
    window = difference(np.array([8, 7, 6, 5, 4]), 2)
    assert sorted(np.bincount(window, [8, 7, 6, 5, 4])) == [14, 16]


def test_windows_are_nearly_equal_and_never_overfull():
    pick = random.Random(2)
    for n in (1, 2, 3, 50, 3000):
        lengths = np.array([pick.choice([1, pick.randrange(1, 512), 512]) for _ in range(n)])
        fill = np.bincount(divide(lengths, 2048), lengths)
        assert fill.max() <= 2048 and fill.min() > 0
        if n == 3000:
            assert fill.sum() / (2048 * len(fill)) > 0.99


def test_every_id_lies_in_one_place(spark):
    texts = [None, "", "a", *[prose(i, 5 * i) for i in range(60)], prose(99, 20000)] + ["same text"] * 5
    rows = pack(documents(spark, texts).repartition(3), TOKENIZER, group=16).collect()
    ids = encoder(TOKENIZER)(texts, 1)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id]) // 4
        pieces[r.doc_id].append((r.start, bytes(r.token_ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert [b"".join(x for _, x in sorted(pieces[i])) for i in range(len(texts))] == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(documents(spark, ["a"]).limit(0), TOKENIZER).count() == 0


def test_little_padding_in_any_partitioning(spark):
    docs = documents(spark, [prose(i, 200 + i % 300) for i in range(900)])
    for parts in (1, 200):
        row = pack(docs.repartition(parts), TOKENIZER).selectExpr("sum(length) AS used", "count(DISTINCT sequence_id) AS sequences").first()
        assert row.used > 0.99 * 2048 * row.sequences
