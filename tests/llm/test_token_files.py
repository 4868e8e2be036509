import zlib

import numpy as np
from helpers import documents, prose

from trustmark.llm.encode import encoder, tokenizer_file
from trustmark.llm.token_files import read_tokens, token_index, write_tokens

TOKENIZER = tokenizer_file("word_bpe_49k.json")


def test_round_trip_in_document_order(spark, tmp_root):
    texts = [None, "", " ", "Straße ÉTÉ", *[prose(i, 40 + i) for i in range(50)], prose(7, 20000)]
    docs = documents(spark, texts).repartition(5)
    write_tokens(docs, f"{tmp_root}/tokens", TOKENIZER)
    ids = encoder(TOKENIZER)(texts, 1)
    assert {r.doc_id: np.asarray(r.token_ids, "<u4").tobytes() for r in read_tokens(spark, f"{tmp_root}/tokens").collect()} == dict(enumerate(ids))
    start, expected = 0, []
    for i, x in enumerate(ids):
        expected.append((i, start, len(x) // 4, zlib.crc32(x)))
        start += len(x) // 4
    assert sorted(tuple(r) for r in token_index(spark, f"{tmp_root}/tokens").collect()) == expected


def test_no_documents(spark, tmp_root):
    write_tokens(documents(spark, ["a"]).limit(0), f"{tmp_root}/none", TOKENIZER)
    assert token_index(spark, f"{tmp_root}/none").count() == 0
