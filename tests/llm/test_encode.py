import os
import random

import numpy as np
import pytest
from helpers import prose

from trustmark.llm.encode import encoder, tokenizer_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    from tokenizers import Tokenizer

    pick = random.Random(5)
    texts = ["", " ", "  a", "a ", "a \nb", "a\n\n\nb c", "it's don't 's", "ΑΣ ΑΣΑ", "<|endoftext|> x<|endoftext|>", "x<|ENDOFTEXT|>y<|startoftext|> é", "<|endoftext| >", "a\x1c b \x85c", "𝒳 漢字"]
    texts += ["".join(pick.choice(" \n\tab'sé́İ1.,\x1c\xad") for _ in range(pick.randrange(40))) for _ in range(3000)]
    latin = " srtvmld'" + "".join(map(chr, range(32, 256)))
    texts += ["".join(pick.choice(latin) for _ in range(pick.randrange(40))) for _ in range(3000)]
    texts += [prose(i, 300) for i in range(20)] + [" " * 400_000 + "a", "ab" * 50_000]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [np.asarray([*whole.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    encode = encoder(tokenizer_file(name))
    assert encode(texts, 1) == expected == encode(texts, 1)
    assert encode([None], 7) == [b"\7\0\0\0"]
    assert encode([], 1) == []


def test_tasks_of_a_worker_share_the_tokenizer():
    assert encoder(tokenizer_file("word_bpe_49k.json")) is encoder(tokenizer_file("word_bpe_49k.json"))
