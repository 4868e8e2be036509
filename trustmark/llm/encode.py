"""Token ids of many texts with ready-made tokenizers, given by the JSON definitions of the ``tokenizers`` library.

Invented, misspelt and rare words make up much of a web corpus, and merging their letters is what costs. So both
kinds of vocabulary run on tiktoken's faster merging, and lower-casing word vocabularies merge each distinct word of the
given texts once.
The ids equal those that the ``tokenizers`` library gives for the text as a whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words beyond plain ones that one worker remembers; others are encoded in each batch that has them.
REMEMBERED = 300_000

#: How byte-level vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words of ASCII and Latin-1 letters, digits and ASCII marks, and how word vocabularies split them, or lines of them, before merging.
_PLAIN = r"^[!-~À-ÖØ-öø-ÿ]*$"
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+|\n")

#: From this length on, texts are searched for white space that tiktoken can't split.
_LONG, _LONG_BLANK = 10_000, re.compile(r"\s{10000}")

Encoder = Callable[[Iterable[str | None], int], list[bytes]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job is planned; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """A function of (texts, end id) that returns each text's ids as little-endian unsigned 32-bit integers.

    The end id follows each text; a null text counts as empty. The name of a special token in a text gives its id.
    Making one takes longer than encoding a few hundred texts, so a worker keeps the latest for its next tasks.
    """
    encode, whole = _WordEncoder(definition) if '"Lowercase"' in definition else _byte_level(definition), functools.cache(lambda: _library(definition))
    names = [x["content"] for x in json.loads(definition)["added_tokens"]]

    def ids(texts: Iterable[str | None], end_id: int) -> list[bytes]:
        texts = [text or "" for text in texts]
        named = [i for i, text in enumerate(texts) if any(name in text for name in names)]
        found = encode(["" if i in named else text for i, text in enumerate(texts)] if named else texts, end_id)
        for i in named:  # rare, so the library takes the whole text
            found[i] = np.asarray([*whole().encode(texts[i], add_special_tokens=False).ids, end_id], "<u4").tobytes()
        return found

    return ids


def _merging(definition: str, split: str, word_end: str = ""):
    """The vocabulary's merges on tiktoken; ``word_end`` is how its tokens spell the end of a word, which becomes a zero byte."""
    import tiktoken

    # Byte-level vocabularies spell printable bytes as themselves and the others as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {}
    for token, rank in json.loads(definition)["model"]["vocab"].items():
        own = token.removesuffix(word_end)
        if not own.startswith("<|"):  # special tokens aren't merged
            ranks[bytes(map(byte.__getitem__, own)) + b"\0" * (own != token)] = rank
    return tiktoken.Encoding("merges", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def _byte_level(definition: str) -> Encoder:
    merging, whole = _merging(definition, _SPLIT), functools.cache(lambda: _library(definition))

    def ids(text: str) -> list[int]:
        # tiktoken's splitting runs out of stack on very long runs of white space.
        return merging.encode_ordinary(text) if len(text) < _LONG or not _LONG_BLANK.search(text) else whole().encode(text, add_special_tokens=False).ids

    def encode(texts: Iterable[str | None], end_id: int) -> list[bytes]:
        return [np.asarray([*ids(text or ""), end_id], "<u4").tobytes() for text in texts]

    return encode


def _library(definition: str, names: bool = True):
    """The library's tokenizer; without ``names``, those of special tokens are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not names
    return tokenizer


class _WordEncoder(dict):
    """For vocabularies that drop white space and case; as a dict it remembers the ids of words that aren't plain."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = _library(definition, names=False)
        self._merging = _merging(definition, r"[^\x00]+\x00", word_end="</w>")
        self._line_feed = self._merging.encode_single_token(b"\n\0")

    def __missing__(self, word: str) -> bytes:
        ids = np.asarray(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED and len(word) < 100:
            self[word] = ids
        return ids

    def _plain(self, words: pa.Array) -> pa.Array:
        """The ids of plain words, as bytes; one call merges the letters of them all."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", pa.large_string()))[0].as_py().lower()
        ids = np.asarray(self._merging.encode_ordinary("\0".join([*_PIECES.findall(lines), "\n\0"])), "<u4")
        ends = ids == self._line_feed
        bounds = np.append(0, np.flatnonzero(ends) - np.arange(np.count_nonzero(ends)))[: len(words) + 1]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids[~ends])])

    def __call__(self, texts: Iterable[str | None], end_id: int) -> list[bytes]:
        self["\n"] = np.asarray([end_id], "<u4").tobytes()  # the texts keep no line feeds, so one stands for the end
        joined = pa.array(["".join(f"{_lowered(text or '')} \n " for text in texts)], pa.large_string())
        places = pc.split_pattern(joined, " ").values.dictionary_encode()
        words, at = places.dictionary, places.indices.to_numpy()
        plain = pc.match_substring_regex(words, _PLAIN)
        others = words.filter(pc.invert(plain)).to_pylist()
        ids = pa.concat_arrays([self._plain(words.filter(plain)), pa.array(map(self.__getitem__, others), pa.large_binary())])
        first = plain.to_numpy(zero_copy_only=False)
        place = np.where(first, np.cumsum(first), np.count_nonzero(first) + np.cumsum(~first)) - 1  # of each word in ids
        _, bounds, data = ids.take(pa.array(place[at])).buffers()
        ends = np.frombuffer(bounds, np.int64)[1 : len(at) + 1][at == pc.index(words, "\n").as_py()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip([0, *ends], ends)]


def _lowered(text: str) -> str:
    text = text.replace("\n", " ")
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text  # beyond Latin-1, lower-casing may depend on the neighbouring letters
    return text.lower()
