"""Mining each language's strongest phrases by best-first growth with bounds from counts.

A phrase scores ``occurrences x words / (occurrences of its first part x those of its rest)`` at its weakest cut. It is
no more frequent than either part, so ``words / occurrences of its first word`` bounds the score of everything that
grows from that word, and its last word gives a bound in the same way. Rare words are therefore opened first. Once the
wanted number of phrases has been found, only words whose bound reaches the last of them, ties included, are still
opened; the phrases of more frequent words are never counted.

Each opening reads the texts three times. First pairs, then longer runs without an infrequent pair are counted by their
hashes, which are small to shuffle. Last, the phrases with a frequent hash are counted as text, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmark.llm.key_filter import KeyFilter
from trustmark.llm.words import chunks, mix, text_bytes
from trustmark.session import checkpoint_root

#: The most words of a phrase.
LONGEST = 5
#: The share of a language's word occurrences that is opened at first, from the rarest frequent word on.
FIRST = 0.25
#: Tasks that rank a language's phrases before one does.
PARTS = 64
#: Bytes of text whose phrases are counted before Spark adds them up. A task needs up to a hundred times as much memory.
BATCH_BYTES = 1 << 20

#: What a byte does: 0 belongs to a word, 1 stands between words, 2 ends a piece.
_ROLE = np.zeros(256, np.uint8)
_ROLE[[*b" \t"]] = 1
_ROLE[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Tokens:
    """The words of a batch of texts, written one after another with one space behind each."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        """``languages``: a hash of each text's language, which enters the hashes of its words."""
        raw, bounds = text_bytes(texts)
        role = _ROLE[raw]
        word, first = role == 0, np.zeros(len(raw) + 1, bool)
        first[bounds] = True
        begins = word & np.concatenate([[True], ~word[:-1]])[: len(raw)] | word & first[:-1]
        at = np.flatnonzero(begins)
        number = np.cumsum(begins)[word] - 1  # the word of each byte that belongs to one
        self.data = np.full(len(number) + len(at), 32, np.uint8)
        self.data[np.arange(len(number)) + number] = _LOWER[raw[word]]
        size = np.bincount(number, minlength=len(at))
        self.end = np.cumsum(size + 1) - 1
        self.start = self.end - size
        self.text = np.searchsorted(bounds, at, "right") - 1

        sums = np.append(np.uint64(0), np.cumsum(_VALUES[self.data] * _powers(_BASE, len(self.data))))
        hashes = (sums[self.end] - sums[self.start]) * _powers(pow(_BASE, -1, 2**64), len(sums))[self.start]
        self.key = mix(mix(hashes) + languages[self.text])

        piece = np.cumsum(role == 2)[at] if len(at) else at
        new = np.append(True, (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1]))[: len(at)]
        opens = np.flatnonzero(new)
        self.before = np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))  # words before each in its piece
        self.rest = np.repeat(np.append(opens[1:], len(at))[: len(opens)], np.diff(np.append(opens, len(at)))) - np.arange(len(at))  # and from it on

    def keys(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each word on; without meaning where its piece has fewer."""
        out = self.key.copy()
        for j in range(1, min(size, len(out))):
            out[:-j] = mix(out[:-j] * np.uint64(3) + self.key[j:])
        return out

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each of these words on, with a space between them."""
        start, length = self.start[at], self.end[at + size - 1] - self.start[at]
        ends = np.append(0, np.cumsum(length))
        data = self.data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _only(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The value of each run if it has but one, else 0."""
    least = np.minimum.reduceat(values, starts)
    return np.where(least == np.maximum.reduceat(values, starts), least, np.uint64(0)).view(np.int64)


def _counted(tokens: Tokens, at: np.ndarray, size: int, languages: pa.Array) -> pa.RecordBatch:
    """One row for each different phrase of ``size`` words that begins at one of these words."""
    keys = tokens.keys(size)[at]
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    near = [np.zeros(len(starts), np.int64)] * 2
    if size > 1 and len(at):
        before = np.where(tokens.before[at] > 0, tokens.key[at - 1], np.uint64(0))
        after = np.where(tokens.rest[at] > size, tokens.key[np.minimum(at + size, len(tokens.key) - 1)], np.uint64(0))
        near = [_only(before, starts), _only(after, starts)]
    chosen = at[starts]
    columns = [languages.take(pa.array(tokens.text[chosen])), tokens.phrases(chosen, size), np.full(len(chosen), size, np.int32)]
    return pa.record_batch(
        [*columns, keys[starts].view(np.int64), np.diff(np.append(starts, len(at))), *near], ["lang", "phrase", "size", "key", "n", "before", "after"]
    )


def _words(tokens: Tokens, languages: pa.Array) -> pa.RecordBatch:
    """The number of words of each text, as a row without a phrase."""
    zero = np.zeros(len(languages), np.int64)
    columns = [languages, pa.nulls(len(languages), pa.string()), zero.astype(np.int32), zero, np.bincount(tokens.text, minlength=len(languages)), zero, zero]
    return pa.record_batch(columns, ["lang", "phrase", "size", "key", "n", "before", "after"])


def count_phrases(docs: DataFrame, chosen: Callable[[Tokens], Iterator[tuple[int, np.ndarray]]], least: int) -> DataFrame:
    """How often each chosen phrase occurs in each language, from ``least`` occurrences on.

    ``docs``: ``lang, text``. ``chosen`` yields sizes and, for each word of a batch, whether a phrase of that size which
    begins there counts; it must judge all occurrences of a phrase alike. Columns: ``lang, phrase, size, key`` (a hash of
    both), ``n``, ``before`` and ``after`` (a hash of the word that stands there in every occurrence, or 0). Where single
    words are chosen, a null phrase has the number of all words of its language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=BATCH_BYTES):
            tokens = Tokens(batch.column("text"), batch.column("lang_key").to_numpy().view(np.uint64))
            for size, found in chosen(tokens):
                at = np.flatnonzero(found & (tokens.rest >= size))
                if len(at):
                    yield _counted(tokens, at, size, batch.column("lang"))
                if size == 1:
                    yield _words(tokens, batch.column("lang"))

    rows = docs.select("lang", "text", F.xxhash64("lang").alias("lang_key"))
    counted = rows.mapInArrow(run, "lang string, phrase string, size int, key long, n long, before long, after long")
    only = lambda x: F.when(F.min(x) == F.max(x), F.min(x)).otherwise(0).alias(x)
    totals = (F.max("size").alias("size"), F.max("key").alias("key"), F.sum("n").alias("n"), only("before"), only("after"))
    return counted.groupBy("lang", "phrase").agg(*totals).where((F.col("n") >= least) | F.col("phrase").isNull())


def frequent_keys(docs: DataFrame, chosen: Callable[[Tokens], Iterator[tuple[int, np.ndarray]]], least: int) -> KeyFilter:
    """Passes the hashes of all chosen phrases with ``least`` occurrences, and of few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=BATCH_BYTES):
            tokens = Tokens(batch.column("text"), batch.column("lang_key").to_numpy().view(np.uint64))
            for size, found in chosen(tokens):
                keys, n = np.unique(tokens.keys(size)[found & (tokens.rest >= size)], return_counts=True)
                yield pa.record_batch([keys.view(np.int64), n], ["key", "n"])

    counted = docs.select("text", F.xxhash64("lang").alias("lang_key")).mapInArrow(run, "key long, n long")
    return KeyFilter(counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "key")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, before, after, n`` and, at the cut with the lowest score, ``score, l, r``.

    ``first_n`` and ``last_n`` are the counts of the phrase's first and last word; cuts with an uncounted part are left out.
    """
    words = F.split("phrase", " ", -1)
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cut = lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    cuts = phrases.withColumnRenamed("n", "a").select("lang", "phrase", "size", "a", "before", "after", F.inline(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)))
    found = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda *x: reduce(lambda p, q: p * q, (c.cast("decimal(19,0)") for c in x))
    found = found.withColumns({"over": exact(F.lit(1000) * F.col("a"), F.col("n")), "under": exact(F.col("l"), F.col("r"))})
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    ends = (F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first_n"), F.max(F.when(F.col("k") == F.col("size") - 1, F.col("r"))).alias("last_n"))
    return found.groupBy("lang", "phrase", "size", "a", "before", "after", "n").agg(lowest, *ends).select("*", "cut.score", "cut.l", "cut.r").drop("cut")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``. Parts of a language are ranked first, so no task sorts all of it."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(PARTS))).orderBy(*order)
    few = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def _first_limits(words: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, most``: the count up to which a language's words are opened first."""
    sizes = words.groupBy("lang", "n").agg(F.sum("n").alias("occurrences"))
    reached = sizes.withColumn("sum", F.sum("occurrences").over(Window.partitionBy("lang").orderBy("n")))
    enough = F.col("sum") >= FIRST * F.col("total")
    return reached.join(totals.toDF("lang", "total"), "lang").groupBy("lang").agg(F.coalesce(F.min(F.when(enough, F.col("n"))), F.max("n")).alias("most"))


def top_phrases(docs: DataFrame, top: int = 2000, least: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """The strongest phrases of two to five words of each language.

    Words stand between spaces or tabs, and marks and line ends cut a text into pieces that no phrase crosses; A-Z count
    as a-z. A phrase needs ``least`` occurrences. Cut in two, it scores 1000 times ``a * n / (l * r)``, rounded down: ``a``
    occurrences of the phrase, ``l`` and ``r`` of its parts, ``n`` words of the language; its weakest cut counts, the first
    of equal ones. A phrase that only occurs within one longer phrase of up to five words is left out.

    Columns: ``lang, rank, phrase, a, l, r, n, score``; ranks go by score, then ``a``, then the phrase's bytes. A null
    language is ``und``; null and empty texts have no words. No phrases give no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = count_phrases(rows, lambda tokens: iter([(1, np.ones(len(tokens.key), bool))]), least).checkpoint()
    totals = counted.where(F.col("phrase").isNull()).select("lang", "n")
    words = counted.where(F.col("phrase").isNotNull())
    frequent, pairs = KeyFilter(words, "key"), []
    rounds, old = [words], lambda keys: np.zeros(len(keys), bool)
    limits = _first_limits(words, totals).checkpoint()
    while True:
        new = KeyFilter(words.join(limits, "lang").where(F.col("n") <= F.col("most")), "key")
        opened = _Opened(frequent, old, new, pairs)
        pairs.append(frequent_keys(rows, opened.pairs, least))
        longer = frequent_keys(rows, opened.longer, least)
        rounds.append(count_phrases(rows, opened.among(pairs[-1], longer), least).checkpoint())
        old = new
        every = reduce(DataFrame.union, rounds)
        scored = _weakest_cuts(every.where("size > 1"), every.select("lang", "phrase", "n"), totals).join(limits, "lang")
        settled = scored.where((F.col("first_n") <= F.col("most")) & (F.col("last_n") <= F.col("most")))
        alone = (F.col("size") == LONGEST) | (F.col("before") == 0) & (F.col("after") == 0)
        best = _ranked(settled.where(alone), top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint()
        # A word can still give a phrase among the best if 1000 * n / its count reaches the last score.
        last = best.where((F.col("rank") == top) & (F.col("score") > 0)).select("lang", F.expr("(1000BD * n) div score").alias("reach"))
        more = limits.join(last, "lang", "left").select("lang", F.greatest("most", F.coalesce("reach", F.lit(2**63 - 1))).alias("next"), "most").checkpoint()
        if words.join(more, "lang").where((F.col("n") > F.col("most")) & (F.col("n") <= F.col("next"))).isEmpty():
            return best
        limits = more.select("lang", F.col("next").alias("most"))


class _Opened:
    """Chooses phrases of frequent words whose first or last word has just been opened."""

    def __init__(self, frequent: KeyFilter, old: Callable, new: Callable, known: list[KeyFilter]):
        """``old`` tells which words were opened before: their phrases have been counted. ``known`` passes frequent pairs with an opened word."""
        self._frequent, self._old, self._new, self._known = frequent, old, new, known

    def _sizes(self, tokens: Tokens, sizes: range) -> Iterator[tuple[int, np.ndarray]]:
        frequent, old, new = (f(tokens.key) for f in (self._frequent, self._old, self._new))
        run = frequent & _later(frequent, 1)
        if sizes[0] > 2:  # a pair is frequent, or hasn't been counted
            pairs = tokens.keys(2)
            run &= reduce(np.logical_or, [f(pairs) for f in self._known], ~_ends(new, 2))
        for size in sizes:
            whole = reduce(np.logical_and, [_later(run, j) for j in range(size - 1)])
            yield size, whole & _ends(new, size) & ~_ends(old, size)

    def pairs(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        return self._sizes(tokens, range(2, 3))

    def longer(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        return self._sizes(tokens, range(3, LONGEST + 1))

    def among(self, pairs: KeyFilter, longer: KeyFilter) -> Callable[[Tokens], Iterator[tuple[int, np.ndarray]]]:
        """Chooses the same phrases of all sizes, if a filter passes them."""

        def chosen(tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
            for passes, found in ((pairs, self.pairs(tokens)), (longer, self.longer(tokens))):
                for size, mask in found:
                    yield size, mask & passes(tokens.keys(size))

        return chosen


def _later(values: np.ndarray, by: int) -> np.ndarray:
    """The values ``by`` places on; false at the end."""
    return np.append(values[by:], np.zeros(min(by, len(values)), bool))


def _ends(values: np.ndarray, size: int) -> np.ndarray:
    """Whether the first or the last of so many words is chosen."""
    return values | _later(values, size - 1)
