"""Log-probability of documents under a word-pair model with deleted interpolation.

The chance of a word after another mixes maximum-likelihood estimates: how often it follows that word, how
often it occurs at all, and an even chance for every known word and one unknown one. How much the pair counts
depends on how often the earlier word was seen (in powers of two). The weights are learned by
expectation-maximisation: a tenth of the training documents is held out, the estimates come from the others,
and the weights are those that make the held-out words and pairs likeliest. The final estimates use all
training documents.

Every pair of words has its own count. Up to FREQUENT_WORDS of the most frequent words are known to every task
and stand in pairs by their place; the others stand there by their hash, and joins bring their counts to the pairs.

Words and pairs are counted in two passes over the texts. Scoring is a third pass. A score is a sum over words, and
over the pairs that were seen, so each can be looked up on its own: the frequent words and pairs, whose number has
a bound, are added up on the spot, and only the others are joined with the count tables. None of these is frequent,
so no key of these joins is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.words import hash_words, mix, row_blocks
from tablelearn.session import delete_stage, write_stage

FREQUENT_WORDS = 1 << 18  # no result depends on it; the pairs of these words are shorter and need no join
FREQUENT_PAIRS = 1 << 19
HELD_OUT = 10  # one of so many training documents is for learning the weights
EM_ROUNDS = 100
BLOCK_BYTES = 4 << 20  # text that a task counts at a time
SCORE_BYTES = 1 << 19  # text that a task scores at a time, which takes many more columns a word

_WORD = np.int64(-(1 << 63))  # set in the keys of words; keys of pairs are positive
_END = -1  # key of the end of a document
_NO_PAIR = np.int64(1 << 62)  # above all keys of pairs
_HASHED = np.int64(1 << 61)  # set in the keys of pairs with a rare word


@dataclass
class Vocabulary:
    """Counts by place: those of the frequent words (`words`, sorted), then all others together, then the
    boundary of documents, which is the word before the first and the one after the last."""

    words: np.ndarray
    counts: np.ndarray
    fitted: np.ndarray  # counts without the held-out documents
    known: int  # different words, the end included
    weights: np.ndarray | None = None  # by bucket: of the pair, the word and the even estimate

    @property
    def even(self) -> float:
        """Chance of a word if all known words and one unknown one are equally likely."""
        return 1 / (max(self.known, 1) + 1)

    def without_pair(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Chance of words seen `word` times after others seen `before` times, if these pairs were never seen."""
        weight = self.weights[_bucket(before)]
        return weight[:, 1] * word / max(self.counts.sum(), 1) + weight[:, 2] * self.even

    def ids(self, words: np.ndarray) -> np.ndarray:
        """The places of frequent words; others keep their keys, which are below zero."""
        if not len(self.words):
            return words
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, words)

    def places(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < 0, len(self.words), ids)

    def pairs(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(id before, id, text) of every word and end of texts with `lengths` words."""
        ends = np.cumsum(lengths + 1)
        ids = np.full(len(words) + len(lengths) + 1, len(self.counts) - 1, np.int64)
        inner = np.ones(len(ids), bool)
        inner[0] = inner[ends] = False
        ids[inner] = self.ids(words)
        return ids[:-1], ids[1:], np.repeat(np.arange(len(lengths)), lengths + 1)

    def pair_keys(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """One key for each pair of ids, from 0 to _NO_PAIR."""
        hashed = mix(mix(before.view(np.uint64)) + after.view(np.uint64)) >> np.uint64(3)
        return np.where((before < 0) | (after < 0), hashed.view(np.int64) | _HASHED, before * len(self.counts) + after)


@dataclass
class PairModel:
    vocabulary: Vocabulary
    words: DataFrame  # (word, fitted, held)
    pairs: DataFrame  # (before, after, fitted, held) and, of rare words, before_n, before_fitted, after_n, after_fitted

    def gains(self) -> DataFrame:
        """(key, n, gain): what having been seen n times adds to the log10 chance of a pair or, by its key
        below zero, of a rare word and the one after it."""
        v = self.vocabulary

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, after, n, *rare = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                of_before, of_after = (np.where(ids < 0, own, v.counts[v.places(ids)]) for ids, own in zip((before, after), rare))
                seen = v.weights[_bucket(of_before), 0] * n / of_before
                gain = np.log10(1 + seen / v.without_pair(of_before, of_after))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (v.pair_keys(before, after), n, gain)], ["key", "n", "gain"])

        total = (F.col("fitted") + F.col("held")).alias("n")
        pairs = self.pairs.select("before", "after", total, "before_n", "after_n").mapInArrow(run, "key bigint, n bigint, gain double")
        # The weight of single words after this one, by its bucket: a count's number of binary digits.
        left = F.get(F.array(*[F.lit(float(w)) for w in np.log10(self.weight_left())]), F.length(F.bin("n")))
        single, even = (float(w) for w in v.weights[0, 1:])
        own = F.log10(1 + F.col("n") * (single / max(int(v.counts.sum()), 1) / (even * v.even)))
        words = self.words.select(F.col("word").alias("key"), total).where(F.col("key") != _END)
        return pairs.unionByName(words.withColumn("gain", left + own))

    def weight_left(self) -> np.ndarray:
        """By bucket, the weight of all estimates but that of the pair."""
        return self.vocabulary.weights[:, 1:].sum(axis=1)


def _bucket(counts: np.ndarray) -> np.ndarray:
    """0 for words never seen, then one bucket for each power of two."""
    return np.frexp(counts.astype(float))[1]


def _texts(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with the keys of their words and the number of words of each. Texts come last."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        for a, b in row_blocks(texts, block_bytes):
            hashes, bounds, _, _ = hash_words(texts.slice(a, b - a).to_pylist())
            yield batch.slice(a, b - a), hashes.view(np.int64) | _WORD, np.diff(bounds)


def _count(texts: DataFrame, names: list[str], keys_of) -> tuple[DataFrame, str]:
    """(names..., fitted, held) over `texts` (held, text): how often each key occurs in held-out texts and in the
    others. `keys_of` gives a block's keys, the columns that they stand for, and their texts. Also returns the
    stage table's folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, lengths in _texts(batches, BLOCK_BYTES):
            keys, columns, text = keys_of(words, lengths)
            held = rows.column(0).to_numpy(zero_copy_only=False)[text]
            keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            counts = [np.bincount(which[part], minlength=len(keys)) for part in (~held, held)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*[c[first] for c in columns], *counts)], [*names, "fitted", "held"])

    counted = texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in (*names, "fitted", "held")))
    return write_stage(counted.groupBy(*names).agg(F.sum("fitted").alias("fitted"), F.sum("held").alias("held")))


def _word_keys(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    text = np.arange(len(lengths))
    keys = np.append(words, np.full(len(lengths), _END))
    return keys, [keys], np.append(np.repeat(text, lengths), text)


def _with_counts(pairs: DataFrame, words: DataFrame, side: str) -> DataFrame:
    """`pairs` with the counts of the rare words on one side, null for frequent ones."""
    counts = words.select(F.col("word").alias(side), (F.col("fitted") + F.col("held")).alias(f"{side}_n"), F.col("fitted").alias(f"{side}_fitted"))
    return pairs.where(F.col(side) < 0).join(counts, side).unionByName(pairs.where(F.col(side) >= 0), allowMissingColumns=True)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest `n`, at most `most`. The lowest count that belongs to them is found from a
    histogram of counts rounded down to four binary digits, so no task sorts or gathers all rows."""
    shift = F.greatest(F.length(F.bin("n")) - 4, F.lit(0))
    level = F.call_function("shiftleft", F.call_function("shiftright", F.col("n"), shift), shift)
    least = (1 << 63) - 1
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        least = row["level"]
    return counts.where(F.col("n") >= least)


def _vocabulary(words: DataFrame, frequent: int) -> Vocabulary:
    total = F.col("fitted") + F.col("held")
    sums = words.agg(F.count("*"), F.sum(total), F.sum("fitted")).first()
    ends = words.where(F.col("word") == _END).select(total, "fitted").first() or (0, 0)
    top = _most_frequent(words.where(F.col("word") != _END).select("word", total.alias("n"), "fitted"), frequent).toArrow().sort_by("word")

    def by_place(column: str, everything: int, end: int) -> np.ndarray:
        own = top[column].to_numpy()
        return np.concatenate([own, [everything - end - own.sum(), end]]).astype(np.int64)

    return Vocabulary(top["word"].to_numpy(), by_place("n", sums[1] or 0, ends[0]), by_place("fitted", sums[2] or 0, ends[1]), sums[0])


def learn_weights(events: np.ndarray, bucket: np.ndarray, chances: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation. `events` are held-out counts, and
    `chances` has a column for each estimate. Every estimate counts as having explained one event more,
    so none gets a weight of 0."""
    weights = np.full((65, chances.shape[1]), 1 / chances.shape[1])
    for _ in range(rounds):
        share = weights[bucket] * chances
        share *= (events / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, column, minlength=65) for column in share.T], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _single_weights(words: DataFrame, v: Vocabulary) -> np.ndarray:
    """Weights of the word's own estimate and the even one, from the held-out words. Those with the same count are
    added up: even of a huge corpus, few counts are different."""
    events = words.where("held > 0").groupBy("fitted").agg(F.sum("held").alias("held")).toArrow()
    single = events["fitted"].to_numpy() / max(v.fitted.sum(), 1)
    chances = np.stack([single, np.full(len(single), v.even)], axis=1)
    return learn_weights(events["held"].to_numpy(), np.zeros(len(single), np.int64), chances)[0]


def _held_out_cells(pairs: DataFrame, v: Vocabulary, single: np.ndarray) -> DataFrame:
    """Held-out pairs, added up where their bucket is the same and so is, within a quarter of a power of two, the
    ratio of the pair's estimate to that without it: the number of cells has a bound, whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, fitted, held, *rare = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            of_before, of_after = (np.where(ids < 0, own, v.fitted[v.places(ids)]) for ids, own in zip((before, after), rare))
            ratio = fitted / np.maximum(of_before, 1) / (single[0] * of_after / max(v.fitted.sum(), 1) + single[1] * v.even)
            cell = np.rint(4 * np.log2(np.maximum(ratio, 2.0**-99))).astype(np.int32)
            columns = [_bucket(of_before).astype(np.int32), cell, held, held * ratio]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "cell", "held", "ratio"])

    found = pairs.where("held > 0").select("before", "after", "fitted", "held", "before_fitted", "after_fitted")
    cells = found.mapInArrow(run, "bucket int, cell int, held bigint, ratio double")
    return cells.groupBy("bucket", "cell").agg(*[F.sum(c).alias(c) for c in ("held", "ratio")])


def fit_word_pairs(docs: DataFrame, training: Column | None = None, frequent_words: int = FREQUENT_WORDS) -> PairModel:
    """Count the words and pairs of the rows of `docs` (doc_id, text) for which `training` holds, by default
    all, and learn the weights. Null texts read as empty; a document counts as often as it is listed."""
    rows = docs if training is None else docs.where(training)
    texts = rows.select((F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0).alias("held"), F.col("text").cast("binary").alias("text"))
    words, _ = _count(texts, ["word"], _word_keys)
    v = _vocabulary(words, frequent_words)

    def pair_keys(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        before, after, text = v.pairs(words, lengths)
        return v.pair_keys(before, after), [before, after], text

    counted, folder = _count(texts, ["before", "after"], pair_keys)
    pairs, _ = write_stage(_with_counts(_with_counts(counted, words, "before"), words, "after"))
    delete_stage(docs.sparkSession, folder)
    single = _single_weights(words, v)
    cells = _held_out_cells(pairs, v, single).toArrow()
    held = cells["held"].to_numpy()
    ratio = cells["ratio"].to_numpy() / held
    weights = learn_weights(held, cells["bucket"].to_numpy(), np.stack([ratio, np.ones(len(ratio))], axis=1))
    weights[0] = 0, 1  # a word never seen was never seen in a pair
    return PairModel(replace(v, weights=np.column_stack([weights[:, 0], weights[:, 1:] * single])), words, pairs)


def score_documents(docs: DataFrame, model: PairModel, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs` (doc_id, text).

    Tokens are the words, A-Z read as a-z, and one end. `n_known` of them occur in the training documents,
    which have `train_tokens`. `score` is the log10 probability of the text under the model, `base_score`
    that under single words with one added to each count. Null texts read as empty, repeated rows stay
    separate, and other columns aren't read.
    """
    v = model.vocabulary
    gains = model.gains()
    top = _most_frequent(gains.where("key >= 0"), frequent_pairs).select("key", "gain").toArrow().sort_by("key")
    top_keys, top_gains = top["key"].to_numpy(), np.append(top["gain"].to_numpy(), 0.0)
    tokens, other = int(v.counts.sum()), len(v.words)
    counts = v.counts.copy()
    counts[other] = 0  # until a rare word is looked up, it counts as unknown
    left = np.log10(model.weight_left())[_bucket(counts)]
    own = np.log10(v.without_pair(np.zeros(len(counts)), counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, lengths in _texts(batches, SCORE_BYTES):
            before, after, text = v.pairs(words, lengths)
            pair, place = v.pair_keys(before, after), v.places(after)
            at = np.searchsorted(top_keys, pair)
            found = np.append(top_keys, -1)[at] == pair
            gain = np.where(found, top_gains[at], 0.0)
            base = np.log10((counts[place] + 1) / (tokens + v.known + 1))
            score = left[v.places(before)] + own[place] + gain
            n = len(lengths)
            known = np.bincount(text, counts[place] > 0, minlength=n).astype(np.int64)
            sums = [np.bincount(text, values, minlength=n) for values in (base, score)]
            stats = pa.StructArray.from_arrays([pa.array(c) for c in (lengths + 1, known, *sums)], ["n_tokens", "n_known", "base", "score"])
            # What is left to look up: words and pairs that aren't frequent.
            rare = after < 0
            which = np.concatenate([np.arange(n), text[rare], text[~found]])
            marks = rows.column(1).to_numpy()
            keys = np.concatenate([(marks & (_NO_PAIR - 1)) | _NO_PAIR, after[rare], pair[~found]])
            nothing = pa.nulls(len(which) - n, stats.type)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(which)), pa.array(marks[which]), pa.array(keys), pa.concat_arrays([stats, nothing])],
                ["doc_id", "mark", "key", "stats"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = rows.mapInArrow(
        run, f"doc_id {kind}, mark bigint, key bigint, stats struct<n_tokens: bigint, n_known: bigint, base: double, score: double>")
    parts = parts.join(gains.select("key", "gain", F.when(F.col("key") < 0, F.col("n")).alias("n")), "key", "left")
    gain = F.coalesce(F.sum("gain"), F.lit(0.0))
    word_gain = F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))
    # Rows with the same id and text are scored together and listed as often as they occur.
    sums = parts.groupBy("doc_id", "mark").agg(
        F.count("stats").alias("copies"), F.sum("stats.n_tokens").alias("n_tokens"),
        (F.sum("stats.n_known") + F.count("n")).alias("n_known"),
        (F.sum("stats.base") + word_gain).alias("base_score"), (F.sum("stats.score") + gain).alias("score"))
    whole = [F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_known")]
    return sums.select(
        "doc_id", *whole, F.lit(tokens).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")],
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")
