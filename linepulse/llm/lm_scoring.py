"""Score texts with a log-bilinear language model.

The model predicts the class of the next word.  Each class has a vector; those of the
last words, weighted by their distance, add up to a prediction, and its product with a
class's vector, plus a bias, is that class's score.  Common words are classes of their own,
all others share one by their ending.  The commonest of those, more of them in a larger corpus, have vectors of
their own as well: they are dealt into groups within their class, and the same prediction, multiplied with the
vectors of a group's words, moves each word's share of its group.  A word's probability is that of its class
times its share of the class, so all words together have a probability of 1.

Training uses noise-contrastive estimation: the model learns to tell real next words from
drawn ones, which needs no sum over all classes.  Every task trains on its own texts from
the same start, and the tasks' parameters are averaged by their numbers of words.  Scoring
takes matrix products of many contexts with all classes and normalises them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.scratch import saved
from linepulse.llm.words import mixed, word_endings, word_hashes

WORD_CLASSES, ENDING_CLASSES = 192, 64
CLASSES = WORD_CLASSES + ENDING_CLASSES
CONTEXT = 2
DIMENSIONS = 16
NOISE = 64
BATCH = 4096
# Contexts scored at once: their scores for all classes fit the processor's cache.
TILE = 512
# Words in a group, about, and noise words for each real one in its group.
GROUP = 256
GROUP_NOISE = 4
RATE = 0.1
# The commonest words, whose counts every task knows; those of the others are joined.
COMMON_WORDS = 1 << 16
# The end of a text is a token, with a hash and a class of its own.
END = np.uint64(0x656E64)


class Vocabulary(NamedTuple):
    """Common words by hash, their counts and classes, and each class's weight in the training texts.

    ``numbers`` has the words with vectors of their own, or -1.  These are numbered by group: ``groups`` has the group of
    each, and ``bounds`` the sums of weights before each and after the last.
    """

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    numbers: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray

    def numbers_of(self, place: np.ndarray) -> np.ndarray:
        """Each word's number among those with vectors of their own, or -1."""
        return np.where(place >= 0, self.numbers[place], -1)

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its place among the common words, or -1."""
        place = np.minimum(np.searchsorted(self.hashes, words), self.hashes.size - 1)
        place = np.where(self.hashes[place] == words, place, -1)
        own = np.where(place >= 0, self.classes[place], -1)
        return np.where(own >= 0, own, WORD_CLASSES + endings), place


class WordVectors(NamedTuple):
    """What single words add to their class: as a target, and as context (the last row is for words without vectors)."""

    target: np.ndarray
    context: np.ndarray

    @classmethod
    def start(cls, size: int) -> WordVectors:
        return cls(np.zeros((size, DIMENSIONS), np.float32), np.zeros((size + 1, DIMENSIONS), np.float32))

    def predict(self, model: Model, contexts: np.ndarray, near: np.ndarray) -> np.ndarray:
        return sum(self.known(model, contexts, near, place) * model.distance[place] for place in range(CONTEXT))

    def known(self, model: Model, contexts: np.ndarray, near: np.ndarray, place: int) -> np.ndarray:
        """The vectors of the words at one distance."""
        return model.context.take(contexts[:, place], axis=0) + self.context.take(near[:, place], axis=0)

    def log_gains(self, prediction: np.ndarray, numbers: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """Natural logs of how much likelier the words are within their groups than by their counts alone."""
        gains = np.zeros(len(numbers))
        shares = np.diff(vocabulary.bounds)
        for start in range(0, len(numbers), 8 * BATCH):
            own = start + np.flatnonzero(numbers[start:start + 8 * BATCH] >= 0)
            own = own[np.argsort(numbers[own], kind="stable")]
            groups = vocabulary.groups[numbers[own]]
            for rows in np.split(own, np.flatnonzero(np.diff(groups)) + 1) if own.size else ():
                first, last = np.searchsorted(vocabulary.groups, vocabulary.groups[numbers[rows[0]]] + np.arange(2))
                scores = prediction[rows].astype(np.float32, copy=False) @ self.target[first:last].T
                share = (shares[first:last] / shares[first:last].sum()).astype(np.float32)
                real = scores[np.arange(len(rows)), numbers[rows] - first]
                gains[rows] = real - np.log(np.exp(scores, out=scores) @ share)
        return gains


class Model(NamedTuple):
    """Vectors of words as context and as target, weights by distance, biases."""

    context: np.ndarray
    target: np.ndarray
    distance: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, weights: np.ndarray) -> Model:
        draw = np.random.default_rng(0)
        small = lambda: draw.normal(0, 0.1, (CLASSES, DIMENSIONS))
        parts = small(), small(), np.ones((CONTEXT, DIMENSIONS)), np.log(weights / weights.sum())
        return cls(*(part.astype(np.float32) for part in parts))

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Model:
        vectors, distances = CLASSES * DIMENSIONS, CONTEXT * DIMENSIONS
        parts = np.split(values.astype(np.float32), np.cumsum([vectors, vectors, distances]))
        return cls(parts[0].reshape(CLASSES, -1), parts[1].reshape(CLASSES, -1), parts[2].reshape(CONTEXT, -1), parts[3])

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self]).astype(float)

    def log_probabilities(self, prediction: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logs of the targets' probabilities, normalised over all classes."""
        found, ones = [], np.ones(CLASSES, np.float32)
        for start in range(0, len(targets), TILE):
            scores = prediction[start:start + TILE].astype(np.float32, copy=False) @ self.target.T
            scores += self.bias
            real = scores[np.arange(len(scores)), targets[start:start + TILE]]
            found.append(real - np.log(np.exp(scores, out=scores) @ ones))
        return np.concatenate(found).astype(float) if found else np.empty(0)


def _tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ending classes of a text's words and of its end."""
    endings = mixed(word_endings(text).astype(np.uint64)) % np.uint64(ENDING_CLASSES)
    return np.append(word_hashes(text), END), np.append(endings.astype(np.int64), 0)


def _with_contexts(classes: np.ndarray, end: int = 0) -> np.ndarray:
    """The classes (or numbers) of the words before each token, nearest first; ends of texts stand before the first word."""
    padded = np.concatenate([np.full(CONTEXT, end), classes])
    return np.stack([padded[CONTEXT - 1 - place:len(padded) - 1 - place] for place in range(CONTEXT)], axis=1)


def _sums(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows dealt to each of ``size`` places."""
    return np.stack([np.bincount(places, column, size) for column in np.ascontiguousarray(rows.T, float)], axis=1)


def _move_rows(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Add steps to some rows, smaller ones to rows that moved much already."""
    found, place = np.unique(rows, return_inverse=True)
    total = _sums(place, steps, found.size)
    squares[found] += (total * total).mean(axis=1)
    values[found] += total * (RATE / np.sqrt(squares[found]))[:, None]


def _train_words(words: WordVectors, squares: list[np.ndarray], prediction: np.ndarray, numbers: np.ndarray,
                 vocabulary: Vocabulary, draw) -> np.ndarray:
    """Tell real words from others of their groups, drawn by their counts; returns the pull on the predictions."""
    pull, own = np.zeros_like(prediction), np.flatnonzero(numbers >= 0)
    if own.size:
        real, near = numbers[own], prediction[own]
        first, last = (vocabulary.bounds[np.searchsorted(vocabulary.groups, vocabulary.groups[real] + i)] for i in range(2))
        at = first[:, None] + draw.random((own.size, GROUP_NOISE)) * (last - first)[:, None]
        drawn = np.minimum(np.searchsorted(vocabulary.bounds, at, "right") - 1, len(words.target) - 1)
        # counts are both the bias of a word and its chance to be drawn, so they cancel out
        rows = np.concatenate([real[:, None], drawn], axis=1)
        vectors = words.target.take(rows, axis=0)
        error = -1 / (1 + GROUP_NOISE * np.exp(-np.einsum("nd,nkd->nk", near, vectors)))
        error[:, 0] += 1
        pull[own] = np.einsum("nk,nkd->nd", error, vectors)
        _move_rows(words.target, squares[0], rows.ravel(), (error[:, :, None] * near[:, None]).reshape(-1, DIMENSIONS))
    return pull


def _train(model: Model, words: WordVectors, contexts: np.ndarray, near: np.ndarray, targets: np.ndarray, numbers: np.ndarray,
           vocabulary: Vocabulary, squares: Model, word_squares: list[np.ndarray], draw) -> None:
    """One step of noise-contrastive estimation, in place."""
    noise = vocabulary.weights / vocabulary.weights.sum()
    log_noise = np.log(NOISE * noise).astype(np.float32)
    drawn = draw.choice(CLASSES, NOISE, p=noise)
    prediction = words.predict(model, contexts, near)
    vectors, others = model.target.take(targets, axis=0), model.target[drawn]
    real = 1 / (1 + np.exp((prediction * vectors).sum(axis=1) + model.bias[targets] - log_noise[targets]))
    false = prediction @ -others.T
    false += log_noise[drawn] - model.bias[drawn]
    np.exp(false, out=false)
    false += 1
    np.divide(-1, false, out=false)
    pull = real[:, None] * vectors + false @ others + _train_words(words, word_squares, prediction, numbers, vocabulary, draw)

    target = _sums(targets, real[:, None] * prediction, CLASSES)
    np.add.at(target, drawn, false.T @ prediction)
    bias = np.bincount(targets, real, CLASSES) + np.bincount(drawn, false.sum(axis=0), CLASSES)
    context = sum(_sums(contexts[:, place], pull, CLASSES) * model.distance[place] for place in range(CONTEXT))
    distance = np.stack([np.einsum("nd,nd->d", pull, words.known(model, contexts, near, place)) for place in range(CONTEXT)])
    for place in range(CONTEXT):
        own = near[:, place] >= 0
        _move_rows(words.context, word_squares[1], near[own, place], pull[own] * model.distance[place])
    for value, total, step in zip(model, squares, (context, target, distance, bias)):
        step /= len(targets)
        total += step * step
        value += RATE * step / np.sqrt(total + 1e-12)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, ending, times)`` over all texts; each task counts before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                words, endings = map(np.concatenate, zip(*(_tokens(t.as_py()) for t in batch.column(0).slice(start, 2048))))
                words, first, times = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                                                  pa.array(times)], ["word", "ending", "times"])
    found = docs.select("text").mapInArrow(count, "word long, ending int, times long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))


def _vocabulary(counts: DataFrame, tokens: int) -> Vocabulary:
    """Words have vectors of their own up to the square root of all tokens: 8,000 in 0.5 GB of text, 4 million in 100 TB."""
    common = counts.orderBy(F.desc("times"), "word").limit(max(COMMON_WORDS, isqrt(tokens)))
    rows = common.toArrow()
    hashes, times = rows["word"].to_numpy().view(np.uint64), rows["times"].to_numpy()
    endings = rows["ending"].to_numpy()
    is_end = hashes == END
    rank = np.empty(hashes.size, np.int64)
    rank[np.lexsort((hashes, -times, ~is_end))] = np.arange(hashes.size)  # the end of a text is class 0
    classes = np.where(rank < WORD_CLASSES, rank, -1)
    weights = np.full(CLASSES, 0.5)
    own = classes >= 0
    weights[classes[own]] = times[own] + 0.5
    by_ending = counts.groupBy("ending").agg((F.sum("times") + 0.5 * F.count(F.lit(1))).alias("weight")).collect()
    for row in by_ending:
        weights[WORD_CLASSES + row.ending] += row.weight
    np.subtract.at(weights, WORD_CLASSES + endings[own], times[own] + 0.5)
    with_vectors = np.flatnonzero(~own & (rank < WORD_CLASSES + isqrt(tokens)))
    in_class = -(-with_vectors.size // (ENDING_CLASSES * GROUP)) or 1
    groups = endings[with_vectors].astype(np.int64) * in_class + (hashes[with_vectors] % np.uint64(in_class)).astype(np.int64)
    by_group = np.lexsort((hashes[with_vectors], groups))
    numbers = np.full(hashes.size, -1)
    numbers[with_vectors[by_group]] = np.arange(by_group.size)
    bounds = np.r_[0, np.cumsum(times[with_vectors[by_group]] + 0.5)]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], times[order], classes[order], np.maximum(weights, 0.5), numbers[order], groups[by_group], bounds)


def fit_model(docs: DataFrame, vocabulary: Vocabulary) -> tuple[Model, WordVectors]:
    """Train on the whole ``text`` of every row."""
    size = vocabulary.groups.size

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, seen, draw = Model.start(vocabulary.weights), WordVectors.start(size), 0, np.random.default_rng(1)
        squares, word_squares = Model(*(np.zeros_like(part) for part in model)), [np.ones(len(part)) for part in words]
        times = np.zeros(size, np.int64)
        waiting = [np.empty((0, CONTEXT), np.int64), np.empty((0, CONTEXT), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)]

        def learn(start: int, end: int) -> None:
            nonlocal seen
            _train(model, words, *(part[start:end] for part in waiting), vocabulary, squares, word_squares, draw)
            seen += len(waiting[2][start:end])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [vocabulary.look_up(*_tokens(t.as_py())) for t in batch.column(0).slice(start, 256)]
                targets, numbers = [classes for classes, _ in found], [vocabulary.numbers_of(place) for _, place in found]
                new = [_with_contexts(t) for t in targets], [_with_contexts(n, -1) for n in numbers], targets, numbers
                waiting = [np.concatenate([old, *more]) for old, more in zip(waiting, new)]
                full = len(waiting[2]) - len(waiting[2]) % BATCH
                for at in range(0, full, BATCH):
                    learn(at, at + BATCH)
                times += np.bincount(np.concatenate(numbers) + 1, minlength=size + 1)[1:]
                waiting = [part[full:] for part in waiting]
        if len(waiting[2]):
            learn(0, BATCH)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([seen]), pa.array([model.flat()])], ["word", "seen", "parameters"])
            met = np.flatnonzero(times)
            for part in np.split(met, range(BATCH, met.size, BATCH)):
                values = np.concatenate([words.target[part], words.context[part]], axis=1).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(times[part]), pa.array(list(values), pa.list_(pa.float64()))],
                                                 ["word", "seen", "parameters"])

    trained = saved(docs.select("text").mapInArrow(train, "word long, seen long, parameters array<double>"), "trained")
    shared = (trained.where("word < 0").select("seen", F.posexplode("parameters").alias("place", "value")).groupBy("place")
                     .agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value")).orderBy("place"))
    single = trained.where("word >= 0").groupBy("word").agg(
        *((F.sum(F.col("seen") * F.col("parameters")[i]) / F.sum("seen")).alias(f"value{i}") for i in range(2 * DIMENSIONS))).toArrow()
    words, rows = WordVectors.start(size), single["word"].to_numpy()
    for i in range(DIMENSIONS):
        words.target[rows, i], words.context[rows, i] = single[f"value{i}"].to_numpy(), single[f"value{i + DIMENSIONS}"].to_numpy()
    return Model.from_flat(np.array([row.value for row in shared.collect()])), words


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score the whole text of every document, learning from those for which ``trains`` holds.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty.  Words are told apart
    as in ``words``, and each text ends with one more token.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``
    (all tokens of training texts), ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (log10 probability by the model).  Repeated rows are scored as often as they occur, provided that
    their texts are the same.  Without training texts there is nothing to learn and all scores are null.
    """
    docs = docs.select("doc_id", "text", (~F.coalesce(trains, F.lit(False))).alias("held_out"))
    counts = saved(_word_counts(docs.where(~F.col("held_out"))), "counts")
    sums = counts.agg(F.sum("times").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    if not sums.words:
        return docs.select("doc_id", "held_out", F.lit(None).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(0).cast("long").alias("train_tokens"), F.lit(None).cast("double").alias("base_score"),
                           F.lit(None).cast("double").alias("score"))
    vocabulary = _vocabulary(counts, sums.tokens)
    model, vectors = fit_model(docs.where(~F.col("held_out")), vocabulary)
    log_weights, log_counts = np.log10(vocabulary.weights), np.log10(vocabulary.counts + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                tokens = [_tokens(text.as_py()) for text in part.column(1)]
                sizes = np.array([len(words) for words, _ in tokens])
                words, endings = map(np.concatenate, zip(*tokens))
                classes, place = vocabulary.look_up(words, endings)
                begins = np.r_[0, np.cumsum(sizes)[:-1]]
                numbers = vocabulary.numbers_of(place)
                contexts = np.concatenate([_with_contexts(c) for c in np.split(classes, begins[1:])])
                near = np.concatenate([_with_contexts(n, -1) for n in np.split(numbers, begins[1:])])
                prediction = vectors.predict(model, contexts, near)
                common = place >= 0
                by_count = np.where(common, log_counts[place], 0)
                by_model = model.log_probabilities(prediction, classes) + vectors.log_gains(prediction, numbers, vocabulary)
                by_model = by_model / np.log(10) - log_weights[classes]
                rare = [w[~c].view(np.int64) for w, c in zip(np.split(words, begins[1:]), np.split(common, begins[1:]))]
                columns = [part.column(0), part.column(2), pa.array(sizes), pa.array(np.add.reduceat(common.astype(np.int64), begins)),
                           pa.array(np.add.reduceat(by_count, begins)), pa.array(np.add.reduceat(by_model, begins)),
                           pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "common", "counted", "modelled", "rare"])

    scored = saved(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, common long, counted double, "
                                          "modelled double, rare array<long>"), "scored")
    times = F.coalesce("times", F.lit(0))
    rare = (scored.dropDuplicates(["doc_id"]).select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("doc_id")
                  .agg(F.sum(F.log10(times + 0.5)).alias("rare_counted"), F.count("times").alias("rare_known")))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    total = float(np.log10(sums.tokens + 0.5 * (sums.words + 1)))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(sums.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * total).alias("base_score"),
        (counted + F.col("modelled")).alias("score"))
