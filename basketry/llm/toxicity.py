"""Convolutional toxicity classifier over hashed word embeddings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text import give_back, if_small, pick, tidy, whole_texts, without

WORD = regex.compile(r"\w+")
BUCKETS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 1500
EPOCHS = 5
#: Score from which a document counts as toxic where no language has its own threshold.
THRESHOLD = 0.7
#: Weight of the words' class shares at the start of a fit.
PRIOR = 0.35
#: Distinct words whose projections a task keeps (some 300 bytes each).
MEMO = 150_000


class TextCnn:
    """Word embeddings, filters of several widths, the largest response of each, logistic output.

    A word's embedding is the mean of those of its hashed features: the word
    itself and its runs of four characters, so inflected forms share most.
    """

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.3, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.float32(0)

    @staticmethod
    def features(word: str) -> list[int]:
        marked = f"<{word}>"
        return [crc32(marked.encode()) % BUCKETS] + [
            crc32(marked[i : i + 4].encode()) % BUCKETS for i in range(len(marked) - 3)
        ]

    def places(self) -> np.ndarray:
        """The weights of each place in each filter, side by side."""
        return np.concatenate([place for f in self.filters for place in f], axis=1)

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over a text, and where its window starts.

        ``rows`` holds what each word adds to each filter at each place.
        Zeros follow the last word, so an empty text has a response too.
        """
        best, where, column = [], [], 0
        columns = np.arange(FILTERS)
        rows = np.concatenate([rows, np.zeros((max(WIDTHS), rows.shape[1]), np.float32)])
        for width in WIDTHS:
            end = len(rows) - width + 1
            total = rows[:end, column : column + FILTERS]
            for place in range(1, width):
                first = column + place * FILTERS
                total = total + rows[place : place + end, first : first + FILTERS]
            at = total.argmax(axis=0)
            best.append(total[at, columns])
            where.append(at)
            column += width * FILTERS
        return np.concatenate(best), np.concatenate(where)

    def score(self, rows: np.ndarray) -> float:
        pooled = np.maximum(self.pool(rows)[0] + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output + self.offset, -30, 30))))

    def start(self, texts: list[np.ndarray], labels: list[int]) -> None:
        """Let the first filter respond to the word that is most typical of toxic texts.

        ``texts`` holds the hashed features of each.  The first place of an
        embedding starts at the log-odds of the classes given the feature, so
        even a few toxic texts show the network where to look.
        """
        toxic, counts = np.array(labels), np.zeros((2, BUCKETS))
        for text, label in zip(texts, labels, strict=True):
            counts[label, text] += 1
        shares = (counts + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
        self.embedding[:, 0] = np.where(counts.any(axis=0), PRIOR * np.log(shares[1] / shares[0]), 0)
        self.filters[0][0, :, 0] = np.arange(SIZE) == 0
        self.output[0] = 1

    def fit(self, texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 0.08) -> TextCnn:
        """Stochastic gradient descent with a step for each text (Adagrad).

        Labels of one class say nothing about the other; then every score is near 0.
        """
        if len(set(labels)) < 2:
            self.output[:], self.offset = 0, np.float32(-30)
            return self
        known: dict[str, str] = {}
        words = [[known.setdefault(w, w) for w in WORD.findall(t.lower())] for t in texts]
        number = {w: i for i, w in enumerate(sorted(known))}
        features = [np.array(self.features(w)) for w in number]
        flat, sizes = np.concatenate([*features, np.zeros(0, int)]), np.array([len(f) for f in features])
        starts = np.cumsum(sizes) - sizes
        docs = [np.array([number[w] for w in t], int) for t in words]
        self.start([np.unique(np.concatenate([np.zeros(0, int), *[features[w] for w in set(d)]])) for d in docs], labels)
        squares = [np.full_like(p, 1e-2) for p in (self.embedding, *self.filters, self.bias, self.output)]
        random = np.random.default_rng(1)
        for _ in range(epochs):
            vectors = np.add.reduceat(self.embedding[flat], starts) / sizes[:, None] if len(flat) else None
            for d in random.permutation(len(docs)):
                ids = docs[d]
                # Vectors are those of the epoch's start, but for words that have been updated since.
                x = vectors[ids] if len(ids) else np.zeros((0, SIZE), np.float32)
                pooled, where = self.pool((x @ self.places()).astype(np.float32))
                active = np.maximum(pooled + self.bias, 0)
                error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -30, 30))) - labels[d]
                if abs(error) < 0.01:
                    continue
                below = error * self.output * (active > 0)
                changes: dict[int, np.ndarray] = {}
                for n, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    step = np.zeros_like(filters)
                    for f in range(FILTERS):
                        g = below[n * FILTERS + f]
                        if g:
                            for place in range(min(width, len(ids) - where[n * FILTERS + f])):
                                at = where[n * FILTERS + f] + place
                                step[place, :, f] = g * x[at]
                                changes[ids[at]] = changes.get(ids[at], 0) + g * filters[place, :, f]
                    squares[1 + n] += step * step
                    filters -= rate * step / np.sqrt(squares[1 + n])
                for w, change in changes.items():
                    own = features[w]
                    squares[0][own] += change * change
                    self.embedding[own] -= rate * change / np.sqrt(squares[0][own])
                    vectors[w] = self.embedding[own].mean(axis=0)
                for p, s, g in ((self.bias, squares[-2], below), (self.output, squares[-1], error * active)):
                    s += g * g
                    p -= rate * g / np.sqrt(s)
                self.offset -= np.float32(rate * error)
        return self


class Scorer:
    """Scores texts and keeps the projections of the words that it has seen."""

    def __init__(self, model: TextCnn):
        self.model = model
        self.projected = model.embedding @ model.places()
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, sum(WIDTHS) * FILTERS), np.float32)

    def add(self, words: set[str]) -> None:
        """Project new words: the mean over their features."""
        features = [self.model.features(w) for w in words]
        sizes = np.array([len(f) for f in features])
        flat = np.fromiter((n for f in features for n in f), np.int64, sizes.sum())
        first = len(self.rows)
        while first + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        sums = np.add.reduceat(self.projected[flat], np.cumsum(sizes) - sizes)
        self.table[first : first + len(words)] = sums / sizes[:, None]
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))

    def score(self, text: str) -> float:
        if len(self.rows) > MEMO:
            self.clear()
        words = WORD.findall(text.lower())
        if new := set(words).difference(self.rows):
            self.add(new)
        return self.model.score(self.table[[self.rows[w] for w in words]] if words else self.table[:0])


def threshold(bins: pd.DataFrame, fitted: Counter) -> float | None:
    """The threshold of a language with the fewest errors, nearest to the usual one.

    ``bins`` has the least ``score`` and the numbers of ``toxic`` and ``clean``
    documents of each range of scores.  Each class counts as much as it has
    labels, with those of ``fitted`` (by class), whose scores say nothing.
    There must be ten scored documents of each class.
    """
    if min(bins["toxic"].sum(), bins["clean"].sum()) < 10:
        return None
    bins = bins.sort_values("score")
    toxic, clean = (bins[c].to_numpy() * (1 + fitted[y] / bins[c].sum()) for c, y in (("toxic", 1), ("clean", 0)))
    missed, passed = (np.concatenate([[0], np.cumsum(c)]) for c in (toxic, clean))
    options = np.append(bins["score"], THRESHOLD)
    errors = (missed + passed[-1] - passed)[np.searchsorted(bins["score"], options)]
    return float(options[np.lexsort((abs(options - THRESHOLD), errors.round(6)))[0]])


def thresholds(scored: DataFrame, fitted: Counter) -> dict[str | None, float]:
    """Thresholds by language from ``lang``, ``toxic`` and ``score`` of labelled documents.

    Languages with fewer than ten documents of either class, and documents without
    a language, share a threshold, under ``None``.  Scores are counted in narrow
    ranges, narrower towards 0 and 1.  ``fitted`` has the number of documents by
    (language, class) that the weights were fitted on.
    """
    score = F.col("score")
    place = F.floor(256 * F.log((score + 1e-7) / (1 - score + 1e-7)))
    bins = scored.groupBy("lang", place, score >= THRESHOLD).agg(
        F.min("score").alias("score"), F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    least = F.least(*[F.sum(c).over(Window.partitionBy("lang")) for c in ("toxic", "clean")])
    bins = bins.select("lang", "score", "toxic", "clean", F.when(least >= 10, F.col("lang")).alias("group"))

    def best(own: pd.DataFrame) -> pd.DataFrame:
        langs = {x if isinstance(x, str) else None for x in own["lang"]}
        found = threshold(own, Counter({y: sum(fitted[x, y] for x in langs) for y in (0, 1)}))
        return pd.DataFrame({"group": own["group"].iloc[:1], "threshold": [found]})

    rows = bins.groupBy("group").applyInPandas(best, "group string, threshold double").collect()
    return {r.group: r.threshold for r in rows if r.threshold is not None and r.threshold == r.threshold}


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> tuple[TextCnn, dict[str | None, float]]:
    """A classifier and its thresholds by language.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0; null is no label).
    ``usable`` limits the labels by a condition on ``doc_id``.  The weights
    are fitted on four fifths of at most 1,500 documents of each class, those
    with the least hashes of their ids.  All other labelled documents are
    scored and set the thresholds.  The language sets thresholds only and is
    no input of a score.
    """
    labels = pick(labels, "doc_id", "toxic").filter(F.col("toxic").isin(0, 1))
    if usable is not None:
        labels = labels.filter(usable)
    order = F.xxhash64("doc_id")
    some = [labels.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(SAMPLE) for y in (0, 1)]
    docs = whole_texts(docs, "doc_id", "text", "lang")
    rows = docs.join(F.broadcast(some[0].unionAll(some[1])), "doc_id").orderBy("doc_id").collect()
    rows = [r for r in rows if crc32(str(r.doc_id).encode()) // 3 % 5]
    model = TextCnn().fit([r.text or "" for r in rows], [r.toxic for r in rows])
    seen = docs.sparkSession.createDataFrame([(i,) for i in {r.doc_id for r in rows}], "doc_id long")
    fitted = Counter((r.lang, r.toxic) for r in rows)
    del rows
    give_back()
    others = labels.join(F.broadcast(seen), "doc_id", "left_anti")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(sent.value)
        for frame in frames:
            yield frame[["lang", "toxic"]].assign(score=[scorer.score(t or "") for t in frame["text"]])

    scored = docs.join(if_small(others), "doc_id").select("text", "lang", F.col("toxic").cast("long")).mapInPandas(
        tidy(scores), "lang string, toxic long, score double"
    )
    return model, thresholds(scored, fitted)


def score_toxicity(docs: DataFrame, model: TextCnn, by_lang: dict[str | None, float]) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) of the whole text, ``threshold`` of its language and ``toxic``.

    A null text is scored like an empty one.  Missing and rare languages share a
    threshold, which is 0.7 if even together they have too few labels.
    """
    other = by_lang.get(None, THRESHOLD)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(sent.value)
        for frame in frames:
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "score": [scorer.score(t or "") for t in frame["text"]],
                "threshold": [by_lang.get(x if isinstance(x, str) else None, other) for x in frame["lang"]],
            })

    return whole_texts(docs, "doc_id", "text", "lang").mapInPandas(
        tidy(scores), "doc_id long, score double, threshold double"
    ).withColumn("toxic", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a classifier fitted on ``labels`` finds toxic."""
    return without(docs, score_toxicity(docs, *fit_toxicity(docs, labels)).filter("toxic"))
