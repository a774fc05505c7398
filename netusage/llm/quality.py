"""A text quality classifier learned from trusted positives and unlabelled text.

Method: positive-unlabelled learning.  Good examples are known; the rest of the
corpus is a mix of good and bad in a proportion (the class prior) that is
estimated.  The risk on bad texts is then the risk on the mix less the share that
good texts have in it.  That difference can't be negative for any true classifier;
where training makes it so, the step goes back instead of overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.words import bounded_batches, pieces, text_bytes, word_hashes
from netusage.sources.tables import read_table

#: Most texts of either kind to learn from.
SAMPLE = 6000
#: Scores from here on count as good.
THRESHOLD = 0.3
#: One row in this many is kept out of learning, to measure on.
FOLDS = 5

# Kinds of bytes: control, line end, space, lower, upper, digit, beyond ASCII, in-sentence marks, ! and ?, other symbols.
_KINDS = 10
_KIND = np.full(256, 9, np.uint8)
_KIND[:32], _KIND[10], _KIND[[9, 13, 32]], _KIND[128:] = 0, 1, 2, 6
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A] = 3, 4, 5
_KIND[list(b".,;:'\"-()")], _KIND[list(b"!?")] = 7, 8
#: Words between a word and its repetition that are looked at.
_LAGS = (1, 2, 3)
N_FEATURES = _KINDS**2 + len(_LAGS) + 2


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each whole text: shares of neighbouring kinds of bytes, repetition, length."""
    raw, bounds = text_bytes(pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n"))
    n = len(texts)
    counts = np.zeros((n, _KINDS**2))
    for lo, hi in pieces(raw, bounds):
        first, last = np.searchsorted(bounds, [lo, hi - 1], "right") - 1
        edges = np.clip(bounds[first : last + 2], lo, hi)
        text = np.repeat(np.arange(last - first + 1), np.diff(edges))
        kind = _KIND[raw[lo:hi]].astype(np.int64)
        pair = kind[:-1] * _KINDS + kind[1:]
        found = np.bincount(text[1:] * _KINDS**2 + pair, minlength=(last - first + 1) * _KINDS**2)
        counts[first : last + 1] += found.reshape(-1, _KINDS**2)
    words, ends = word_hashes(texts)
    n_words = np.diff(ends)
    text = np.repeat(np.arange(n), n_words)
    features = np.empty((n, N_FEATURES), np.float32)
    features[:, : _KINDS**2] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    for i, lag in enumerate(_LAGS):
        same = (words[lag:] == words[:-lag]) & (text[lag:] == text[:-lag])
        features[:, _KINDS**2 + i] = np.sqrt(np.bincount(text[lag:][same], minlength=n) / np.maximum(n_words, 1))
    features[:, -2] = np.log1p(n_words)
    features[:, -1] = np.log1p(np.diff(bounds) / np.maximum(n_words, 1))
    return features


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50)))


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 3000, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased logistic risk by Adam over random batches."""
    both = np.concatenate([good, mixed]).astype(np.float64)
    centre, spread = both.mean(0), both.std(0) + 1e-2
    good, mixed = (good - centre) / spread, (mixed - centre) / spread
    rng, w = np.random.default_rng(seed), np.zeros(both.shape[1] + 1)
    first, second, total = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), min(512, len(good)))]
        u = mixed[rng.integers(0, len(mixed), min(512, len(mixed)))]
        zp, zu = (np.clip(x @ w[:-1] + w[-1], -50, 50) for x in (p, u))
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_bad = np.log1p(np.exp(zu)).mean() - prior * np.log1p(np.exp(zp)).mean()
        bad = np.append(su @ u, su.sum()) / len(u) - prior * np.append(sp @ p, sp.sum()) / len(p)
        if as_bad >= 0:
            slope = bad - prior * np.append((1 - sp) @ p, (1 - sp).sum()) / len(p)
        else:
            slope = -bad
        slope[:-1] += 1e-4 * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            total += w
    w = total / (steps - steps // 2)
    return QualityModel(w[:-1] / spread, float(w[-1] - (w[:-1] * centre / spread).sum()))


def _features_of(docs: DataFrame) -> np.ndarray:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["features"])

    rows = docs.select("text").mapInArrow(features, "features binary").toArrow()["features"].to_pylist()
    return np.frombuffer(b"".join(sorted(rows)), np.float32).reshape(-1, N_FEATURES)


def in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id puts it in this fold; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from at most ``sample`` good texts and as many unlabelled ones, outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  The class prior is the
    share of good texts among the labelled ones.  With no labels, or nothing
    but labelled texts to learn from, the unlabelled side is any text.
    """
    usable = F.col("doc_id").isNotNull() & ~in_fold(FOLDS, 0)
    known = labels.where(usable & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    ids = docs.where(usable).select("doc_id").distinct()
    some = lambda x: F.broadcast(x.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    good = _features_of(docs.join(some(known.where("quality = 1").join(ids, "doc_id", "left_semi")), "doc_id"))
    mixed = _features_of(docs.join(some(ids.join(known, "doc_id", "left_anti")), "doc_id"))
    if not len(mixed):
        mixed = _features_of(docs.join(some(ids), "doc_id"))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    return fit_positive_unlabelled(good, mixed, min(max(prior, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, computed from the whole text; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in bounded_batches(whole, "text")):
            scores = sent.value.score(text_features(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    docs = docs.select(*kept)
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.5)).schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score as good; all columns stay but one named ``score``."""
    return score_quality(docs, learn_quality(docs, labels)).where(F.col("score") >= threshold).drop("score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", in_fold(FOLDS, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
