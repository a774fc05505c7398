"""Language identification by averaged embeddings of hashed subwords.

Each run of three or four bytes within a word (with its boundaries) has an
embedding; a text is the average of its own, and a linear softmax maps that to
languages.  Both are learned together by stochastic gradient descent.  The
temperature of the softmax and the score below which an answer is rejected are
set on texts kept out of the descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netusage.llm.quality import in_fold
from netusage.llm.words import bounded_batches, pieces, text_bytes
from netusage.sources.tables import read_table

#: Most texts to learn from, shared evenly by the languages, and most subwords taken of each, from all over the text.
SAMPLE = 4000
SAMPLE_SUBWORDS = 2000
#: One row in FOLDS is kept out of learning: that of fold HELD_OUT.
FOLDS, HELD_OUT = 3, 1
#: Answers are accepted from the score on at which this share of them is right.
PRECISION = 0.99
UNKNOWN = "und"

_BUCKET_BITS, _DIMENSIONS = 16, 16
_LETTER = np.zeros(256, np.uint64)
_LETTER[0x61:0x7B] = np.arange(1, 27)
_LETTER[0x80:] = np.arange(27, 27 + 128)


def _subwords(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of lower-case text, and the byte at which each starts."""
    code = _LETTER[raw]
    buckets, places = [], []
    for n in (3, 4):
        if len(code) < n:
            continue
        parts = [code[i : len(code) - n + 1 + i] for i in range(n)]
        value, whole = parts[0].copy(), np.ones(len(parts[0]), bool)
        for i, part in enumerate(parts[1:], 1):
            value |= part << np.uint64(8 * i)
            whole &= (part > 0) | (i == n - 1)
        at = np.flatnonzero(whole)
        mixed = (value[at] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64))
        places.append(at)
    return np.concatenate([np.empty(0, np.int64), *buckets]), np.concatenate([np.empty(0, np.int64), *places])


def _lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.binary_join_element_wise(" ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""))


def sample_subwords(texts: pa.Array, most: int = SAMPLE_SUBWORDS) -> list[np.ndarray]:
    """Buckets of subwords of each text; of texts with more than ``most``, those at even distances."""
    found = []
    for i in range(len(texts)):
        raw, bounds = _lower_bytes(texts.slice(i, 1))
        buckets = np.concatenate([np.empty(0, np.int64), *(_subwords(raw[lo:hi])[0] for lo, hi in pieces(raw, bounds))])
        found.append(buckets if len(buckets) <= most else buckets[np.arange(most) * len(buckets) // most])
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each subword for each language: its embedding times the softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Of each whole text, read piece by piece."""
        raw, bounds = _lower_bytes(texts)
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for lo, hi in pieces(raw, bounds):
            first, last = np.searchsorted(bounds, [lo, hi - 1], "right") - 1
            buckets, places = _subwords(raw[lo:hi])
            text = np.searchsorted(bounds[first : last + 2], places + lo, "right") - 1
            n = last - first + 1
            counts[first : last + 1] += np.bincount(text, minlength=n)
            for k in range(len(self.languages)):
                sums[first : last + 1, k] += np.bincount(text, self.weights[k][buckets], minlength=n)
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's number and its calibrated probability."""
        likely = _softmax(self.logits(texts) / self.temperature)
        return likely.argmax(1), likely.max(1)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_languages(found: list[np.ndarray], langs: list[str], least_examples: int = 20_000, rate: float = 1.0, seed: int = 0) -> LanguageModel:
    """Learn embeddings and softmax on nine tenths of the texts, given as buckets of subwords, and calibrate on the rest.

    The texts are gone through until ``least_examples`` have been seen, few texts more often.
    """
    epochs = max(1, -(-least_examples // len(found)))
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(found))
    wanted = np.array([names.index(x) for x in langs], np.int64)
    kept = order[: len(order) // 10]
    learned = order[len(kept) :]
    embedding = rng.normal(0, 0.1, (1 << _BUCKET_BITS, _DIMENSIONS))
    layer, bias = rng.normal(0, 0.1, (_DIMENSIONS, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(learned), 32):
            batch = [i for i in learned[at : at + 32] if len(found[i])]
            if not batch:
                continue
            sizes = np.array([len(found[i]) for i in batch])
            buckets = np.concatenate([found[i] for i in batch])
            mean = np.add.reduceat(embedding[buckets], np.cumsum(sizes) - sizes) / sizes[:, None]
            slope = _softmax(mean @ layer + bias)
            slope[np.arange(len(batch)), wanted[batch]] -= 1
            back = np.repeat(slope @ layer.T / sizes[:, None], sizes, axis=0)
            layer -= step * mean.T @ slope / len(batch)
            bias -= step * slope.mean(0)
            by_bucket = np.argsort(buckets)
            each, starts = np.unique(buckets[by_bucket], return_index=True)
            embedding[each] -= step * np.add.reduceat(back[by_bucket], starts)
    model = LanguageModel(names, np.ascontiguousarray((embedding @ layer).T), bias)
    if not len(kept):
        return model
    logits = np.array([model.weights[:, found[i]].sum(1) / max(len(found[i]), 1) for i in kept]) + bias
    right = wanted[kept]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(kept)), right] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    likely = _softmax(logits / temperature)
    scores = np.sort(likely.max(1))
    correct = (likely.argmax(1) == right)[np.argsort(likely.max(1))]
    share = np.cumsum(correct[::-1])[::-1] / np.arange(len(kept), 0, -1)
    enough = np.flatnonzero(share >= PRECISION)
    return LanguageModel(names, model.weights, bias, float(temperature), float(scores[enough[0]]) if len(enough) else 1.0)


def _subword_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in bounded_batches(whole, "text")):
        lists = pa.array([x.astype(np.int32) for x in sample_subwords(batch.column("text"))], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("lot"), batch.column("key"), lists], names=["lang", "lot", "key", "subwords"])


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most ``sample`` whole texts with a language, outside the held-out fold.

    None if there is no such text.  Texts are drawn by their ids' hashes, and only those
    drawn leave the tasks that read them.  Of more than ``sample`` languages, the most frequent count.
    """
    docs = docs.select("doc_id", "text", "lang")
    usable = docs.where(F.col("doc_id").isNotNull() & ~in_fold(FOLDS, HELD_OUT) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumns({"lot": F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), "key": F.xxhash64("doc_id", "lang", "text")})
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(sample).toArrow()
    if not len(sizes):
        return None
    most = max(1, sample // len(sizes))
    # Twice the share that is needed, so that ranking concerns few rows of each language.
    sizes = F.broadcast(docs.sparkSession.createDataFrame(sizes))
    drawn = usable.join(sizes, "lang").where(F.col("lot") * F.col("n").cast("double") <= (1 << 30) * (2.0 * most + 20))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "key"))
    keys = drawn.select("lang", "lot", "key").distinct().withColumn("rank", rank).where(F.col("rank") <= most).select("key")
    chosen = usable.join(F.broadcast(keys), "key", "left_semi").select("lang", "lot", "key", "text")
    rows = chosen.mapInArrow(_subword_lists, "lang string, lot long, key long, subwords array<int>")
    rows = rows.dropDuplicates(["key"]).orderBy("lang", "lot", "key").toArrow()
    found = [x.values.to_numpy().astype(np.int64) for x in rows["subwords"]]
    return fit_languages(found, rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Whole texts are read.  A null text, and one without a letter, is ``und`` with
    score 0, as is any text if there is no model.  ``accepted`` tells whether
    the score reaches the level at which answers are reliable.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double, accepted boolean"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in (part for whole in batches for part in bounded_batches(whole, "text")):
            readable = batch.column("readable").to_numpy(zero_copy_only=False)
            best, score = model.predict(batch.column("text"))
            names = np.where(readable, np.array(model.languages, object)[best], UNKNOWN)
            score = np.where(readable, score, 0.0)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(readable & (score >= model.least_score))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return docs.select("doc_id", "text", readable).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document's text, and whether the document was held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "lang_pred", "score", "accepted")
