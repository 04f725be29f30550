"""Language identification with averaged subword embeddings.

A text is a bag of byte n-grams of its lower-cased words, hashed into ``BUCKETS``. Each bucket has an
embedding; a linear softmax reads the language off the average. The model is trained where the job
starts, by stochastic gradient descent in numpy, on a sample of about ``SAMPLE_PER_LANGUAGE`` labelled
documents of each language, so its cost does not grow with the table. As both layers are linear, they
are multiplied out before prediction: each bucket then has one number per language.

A fifth of the sample calibrates the scores (by a temperature) and sets the least score at which a
prediction counts as accepted, so that accepted ones are right with ``ACCEPTED_ACCURACY``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.llm import hashing
from rollfeat.sources.tables import read_table

BUCKETS = 1 << 12
DIMENSIONS = 16
LONGEST = 3
SAMPLE_PER_LANGUAGE = 800
EPOCHS = 12
BATCH = 64
RATE = 1.0
EMBEDDING_STEP = 100.0
ACCEPTED_ACCURACY = 0.995
UNDETERMINED = "und"

_VALUES = np.where(hashing.PLAIN_WORDS == 0, np.uint64(1), hashing.PLAIN_WORDS)
_VALUES[ord("0"):ord("9") + 1] = 1
_FACTORS = hashing.mix(np.arange(21, 21 + LONGEST, dtype=np.uint64)) | np.uint64(1)


def subword_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the share of its n-grams in each bucket."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for data, offsets in hashing.text_blocks(texts):
        values = _VALUES[data]
        grams, total = [], np.zeros(len(data), np.uint64)
        for k in range(LONGEST):
            total = total[:len(data) - k] + values[k:] * _FACTORS[k]
            grams.append(((total ^ (total >> np.uint64(29))) * _FACTORS[0] >> shift).astype(np.int64))
        for start, end in zip(offsets, offsets[1:]):
            own = np.concatenate([g[start:max(start, end - k)] for k, g in enumerate(grams)])
            yield np.bincount(own, minlength=BUCKETS) / max(1, len(own))


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, by place, and its score."""
        chances = np.array([_softmax(shares @ self.weights + self.bias) for shares in subword_shares(texts)])
        chances = chances.reshape(len(texts), len(self.languages))
        return chances.argmax(axis=1), chances.max(axis=1, initial=0)


def _snippet(text: str, rng: np.random.Generator) -> str:
    """A few words of a text, so that short texts are learnt too."""
    words = text.split()
    start = rng.integers(0, max(1, len(words) - 8))
    return " ".join(words[start:start + rng.integers(3, 20)])


def train(texts: list[str], labels: list[str], seed: int = 1) -> Model:
    """Fit and calibrate a model. With no texts at all it knows only the undetermined language."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    target = np.tile([languages.index(label) for label in labels], 2).astype(np.int64)
    texts = texts + [_snippet(t, rng) for t in texts]
    shares = np.array([*subword_shares(pa.array(texts, pa.string()))], np.float32).reshape(-1, BUCKETS)
    held = np.arange(len(texts)) % 5 == 4
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    learnt = np.flatnonzero(~held)
    for epoch in range(EPOCHS if len(learnt) else 0):
        rate = RATE * (1 - epoch / EPOCHS)
        for rows in np.array_split(rng.permutation(learnt), max(1, len(learnt) // BATCH)):
            x = shares[rows]
            hidden = x @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= rate / len(rows)
            step = x.T @ (error @ output.T)
            output -= hidden.T @ error
            bias -= error.sum(axis=0)
            # An n-gram has but a small share in a text's average, hence the larger step for its embedding.
            embeddings -= EMBEDDING_STEP * step
    weights = (embeddings @ output).astype(np.float64)
    if not held.any():
        return Model(languages, weights, bias, 0.0)

    scores, truth = shares[held] @ weights + bias, target[held]
    loss = lambda t: -np.log(_softmax(scores * t)[np.arange(len(truth)), truth] + 1e-12).mean()
    sharpness = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = _softmax(scores * sharpness)
    right, best = chances.argmax(axis=1) == truth, chances.max(axis=1)
    order = np.argsort(-best)
    accurate = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_ACCURACY * np.arange(1, len(order) + 1))
    return Model(languages, weights * sharpness, bias * sharpness, float(best[order][accurate[-1]]) if len(accurate) else 1.0)


def fit(docs: DataFrame, lang: str = "lang", text: str = "text") -> Model:
    """Train on a sample of the different labelled texts, drawn by their hash, alike from each language."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    rows = sorted(labelled.where(drawn).distinct().collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def predict_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, its ``score`` from 0 to 1, and whether it is ``accepted``.

    A text that is null or has no letter gets the language ``und`` and the score 0. Columns already of
    these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("accepted", T.BooleanType())]

    def run(texts: pa.Array) -> pa.Array:
        place, score = sent.value.predict(texts)
        names = pa.array(sent.value.languages).take(pa.array(place))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= sent.value.least)], [n for n, _ in fields])
    predicted = F.arrow_udf(run, T.StructType([T.StructField(*f) for f in fields]))(F.col(text))
    unknown = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "accepted": F.lit(False)}
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    names = [c for c in docs.columns if c.lower() not in unknown]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), lettered.alias("lettered"), predicted.alias("p"))
    return row.select("row.*", *[F.when(F.col("lettered"), F.col("p")[n]).otherwise(other).alias(n) for n, other in unknown.items()])


def language_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents table, learnt from two thirds of it; ``held_out`` marks the last third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit(docs.where(~F.col("held_out")))
    return predict_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
