"""Quality rules: fixed limits on word statistics, then robust multivariate outliers.

A document fails the fixed limits with fewer than ``MIN_WORDS`` words or with more than
``MAX_REPEATED`` percent of its words in five-word windows that occur twice or more in it. Of the
others, those are rejected whose statistics lie far outside what is usual for their language and
source: each group's centre and covariance come from a minimum-covariance-determinant estimate,
refined on Spark by concentration steps (keep the nearest ``CORE`` share of the rows, estimate anew),
and a document goes when its squared Mahalanobis distance exceeds ``CUTOFF``.

Three things keep ordinary documents in. Each statistic has a least standard deviation, so that one
which hardly varies in a group does not turn trifles into outliers. A short document's statistics
are drawn towards its group's median, as few words say little. And each group's model is mixed with
its language's, and that with the model of all documents, as if ``PRIOR_DOCS`` documents of the wider
group belonged to it: the fewer documents a group has, the more the wider one counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.llm import hashing
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

MIN_WORDS = 10
MAX_REPEATED = 20
CORE = 0.75
CUTOFF = 30.0
PRIOR_DOCS = 500
STEPS = 3
#: Words by which a document's statistics are drawn towards the median of its group.
SHRINK_WORDS = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
#: Transformed statistics and their least standard deviations.
FEATURES = {
    "word_length": (lambda c: F.log(c["word_chars"] / c["n_words"]), 0.05),
    "symbols": (lambda c: F.sqrt(c["n_symbols"] / c["word_chars"]), 0.04),
    "capitals": (lambda c: F.sqrt(c["n_capitals"] / c["word_chars"]), 0.05),
    "marks": (lambda c: F.sqrt(c["n_marks"] / c["word_chars"]), 0.05),
    "repeated_words": (lambda c: F.sqrt(c["n_repeat_words"] / c["n_words"]), 0.1),
    "repeated_lines": (lambda c: F.sqrt(c["n_dup_lines"] / c["n_words"]), 0.05),
}
_P = len(FEATURES)


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS = _byte_set("#*$%&|<>")
_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _byte_set("!?:;=@^_~\\/")


def _repeated_words(words: np.ndarray) -> int:
    windows = hashing.shingle_hashes(words)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    first = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, first, 1)
    np.add.at(edges, first + hashing.SHINGLE_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """The ``COUNTS`` of each text. Words are runs of anything but ASCII white space."""
    rows = []
    for data, offsets in hashing.text_blocks(texts):
        starts, ends, first = hashing.runs(data, offsets, hashing.SPACED_WORDS)
        words = hashing.hash_runs(data, starts, ends, hashing.SPACED_WORDS)
        line_starts, line_ends, first_line = hashing.runs(data, offsets, hashing.LINES)
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines = hashing.hash_runs(data, line_starts, line_ends, hashing.LINES)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

        in_words = (hashing.SPACED_WORDS[data] != 0) & (data & 0xC0 != 0x80)
        block = np.zeros((len(COUNTS), len(offsets) - 1), np.int64)
        block[0], block[1] = np.diff(first), per_text(in_words)
        block[2], block[5], block[6] = (per_text(t[data]) for t in (_SYMBOLS, _CAPITALS, _MARKS))
        for i in range(len(offsets) - 1):
            own = slice(first_line[i], first_line[i + 1])
            own_lines = lines[own][worded[own]]
            block[3, i] = len(own_lines) - len(np.unique(own_lines))
            block[4, i] = _repeated_words(words[first[i]:first[i + 1]])
        rows.append(block)
    counts = np.concatenate(rows, axis=1) if rows else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in counts], COUNTS)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    return count_statistics(texts)


# Declared non-deterministic so that a filter on the counts does not make Spark count everything twice.
_counts = _counts.asNondeterministic()


def _base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED * c["n_words"])


def _pair(lang: str, source: str) -> Column:
    return F.to_json(F.struct(F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source")))


def _vector(c: Column) -> Column:
    return F.array(*[formula(c) for formula, _ in FEATURES.values()])


def _drawn(x: Column, n_words: Column, median: Column) -> Column:
    """A statistics vector, drawn towards the median by as much as the document is short."""
    weight = n_words / (n_words + SHRINK_WORDS)
    return F.transform(x, lambda v, i: median[i] + (v - median[i]) * weight)


def _distance(x: Column, model: Column) -> Column:
    """Squared Mahalanobis distance of a drawn vector from its group's model."""
    shift = F.zip_with(x, model["centre"], lambda v, centre: v - centre)
    rows = F.transform(shift, lambda v, i: v * F.aggregate(
        F.zip_with(shift, F.slice(model["precision"], i * _P + 1, F.lit(_P)), lambda u, p: u * p), F.lit(0.0), lambda a, b: a + b))
    return F.aggregate(rows, F.lit(0.0), lambda a, b: a + b)


def _core_inflation() -> float:
    """How much a normal covariance shrinks when only its nearest ``CORE`` share is looked at."""
    def chi2_cdf(x: float, even: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(even // 2))
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_cdf(middle, _P) < CORE else (low, middle)
    return CORE / chi2_cdf(low, _P + 2)


def _matrix(flat: np.ndarray) -> np.ndarray:
    return np.asarray(flat, float).reshape(_P, _P)


def _precision(covariance: np.ndarray) -> np.ndarray:
    """The inverse of a covariance with the least variances added."""
    return np.linalg.inv(covariance + np.diag([spread ** 2 for _, spread in FEATURES.values()])).ravel()


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for groups in batches:
        groups["precision"] = [_precision(_matrix(c)) for c in groups["covariance"]]
        yield groups


def _mixture(own: dict, wider: dict, n: int) -> dict:
    """A group of ``n`` documents together with ``PRIOR_DOCS`` ones of a wider group: their mean and covariance."""
    share = n / (n + PRIOR_DOCS)
    between = np.subtract(own["centre"], wider["centre"])
    return {"median": share * own["median"] + (1 - share) * wider["median"],
            "centre": share * own["centre"] + (1 - share) * wider["centre"],
            "covariance": share * own["covariance"] + (1 - share) * wider["covariance"]
            + share * (1 - share) * np.outer(between, between).ravel()}


def _blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        models = []
        for row in pairs.itertuples():
            of_lang = _mixture(row.of_lang, row.of_all, row.n_lang)
            model = _mixture(row.of_pair, of_lang, row.n)
            models.append({"median": model["median"], "centre": model["centre"], "precision": _precision(_matrix(model["covariance"]))})
        yield pd.DataFrame({"pair": pairs["pair"], "model": models})


def fit_groups(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(pair, model) for every pair of language and source: its median, centre and precision."""
    work = new_run_dir(docs.sparkSession, "quality")
    # Its first words keep a language apart from its pair with a null source.
    language = F.concat(F.lit("all sources of "), F.to_json(F.struct(F.col(lang).cast("string"))))
    counted = docs.select(_pair(lang, source).alias("pair"), language.alias("lang"),
                          _counts(F.col(text)).alias("c")).where(~_base_failed(F.col("c")))
    rows = write_parquet(counted.select("pair", "lang", F.col("c.n_words"), _vector(F.col("c")).alias("x")), f"{work}/rows")
    pairs = write_parquet(rows.groupBy("pair", "lang").agg(F.count("*").alias("n")), f"{work}/pairs")
    rows = rows.select("n_words", "x", F.explode(F.array("pair", "lang", F.lit("all"))).alias("group"))

    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in range(_P)]
    start = rows.groupBy("group").agg(F.array(*quartiles).alias("q"))
    spread = [((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349) ** 2 for i in range(_P)]
    zero = F.lit(0.0)
    model = start.select("group", F.transform("q", lambda q: q[1]).alias("median"), F.transform("q", lambda q: q[1]).alias("centre"),
                         F.array(*[spread[i] if i == j else zero for i in range(_P) for j in range(_P)]).alias("covariance"))
    schema = "group string, median array<double>, centre array<double>, covariance array<double>, precision array<double>"
    inflation = _core_inflation()
    # Written tables have a known size, so that the rows of a large group need not meet in one task to be joined with them.
    for step in range(STEPS):
        model = write_parquet(model.mapInPandas(_invert, schema), f"{work}/model-{step}").select(
            "group", F.struct("median", "centre", "precision").alias("model"))
        drawn = rows.join(model, "group").select(
            "group", "model", _drawn(F.col("x"), F.col("n_words"), F.col("model.median")).alias("x"))
        far = drawn.select("group", "model.median", "x", _distance(F.col("x"), F.col("model")).alias("distance"))
        limits = write_parquet(far.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), f"{work}/limits-{step}")
        core = far.join(limits, "group").where("distance <= limit").select(
            "group", "median", *[F.col("x")[i].alias(f"x{i}") for i in range(_P)])
        model = core.groupBy("group").agg(
            F.first("median").alias("median"), F.array(*[F.avg(f"x{i}") for i in range(_P)]).alias("centre"),
            F.array(*[F.covar_pop(f"x{min(i, j)}", f"x{max(i, j)}") * inflation
                      for i in range(_P) for j in range(_P)]).alias("covariance"))
    model = write_parquet(model, f"{work}/estimates")

    def estimate(name: str) -> DataFrame:
        return model.select(F.col("group").alias(name), F.struct("median", "centre", "covariance").alias(f"of_{name}"))
    langs = pairs.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    known = pairs.withColumn("all", F.lit("all")).join(langs, "lang")
    for name in ("pair", "lang", "all"):
        known = known.join(estimate(name), name)
    fitted = known.select("pair", "n", "n_lang", "of_pair", "of_lang", "of_all").mapInPandas(
        _blend, "pair string, model struct<median: array<double>, centre: array<double>, precision: array<double>>")
    return write_parquet(fitted, f"{work}/fitted")


def _judged(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """The documents as ``row``, with their counts ``c``, the verdict and the distance."""
    model = fit_groups(docs, lang, source, text)
    counted = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _pair(lang, source).alias("pair"),
                          _counts(F.col(text)).alias("c"))
    failed = _base_failed(F.col("c"))
    x = F.when(~failed, _drawn(_vector(F.col("c")), F.col("c.n_words"), F.col("model.median")))
    return (counted.join(model, "pair", "left").select("row", "c", "model", failed.alias("base_failed"), x.alias("x"))
            .select("row", "c", "base_failed", _distance(F.col("x"), F.col("model")).alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", lang: str = "lang", source: str = "source",
                  text: str = "text") -> DataFrame:
    """One row per document: its id, its counts, ``base_failed``, the squared ``distance`` and ``kept``.

    A null text counts as empty and fails the fixed limits; a null language or source is a value like
    any other. Repeated rows get the same verdict. Other columns are ignored.
    """
    docs = docs.select(*dict.fromkeys([doc_id, lang, source, text]))
    return _judged(docs, lang, source, text).select(F.col("row")[doc_id].alias(doc_id), "c.*", "base_failed", "distance", "kept")


def keep_good(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that the quality rules keep."""
    return _judged(docs, lang, source, text).where("kept").select("row.*")


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts of the documents table."""
    return judge_quality(read_table(spark, data_dir, "documents"))
