"""Scoring applications as they stream in, with a saved tuned model.

The model bundle (model, category encoder, numeric fills, feature order) is loaded once before
the stream starts. The per-applicant history rollups are computed once from the cleaned history
tables and written as tables. Each micro-batch of applications is then cleaned with the fill
values kept when the unlabelled applications were cleaned, given its ratio features and
history rollups, encoded, assembled and scored; negative scores become 0. Scores go to an
exactly-once changelog keyed by the micro-batch id.

Per micro-batch, each history rollup is first cut down to the batch's applicants with a
semi-join against the batch keys; Spark picks the join from the measured size of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.operators.impute import FillValues, apply_fill_values
from rollfeat.plans.applications import engineer_applications
from rollfeat.plans.cleaning import TEST, reshape_for_role
from rollfeat.plans.modeling import ScoringBundle, clamp_below
from rollfeat.plans.rollups import (
    bureau_two_level_rollup, credit_card_rollup, installments_rollup, pos_cash_rollup,
    previous_application_rollup,
)
from rollfeat.sources.tables import ENTITY_KEY
from rollfeat.streaming.rollups import file_stream
from rollfeat.streaming.state import batch_writer, latest_rows

ROLLUP_ORDER = ("previous", "pos_cash", "installments", "card", "bureau")


def write_history_rollups(spark: SparkSession, cleaned: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """The five per-applicant history rollups, written once as tables."""
    built = {
        "previous": previous_application_rollup(cleaned["previous_application"]),
        "pos_cash": pos_cash_rollup(cleaned["pos_cash_balance"]),
        "installments": installments_rollup(cleaned["installments_payments"]),
        "card": credit_card_rollup(cleaned["credit_card_balance"]),
        "bureau": bureau_two_level_rollup(cleaned["bureau"], cleaned["bureau_balance"]),
    }
    out = {}
    for name in ROLLUP_ORDER:
        built[name].write.parquet(f"{out_dir}/{name}")
        out[name] = spark.read.parquet(f"{out_dir}/{name}")
    return out


def score_batch(batch: DataFrame, bundle: ScoringBundle, fills: FillValues,
                history: dict[str, DataFrame]) -> DataFrame:
    """Scores (key, TARGET) of one batch of raw unlabelled applications."""
    cleaned = apply_fill_values(reshape_for_role(batch, TEST), fills)
    features = engineer_applications(cleaned)
    keys = features.select(ENTITY_KEY).distinct()
    for name in ROLLUP_ORDER:
        features = features.join(history[name].join(keys, ENTITY_KEY, "left_semi"), ENTITY_KEY, "left")
    scored = bundle.score(bundle.prepare(features))
    return scored.select(ENTITY_KEY, clamp_below("prediction").alias("TARGET"))


def run_scoring_stream(spark: SparkSession, source_dir: str, schema: T.StructType, bundle: ScoringBundle,
                       fills: FillValues, history: dict[str, DataFrame], work_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Score the applications that have landed in ``source_dir``; return every score so far."""
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    scores_dir = f"{work_dir}/scores"
    writer = batch_writer(scores_dir, lambda df: score_batch(df, bundle, fills, history))
    query = (stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(writer).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_rows(spark, scores_dir, [ENTITY_KEY], ["TARGET"],
                       T.StructType([T.StructField(ENTITY_KEY, T.LongType()), T.StructField("TARGET", T.DoubleType())]))
