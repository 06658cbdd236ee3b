"""Jobs that judge a model before it serves: backtests, rescoring and its expected answers."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.operators import features as FE
from encore.operators import registry
from encore.operators.evaluation import accuracy_and_macro_f1
from encore.operators.forest import MAX_DEPTH, TREES, PopularityModel, fit_forest, serving_encoding
from encore.plans.training import default_run_id, evaluate, fit_on_split, split_and_store, training_rows
from encore.session import run_dir
from encore.sources.tables import PREDICTION_LOG, WAREHOUSE_EVENTS, read_table

CLASSES = list(L.CLASS_NAMES.values())
FEATURE_FIELDS = ["hour_of_day", "event_type_search_result", "country"]
BACKTEST_SCHEMA = ("month date, train_rows bigint, test_rows bigint, baseline double, accuracy double, "
                   "f1_score double")


def train_candidate(spark: SparkSession, base: str, folder: str, as_of=None, trees: int = TREES,
                    max_depth: int = MAX_DEPTH, seed: int = FE.DEFAULT_SEED) -> PopularityModel:
    """Train a model as a training run does and save it under ``folder``, without registering it."""
    stored, vocab = split_and_store(training_rows(spark, base, as_of), seed, folder, default_run_id())
    model, _ = fit_on_split(stored, vocab, trees, max_depth, seed)
    model.save(f"{folder}/model")
    return model


def popularity_outlook(spark: SparkSession, base: str, as_of=None, folder: str | None = None,
                       trees: int = TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The class a new model expects per event type, country and hour, beside the one observed.

    Every combination of the vocabulary's values has a row, whether or not
    events have it.  The model and the lookup table are saved under ``folder``
    (a fresh one by default).
    """
    folder = folder or run_dir(spark, "popularity_outlook")
    model = train_candidate(spark, base, folder, as_of, trees, max_depth)
    types, countries = (model.vocabulary.values[c] for c in FE.CATEGORY_COLUMNS)
    grid = spark.createDataFrame([(t, countries) for t in types], "event_type string, countries array<string>")
    grid = grid.select("event_type", F.explode("countries").alias("country"))
    grid = grid.withColumn(FE.HOUR, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))))

    place = [*FE.CATEGORY_COLUMNS, FE.HOUR]
    expected = model.predict(FE.encode(grid, model.vocabulary, FE.CATEGORY_COLUMNS))
    labels = spark.read.parquet(f"{folder}/selection").groupBy(*place, FE.LABEL).agg(F.count(F.lit(1)).alias("n"))
    # The most rows win; of equally many, the lower class.
    common = F.max_by(FE.LABEL, F.struct("n", -F.col(FE.LABEL)))
    observed = labels.groupBy(*place).agg(F.sum("n").alias("events"), common.alias("common"))
    outlook = expected.join(observed, place, "left").select(
        *place, L.class_name(F.col("prediction")).alias("expected"),
        F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
        F.when(F.col("events") > 0, L.class_name(F.col("common"))).alias("observed"))
    outlook.write.parquet(f"{folder}/outlook")
    return spark.read.schema(outlook.schema).parquet(f"{folder}/outlook")


def shadow_report(predictions: DataFrame, model: PopularityModel) -> DataFrame:
    """How ``model`` would have answered the logged requests, per logged version and prediction.

    Equal features get equal answers, so each distinct combination is scored
    once, with its number of rows.
    """
    fields = [F.col(f"features.{f}").alias(f) for f in FEATURE_FIELDS]
    asked = predictions.select("model_version", F.col("prediction").alias("served"), *fields).groupBy(
        "model_version", "served", *FEATURE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    whole = " and ".join(f"{f} is not null" for f in FEATURE_FIELDS)
    keep = ["model_version", "served", "n"]
    scored = model.predict(serving_encoding(asked.where(whole), model.features, keep)).select(
        *keep, L.class_name(F.col("prediction")).alias("answer"))
    skipped = asked.where(f"not ({whole})").select(*keep, F.lit(None).cast("string").alias("answer"))

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint"))

    answer = F.col("answer")
    return scored.unionByName(skipped).groupBy("model_version", F.col("served").alias("prediction")).agg(
        F.sum("n").alias("logged"), rows(answer.isNull()).alias("skipped"),
        *[rows(answer == c).alias(c) for c in CLASSES], rows(answer != F.col("served")).alias("changed"))


def candidate_shadow_report(spark: SparkSession, base: str, as_of=None, folder: str | None = None,
                            trees: int = TREES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Train and save a candidate, and rescore the prediction log with it; the live model stays."""
    folder = folder or run_dir(spark, "candidate")
    model = train_candidate(spark, base, folder, as_of, trees, max_depth)
    return shadow_report(read_table(spark, base, PREDICTION_LOG), model)


def monthly_backtest(spark: SparkSession, base: str, folder: str | None = None, trees: int = TREES,
                     max_depth: int = MAX_DEPTH, seed: int = FE.DEFAULT_SEED) -> DataFrame:
    """For each month, train on the 90 days before it and test on all of it.

    Events belong to the month in which they were ingested.  Months without
    events in the 90 days before them are left out.  ``baseline`` is the
    accuracy of always answering the month's most common label.
    """
    folder = folder or run_dir(spark, "monthly_backtest")
    events = FE.labelled_events(read_table(spark, base, WAREHOUSE_EVENTS)).where(F.col(FE.INGESTED).isNotNull())
    events = FE.with_row_key(events, seed).select(
        *FE.CATEGORY_COLUMNS, FE.HOUR, FE.LABEL, FE.ROW_KEY, FE.INGESTED, F.trunc(FE.INGESTED, "month").alias("month"))
    events.write.partitionBy("month").parquet(f"{folder}/events")
    events = spark.read.schema(events.schema).parquet(f"{folder}/events")

    results = []
    for month in sorted(r["month"] for r in events.select("month").distinct().collect()):
        start = datetime.combine(month, time())
        since = start - timedelta(days=FE.LOOKBACK_DAYS)
        before = events.where((F.col("month") >= since.date().replace(day=1)) & (F.col("month") < month)
                              & (F.col(FE.INGESTED) >= F.lit(str(since)).cast("timestamp")))
        if before.isEmpty():
            continue
        vocab = FE.fit_vocabulary(before)
        parts = before.withColumn("split", F.lit("train")).unionByName(
            events.where(F.col("month") == month).withColumn("split", F.lit("test")))
        FE.encode(parts, vocab, [FE.LABEL, FE.ROW_KEY, "split"]).write.partitionBy("split").parquet(f"{folder}/{month}")
        stored = spark.read.parquet(f"{folder}/{month}")
        counts = {(r["split"], r[FE.LABEL]): r["rows"] for r in FE.split_counts(stored).collect()}
        train, test = ([n for (split, _), n in counts.items() if split == side] for side in ("train", "test"))
        model = fit_forest(stored.where("split = 'train'"), vocab, trees, max_depth, seed)
        accuracy, f1 = accuracy_and_macro_f1(evaluate(model, stored))
        results.append((month, sum(train), sum(test), max(test) / sum(test), accuracy, f1))
    return spark.createDataFrame(results, BACKTEST_SCHEMA).withColumn(
        "decision", registry.gate_decision(F.col("accuracy"), F.col("f1_score")))
