"""Training jobs: selection, features, splits, the forest and one full run.

``model_training_run`` composes the steps under one run id: select recent
events, fit the vocabulary, encode, split exactly 80/20 per label, write the
datasets and their metadata, fit and save the forest, evaluate it on the
test split, append a metrics row, and register the version (promoted only
when the gate passes).
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import labels as L
from encore.operators import features as FE
from encore.operators import registry
from encore.operators.evaluation import accuracy_and_macro_f1, classification_report
from encore.operators.forest import MAX_DEPTH, TREES, PopularityModel, fit_forest, vector_counts
from encore.session import ensure_utc, run_dir
from encore.sinks.tables import path_exists
from encore.sources.tables import WAREHOUSE_EVENTS, read_table

log = logging.getLogger(__name__)

METRICS_SCHEMA = ("run_id string, run_time timestamp, accuracy double, f1_score double, "
                  "model_version string")
VERSIONS_COLUMNS = ["model_version", "run_id", "path", "train_accuracy", "promoted", "created_at"]
CLAIMS_SCHEMA = "call_id bigint, run_id string, claimed_at timestamp"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def default_run_id(clock: datetime | None = None) -> str:
    """Run id ``yyyyMMdd_HHmmss`` of the run start in UTC."""
    return (clock or _now()).strftime("%Y%m%d_%H%M%S")


def _as_of(as_of):
    return as_of if as_of is not None else _now()


def training_rows(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return FE.training_rows(read_table(spark, base, WAREHOUSE_EVENTS), _as_of(as_of))


def training_cap_sample(spark: SparkSession, base: str, as_of=None, n: int = 20_000,
                        seed: int = FE.DEFAULT_SEED) -> DataFrame:
    return FE.training_cap_sample(training_rows(spark, base, as_of), n, seed)


def feature_vocabulary(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    vocab = FE.fit_vocabulary(training_rows(spark, base, as_of))
    return FE.vocabulary_frame(spark, vocab)


def feature_matrix(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    rows = training_rows(spark, base, as_of)
    return FE.feature_matrix(rows, FE.fit_vocabulary(rows))


def _split(spark: SparkSession, base: str, as_of, seed: int) -> tuple[DataFrame, FE.Vocabulary]:
    rows = training_rows(spark, base, as_of)
    vocab = FE.fit_vocabulary(rows)
    return FE.stratified_split(FE.keyed_feature_matrix(rows, vocab, seed)), vocab


def stratified_split(spark: SparkSession, base: str, as_of=None, seed: int = FE.DEFAULT_SEED,
                     folder: str | None = None) -> DataFrame:
    """Exact 80/20 split counts; with ``folder`` the split sets are written there."""
    split, _ = _split(spark, base, as_of, seed)
    if folder:
        split.write.mode("errorifexists").partitionBy("split").parquet(f"{folder}/datasets")
        split = spark.read.parquet(f"{folder}/datasets")
    return FE.split_counts(split)


def approx_stratified_split(spark: SparkSession, base: str, as_of=None,
                            seed: int = FE.DEFAULT_SEED, folder: str | None = None) -> DataFrame:
    """One-pass approximate split counts; with ``folder`` the split sets are written there."""
    rows = training_rows(spark, base, as_of)
    matrix = FE.keyed_feature_matrix(rows, FE.fit_vocabulary(rows), seed)
    split = FE.approx_stratified_split(matrix, seed=seed)
    if folder:
        split.write.mode("errorifexists").partitionBy("split").parquet(f"{folder}/datasets")
        split = spark.read.parquet(f"{folder}/datasets")
    return FE.split_counts(split)


def dataset_metadata(spark: SparkSession, base: str, as_of=None, run_id: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """The run's dataset facts; with ``folder`` they are saved beside its datasets."""
    rows = training_rows(spark, base, as_of)
    vocab = FE.fit_vocabulary(rows)
    meta = FE.dataset_metadata(spark, rows.count(), vocab, run_id or default_run_id())
    if folder:
        meta.coalesce(1).write.mode("errorifexists").json(f"{folder}/metadata")
    return meta


def label_balance(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return FE.label_balance(training_rows(spark, base, as_of))


def write_datasets(split: DataFrame, metadata: DataFrame, folder: str) -> DataFrame:
    """Write the split rows (partitioned by split) and the metadata; read the rows back.

    Reading back the written table cuts the lineage: fitting and evaluation
    start from the stored datasets, not from a re-run of the selection.
    ``folder`` is the run's own, new folder; existing data there is never
    replaced.
    """
    split.write.mode("errorifexists").partitionBy("split").parquet(f"{folder}/datasets")
    metadata.coalesce(1).write.mode("errorifexists").json(f"{folder}/metadata")
    return split.sparkSession.read.parquet(f"{folder}/datasets")


def fit_on_split(stored: DataFrame, vocab: FE.Vocabulary, trees: int, max_depth: int,
                 seed: int) -> tuple[PopularityModel, float]:
    """Fit the forest on the train rows; returns it with its accuracy on them."""
    train = stored.where(F.col("split") == "train")
    model = fit_forest(train, vocab, trees, max_depth, seed)
    scored = model.predict(vector_counts(train, vocab.features))
    right = F.when(F.col("prediction") == F.col(FE.LABEL), F.col("n")).otherwise(0)
    acc = scored.agg(F.sum(right) / F.sum("n")).first()[0]
    return model, float(acc or 0.0)


def evaluate(model: PopularityModel, stored: DataFrame) -> DataFrame:
    """The report on the test split; equal feature vectors are predicted once."""
    test = vector_counts(stored.where(F.col("split") == "test"), model.features)
    return classification_report(model.predict(test), FE.LABEL, "prediction",
                                 class_names=L.CLASS_NAMES, weight="n")


def split_and_store(rows: DataFrame, seed: int, folder: str, run_id: str) -> tuple[DataFrame, FE.Vocabulary]:
    """Split the selected rows and store the datasets under ``folder``.

    The selection is computed once: what encoding needs of it is written
    first, and the vocabulary, the class counts and the split read that.
    """
    spark = rows.sparkSession
    keyed = FE.with_row_key(rows, seed).select(*FE.CATEGORY_COLUMNS, FE.HOUR, FE.LABEL, FE.ROW_KEY)
    keyed.write.mode("errorifexists").parquet(f"{folder}/selection")
    keyed = spark.read.schema(keyed.schema).parquet(f"{folder}/selection")
    n_rows = keyed.count()
    if not n_rows:
        raise ValueError("no training rows selected; nothing to train on")
    vocab = FE.fit_vocabulary(keyed)
    split = FE.stratified_split(FE.encode(keyed, vocab, [FE.LABEL, FE.ROW_KEY]))
    return write_datasets(split, FE.dataset_metadata(spark, n_rows, vocab, run_id), folder), vocab


def train_forest(spark: SparkSession, base: str, as_of=None, trees: int = TREES,
                 max_depth: int = MAX_DEPTH, seed: int = FE.DEFAULT_SEED) -> DataFrame:
    """Fit the forest on the train split; one row of train accuracy and size."""
    folder = run_dir(spark, "train_forest")
    stored, vocab = split_and_store(training_rows(spark, base, as_of), seed, folder, default_run_id())
    model, acc = fit_on_split(stored, vocab, trees, max_depth, seed)
    model.save(f"{folder}/model")
    return spark.createDataFrame([(acc, trees, max_depth)],
                                 "train_accuracy double, trees int, max_depth int")


def holdout_classification_report(spark: SparkSession, base: str, as_of=None, trees: int = TREES,
                                  max_depth: int = MAX_DEPTH,
                                  seed: int = FE.DEFAULT_SEED) -> DataFrame:
    """Fit the forest and report it on the test split."""
    folder = run_dir(spark, "holdout_report")
    stored, vocab = split_and_store(training_rows(spark, base, as_of), seed, folder, default_run_id())
    model, _ = fit_on_split(stored, vocab, trees, max_depth, seed)
    return evaluate(model, stored)


def append_metrics(spark: SparkSession, metrics_path: str, row: tuple) -> bool:
    """Append one metrics row; a failed write is logged and does not fail the run."""
    try:
        spark.createDataFrame([row], METRICS_SCHEMA).write.mode("append").parquet(metrics_path)
        return True
    except Exception as err:  # the run's result stands even when logging fails
        log.error("metrics write failed for run %s: %s", row[0], err)
        return False


def register_version(versions_path: str, metrics: DataFrame, model_version: str, run_id,
                     path: str, train_accuracy, created_at, force: bool = False,
                     acc_gate: float = registry.ACCURACY_GATE, f1_gate: float = registry.F1_GATE) -> DataFrame:
    """Append a model registration unless the version is already registered.

    The new row is promoted when ``force`` or when the version passes the gate;
    the live model is then the latest promoted row.  Returns the row.
    """
    spark = metrics.sparkSession
    versions = spark.read.parquet(versions_path)
    row = registry.promotion_row(versions, metrics, model_version, run_id, path,
                                 train_accuracy, created_at, force, acc_gate, f1_gate).collect()
    out = spark.createDataFrame(row, versions.select(*VERSIONS_COLUMNS).schema)
    known = versions.where(F.col("model_version") == model_version).limit(1).count() > 0
    if not known:
        out.write.mode("append").parquet(versions_path)
    return out


def model_training_run(spark: SparkSession, events: DataFrame, versions_path: str,
                       metrics_path: str, folder: str, run_id: str | None = None, as_of=None,
                       seed: int = FE.DEFAULT_SEED, acc_gate: float = registry.ACCURACY_GATE,
                       f1_gate: float = registry.F1_GATE, trees: int = TREES,
                       max_depth: int = MAX_DEPTH, cap: int | None = None,
                       leave_out_event_types=()) -> DataFrame:
    """One training run; returns its metrics row with the gate decision.

    ``folder`` is the run's own location for datasets, metadata and the
    model.  ``cap`` limits the training input to that many rows, chosen by
    a seeded content hash (no cap by default).  Fails when no training rows
    are selected.
    """
    ensure_utc(spark)
    start = _now()
    run_id = run_id or default_run_id(start)
    rows = FE.training_rows(events, _as_of(as_of), leave_out_event_types)
    if cap is not None:
        rows = FE.training_cap_sample(rows, cap, seed)
    stored, vocab = split_and_store(rows, seed, folder, run_id)
    model, train_acc = fit_on_split(stored, vocab, trees, max_depth, seed)
    model_path = f"{folder}/model"
    model.save(model_path)
    accuracy, f1 = accuracy_and_macro_f1(evaluate(model, stored))
    decision = "yes" if (accuracy >= acc_gate and f1 >= f1_gate) else "no"
    model_version = f"pop3-{run_id}"
    run_time = _now()
    append_metrics(spark, metrics_path, (run_id, run_time, accuracy, f1, model_version))
    gate_metrics = spark.createDataFrame([(run_id, run_time, accuracy, f1, model_version)],
                                         METRICS_SCHEMA)
    register_version(versions_path, gate_metrics, model_version, run_id, model_path, train_acc,
                     run_time, acc_gate=acc_gate, f1_gate=f1_gate)
    return spark.createDataFrame(
        [(run_id, run_time, accuracy, f1, decision, model_version)],
        "run_id string, run_time timestamp, accuracy double, f1_score double, decision string, "
        "model_version string",
    )


def promote_newest_evaluated(spark: SparkSession, versions_path: str, metrics: DataFrame,
                             force: bool = False, model_root: str = "models") -> DataFrame:
    """Register the model of the newest evaluated run; promote it when its gate passes.

    The candidate is the newest metrics row that names a model version.
    A version already registered keeps its row and nothing is appended.
    """
    newest = (metrics.where("model_version IS NOT NULL AND run_time IS NOT NULL")
              .orderBy(F.col("run_time").desc(), F.col("run_id").desc()).limit(1).collect())
    if not newest:
        return spark.read.parquet(versions_path).limit(0).select(*VERSIONS_COLUMNS)
    row = newest[0]
    return register_version(versions_path, metrics, row["model_version"], row["run_id"],
                            f"{model_root}/{row['model_version']}", None, _now(), force)


def retrain_hook(calls: DataFrame, metrics: DataFrame, claims_path: str, start_run,
                 threshold: float = registry.RETRAIN_BELOW, share_run: bool = False) -> DataFrame:
    """Decide each hook call and start one training run for every call that is due.

    A due call is claimed for a run before ``start_run(run_id)`` is called, and
    the run is noted as done after it, both under ``claims_path``.  Calling the
    hook again, also after a failure, starts only runs that are not done: calls
    that came since, and a claimed run that was cut short, under its old id.
    With ``share_run``, calls that wait together get one run between them, named
    after the last one, as they would all train on the same events.  One hook
    may run at a time.  Returns the decisions.
    """
    spark = calls.sparkSession
    claims, done = f"{claims_path}/claims", f"{claims_path}/done"
    decisions = registry.retrain_decision(calls, metrics, threshold)
    due = decisions.where("retrain").select("call_id")
    if path_exists(spark, claims):
        due = due.join(spark.read.schema(CLAIMS_SCHEMA).parquet(claims), "call_id", "left_anti")
    names = F.col("call_id") if not share_run else due.agg(F.max("call_id")).scalar()
    due.select("call_id", F.concat(F.lit("call-"), names.cast("string")).alias("run_id"),
               F.current_timestamp().alias("claimed_at")).write.mode("append").parquet(claims)
    runs = spark.read.schema(CLAIMS_SCHEMA).parquet(claims).groupBy("run_id").agg(F.min("claimed_at").alias("since"))
    if path_exists(spark, done):
        runs = runs.join(spark.read.schema("run_id string").parquet(done), "run_id", "left_anti")
    for row in runs.orderBy("since", "run_id").toLocalIterator():
        start_run(row["run_id"])
        spark.createDataFrame([(row["run_id"],)], "run_id string").write.mode("append").parquet(done)
    return decisions


def retrain_when_due(calls: DataFrame, metrics: DataFrame, events: DataFrame, versions_path: str, metrics_path: str,
                     folder: str, as_of=None, share_run: bool = True, **options) -> DataFrame:
    """The retrain hook with full training runs on ``events``; returns the decisions.

    Claims, datasets and models lie under ``folder``, those of a repeated
    attempt in a folder of its own.  A run that was registered before it could
    be noted as done is not repeated.  ``options`` go to ``model_training_run``.
    """
    spark = calls.sparkSession

    def start_run(run_id: str) -> None:
        if spark.read.parquet(versions_path).where(F.col("run_id") == run_id).isEmpty():
            model_training_run(spark, events, versions_path, metrics_path, f"{folder}/runs/{run_id}/{uuid.uuid4().hex}",
                               run_id=run_id, as_of=as_of, **options)

    return retrain_hook(calls, metrics, f"{folder}/hook", start_run, share_run=share_run)
