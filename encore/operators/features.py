"""Training input: row selection, vocabulary, one-hot features and splits.

The vocabulary is the only thing that reaches the driver: the distinct
event types and countries, a set bounded by the catalog's categories (and
checked).  Splits are decided per row by a seeded hash of the row's
contents, so they do not depend on partitioning or task order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions import labels as L
from encore.functions.time import epoch_to_instant, parse_utc_text, utc_hour
from encore.operators.topk import last_needed
from encore.session import ensure_utc

CATEGORY_COLUMNS = ["event_type", "country"]
HOUR = "hour_of_day"
LABEL = "label"
TRAINING_COLUMNS = ["track_id", "event_type", "country", "popularity", "timestamp",
                    HOUR, LABEL]
ROW_KEY = "row_key"
INGESTED = "ingested"
# Partition column of warehouse tables written by this library: the day of the ingestion time.
INGESTION_DAY = "ingestion_date"
LOOKBACK_DAYS = 90
DEFAULT_SEED = 42
TEST_FRACTION = 0.2
# Largest number of distinct values per category column the vocabulary accepts.
MAX_CATEGORIES = 10_000
# Hash ranges per label used to rank rows for the exact split in parallel:
# at least MIN, at most MAX, about one per ROWS_PER_BUCKET rows (a power of two).
MIN_SPLIT_BUCKETS = 1024
MAX_SPLIT_BUCKETS = 65536
ROWS_PER_BUCKET = 1_000_000


def split_buckets(n_rows: int) -> int:
    """Hash ranges per label: grows with the input so ranked groups stay small."""
    want = max(MIN_SPLIT_BUCKETS, -(-n_rows // ROWS_PER_BUCKET))
    return min(MAX_SPLIT_BUCKETS, 1 << (want - 1).bit_length())


def labelled_events(events: DataFrame) -> DataFrame:
    """Events whose popularity, event type, country and time are set, with hour of day,
    label and the ingestion time ``ingested`` (NULL where its text is no time)."""
    ensure_utc(events.sparkSession)
    complete = events.where(
        F.col("popularity").isNotNull() & F.col("event_type").isNotNull()
        & F.col("country").isNotNull() & F.col("timestamp").isNotNull())
    return complete.select(
        "track_id", "event_type", "country", "popularity", "timestamp",
        utc_hour(epoch_to_instant(F.col("timestamp"))).alias(HOUR),
        L.popularity_label(F.col("popularity")).alias(LABEL),
        parse_utc_text(F.col("ingestion_timestamp")).alias(INGESTED),
    )


def training_rows(events: DataFrame, as_of, leave_out_event_types=()) -> DataFrame:
    """Recent, complete warehouse events with hour of day and label.

    Keeps the ``labelled_events`` whose ingestion time is at or after
    ``as_of`` minus 90 days (no upper bound; unparsable ingestion texts drop
    out).  Repeated rows are kept.  Where the events are partitioned by
    ingestion day, older days are not read.
    New releases carry no popularity on the wire and are stored with 0, so
    their event type alone predicts the label; ``leave_out_event_types``
    (for example ``["new_release"]``) keeps such events out of training.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS")
    if INGESTION_DAY in events.columns:
        events = events.where(F.col(INGESTION_DAY) >= F.to_date(cutoff))
    if leave_out_event_types:
        events = events.where(~F.col("event_type").isin(*leave_out_event_types))
    return labelled_events(events).where(F.col(INGESTED) >= cutoff).drop(INGESTED)


def with_row_key(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a seeded 64-bit hash of the row's contents (equal rows, equal keys)."""
    return rows.withColumn(ROW_KEY, F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))


def training_cap_sample(rows: DataFrame, n: int = 20_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded content hash.

    The cap is a top-k by (hash, contents), so the choice depends only on the
    rows and the seed.  Rows are counted in 65,536 ranges of the hash first,
    and only those up to the range of the ``n``-th row are sorted.
    """
    keyed = with_row_key(rows, seed)
    part = F.shiftright(ROW_KEY, 48)
    last = last_needed(keyed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "part", n)
    if last is not None:
        keyed = keyed.where(part <= last)
    return keyed.orderBy(ROW_KEY, *rows.columns).limit(n).select(*rows.columns)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted category values per column; the first of each is dropped."""

    values: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        """Feature names in model order: hour first, then kept categories."""
        out = [HOUR]
        for column in CATEGORY_COLUMNS:
            out += [f"{column}_{v}" for v in self.values[column][1:]]
        return out

    def rows(self) -> list[tuple]:
        out, position = [], 2
        for column in CATEGORY_COLUMNS:
            for i, value in enumerate(self.values[column]):
                if i == 0:
                    out.append((column, value, None, None))
                else:
                    out.append((column, value, f"{column}_{value}", position))
                    position += 1
        return out

    def to_json(self) -> dict:
        return {"values": self.values}

    @classmethod
    def from_json(cls, data: dict) -> "Vocabulary":
        return cls({k: list(v) for k, v in data["values"].items()})


def fit_vocabulary(rows: DataFrame) -> Vocabulary:
    """Distinct values per category column, sorted by code point.

    One pass finds the values of all columns; equal ones are combined in each
    task and no task gathers them all.  Each value becomes a feature column,
    so more than ``MAX_CATEGORIES`` of one column are refused, and the driver
    never receives more than it needs to see that.
    """
    cells = rows.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])).alias("cell"))
    distinct = cells.select("cell.name", "cell.value").where("value is not null").distinct()
    values = {column: [] for column in CATEGORY_COLUMNS}
    for row in distinct.limit(len(CATEGORY_COLUMNS) * MAX_CATEGORIES + 1).collect():
        values[row["name"]].append(row["value"])
    for column, found in values.items():
        if len(found) > MAX_CATEGORIES:
            raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
        found.sort(key=lambda s: [ord(ch) for ch in s])
    return Vocabulary(values)


def vocabulary_frame(spark, vocabulary: Vocabulary) -> DataFrame:
    """The vocabulary as rows: source_column, value, feature, position."""
    return spark.createDataFrame(
        vocabulary.rows(), "source_column string, value string, feature string, position int"
    )


def encode(rows: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """One-hot encode category columns with the vocabulary (unseen values: all 0)."""
    flags = []
    for column in CATEGORY_COLUMNS:
        for value in vocabulary.values[column][1:]:
            flags.append(
                F.coalesce((F.col(column) == F.lit(value)).cast("int"), F.lit(0))
                .alias(f"{column}_{value}")
            )
    return rows.select(F.col(HOUR), *flags, *(keep or []))


def feature_matrix(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Hour of day, one INT flag per feature, and the label."""
    return encode(rows, vocabulary, [LABEL])


def keyed_feature_matrix(rows: DataFrame, vocabulary: Vocabulary,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """The feature matrix with the seeded content key of the source row."""
    return encode(with_row_key(rows, seed), vocabulary, [LABEL, ROW_KEY])


def test_size(n: int, fraction: float = TEST_FRACTION) -> int:
    return int(math.ceil(Fraction(str(fraction)) * n))


def train_quotas(class_counts: dict[int, int], fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Exact train rows per label: floor shares, then largest remainders.

    Ties between remainders go to the smaller label.  A label with one row
    cannot be split and is an error.
    """
    for label, count in class_counts.items():
        if count < 2:
            raise ValueError(f"label {label} has only {count} row; it cannot be split")
    n = sum(class_counts.values())
    n_train = n - test_size(n, fraction)
    quotas, remainders = {}, []
    for label in sorted(class_counts):
        exact = class_counts[label] * n_train
        quotas[label] = exact // n
        remainders.append((-(exact % n), label))
    free = n_train - sum(quotas.values())
    for _, label in sorted(remainders)[:free]:
        quotas[label] += 1
    return quotas


def stratified_split(matrix: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Exact per-label 80/20 split of a keyed feature matrix.

    Rows are ordered within each label by their seeded key.  Ranking runs
    in parallel: each label is cut into ``split_buckets(n)`` hash ranges
    (more for larger inputs), rows are numbered inside (label, range) and
    shifted by the row count of the lower ranges, taken from a small table
    of range counts (at most labels x 65,536 rows, broadcast).  A row is
    train when its rank is within the label's quota.  Adds column ``split``.
    """
    counts = {r[LABEL]: r["n"] for r in matrix.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        raise ValueError("no training rows to split")
    quotas = train_quotas(counts, fraction)
    spark = matrix.sparkSession
    quota_df = spark.createDataFrame(list(quotas.items()), "label int, quota bigint")
    buckets = split_buckets(sum(counts.values()))
    bucket = (F.shiftright(F.col(ROW_KEY), 64 - int(math.log2(buckets))) + F.lit(buckets // 2))
    staged = matrix.withColumn("_bucket", bucket)
    ranges = staged.groupBy(LABEL, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(LABEL).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("_offset", F.coalesce(F.sum("_n").over(lower), F.lit(0))).drop("_n")
    order_cols = [c for c in matrix.columns if c != ROW_KEY]
    local = Window.partitionBy(LABEL, "_bucket").orderBy(ROW_KEY, *order_cols)
    ranked = (
        staged.join(F.broadcast(offsets), [LABEL, "_bucket"])
        .join(F.broadcast(quota_df), LABEL)
        .withColumn("_rank", F.col("_offset") + F.row_number().over(local))
    )
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= F.col("quota"), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_bucket", "_offset", "quota", "_rank")


def approx_stratified_split(matrix: DataFrame, train_fraction: float = 1 - TEST_FRACTION,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent seeded draws: a row is train with probability ``train_fraction``.

    The draw is a uniform number made from the row's content key and the
    seed, so it needs no ranking and no extra pass.
    """
    mantissa = (1 << 53) - 1
    u = (F.xxhash64(F.lit(seed), F.col(ROW_KEY)).bitwiseAND(F.lit(mantissa))) / F.lit(float(1 << 53))
    return matrix.withColumn(
        "split", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per split and label."""
    return split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def dataset_metadata(spark, n_rows: int, vocabulary: Vocabulary, run_id: str,
                     fraction: float = TEST_FRACTION) -> DataFrame:
    """One row of dataset facts: train size, feature count and order, run id, classes."""
    return spark.createDataFrame(
        [(n_rows - test_size(n_rows, fraction), len(vocabulary.features), vocabulary.features,
          run_id, dict(L.CLASS_NAMES))],
        "n_samples bigint, n_features int, feature_columns array<string>, run_id string, "
        "target_classes map<int,string>",
    )


def label_balance(rows: DataFrame) -> DataFrame:
    """Rows and share per event type, country and label of the training input."""
    counts = rows.groupBy("event_type", "country", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    per_group = Window.partitionBy("event_type", "country")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_group))
