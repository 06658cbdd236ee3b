"""The popularity model: hour scaling, feature assembly and a random forest.

The saved model is a ``PipelineModel`` whose first stage standardises the
hour with the train statistics (an ``SQLTransformer``), so the scaling
travels with the trees and a reloaded model predicts exactly as the
trained one.  The vocabulary and scaling are also stored as a small JSON
document beside the pipeline, for serving-side encoding.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.features import HOUR, LABEL, Vocabulary

TREES = 200
MAX_DEPTH = 15
SEED = 42
# Memory for split statistics per pass; more lets one pass grow more nodes.
FOREST_MEMORY_MB = 1024
# Parts that the rows of one feature vector and label are weighed in.
VECTOR_PIECES = 16
FIT_PARTITIONS = 8
WEIGHT = "weight"
SCALED_HOUR = "hour_scaled"
PREDICTION = "prediction"


@dataclass
class PopularityModel:
    """A fitted pipeline with the vocabulary and hour scaling it was trained with."""

    pipeline: PipelineModel
    vocabulary: Vocabulary
    hour_mean: float
    hour_std: float

    @property
    def features(self) -> list[str]:
        return self.vocabulary.features

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add ``prediction`` (class id as INT) to rows holding the feature columns."""
        out = self.pipeline.transform(encoded)
        return out.withColumn(PREDICTION, F.col(PREDICTION).cast("int")).drop(
            SCALED_HOUR, "features", "rawPrediction", "probability"
        )

    def save(self, path: str) -> None:
        self.pipeline.write().save(f"{path}/pipeline")
        meta = {"vocabulary": self.vocabulary.to_json(), "hour_mean": self.hour_mean,
                "hour_std": self.hour_std}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "errorifexists").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PopularityModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return cls(PipelineModel.load(f"{path}/pipeline"),
                   Vocabulary.from_json(meta["vocabulary"]), meta["hour_mean"], meta["hour_std"])


def hour_scaling(train: DataFrame) -> tuple[float, float]:
    """Train mean and population standard deviation of the hour (1 when 0)."""
    row = train.agg(F.avg(HOUR).alias("m"), F.stddev_pop(HOUR).alias("s")).first()
    mean = float(row["m"] or 0.0)
    std = float(row["s"] or 0.0)
    return mean, (std if std > 0 else 1.0)


def _scaler(mean: float, std: float) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, (CAST({HOUR} AS DOUBLE) - {mean!r}) / {std!r} AS {SCALED_HOUR} "
        "FROM __THIS__"
    )


def vector_counts(rows: DataFrame, features: list[str]) -> DataFrame:
    """Distinct feature vectors and labels with their number of rows, ``n``."""
    return rows.groupBy(*features, LABEL).agg(F.count(F.lit(1)).alias("n"))


def weighted_vectors(train: DataFrame, features: list[str], pieces: int = VECTOR_PIECES) -> DataFrame:
    """The train rows as few weighted ones: each vector and label in up to ``pieces`` equal parts.

    A tree draws every part on its own, so the trees' samples still differ.
    """
    parts = F.least(F.col("n"), F.lit(pieces)).cast("int")
    return vector_counts(train, features).select(
        *features, LABEL, (F.col("n") / parts).alias(WEIGHT), F.explode(F.sequence(F.lit(1), parts)).alias("piece"))


def fit_forest(train: DataFrame, vocabulary: Vocabulary, trees: int = TREES,
               max_depth: int = MAX_DEPTH, seed: int = SEED) -> PopularityModel:
    """Fit the three-class forest: Gini, bootstrap, square-root feature sampling.

    Hour, event type and country give few distinct vectors, so the trees grow
    on weighted vectors and their cost doesn't follow the number of rows.
    Which vectors a tree draws depends on their partition and order; both
    follow from the vectors alone, so any cluster grows the same trees.
    """
    mean, std = hour_scaling(train)
    features = vocabulary.features
    order = [*features, LABEL, "piece"]
    vectors = weighted_vectors(train, features).repartition(FIT_PARTITIONS, *order).sortWithinPartitions(*order)
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", predictionCol=PREDICTION, weightCol=WEIGHT,
        numTrees=trees, maxDepth=max_depth, seed=seed, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
        maxMemoryInMB=FOREST_MEMORY_MB, cacheNodeIds=True,
    )
    pipeline = Pipeline(stages=[
        _scaler(mean, std),
        VectorAssembler(inputCols=[SCALED_HOUR] + features[1:], outputCol="features", handleInvalid="keep"),
        forest,
    ])
    fitted = pipeline.fit(vectors.withColumn(LABEL, F.col(LABEL).cast("double")))
    return PopularityModel(fitted, vocabulary, mean, std)


def serving_encoding(requests: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Encode decoded requests into the model's feature columns.

    A request carries the hour, the search flag and the name of its country
    flag.  Each model feature takes the matching request value; features
    the request cannot express (another event type, a country without a
    flag) are 0, as for an unseen category.
    """
    cols: list[Column] = []
    for feature in features:
        if feature == HOUR:
            cols.append(F.col(HOUR))
        elif feature == "event_type_search_result":
            cols.append(F.col("event_type_search_result").cast("int").alias(feature))
        elif feature.startswith("country_"):
            cols.append(F.coalesce((F.col("country") == F.lit(feature)).cast("int"), F.lit(0))
                        .alias(feature))
        else:
            cols.append(F.lit(0).alias(feature))
    return requests.select(*keep, *cols)
