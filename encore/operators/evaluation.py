"""Classification reports computed from a distributed confusion count.

Only the confusion counts are aggregated across the cluster (one row per
group, true class and predicted class); every report row is derived from
them with DataFrame expressions, so reports over billions of scored rows
cost one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, actual: str = "label",
                          predicted: str = "prediction",
                          group_cols: list[str] | None = None,
                          class_names: dict | None = None,
                          weight: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus summary rows.

    With ``weight``, that column says how many rows each row stands for.

    Columns: the group columns, ``row``, precision, recall, f1, support.
    Class rows appear for every class seen among actual or predicted
    values (named through ``class_names`` when given).  ``accuracy`` has the
    share right in f1 and NULL precision and recall; ``macro avg`` is the
    unweighted mean of class rows; ``weighted avg`` the support-weighted
    mean.  Undefined ratios are 0.
    """
    groups = list(group_cols or [])
    confusion = scored.groupBy(*groups, F.col(actual).alias("_a"), F.col(predicted).alias("_p")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")
    )
    contributions = confusion.select(
        *groups,
        F.explode(F.array(
            F.struct(F.col("_a").alias("cls"), F.col("_n").alias("support"),
                     F.when(F.col("_a") == F.col("_p"), F.col("_n")).otherwise(F.lit(0)).alias("tp"),
                     F.lit(0).cast("bigint").alias("pred")),
            F.struct(F.col("_p").alias("cls"), F.lit(0).cast("bigint").alias("support"),
                     F.lit(0).cast("bigint").alias("tp"), F.col("_n").alias("pred")),
        )).alias("c"),
    ).select(*groups, "c.*")
    per_class = contributions.groupBy(*groups, "cls").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("pred").alias("pred")
    )
    per_class = per_class.select(
        *groups, "cls", "support", "tp",
        _ratio(F.col("tp"), F.col("pred")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("pred")).alias("f1"),
    )
    if class_names:
        name = F.lit(None).cast("string")
        for cid, cname in class_names.items():
            name = F.when(F.col("cls") == F.lit(cid), F.lit(cname)).otherwise(name)
        row_name = F.coalesce(name, F.col("cls").cast("string"))
    else:
        row_name = F.col("cls").cast("string")
    class_rows = per_class.select(
        *groups, row_name.alias("row"), "precision", "recall", "f1",
        F.col("support").cast("bigint").alias("support"),
    )
    totals = per_class.groupBy(*groups).agg(
        F.sum("support").alias("_total"), F.sum("tp").alias("_right"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    summary = totals.select(
        *groups,
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"),
                     _ratio(F.col("_right"), F.col("_total")).alias("f1"),
                     F.col("_total").cast("bigint").alias("support")),
            F.struct(F.lit("macro avg").alias("row"), F.col("_mp").alias("precision"),
                     F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                     F.col("_total").cast("bigint").alias("support")),
            F.struct(F.lit("weighted avg").alias("row"),
                     _ratio(F.col("_wp"), F.col("_total")).alias("precision"),
                     _ratio(F.col("_wr"), F.col("_total")).alias("recall"),
                     _ratio(F.col("_wf"), F.col("_total")).alias("f1"),
                     F.col("_total").cast("bigint").alias("support")),
        )).alias("s"),
    ).select(*groups, "s.*")
    return class_rows.unionByName(summary)


def accuracy_and_macro_f1(report: DataFrame) -> tuple[float, float]:
    """The accuracy and macro F1 of an ungrouped report (two small values)."""
    rows = {r["row"]: r["f1"] for r in report.where(
        F.col("row").isin("accuracy", "macro avg")).collect()}
    return float(rows.get("accuracy") or 0.0), float(rows.get("macro avg") or 0.0)
