"""Classification metrics as aggregations over (label, prediction) columns.

Every metric is derived from the four confusion counts, computed in one pass
with partial aggregation; nothing row-level reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_prediction(panel: DataFrame) -> DataFrame:
    """A rule-based stand-in prediction: 1 when the 5-row return is negative."""
    return panel.withColumn("prediction", (F.col("return_5d") < 0).cast("int"))


def confusion_matrix(scored: DataFrame, label: str = "target_class",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (true class, predicted class) over {0,1} x {0,1}, zeros included."""
    counts = scored.agg(*[
        F.count_if((F.col(label) == t) & (F.col(prediction) == p)).alias(f"n{t}{p}")
        for t in (0, 1) for p in (0, 1)])
    cells = F.array(*[
        F.struct(F.lit(t).alias(label), F.lit(p).alias(prediction), F.col(f"n{t}{p}").alias("rows"))
        for t in (0, 1) for p in (0, 1)])
    return counts.select(F.inline(cells))


def accuracy(scored: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy = correct / rows (NULL when no rows)."""
    counts = scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
    return counts.select("rows", "correct",
                         F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
                         .alias("accuracy"))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "target_class",
                          prediction: str = "prediction", classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per present class, then macro and
    weighted averages (both carrying the total support). A zero denominator
    gives 0; classes are those in the labels or the predictions."""
    aggs = []
    for c in classes:
        aggs += [
            F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"tp{c}"),
            F.count_if(F.col(prediction) == c).alias(f"pred{c}"),
            F.count_if(F.col(label) == c).alias(f"true{c}"),
        ]
    counts = scored.agg(*aggs)
    per_class = []
    for c in classes:
        p = _safe(F.col(f"tp{c}"), F.col(f"pred{c}"))
        r = _safe(F.col(f"tp{c}"), F.col(f"true{c}"))
        per_class.append(F.struct(
            F.lit(str(c)).alias("label"), p.alias("precision"), r.alias("recall"),
            F.lit(None).cast("double").alias("f1"),
            F.col(f"true{c}").alias("support"),
            ((F.col(f"true{c}") + F.col(f"pred{c}")) > 0).alias("present")))
    rows = counts.select(F.inline(F.array(*per_class))).where("present").drop("present")
    rows = rows.withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))
    total = F.sum("support")
    averages = rows.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _safe(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        _safe(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        _safe(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        F.coalesce(total, F.lit(0)).alias("n"))
    avg_rows = averages.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")))))
    out = rows.select("label", "precision", "recall", "f1", "support").unionByName(avg_rows)
    return out.select("label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def evaluation(scored: DataFrame, label: str = "target_class", prediction: str = "prediction") -> DataFrame:
    """The classification report with its confusion counts and the accuracy beside it.

    On the row of a class, ``predicted_0`` and ``predicted_1`` count its true rows by prediction;
    on both averages they count all rows. No rows are evaluated to no rows.
    """
    counts = scored.groupBy(F.col(label).cast("string").alias("truth")).agg(
        F.count_if(F.col(prediction) == 0).alias("p0"), F.count_if(F.col(prediction) == 1).alias("p1"),
        F.count_if(F.col(prediction) == F.col(label)).alias("right"))
    total = F.broadcast(counts.agg(F.sum("p0").alias("all0"), F.sum("p1").alias("all1"), F.sum("right").alias("hits")))
    average = F.col("label").endswith("avg")
    rows = classification_report(scored, label, prediction).join(
        F.broadcast(counts), F.col("label") == F.col("truth"), "left").join(total, F.col("all0").isNotNull())
    pick = lambda whole, own: F.when(average, F.col(whole)).otherwise(F.coalesce(own, F.lit(0))).cast("bigint")
    return rows.select("label", "precision", "recall", "f1", "support", pick("all0", "p0").alias("predicted_0"),
                       pick("all1", "p1").alias("predicted_1"),
                       (F.col("hits") / (F.col("all0") + F.col("all1"))).alias("accuracy"))
