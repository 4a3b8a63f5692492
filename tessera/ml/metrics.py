"""Evaluation as native aggregates: confusion rates, threshold curves, rank AUC, chi-square, regression."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import windows


def confusion_stats(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """TP, TN, FP, FN and the rates derived from them; a zero denominator gives null."""
    p = F.col(prediction) == 1
    y = F.col(label) == 1
    c = df.agg(F.count_if(p & y).alias("tp"), F.count_if(~p & ~y).alias("tn"),
               F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn"))
    tp, tn, fp, fn = (F.col(x).cast("double") for x in ("tp", "tn", "fp", "fn"))

    def ratio(num, den):
        return F.when(den != 0, num / den)

    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return c.select(
        "tp", "tn", "fp", "fn",
        ratio(tp, tp + fn).alias("recall"), ratio(tn, tn + fp).alias("specificity"),
        ratio(tp, tp + fp).alias("precision"), ratio(tn, tn + fn).alias("npv"),
        ratio(fp, fp + tn).alias("fpr"), ratio(fn, fn + tp).alias("fnr"), ratio(fp, fp + tp).alias("fdr"),
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(tp * tn - fp * fn, mcc_den).alias("mcc"))


def threshold_metrics(df: DataFrame, score: str, label: str, step: float, top: float,
                      beta: float = 1.0) -> DataFrame:
    """Precision, recall and F-beta of flagging ``score >= t`` for t = 0, step, ..., top.

    Rows are first counted per score bin (one partial aggregate, at most
    top/step + 1 bins), then the flagged counts are suffix sums over the bins.
    """
    n_bins = int(round(top / step))
    s = F.col(score)
    b = F.when(s >= top, F.lit(n_bins)).when(s >= 0, F.floor(s / step).cast("int"))
    bins = (df.where(b.isNotNull()).groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")))
    total_pos = df.agg(F.count_if(F.col(label) == 1).alias("total_pos"))
    grid = df.sparkSession.range(0, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    g = grid.join(bins, "bin", "left").na.fill(0, ["n", "pos"])
    suffix = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("bin", F.sum("n").over(suffix).alias("flagged"), F.sum("pos").over(suffix).alias("tp"))
    g = g.crossJoin(total_pos)
    precision = F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged"))
    recall = F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos"))
    b2 = beta * beta
    out = g.select((F.col("bin") * F.lit(step)).cast("double").alias("threshold"),
                   precision.alias("precision"), recall.alias("recall"))
    den = F.lit(b2) * F.col("precision") + F.col("recall")
    return out.withColumn("f_beta", F.when(den > 0, (1 + b2) * F.col("precision") * F.col("recall") / den))


def auc_by_ranks(df: DataFrame, score: str, label: str) -> DataFrame:
    """Area under ROC as the Mann-Whitney probability, ties counting one half.

    Rows collapse to one row per distinct score with positive and negative
    counts; the negatives below each score come from a running sum over the
    scores in order, computed with the range-partitioned running totals.
    """
    y = F.col(label) == 1
    per = df.groupBy(F.col(score).alias("_s")).agg(F.count_if(y).alias("_p"), F.count_if(~y).alias("_q"))
    run = windows.running_totals(per, [], [F.col("_s").asc()], "_q", prefix="_neg_")
    contrib = run.select((F.col("_p") * ((F.col("_neg_sum") - F.col("_q")) + F.col("_q") * 0.5)).alias("_c"),
                         "_p", "_q")
    agg = contrib.agg(F.sum("_c").alias("_u"), F.sum("_p").alias("positives"), F.sum("_q").alias("negatives"))
    return agg.select(F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc_roc"),
                      F.col("positives").cast("long"), F.col("negatives").cast("long"))


def chi_square_by_feature(df: DataFrame, features: dict, label: str, keep: int) -> DataFrame:
    """Pearson chi-square of each categorical feature against the label; the ``keep`` largest are selected.

    With O the observed cell counts, R and C the row and column totals and N the
    rows, the statistic is N * sum(O^2 / (R * C)) - N, so only observed cells are
    needed.  One pass turns each row into one (feature, value, label) cell per
    feature; every count is a partial aggregate.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), c.cast("string").alias("value"))
                                          for n, c in features.items()])).alias("_f"),
                      F.col(label).alias("_y")).select("_f.feature", "_f.value", "_y")
    o = cells.groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).alias("o"))
    r = o.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    c = o.groupBy("feature", "_y").agg(F.sum("o").alias("c"))
    n = o.groupBy("feature").agg(F.sum("o").alias("n"), F.countDistinct("_y").alias("labels"))
    r = r.select(F.col("feature").alias("_rf"), F.col("value").alias("_rv"), "r")
    j = (o.join(r, (o["feature"] == r["_rf"]) & o["value"].eqNullSafe(r["_rv"]))
         .drop("_rf", "_rv").join(c, ["feature", "_y"]))
    part = j.groupBy("feature").agg(F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"))
    vals = o.groupBy("feature").agg(F.countDistinct(F.coalesce("value", F.lit("\u0000"))).alias("values"))
    stats = part.join(n, "feature").join(vals, "feature").select(
        "feature", (F.col("n") * F.col("s") - F.col("n")).alias("statistic"),
        ((F.col("values") - 1) * (F.col("labels") - 1)).cast("int").alias("dof"))
    w = Window.orderBy(F.col("statistic").desc(), F.col("feature").asc())
    return stats.withColumn("selected", F.row_number().over(w) <= keep)


def regression_metrics(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """MSE, RMSE, MAE, R², explained variance (population) and largest absolute error in one pass."""
    e = F.col(label) - F.col(prediction)
    a = df.agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.max(F.abs(e)).alias("max_error"),
               F.sum(e * e).alias("_sse"), F.var_pop(label).alias("_vy"), F.count(F.lit(1)).alias("n"),
               F.var_pop(prediction).alias("explained_variance"))
    return a.select("mse", F.sqrt("mse").alias("rmse"), "mae",
                    (1 - F.col("_sse") / (F.col("_vy") * F.col("n"))).alias("r2"),
                    "explained_variance", "max_error", "n")


def multiclass_report(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Confusion cells (label, prediction, rows) with accuracy and weighted F1 on every row."""
    cells = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    per_label = cells.groupBy("label").agg(F.sum("rows").alias("support"),
                                           F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))
                                                 .otherwise(0)).alias("tp"))
    per_pred = cells.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("predicted"))
    f1 = per_label.join(per_pred, "label", "left").na.fill(0, ["predicted"])
    f1 = f1.select("support", "tp", F.when(F.col("support") + F.col("predicted") > 0,
                                           2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
                   .alias("f1"))
    summary = f1.agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                     (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))
    return cells.crossJoin(summary).select(F.col("label").cast("int"), F.col("prediction").cast("int"),
                                           "rows", "accuracy", "weighted_f1")


def curve_areas(df: DataFrame, score: str, label: str) -> dict[str, float]:
    """Areas under the ROC and precision-recall curves of a score against a 0/1 label."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y")
    return {"auc_roc": ev.setMetricName("areaUnderROC").evaluate(data),
            "auc_pr": ev.setMetricName("areaUnderPR").evaluate(data)}
