"""Evaluation of churn scores: confusion counts, metrics, ROC curve and AUC.

The operators take any DataFrame of (model, label, score, prediction) rows, so
they judge deployed scores and freshly trained models alike. ROC work is done
on distinct scores: rows are first reduced to (model, score) counts, the score
axis is cut into ordered ranges, running sums are taken inside each range and
the totals of the earlier ranges are added. No step sorts all rows of a model
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly
from churnlens.schema import KEY, POSITIVE, TARGET

SCORE_RANGES = 1024


def latest_scores(risk_scores: DataFrame, subscribers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Current score and known label per (customer, model).

    Keeps each pair's greatest run (copies of a run are identical), then drops
    NULL scores. The label is 1 when some subscriber row of the key churned;
    keys without a subscriber row are dropped. prediction is score > threshold.
    """
    latest = (risk_scores.groupBy(KEY, "model")
              .agg(F.max_by(F.struct("run_id", "scored_at", "churn_probability"), "run_id").alias("r"))
              .select(KEY, "model", "r.run_id", "r.scored_at", "r.churn_probability")
              .filter(F.col("churn_probability").isNotNull()))
    labels = subscribers.groupBy(KEY).agg(
        F.max(is_exactly(TARGET, POSITIVE).cast("int")).alias("label"))
    return (latest.join(labels, KEY)
            .withColumn("prediction", (F.col("churn_probability") > threshold).cast("int"))
            .select(KEY, "model", "run_id", "scored_at", "churn_probability", "label", "prediction"))


def as_scored(latest: DataFrame) -> DataFrame:
    """The (model, label, score, prediction) view of latest scores."""
    return latest.select(KEY, "model", "label", F.col("churn_probability").alias("score"),
                         "prediction")


def _cell(label: int, prediction: int):
    return F.count_if((F.col("label") == label) & (F.col("prediction") == prediction)).cast("long")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per model; empty cells are 0."""
    return scored.groupBy("model").agg(
        _cell(0, 0).alias("tn"), _cell(0, 1).alias("fp"),
        _cell(1, 0).alias("fn"), _cell(1, 1).alias("tp"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def rates_from_confusion(cm: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp
    return cm.select(
        "model", "tn", "fp", "fn", "tp", rows.alias("rows"),
        _ratio(tp + tn, rows).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per (model, distinct score)."""
    return scored.groupBy("model", "score").agg(
        F.sum(F.col("label")).cast("long").alias("pos"),
        (F.count(F.lit(1)) - F.sum(F.col("label"))).cast("long").alias("neg"))


def _with_ranges(counts: DataFrame, ranges: int) -> DataFrame:
    """Assign each distinct score an ordered range 0..ranges-1 within its model."""
    bounds = counts.groupBy("model").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = F.col("hi") - F.col("lo")
    rng = F.when(width > 0, F.least(F.floor((F.col("score") - F.col("lo")) / width * ranges),
                                    F.lit(ranges - 1))).otherwise(F.lit(0)).cast("int")
    # One row per model: small enough to broadcast for any number of rows.
    return counts.join(F.broadcast(bounds), "model").withColumn("rng", rng).drop("lo", "hi")


def descending_running_counts(counts: DataFrame, ranges: int = SCORE_RANGES) -> DataFrame:
    """For each (model, score): positives and negatives with a strictly higher score.

    Adds pos_above and neg_above. Range totals are small (models x ranges) and
    their running sums are broadcast back.
    """
    c = _with_ranges(counts, ranges)
    per_range = c.groupBy("model", "rng").agg(F.sum("pos").alias("rp"), F.sum("neg").alias("rn"))
    higher = Window.partitionBy("model").orderBy(F.desc("rng")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "model", "rng",
        F.coalesce(F.sum("rp").over(higher), F.lit(0)).alias("pos_off"),
        F.coalesce(F.sum("rn").over(higher), F.lit(0)).alias("neg_off"))
    inside = Window.partitionBy("model", "rng").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (c.join(F.broadcast(offsets), ["model", "rng"])
            .withColumn("pos_above", F.col("pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0)))
            .withColumn("neg_above", F.col("neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
            .drop("pos_off", "neg_off"))


def roc_auc(scored: DataFrame, ranges: int = SCORE_RANGES) -> DataFrame:
    """Exact ROC AUC per model, ties counting half; NULL when a class is absent.

    AUC = sum over distinct scores of neg * (positives above + pos / 2), over P * N.
    """
    r = descending_running_counts(score_counts(scored), ranges)
    out = r.groupBy("model").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("area"))
    return out.select(
        "model", F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("area") / F.col("positives").cast("double") / F.col("negatives")).alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 512) -> DataFrame:
    """ROC AUC per model from score bins that hold about equally many rows; models lacking a class are left out.

    Bins are cut at approximate quantiles, and a score that is a cut has a bin of
    its own, so a very common score costs no accuracy. All others share a bin with
    at most some 1/bins of the rows. Scores that share a bin count as ties, which
    moves the AUC by no more than the largest share: 0.0025 with 512 bins and the
    quantiles' own error, whatever the scores.
    """
    cuts = scored.groupBy("model").agg(F.array_sort(F.array_distinct(F.percentile_approx(
        "score", [i / bins for i in range(1, bins)], 20 * bins))).alias("cuts"))
    # Binary search for the number of cuts below the score; one row of cuts per model.
    rows = scored.select("model", "label", "score").join(F.broadcast(cuts), "model").withColumn("at", F.lit(0))
    step = bins // 2
    while step:
        below = (F.col("at") + step <= F.size("cuts")) & (F.get("cuts", F.col("at") + step - 1) < F.col("score"))
        rows = rows.withColumn("at", F.col("at") + F.when(below, step).otherwise(0))
        step //= 2
    place = 2 * F.col("at") + F.when(F.get("cuts", F.col("at")) == F.col("score"), 1).otherwise(0)
    binned = roc_auc(rows.select("model", "label", place.cast("double").alias("score")), ranges=64)
    return (binned.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
            .withColumnRenamed("roc_auc", "approx_roc_auc"))


def roc_curve(scored: DataFrame, ranges: int = SCORE_RANGES) -> DataFrame:
    """Exact ROC points per model, highest threshold first, from (0, 0) to (1, 1).

    One point per distinct score; an interior point whose step from the
    previous point equals its step to the next (in both fp and tp) is dropped.
    Models lacking a class give no rows.
    """
    r = descending_running_counts(score_counts(scored), ranges)
    totals = r.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # Next point in descending score order: inside the range by `lead`, across
    # a range edge from the first point of the next lower non-empty range.
    inside = Window.partitionBy("model", "rng").orderBy(F.desc("score"))
    first_of_range = r.groupBy("model", "rng").agg(
        F.max_by(F.struct("neg", "pos"), "score").alias("first"),
        F.max("score").alias("top"))
    to_lower = Window.partitionBy("model").orderBy(F.desc("rng"))
    edges = first_of_range.select(
        "model", "rng",
        F.lead("first").over(to_lower).alias("next_first"),
        F.lag("rng").over(to_lower).isNull().alias("is_top_range"))
    r = (r.join(F.broadcast(edges), ["model", "rng"])
         .withColumn("pos_in_rng", F.row_number().over(inside))
         .withColumn("next_neg", F.coalesce(F.lead("neg").over(inside), F.col("next_first.neg")))
         .withColumn("next_pos", F.coalesce(F.lead("pos").over(inside), F.col("next_first.pos"))))
    is_first = F.col("is_top_range") & (F.col("pos_in_rng") == 1)
    is_last = F.col("next_neg").isNull()
    same_step = (F.col("neg") == F.col("next_neg")) & (F.col("pos") == F.col("next_pos"))
    kept = r.filter(is_first | is_last | ~same_step)
    # Number the kept points: range offsets (small) plus the order inside a range.
    kept_per_range = kept.groupBy("model", "rng").agg(F.count(F.lit(1)).alias("k"))
    offsets = kept_per_range.select(
        "model", "rng",
        F.coalesce(F.sum("k").over(Window.partitionBy("model").orderBy(F.desc("rng"))
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("k_off"))
    points = (kept.join(F.broadcast(offsets), ["model", "rng"])
              .withColumn("point", (F.col("k_off") + F.row_number().over(inside)).cast("int"))
              .join(F.broadcast(totals), "model")
              .filter((F.col("P") > 0) & (F.col("N") > 0))
              .select("model", "point", F.col("score").alias("threshold"),
                      ((F.col("neg_above") + F.col("neg")) / F.col("N")).alias("fpr"),
                      ((F.col("pos_above") + F.col("pos")) / F.col("P")).alias("tpr")))
    origin = (totals.filter((F.col("P") > 0) & (F.col("N") > 0))
              .select("model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(points)


def binary_metrics(scored: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 (0 on a zero denominator) and roc_auc per model."""
    rates = rates_from_confusion(confusion_matrix(scored))
    auc = roc_auc(scored).select("model", "roc_auc")
    return rates.join(auc, "model", "left").select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc")


def class_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    cm = rates_from_confusion(confusion_matrix(scored))
    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    c0 = cm.select("model",
                   _ratio(tn, tn + fn).alias("p0"), _ratio(tn, tn + fp).alias("r0"),
                   _ratio(2 * tn, 2 * tn + fn + fp).alias("f0"), (tn + fp).alias("s0"),
                   F.col("precision").alias("p1"), F.col("recall").alias("r1"),
                   F.col("f1").alias("f1_"), (tp + fn).alias("s1"), "accuracy", rows.alias("n"))

    def weighted(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    null = F.lit(None).cast("double")
    parts = [
        (0, "No Churn", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        (1, "Churn", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        (2, "accuracy", null, null, F.col("accuracy"), F.col("n")),
        (3, "macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        (4, "weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1_"),
         F.col("n")),
    ]
    rows_ = [c0.select("model", F.lit(i).alias("i"), F.lit(name).alias("row_name"),
                       p.alias("precision"), r.alias("recall"), f.alias("f1"),
                       s.cast("long").alias("support"))
             for i, name, p, r, f, s in parts]
    return reduce(DataFrame.unionByName, rows_).orderBy("model", "i").drop("i")


def calibration(scored: DataFrame) -> DataFrame:
    """Mean predicted probability against the actual churn rate per model."""
    return (scored.groupBy("model")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_probability"),
                 F.avg("label").alias("churn_rate"))
            .withColumn("gap", F.col("mean_probability") - F.col("churn_rate")))


def model_comparison(scored: DataFrame) -> DataFrame:
    """Judge all models on the customers every model scored; rank by ROC AUC.

    auc_rank shares ranks on ties and puts NULL last; is_best marks exactly one
    model, ties going to the first name.
    """
    n_models = scored.agg(F.count_distinct("model").alias("m"))
    common = (scored.groupBy(KEY).agg(F.count_distinct("model").alias("k"))
              .crossJoin(F.broadcast(n_models))
              .filter(F.col("k") == F.col("m")).select(KEY))
    same_rows = scored.join(common, KEY, "left_semi")
    rates = rates_from_confusion(confusion_matrix(same_rows))
    auc = roc_auc(same_rows).select("model", "roc_auc")
    per_model = rates.join(auc, "model", "left").select("model", "rows", "accuracy", "f1", "roc_auc")
    # One row per model: ranking them needs no partitioning.
    order = Window.orderBy(F.desc_nulls_last("roc_auc"))
    best = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("model"))
    return (per_model
            .withColumn("auc_rank", F.rank().over(order).cast("int"))
            .withColumn("is_best", F.row_number().over(best) == 1)
            .orderBy("auc_rank", "model"))


def score_runs(risk_scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model and scoring run: subscribers scored, NULL scores, mean score and predicted churners.

    Copies of a (customer, model, run) row count once. Comparing a model's runs
    shows drift between a main run and a later re-scoring.
    """
    rows = risk_scores.dropDuplicates([KEY, "model", "run_id"])
    return (rows.groupBy("model", "run_id")
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("churn_probability").isNull()).alias("null_scores"),
                 F.avg("churn_probability").alias("mean_probability"),
                 F.count_if(F.col("churn_probability") >= threshold).alias("predicted_churners"),
                 F.min("scored_at").alias("first_scored_at"), F.max("scored_at").alias("last_scored_at"))
            .orderBy("model", "run_id"))
