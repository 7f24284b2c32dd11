"""Ensemble jobs over saved holdout predictions of the eight trained models.

The saved outputs hold one row per (scored row, model) with label, prediction and score.
Alignment is a single grouped aggregate per row id; votes and metrics are column arithmetic
and one grouped count, so nothing scales with more than one shuffle of the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.operators import evaluate
from aloft.plans import flightdata as fd
from aloft.sources.tables import stage_path, write_stage

# The four model families, each also trained on undersampled rows.
FULL_DATA_MODELS = ["logistic", "forest", "gbt", "mlp"]
MODELS = FULL_DATA_MODELS + [f"{m}_undersampled" for m in FULL_DATA_MODELS]

PRED = [f"pred_{m}" for m in MODELS]
PRED_FULL = [f"pred_{m}" for m in FULL_DATA_MODELS]

# Voting rules: name -> (subset, rule, prediction columns).
VOTES = {
    "majority_all": ("all", "majority", PRED),
    "any_all": ("all", "any", PRED),
    "majority_full": ("full_data", "majority", PRED_FULL),
    "any_full": ("full_data", "any", PRED_FULL),
}


def model_outputs(spark: SparkSession, root: str) -> DataFrame:
    return fd.read(spark, root, "model_outputs")


def align_predictions_from(outputs: DataFrame) -> DataFrame:
    return evaluate.align_predictions(outputs, MODELS).select("row_id", "label", *PRED)


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One row per holdout row predicted by all eight models, predictions side by side."""
    return align_predictions_from(model_outputs(spark, root))


def with_votes(aligned: DataFrame) -> DataFrame:
    out = aligned.withColumns({"votes_all": evaluate.vote_count(PRED), "votes_full": evaluate.vote_count(PRED_FULL)})
    return out.withColumns({name: evaluate.vote(cols, rule) for name, (_, rule, cols) in VOTES.items()})


def vote_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Majority and any votes over all eight models and over the four full-data models."""
    votes = with_votes(align_predictions(spark, root))
    return votes.select("row_id", "label", "votes_all", "votes_full", *VOTES)


def vote_metrics(voted: DataFrame) -> DataFrame:
    """(subset, rule, n_rows, tp, fp, fn, precision, recall, f05) of each voting rule."""
    rules = F.array(*[
        F.struct(F.lit(subset).alias("subset"), F.lit(rule).alias("rule"), F.col(name).alias("prediction"))
        for name, (subset, rule, _) in VOTES.items()
    ])
    long = voted.select("label", F.inline(rules))
    m = evaluate.classification_metrics(long, "label", "prediction", by=["subset", "rule"])
    return m.select("subset", "rule", "n_rows", "tp", "fp", "fn", "precision", "recall", "f05")


def ensemble_job(spark: SparkSession, root: str) -> DataFrame:
    """Align the saved predictions, vote, write the aligned table with its votes, and score
    each voting rule by F0.5 on class 1."""
    voted = with_votes(align_predictions(spark, root))
    written = write_stage(voted, stage_path(spark, root, "ensemble_votes"))
    return vote_metrics(written)


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = model_outputs(spark, root).dropDuplicates()
    return evaluate.confusion(rows, by=["model"])


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = model_outputs(spark, root).dropDuplicates().where(F.col("prediction").isNotNull())
    m = evaluate.classification_metrics(rows, by=["model"])
    return m.select("model", "tp", "fp", "fn", "tn", "precision", "recall", "f05")


def experiment_table(spark: SparkSession, root: str) -> DataFrame:
    """Every model and voting rule scored on the same aligned holdout rows."""
    voted = with_votes(align_predictions(spark, root))
    names = MODELS + list(VOTES)
    cols = PRED + list(VOTES)
    long = voted.select("label", F.inline(F.array(*[
        F.struct(F.lit(n).alias("experiment"), F.col(c).alias("prediction")) for n, c in zip(names, cols)
    ])))
    m = evaluate.classification_metrics(long, "label", "prediction", by=["experiment"])
    return m.select("experiment", "n_rows", "precision", "recall", "f05")


def decision_thresholds_from(outputs: DataFrame) -> DataFrame:
    """For each model the probability threshold with the best F0.5 on class 1, and what it yields.

    Every probability that occurs is a candidate. Counts above a candidate are running sums over
    distinct probabilities: within a thousandth of the probability range, plus the totals of all
    higher thousandths. No task hence sees all rows of a model.
    """
    once = outputs.where(F.col("probability").isNotNull() & ~F.isnan("probability")).groupBy("model", "row_id").agg(
        F.max("label").alias("label"), F.max("probability").alias("probability"))
    counts = once.groupBy("model", (F.col("probability") + F.lit(0.0)).alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("late"), F.count(F.lit(1)).alias("n")
    ).withColumn("part", F.floor(F.col("threshold") * 1000))
    parts = counts.groupBy("model", "part").agg(F.sum("late").alias("late"), F.sum("n").alias("n"))
    higher = Window.partitionBy("model").orderBy(F.desc("part"))
    everything = Window.partitionBy("model")
    parts = parts.select(
        "model", "part", (F.sum("late").over(higher) - F.col("late")).alias("late_above"),
        (F.sum("n").over(higher) - F.col("n")).alias("n_above"),
        F.sum("late").over(everything).alias("all_late"), F.sum("n").over(everything).alias("n_rows"))
    inside = Window.partitionBy("model", "part").orderBy(F.desc("threshold"))
    tp = F.sum("late").over(inside) + F.col("late_above")
    tried = counts.join(parts, ["model", "part"]).select(
        "model", "threshold", "n_rows", tp.alias("tp"),
        (F.sum("n").over(inside) + F.col("n_above") - tp).alias("fp"), (F.col("all_late") - tp).alias("fn"))
    f05 = F.coalesce(F.try_divide(5 * F.col("tp"), 5 * F.col("tp") + 4 * F.col("fp") + F.col("fn")), F.lit(0.0))
    best = tried.withColumn("f05", f05).groupBy("model").agg(
        F.max(F.struct("f05", "threshold", "n_rows", "tp", "fp", "fn")).alias("b")).select("model", "b.*")
    share = lambda other: F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col(other)), F.lit(0.0))
    return best.select("model", "threshold", "n_rows", "tp", "fp", "fn",
                       share("fp").alias("precision"), share("fn").alias("recall"), "f05")


def decision_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return decision_thresholds_from(model_outputs(spark, root))
