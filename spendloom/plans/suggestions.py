"""Jobs that train models on historical order lines and score the later and the unlabelled ones.

Each trains on the labelled lines ordered before ``train_before`` and scores all other lines. Scored
lines with a label form the ``test`` set, on which the job reports metrics against a constant
baseline. The model is saved in the store as ``models/<name>``, for ``score_export`` to use later.
Increase ``hash_width`` when there are far more than 30,000 distinct vendors and words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, isnull, lit, when

from spendloom.errors import DataValidationError
from spendloom.functions.text import empty_as_null
from spendloom.models import training
from spendloom.models.features import build_line_tokens
from spendloom.operators import spend
from spendloom.operators.columns import conform_to_schema
from spendloom.plans.datasets import Datasets
from spendloom.plans.defaults import TRAIN_BEFORE
from spendloom.schemas import STORED_SCHEMAS
from spendloom.session import materialize, run_concurrently, get_target_parallelism
from spendloom.sources.store import TableStore

# A label column with more distinct values than this is rejected as free text.
MAX_LABELS = 1_000


@dataclass(frozen=True)
class _Target:
    score: Callable[[PipelineModel | None, DataFrame], DataFrame]
    shown: dict[
        str, str
    ]  # maps each score column to its output name in ``score_export``
    hidden: tuple[
        str, ...
    ] = ()  # columns excluded from the features to prevent target leakage


_TARGETS = {
    "nis_line": _Target(
        training.classify, {"predicted": "predicted_nis_line"}, ("nis_line",)
    ),
    "spend_type": _Target(
        training.classify,
        {"predicted": "suggested_spend_type", "confidence": "confidence"},
    ),
    "lead_time": _Target(training.predict_duration, {"predicted": "predicted_days"}),
}


def predict_nis_line(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    hash_width: int = training.HASH_WIDTH,
) -> DataFrame:
    """Predict each line's income statement category, training on the lines that have one."""
    lines = Datasets(spark, data_dir).kept_lines.withColumn(
        "actual", empty_as_null("nis_line")
    )
    return _train_and_classify(
        "nis_line", lines, train_before, hash_width, output_dir
    ).selectExpr(
        "po_line_id",
        "row_role",
        "actual AS actual_nis_line",
        "predicted AS predicted_nis_line",
    )


def suggest_spend_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    hash_width: int = training.HASH_WIDTH,
) -> DataFrame:
    """Suggest a spend type for each line, training on mappings that users created or confirmed."""
    data = Datasets(spark, data_dir)
    confirmed_allocations = spend.build_allocations(
        data.table("po_mappings").where("NOT requires_confirmation"),
        data.table("cost_breakdown"),
        conform_to_schema(data.table("stored_lines"), STORED_SCHEMAS["po_line_items"]),
    )
    labels = confirmed_allocations.groupBy("po_line_id").agg(
        F.min("spend_type").alias("actual")
    )
    lines = data.kept_lines.join(labels, "po_line_id", "left")
    return _train_and_classify(
        "spend_type", lines, train_before, hash_width, output_dir
    ).selectExpr(
        "po_line_id",
        "row_role",
        "actual AS actual_spend_type",
        "predicted AS suggested_spend_type",
        "confidence",
    )


def predict_receipt_lead_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    hash_width: int = training.HASH_WIDTH,
) -> DataFrame:
    """Predict the days from ordering a line to its first receipt.

    The report also includes the error of the expected delivery date, for lines that have one.
    """
    data = Datasets(spark, data_dir)
    receipts = data.table("gr_postings").where("quantity > 0")
    first_receipts = receipts.groupBy("po_line_id").agg(
        F.min("posting_date").alias("received")
    )
    lead_days = datediff("received", "po_creation_date")
    lines = (
        data.kept_lines.where("po_creation_date IS NOT NULL")
        .join(first_receipts, "po_line_id", "left")
        .withColumn("actual", when(lead_days >= 0, lead_days))
        .withColumn("promised", datediff("expected_delivery_date", "po_creation_date"))
    )
    train_df, scoring_df = _split_train_score(
        "lead_time", lines, train_before, "promised"
    )
    # An exact median is safe here: memory use grows only with the number of distinct day counts.
    train_count, median = train_df.agg(count("*"), F.median("actual")).first()
    model = (
        training.train_duration_model(train_df, train_count, hash_width)
        if train_count
        else None
    )
    metrics = {
        "mean_absolute_error": F.abs(col("actual") - col("predicted")),
        "baseline_error": F.abs(col("actual") - lit(median).cast("double")),
        "promised_date_error": F.abs(col("actual") - col("promised")),
    }
    predictions = training.predict_duration(model, scoring_df)
    return _save_and_evaluate(
        "lead_time", model, predictions, metrics, output_dir
    ).selectExpr(
        "po_line_id", "row_role", "actual AS actual_days", "predicted AS predicted_days"
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
    hash_width: int = training.HASH_WIDTH,
) -> DataFrame:
    """Train and save all three models, then reload them and score every line."""
    root = TableStore(spark, output_dir).root
    for train in (predict_nis_line, suggest_spend_type, predict_receipt_lead_time):
        train(spark, data_dir, root, train_before, hash_width)
    return score_export(spark, data_dir, root)


def score_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score every in-scope line with the three saved models and write ``suggestions/all``.

    Only the PO lines export is read, and nothing is trained. A missing model is an error, unless
    its job ran and found no training data; its scores are then null.
    """
    lines = Datasets(spark, data_dir).kept_lines
    token_cols = [
        build_line_tokens(target.hidden).alias(name)
        for name, target in _TARGETS.items()
    ]
    scores = lines.select("po_line_id", *token_cols)
    with TableStore(spark, output_dir).transaction() as tx:
        for name, target in _TARGETS.items():
            is_untrained = tx.reports.get(f"models/{name}", {}).get("trained") is False
            model = (
                None
                if is_untrained
                else PipelineModel.load(tx.export_folder(f"models/{name}"))
            )
            scores = target.score(
                model, scores.withColumnRenamed(name, "tokens")
            ).select(
                *scores.drop(name).columns,
                *(
                    col(score_col).alias(output_col)
                    for score_col, output_col in target.shown.items()
                ),
            )
        return tx.write("suggestions/all", scores)


def _train_and_classify(
    name: str,
    lines: DataFrame,
    train_before: date,
    hash_width: int,
    output_dir: str | None,
) -> DataFrame:
    train_df, scoring_df = _split_train_score(name, lines, train_before)
    label_counts = dict(train_df.groupBy("actual").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise DataValidationError(
            f"{name} has over {MAX_LABELS} values, too many to be a category"
        )
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    train_count = sum(label_counts.values())
    model = (
        training.train_classifier(train_df, labels, train_count, hash_width)
        if labels
        else None
    )
    metrics = {
        "accuracy": expr("int(actual = predicted)"),
        "baseline_accuracy": (col("actual") == next(iter(labels), None)).cast("int"),
    }
    return _save_and_evaluate(
        name, model, training.classify(model, scoring_df), metrics, output_dir
    )


def _split_train_score(
    name: str, lines: DataFrame, train_before: date, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split lines with an ``actual`` label column into a training set and a scoring set."""
    role = (
        when(isnull("actual"), "unlabelled")
        .when(col("po_creation_date") < train_before, "train")
        .otherwise("test")
        .alias("row_role")
    )
    tokens = build_line_tokens(_TARGETS[name].hidden).alias("tokens")
    # Training makes many passes over these rows, so first repartition them evenly across all cores.
    repartitioned = lines.repartition(
        get_target_parallelism(lines.sparkSession), "po_line_id"
    )
    features = materialize(
        repartitioned.select("po_line_id", role, "actual", tokens, *passthrough_cols)
    )
    return features.where("row_role = 'train'"), features.where("row_role != 'train'")


def _save_and_evaluate(
    name: str,
    model: PipelineModel | None,
    predictions: DataFrame,
    metrics: dict[str, Column],
    output_dir: str | None,
) -> DataFrame:
    """Save the model and its predictions, and report each metric's mean over the test set."""
    spark = predictions.sparkSession
    observation = Observation()
    mean_exprs = [
        avg(metric).alias(metric_name) for metric_name, metric in metrics.items()
    ]
    observed = predictions.drop("tokens").observe(
        observation, count("actual").alias("test_rows"), *mean_exprs
    )
    with TableStore(spark, output_dir).transaction() as tx:
        written, _ = run_concurrently(
            spark,
            lambda: tx.write(f"suggestions/{name}", observed),
            lambda: model and tx.export(f"models/{name}", model.save),
        )
        tx.report(f"models/{name}", observation.get | {"trained": model is not None})
    return written
