"""Linear models that use feature hashing to bound model size without dropping tokens.

Tokens are hashed into ``hash_width`` buckets regardless of the number of tokens or labels;
colliding tokens share weights. A model that would be too large raises an error instead of having
its width reduced.

Training examples have the columns ``tokens`` and ``actual``. Inference needs only ``tokens``.
If there was no training data, the model is None and its predictions are null.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, log1p, unwrap_udt

from spendloom.errors import DataValidationError

HASH_WIDTH = 2**15
# The optimiser holds about 30 copies of the weights; this limit keeps them within 1 GB.
MAX_WEIGHTS = 2**22
# Each iteration is a full pass over the data; held-out accuracy plateaus after about 12.
_MAX_ITERATIONS = 15


def train_classifier(
    examples: DataFrame,
    labels: Sequence[str],
    num_examples: int,
    hash_width: int = HASH_WIDTH,
) -> PipelineModel:
    """Train a multinomial logistic regression that predicts one of ``labels``."""
    hasher = _build_hashing_tf(hash_width, len(labels))
    indexer = StringIndexerModel.from_labels(list(labels), "actual", "label")
    model = LogisticRegression(
        family="multinomial",
        maxIter=_MAX_ITERATIONS,
        regParam=3 / num_examples,
        standardization=False,
    ).fit(indexer.transform(hasher.transform(examples)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(labels)
    )
    return PipelineModel([hasher, model, label_decoder])


def classify(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` label, and the model's ``confidence`` in it from 0 to 1."""
    if model is None:
        return rows.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    hasher, classifier, label_decoder = model.stages
    labels = label_decoder.getLabels()

    def predict(margins: np.ndarray) -> dict[str, pa.Array]:
        # A single-label model has an infinite margin.
        margins = np.nan_to_num(margins)
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        predicted = pa.array(labels).take(margins.argmax(axis=1))
        return {
            "predicted": predicted,
            "confidence": pa.array(1 / exp_margins.sum(axis=1)),
        }

    weights = np.vstack(
        (classifier.coefficientMatrix.toArray().T, classifier.interceptVector.toArray())
    )
    return _with_predictions(
        rows, hasher, weights, predict, "predicted string, confidence double"
    )


def train_duration_model(
    examples: DataFrame, num_examples: int, hash_width: int = HASH_WIDTH
) -> PipelineModel:
    """Train a linear regression on the log-transformed ``actual`` duration in days.

    Vendor and product effects are multiplicative, and the mean in log space approximates the
    median, which minimises absolute error.
    """
    hasher = _build_hashing_tf(hash_width, outputs=1)
    model = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        regParam=3 / num_examples,
        standardization=False,
    ).fit(hasher.transform(examples).withColumn("label", log1p("actual")))
    return PipelineModel([hasher, model])


def predict_duration(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` number of days."""
    if model is None:
        return rows.selectExpr("*", "double(NULL) AS predicted")
    hasher, regressor = model.stages

    def predict(margins: np.ndarray) -> dict[str, pa.Array]:
        return {
            "predicted": pa.array(np.nan_to_num(np.expm1(margins[:, 0])).clip(min=0))
        }

    weights = np.append(regressor.coefficients.toArray(), regressor.intercept)[:, None]
    return _with_predictions(rows, hasher, weights, predict, "predicted double")


def _build_hashing_tf(hash_width: int, outputs: int) -> HashingTF:
    if hash_width * outputs > MAX_WEIGHTS:
        raise DataValidationError(
            f"a model of {outputs} labels and {hash_width} cells is too large;"
            f" lower hash_width to {MAX_WEIGHTS // outputs} or less"
        )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=hash_width, binary=True
    )


def _with_predictions(
    rows: DataFrame,
    hasher: HashingTF,
    weights: np.ndarray,
    predict_fn: Callable[[np.ndarray], dict[str, pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Add the columns that ``predict_fn`` computes from the margins.

    The last row of ``weights`` is the intercept. Spark ML would scan all of a sparse model's
    weights for every row, so this looks up only the weights of each row's active features.
    """
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf(output_schema)
    def score(features: pa.Array) -> pa.Array:
        row_ids = features.value_parent_indices().to_numpy()
        feature_ids = features.flatten().to_numpy()
        margins = [
            np.bincount(row_ids, w[feature_ids], len(features)) + w[-1]
            for w in broadcast_weights.value.T
        ]
        return pa.record_batch(predict_fn(np.stack(margins, axis=1))).to_struct_array()

    scores = score(unwrap_udt("features")["indices"]).alias("scores")
    return (
        hasher.transform(rows)
        .select(*rows.columns, scores)
        .select(*rows.columns, "scores.*")
    )
