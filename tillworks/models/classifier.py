"""Logistic regression over named feature columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import single_row_frame, union_by_name
from tillworks.core.scratch import materialize_observed

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200


def fit_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    *,
    penalty: float = 0.003,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col``, logging a warning if it reaches ``max_iterations``.

    Any class missing from the training data gets one all-zero example, so a model can still be fitted.
    """
    training, metrics = materialize_observed(
        examples.select(*feature_cols, F.col(label_col).cast("bigint").alias("label")),
        labels=F.collect_set("label"),
    )
    if missing_labels := sorted({0, 1} - set(metrics["labels"])):
        training = union_by_name(
            [
                training,
                single_row_frame(
                    examples.sparkSession,
                    F.explode(F.lit(missing_labels)).alias("label"),
                ),
            ]
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        regParam=penalty, maxIter=max_iterations, tol=1e-4, family="binomial"
    )
    model = regression.fit(assembler.transform(training.fillna(0)))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The model of %s had not converged after %d iterations",
            label_col,
            max_iterations,
        )
    return PipelineModel([assembler, model])


def predict_probability(model: PipelineModel) -> Column:
    """Return a ``fit_classifier`` model's positive-class probability as a column expression, without ML vectors."""
    assembler, regression = model.stages
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(assembler.getInputCols(), regression.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(regression.intercept))))
