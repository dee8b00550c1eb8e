"""Support ticket classification based on the description text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame

from tillworks.functions.conditions import all_not_null

WORD = r"[\p{L}\p{N}]+"


def fit_category_model(
    tickets: DataFrame, *, num_features: int = 2**16
) -> PipelineModel:
    """Fit a Naive Bayes classifier on the full descriptions of labelled tickets from ``deduplicate_tickets``.

    Term frequencies are binary, so one very long description cannot dominate the model.
    """
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            RegexTokenizer(
                inputCol="description", outputCol="words", pattern=WORD, gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            # Most hash buckets are empty, so add-one smoothing would overwhelm the counts of minority classes.
            NaiveBayes(smoothing=0.01),
        ]
    ).fit(_fill_null_descriptions(tickets.where(all_not_null("category"))))
    indexer, *scoring_stages = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([*scoring_stages, label_decoder])


def predict_categories(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_category``. Tickets with no tokens are assigned the most frequent category."""
    return model.transform(_fill_null_descriptions(tickets)).select(
        *tickets.columns, "predicted_category"
    )


def _fill_null_descriptions(tickets: DataFrame) -> DataFrame:
    return tickets.fillna("", subset="description")
