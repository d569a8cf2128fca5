"""Predict the probability of a Boolean label from event features and account history.

A logistic regression scores the features. They are low-cardinality categoricals, so it is fitted
to one weighted row per observed combination, and iteration cost is independent of the event count.
Account cardinality is too high for that. Per-account counts are stored in a table instead, and
shift the prediction towards the account's own positive rate as its history grows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.events import is_anonymous
from changeflow.operators.columns import add_missing_columns
from changeflow.operators.joins import join_on_keys
from changeflow.schemas import LONG, STRING, struct_of
from changeflow.sources.scratch import materialize, materialize_with_metric

_NUM_FEATURES = 2**13
_REGULARIZATION = 1e-3
_ITERATIONS = 15

_ACCOUNT_SCHEMA = struct_of(
    {"user": STRING, "past_events": LONG, "past_positives": LONG}
)


def event_features() -> dict[str, Column]:
    """Return feature expressions derived from a single event, excluding the bot flag."""
    return {
        **{
            name: F.col(name)
            for name in ("wiki", "type", "namespace", "minor", "patrolled")
        },
        "guest": is_anonymous(),
        "growth": _magnitude(F.col("length.new").cast("double") - F.col("length.old")),
        "comment_length": _magnitude(F.octet_length("comment")),
        "comment_names_section": F.col("comment").startswith("/*"),
        "comment_has_link": F.col("comment").contains("[["),
    }


@dataclass(frozen=True)
class EventClassifier:
    """A binary classifier that is trained once and saved under ``path`` for later jobs to use.

    ``prior_events`` is the number of past events at which an account's history carries the same
    weight as the regression's prediction.
    """

    path: str
    traits: Mapping[str, Column]
    prior_events: float

    def train(self, events: DataFrame, label: Column) -> None:
        """Train on labelled events and save the model. If a class is absent, all scores are 0.5."""
        examples = events.where(label.isNotNull()).withColumn(
            "label", label.cast("int")
        )
        counts, num_classes = materialize_with_metric(
            examples.groupBy("user", "label", *self._trait_columns()).count(),
            F.array_size(F.collect_set("label")),
        )
        if num_classes < 2:
            placeholder_rows = (
                events.sparkSession.range(2).toDF("label").withColumn("count", F.lit(1))
            )
            counts = add_missing_columns(placeholder_rows, counts.schema)
        self._fit_regression(counts).save(f"{self.path}/regression")
        _aggregate_account_history(counts).write.parquet(f"{self.path}/accounts")

    def score(self, events: DataFrame, output_column: str) -> DataFrame:
        """Add the saved model's predicted probability, which is in [0, 1] and never null."""
        regression = LogisticRegressionModel.load(f"{self.path}/regression")
        predictions = regression.transform(
            self._hashed(events.select("*", *self._trait_columns()))
        )
        predictions = predictions.select(
            *events.columns, vector_to_array("probability")[1].alias(output_column)
        )

        accounts = events.sparkSession.read.schema(_ACCOUNT_SCHEMA).parquet(
            f"{self.path}/accounts"
        )
        positives = F.zeroifnull("past_positives") + self.prior_events * F.col(
            output_column
        )
        probability = positives / (F.zeroifnull("past_events") + self.prior_events)
        with_history = join_on_keys(predictions, accounts, ["user"], "left")
        return with_history.select(*events.columns, probability.alias(output_column))

    def _fit_regression(self, counts: DataFrame) -> LogisticRegressionModel:
        weighted_rows = counts.groupBy("label", *self._trait_names()).agg(
            F.sum("count").alias("weight")
        )
        # Disable standardization so rare features are regularized as strongly as common ones.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=_REGULARIZATION,
            maxIter=_ITERATIONS,
            standardization=False,
        )
        return estimator.fit(self._hashed(materialize(weighted_rows)))

    def _hashed(self, df: DataFrame) -> DataFrame:
        feature_names = self._trait_names()
        hasher = FeatureHasher(
            numFeatures=_NUM_FEATURES,
            inputCols=feature_names,
            categoricalCols=feature_names,
            outputCol="features",
        )
        return hasher.transform(df)

    def _trait_names(self) -> list[str]:
        return [f"trait_{name}" for name in self.traits]

    def _trait_columns(self) -> list[Column]:
        return [feature.alias(f"trait_{name}") for name, feature in self.traits.items()]


def _aggregate_account_history(counts: DataFrame) -> DataFrame:
    return (
        counts.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.sum("count").alias("past_events"),
            F.sum(F.col("count") * F.col("label")).alias("past_positives"),
        )
    )


def _magnitude(value: Column) -> Column:
    """Bucket a number on a signed log2 scale for use as a categorical feature."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")
