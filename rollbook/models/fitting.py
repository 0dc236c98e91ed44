"""Fitting linear models with MLlib and turning them into SQL expressions.

Features and labels are SQL expressions too. Scoring is thus ordinary generated code over the same
columns that the model was trained on, with no vectors and no user-defined function.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from rollbook.functions.expressions import literal, aliased_columns
from rollbook.sources.storage import materialize_with_metrics

# The pull of coefficients towards zero is worth this many examples, so it fades as data grows. The
# floor keeps the optimiser fast when features are correlated.
_PRIOR_EXAMPLES = 20
_MIN_PENALTY = 1e-3


def weekday_features(day: str = "school_date") -> dict[str, str]:
    """Indicators of the weekday, against Wednesday as the base."""
    weekdays = {"monday": 0, "tuesday": 1, "thursday": 3, "friday": 4}
    return {
        f"is_{name}": f"weekday({day}) = {index}" for name, index in weekdays.items()
    }


def log_odds(events: str, trials: str) -> str:
    """The log-odds of a rare event, steadied as if it had also occurred once in ten more trials."""
    return f"ln((coalesce({events}, 0) + 1) / (coalesce({trials} - {events}, 0) + 9))"


def fit_logistic_regression(
    training: DataFrame, features: Mapping[str, str], outcome: str
) -> str:
    """The probability of a boolean ``outcome`` by ridge logistic regression.

    Equal examples are merged into one with a weight. Features made from counts of days take only so
    many values, so the optimiser's passes stop growing with the number of students. Without
    examples of both outcomes there is nothing to separate, and the result is their smoothed share.
    """
    examples, rows, positives = materialize_with_metrics(
        _select_as_doubles(training, **features, label=outcome)
        .groupBy(*features, "label")
        .agg(*aliased_columns(weight="count(*)")),
        "coalesce(sum(weight), 0)",
        "coalesce(sum(if(label = 1, weight, 0)), 0)",
    )
    if positives in (0, rows):
        return literal((positives + 1) / (rows + 2))
    penalty = max(_PRIOR_EXAMPLES / rows, _MIN_PENALTY)
    regression = LogisticRegression(regParam=penalty, tol=1e-4, weightCol="weight")
    model = regression.fit(_assemble_features(examples, features))
    return f"(1 / (1 + exp(-{_linear_predictor_sql(model, features)})))"


def fit_ridge_regression(
    training: DataFrame,
    features: Mapping[str, str],
    target: str,
    weight: str,
    penalty: float,
) -> str:
    """The expected ``target`` by weighted ridge regression; 0 without training rows."""
    if training.isEmpty():
        return literal(0.0)
    examples = _select_as_doubles(training, **features, label=target, weight=weight)
    regression = LinearRegression(regParam=penalty, solver="normal", weightCol="weight")
    return _linear_predictor_sql(
        regression.fit(_assemble_features(examples, features)), features
    )


def _select_as_doubles(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.select(
        aliased_columns(**{name: f"double({sql})" for name, sql in columns.items()})
    )


def _assemble_features(examples: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )


def _linear_predictor_sql(
    model: LogisticRegressionModel | LinearRegressionModel, features: Mapping[str, str]
) -> str:
    weighted = zip(
        model.coefficients.toArray().tolist(), features.values(), strict=True
    )
    terms = [
        literal(model.intercept),
        *(f"{literal(w)} * double({sql})" for w, sql in weighted),
    ]
    return f"({' + '.join(terms)})"
