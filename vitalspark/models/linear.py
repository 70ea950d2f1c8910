"""Linear and logistic models, fitted by MLlib and applied as a plain SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal

# Minimal L2 regularisation to keep the weights finite with collinear features or perfectly separable classes.
_RIDGE_PENALTY = 1e-4


class LinearFit(NamedTuple):
    """A fitted model as a SQL expression over its features, with the mean training label."""

    prediction: str
    base_rate: float


def fit(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    *,
    logistic: bool,
    fallback: float,
) -> LinearFit:
    """Fit a model that predicts ``label``, or its probability if ``logistic``.

    Without examples the prediction is the constant ``fallback``; if all labels are equal, it is that label.
    """
    labelled_df = examples.selectExpr(f"double({label}) AS label", *features)
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    training_df = training_df.select("label", "features").persist()
    try:
        mean_label = f"coalesce(avg(label), {double_literal(fallback)})"
        base_rate, labels_vary = training_df.selectExpr(
            mean_label, "min(label) < max(label)"
        ).first()
        if not labels_vary:
            return LinearFit(double_literal(base_rate), base_rate)
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-2
        ).fit(training_df)
    finally:
        training_df.unpersist()
    terms = (
        f"{double_literal(weight)} * {name}"
        for weight, name in zip(model.coefficients, features, strict=True)
    )
    score = " + ".join([double_literal(model.intercept), *terms])
    return LinearFit(
        f"(1 / (1 + exp(-({score}))))" if logistic else f"({score})", base_rate
    )
