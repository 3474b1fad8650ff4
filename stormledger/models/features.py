"""Shared feature engineering and the training/scoring split used by the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, regexp_extract_all

from stormledger.functions.events import IS_DATED_CONFIRMED, local_year
from stormledger.functions.numbers import positive_or_null
from stormledger.operators.keyed import rows_with_unique_key
from stormledger.sources.scratch import materialize

# Hold out whole years to avoid leakage: segments of one tornado, and tornadoes on the same day, are correlated.
HOLDOUT_INTERVAL = 5


def split_training_and_scoring(
    events: DataFrame, filter_sql: str, label: Column, **inputs: Column
) -> tuple[DataFrame, DataFrame]:
    """Split dated, confirmed events with a unique key into labelled rows from the training years and all other rows."""
    is_eligible = expr(f"{IS_DATED_CONFIRMED} AND ({filter_sql})")
    is_training = label.isNotNull() & (local_year() % HOLDOUT_INTERVAL != 0)
    df = materialize(
        rows_with_unique_key(
            events, "event_key", is_eligible, label=label, trains=is_training, **inputs
        )
    )
    return df.filter("trains"), df.filter("NOT trains")


def log_features(columns: Sequence[str]) -> list[Column]:
    """Return two features per column: its logarithm, and an indicator for missing, zero or negative values."""
    logarithms = [F.log(positive_or_null(column)) for column in columns]
    return [
        feature
        for log in logarithms
        for feature in (coalesce(log, lit(0.0)), log.isNull().cast("double"))
    ]


def words(text_column: str) -> Column:
    """Tokenize a text column into lowercase words. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text_column, lit(""))), lit(r"\p{L}+"), 0)


def fit_predict_probability(
    training: DataFrame, scoring: DataFrame, regularization: float
) -> DataFrame:
    """Fit a logistic regression of the boolean ``label`` on ``features``, and add its ``probability`` to ``scoring``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    n_rows, n_positives = training.selectExpr("count(*)", "count_if(label)").first()
    if n_positives in (0, n_rows):
        return scoring.withColumn("probability", lit((n_positives + 1) / (n_rows + 2)))
    regression = LogisticRegression(
        labelCol="outcome", regParam=regularization, tol=1e-4
    )
    scored = regression.fit(
        training.selectExpr("features", "double(label) AS outcome")
    ).transform(scoring)
    return scored.select(
        *scoring.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
