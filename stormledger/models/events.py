"""Estimate values missing from an event's survey: significance, intensity class and damage."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, get, greatest, least, lit, log

from stormledger.functions.text import WHITESPACE_CHARS, map_lookup, sql_text
from stormledger.models.features import (
    log_features,
    split_training_and_scoring,
    fit_predict_probability,
    words,
)

PATH_AND_CASUALTIES = (
    "path_length_miles",
    "path_width_yards",
    "injuries",
    "fatalities",
)
INTENSITY_CLASSES = ("Weak", "Strong", "Violent")
WORD_BUCKETS = 1 << 16
# Most hash buckets are empty, so use a small pseudocount for additive smoothing.
WORD_SMOOTHING = 0.01
# Clamp estimates to between one cent and about ten trillion dollars, even for extreme inputs.
LOG_DAMAGE_RANGE = (-4.6, 30.0)


def significance(events: DataFrame) -> DataFrame:
    """Predict the probability that each held-out or unrated event was significant, from its path and impact."""
    inputs = array(
        *log_features([*PATH_AND_CASUALTIES, "property_damage_usd", "crop_damage_usd"])
    )
    splits = split_training_and_scoring(
        events, "true", col("rating_value") >= 2, inputs=inputs
    )
    training, scoring = (
        df.withColumn("features", array_to_vector(col("inputs"))) for df in splits
    )
    return fit_predict_probability(training, scoring, 1e-4).selectExpr(
        "event_key", "label AS is_significant", "probability"
    )


def classify_narratives(events: DataFrame) -> DataFrame:
    """Predict the intensity class of each held-out or unrated event from its narrative, using naive Bayes."""
    label = map_lookup(
        {name: index for index, name in enumerate(INTENSITY_CLASSES)},
        col("intensity_class"),
    )
    has_text = f"btrim(narrative, {sql_text(WHITESPACE_CHARS)}) != ''"
    training, scoring = split_training_and_scoring(
        events, has_text, label, narrative=col("narrative")
    )
    scoring = scoring.withColumn(
        "actual_class", get(lit(list(INTENSITY_CLASSES)), "label")
    ).drop("label")
    training, scoring = (
        df.withColumn("words", words("narrative")) for df in (training, scoring)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    )

    # The model indexes only the classes present in the training data.
    training_classes = [
        INTENSITY_CLASSES[row.label]
        for row in sorted(training.select("label").distinct().collect())
    ]
    if len(training_classes) < 2:
        return scoring.select(
            "event_key",
            "actual_class",
            lit([*training_classes, *INTENSITY_CLASSES][0]).alias("predicted_class"),
        )
    model = NaiveBayes(smoothing=WORD_SMOOTHING).fit(hashing_tf.transform(training))
    return model.transform(hashing_tf.transform(scoring)).select(
        "event_key",
        "actual_class",
        get(lit(training_classes), expr("int(prediction)")).alias("predicted_class"),
    )


def estimate_damage(events: DataFrame) -> DataFrame:
    """Estimate typical property damage for held-out events and those missing a value, by regression on log damage."""
    rating_indicators = [
        col("rating_value").eqNullSafe(value).cast("double") for value in range(6)
    ]
    inputs = array(
        *log_features(PATH_AND_CASUALTIES),
        *rating_indicators,
        expr("(year(occurred_at) - 2000) / 50"),
    )
    filter_sql = "property_damage_usd IS NULL OR property_damage_usd > 0 AND property_damage_usd < double('inf')"
    splits = split_training_and_scoring(
        events,
        filter_sql,
        log("property_damage_usd"),
        inputs=inputs,
        stored=col("property_damage_usd"),
    )
    training, scoring = (
        df.withColumn("features", array_to_vector(col("inputs"))) for df in splits
    )

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = scoring.withColumn("prediction", lit(min_label or 0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training)
            .transform(scoring.drop("label"))
        )
    lower_bound, upper_bound = map(lit, LOG_DAMAGE_RANGE)
    estimate = exp(least(greatest("prediction", lower_bound), upper_bound))
    return predictions.select(
        "event_key",
        col("stored").alias("property_damage_usd"),
        estimate.alias("estimated_damage_usd"),
    )
