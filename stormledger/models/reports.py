"""Predict whether a report will be confirmed, using only features from the report feed."""

from datetime import datetime, timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from stormledger.functions.geo import Point, grid_cell
from stormledger.functions.text import normalize_place_name
from stormledger.functions.times import epoch_micros, time_bucket, timestamp
from stormledger.ingest.reports import deduplicate_reports, parse_report_arrivals
from stormledger.models.features import fit_predict_probability, words
from stormledger.operators.keyed import with_group_totals
from stormledger.sightings.matching import match_reports
from stormledger.sources.scratch import materialize

NEIGHBOURHOOD_DEGREES = 0.5
NEIGHBOURHOOD_PERIOD = timedelta(hours=1)
FEATURE_BUCKETS = 2**12


def _with_feature_tokens(reports: DataFrame) -> DataFrame:
    """Build each report's feature tokens: remark words, observer, and the binned report count of its space-time cell."""
    bucket = time_bucket(epoch_micros(col("valid_at")), NEIGHBOURHOOD_PERIOD)
    cell = when(
        Point().is_usable(),
        xxhash64(bucket, *grid_cell(Point(), NEIGHBOURHOOD_DEGREES)),
    )
    with_cells = materialize(
        reports.withColumn("cell", coalesce(cell, xxhash64("report_id")))
    )
    with_counts = with_group_totals(
        with_cells, ["cell"], company=expr("least(ceil(log2(count(*))), 6)")
    )
    tags = {"observer": normalize_place_name("source"), "company": col("company")}
    tokens = concat(
        words("remark"),
        array(*(concat_ws("=", lit(name), tag) for name, tag in tags.items())),
    )
    return with_counts.select("report_id", "valid_at", *Point(), tokens.alias("traits"))


def predict_confirmation(
    feed: DataFrame, confirmed: DataFrame, score_from: datetime
) -> DataFrame:
    """Train on labelled reports before ``score_from``, and predict a probability for every report from then on."""
    reports = _with_feature_tokens(
        deduplicate_reports(
            parse_report_arrivals(feed), "valid_at", *Point(), "source", "remark"
        )
    )
    labels = match_reports(reports.drop("traits"), confirmed).selectExpr(
        "report_id", "event_id IS NOT NULL AS label"
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
        binary=True,
    )
    labelled = materialize(
        hashing_tf.transform(reports)
        .drop("traits", *Point())
        .join(labels, "report_id", "left")
    )
    is_before_cutoff = col("valid_at") < timestamp(score_from)
    scored = fit_predict_probability(
        labelled.filter(is_before_cutoff & isnotnull("label")),
        labelled.filter(~is_before_cutoff),
        0.1,
    )
    return scored.selectExpr("report_id", "label AS was_confirmed", "probability")
