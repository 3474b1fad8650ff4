"""Model jobs that read from a data directory. Each trains on its input and scores the rows not used for training."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormledger.models import events, seasons
from stormledger.models.reports import predict_confirmation
from stormledger.models.suspects import score_anomalies
from stormledger.settings import DEFAULTS, Settings, year_range
from stormledger.sources.inputs import read_input
from stormledger.warehouse.queries import stage_confirmed


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_events")


def predict_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out or unrated tornado was significant, from its path size and impact."""
    return events.significance(_events(spark, data_dir))


def rate_from_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the intensity class of each held-out or unrated tornado from its narrative."""
    return events.classify_narratives(_events(spark, data_dir))


def estimate_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate property damage for held-out tornadoes and those missing a value."""
    return events.estimate_damage(_events(spark, data_dir))


def predict_report_confirmation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    score_from: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Predict the confirmation probability of each report from ``score_from`` onward, training on earlier reports."""
    feed = read_input(spark, data_dir, "storm_reports")
    return predict_confirmation(
        feed, stage_confirmed(spark, data_dir, settings), score_from
    )


def forecast_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    last_training_year: int = 2020,
    horizon: int = 5,
) -> DataFrame:
    """Return each state's expected and actual monthly counts for the ``horizon`` years after the training years."""
    training_years = year_range(settings.first_year, last_training_year)
    forecast_years = year_range(last_training_year + 1, last_training_year + horizon)
    return seasons.build_monthly_forecast(
        _events(spark, data_dir), training_years, forecast_years
    )


def county_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties by tornado seasonality, as a data-driven alternative to the fixed regions."""
    return seasons.cluster_counties_by_season(_events(spark, data_dir))


def suspect_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all confirmed events by how anomalous their combination of rating, path, position and losses is."""
    return score_anomalies(_events(spark, data_dir))
