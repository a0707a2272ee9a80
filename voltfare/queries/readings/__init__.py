"""Queries for validation, hourly resampling and imputation of the reading feeds."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import FeatureRules, Settings
from voltfare.feeds import FEEDS, MEASURES, VOLUME, ZONE_HOUR
from voltfare.operators import impute, quality, resample, sketches
from voltfare.operators.fill_errors import leave_one_out_errors
from voltfare.plans.network import FeedNetwork
from voltfare.plans.panel import impute_measures
from voltfare.plans.validation import validate_readings
from voltfare.sources.scratch import materialize, new_scratch_path


def reading_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's rows that will be dropped, imputed, double-counted or late, and quarantine undated rows."""
    return validate_readings(
        FeedNetwork(spark, folder), new_scratch_path(spark, "validation")
    )


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return outages per feed and zone: the hours that a run would impute or skip."""
    return quality.outages(
        resample.observed_measures(FeedNetwork(spark, folder).dated_readings(*FEEDS))
    )


def hourly_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return energy, charging duration, occupied piles and price per zone-hour, before imputation."""
    return FeedNetwork(spark, folder).hourly


def temporal_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward- and backward-fill the hourly measures within each zone, and count the filled cells."""
    filled_df = impute.fill_forward_backward(
        impute.track_sources(hourly_measures(spark, folder))
    )
    return filled_df.select(
        *ZONE_HOUR, *MEASURES, impute.filled_cells().alias("filled_cells")
    )


def imputed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Apply temporal, neighbour and median imputation to the hourly measures, recording each value's source."""
    network = FeedNetwork(spark, folder)
    return impute_measures(impute.track_sources(network.hourly), network)


def cascading_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the hourly measures, propagating imputed values through chains of adjacent zones with no data."""
    network = FeedNetwork(spark, folder)
    return impute_measures(
        network.hourly, network, Settings(features=FeatureRules(cascade_fill=True))
    )


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute leave-one-out errors for temporal, neighbour and median imputation on the observed values."""
    network = FeedNetwork(spark, folder)
    observed_df = materialize(
        resample.observed_measures(network.dated_readings(*FEEDS)), "observed"
    )
    return leave_one_out_errors(observed_df, network.edges)


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each measure's fallback median in a single pass and count the cells that would need it."""
    return sketches.estimate_fill_medians(
        impute.fill_forward_backward(hourly_measures(spark, folder))
    )
