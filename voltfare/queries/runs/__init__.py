"""End-to-end pipeline runs that read the input tables and write results."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Settings, TariffPolicy
from voltfare.operators import pricing, scenario
from voltfare.plans import revision, runs
from voltfare.plans.learning import train_forecaster
from voltfare.plans.network import FeedNetwork
from voltfare.sources.results import TARIFFS, WHAT_IF
from voltfare.sources.scratch import new_scratch_path

LOWER_SURGE_THRESHOLD_SETTINGS = Settings(policy=TariffPolicy(surge_threshold=0.7))


def tariff_run_end_to_end(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the main pipeline (train, price, simulate), write the five result tables and return the nine metrics."""
    return runs.run_tariffs(
        FeedNetwork(spark, folder), new_scratch_path(spark, "results"), settings
    ).metrics


def baseline_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine metrics for the persistence forecast, as a baseline for the main pipeline."""
    return runs.run_baseline(
        FeedNetwork(spark, folder), new_scratch_path(spark, "results")
    )


def forecast_tariff_table(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Write each labelled zone-hour's model-based tariff and expected revenue to CSV and read them back."""
    forecasts = train_forecaster(FeedNetwork(spark, folder), settings).all_forecasts()
    return TARIFFS.write(
        pricing.price(forecasts, settings.policy), new_scratch_path(spark, "results")
    )


def holdout_what_if_table(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Simulate demand response to the model-based tariffs on the holdout set, write it to CSV and read it back."""
    tariffs = pricing.price(
        train_forecaster(FeedNetwork(spark, folder), settings).holdout_forecasts(),
        settings.policy,
    )
    return WHAT_IF.write(
        scenario.simulate_demand_response(tariffs, settings.policy, settings.response),
        new_scratch_path(spark, "results"),
    )


def repricing_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = LOWER_SURGE_THRESHOLD_SETTINGS,
) -> DataFrame:
    """Write baseline results, reprice from those files (70% surge threshold by default) and compare metrics."""
    baseline_results = runs.run_full_baseline(
        FeedNetwork(spark, folder), new_scratch_path(spark, "results")
    )
    return revision.compare_metrics(
        baseline_results,
        revision.reprice(
            baseline_results, new_scratch_path(spark, "repriced"), settings
        ),
    )
