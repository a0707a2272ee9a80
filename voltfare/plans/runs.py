"""The tariff pipeline: read a network's inputs and write five result tables.

Each table is overwritten and metrics are written last, so an interrupted run can safely be restarted.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Settings
from voltfare.feeds import DURATION, MEASURES
from voltfare.operators import features, metrics, naive, pricing, reports, scenario
from voltfare.operators.exports import FOLDER_KEYS
from voltfare.operators.holdout import held_out_rows, with_split
from voltfare.operators.joins import broadcast_if_small
from voltfare.plans import panel
from voltfare.plans.learning import train_forecaster
from voltfare.plans.network import Network
from voltfare.session import run_together
from voltfare.sources.results import (
    HOURLY_FEATURES,
    METRICS,
    RESULT_TABLES,
    TARIFFS,
    WHAT_IF,
    ZONE_INDICES,
)
from voltfare.sources.scratch import cached, temporary_tables


@dataclass(frozen=True)
class RunResults:
    """The five result tables of a completed run, as DataFrames backed by the output files."""

    hourly_features: DataFrame
    zone_indices: DataFrame
    tariffs: DataFrame
    what_if: DataFrame
    metrics: DataFrame

    @property
    def scope(self) -> tuple[str, ...]:
        """The key columns that identify each network; empty for a single-network run."""
        return tuple(key for key in FOLDER_KEYS if key in self.metrics.columns)


def read_results(
    spark: SparkSession, folder: str, scope: Sequence[str] = ()
) -> RunResults:
    """Read a run's result tables. Raise ``InputError`` if one is missing."""
    return RunResults(
        **{table.name: table.read(spark, folder, scope) for table in RESULT_TABLES}
    )


def read_results_with_inferred_scope(spark: SparkSession, folder: str) -> RunResults:
    """Read a run's result tables, including the district keys if they are partitioned by district."""
    unscoped_results = read_results(spark, folder)
    discovered_columns = spark.read.text(f"{folder}/{METRICS.name}").columns
    return (
        read_results(spark, folder, FOLDER_KEYS)
        if set(FOLDER_KEYS) <= set(discovered_columns)
        else unscoped_results
    )


def read_district_results(
    spark: SparkSession, folder: str, folder_id: int
) -> RunResults:
    """Read one district's results from a multi-district run."""
    tables = vars(read_results(spark, folder, FOLDER_KEYS))
    return RunResults(
        **{
            name: rows.filter(rows.folder_id == folder_id).drop(*FOLDER_KEYS)
            for name, rows in tables.items()
        }
    )


def run_tariffs(
    network: Network, output: str, settings: Settings = Settings()
) -> RunResults:
    """Train once, price every zone-hour from the model forecasts, and evaluate the tariffs on the holdout set."""
    scope = network.scope
    with temporary_tables(network.spark):
        training_result = train_forecaster(network, settings)
        write_features = partial(
            _write_features,
            training_result.rows,
            training_result.panel.zones,
            output,
            scope,
        )
        forecasts, feature_tables = run_together(
            network.spark, [training_result.all_forecasts, write_features]
        )
        return RunResults(
            *feature_tables, *_write_tariffs(forecasts, output, settings, scope)
        )


def compute_baseline_tariffs(
    network: Network, settings: Settings = Settings()
) -> DataFrame:
    """Price every labelled zone-hour from the persistence forecast, without writing result tables."""
    labelled = panel.label(panel.build_zone_load(network, settings), network.scope)
    return pricing.price(naive.persistence_forecast(labelled), settings.policy)


def run_baseline(
    network: Network, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write tariffs, what-if rows and metrics for the persistence forecast, and return the metrics.

    This is the baseline for ``run_tariffs``. It requires neither station nor session data.
    """
    scope = network.scope
    with (
        temporary_tables(network.spark),
        _cache_labelled_split(
            panel.build_zone_load(network, settings), settings, scope
        ) as rows,
    ):
        *_, metrics_df = _write_tariffs(
            naive.persistence_forecast(rows), output, settings, scope
        )
        return metrics_df


def run_full_baseline(
    network: Network, output: str, settings: Settings = Settings()
) -> RunResults:
    """Like ``run_baseline``, but also write the hourly features and zone indices that the reporting job needs."""
    scope = network.scope
    with temporary_tables(network.spark), ExitStack() as stack:

        def build_activity() -> DataFrame:
            cache_context = _cache_labelled_split(
                panel.build_zone_load(network, settings, MEASURES), settings, scope
            )
            return panel.with_queueing_and_revenue(
                stack.enter_context(cache_context), settings
            )

        rows, zones = run_together(
            network.spark,
            [build_activity, partial(panel.describe_zones, network, settings)],
        )
        zones = broadcast_if_small(zones)
        clustered = features.with_zone_columns(rows, zones, ["spatial_cluster"], scope)
        feature_tables = _write_features(clustered, zones, output, scope)
        return RunResults(
            *feature_tables,
            *_write_tariffs(naive.persistence_forecast(rows), output, settings, scope),
        )


@contextmanager
def _cache_labelled_split(
    load: DataFrame, settings: Settings, scope: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield labelled rows with their train/test split, cached in output sort order until the context exits.

    Labelling sorts the rows within range partitions by zone. Unlike a Parquet table, a cache preserves that ordering
    and exposes it to the planner, so a network's tables are written without another shuffle. The cache is disk-only
    to leave memory for task execution.
    """
    # Round the input file count up to a multiple of the core count, so every wave of tasks uses all cores.
    num_cores = load.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(math.ceil(len(load.inputFiles()) / num_cores), 1)
    labelled = panel.label(
        load.repartitionByRange(num_partitions, *scope, "grid"), scope
    )
    with cached(
        labelled.drop(DURATION.measure, "target_hour_start"), StorageLevel.DISK_ONLY
    ) as rows:
        yield with_split(rows, settings.holdout, scope)


def _write_features(
    rows: DataFrame, zones: DataFrame, output: str, scope: Sequence[str]
) -> list[DataFrame]:
    """Write hourly features and zone indices, and return the reloaded tables."""
    writes = [
        partial(HOURLY_FEATURES.write, rows, output, scope),
        partial(
            ZONE_INDICES.write, reports.zone_indices(rows, zones, scope), output, scope
        ),
    ]
    return run_together(rows.sparkSession, writes)


def _write_tariffs(
    forecasts: DataFrame, output: str, settings: Settings, scope: Sequence[str]
) -> list[DataFrame]:
    """Write tariffs and what-if rows, then the metrics, and return all three reloaded tables.

    Metrics are computed from the written rows, so they always match the output.
    """
    tariffs = pricing.price(forecasts, settings.policy)
    what_if = scenario.simulate_demand_response(
        held_out_rows(tariffs), settings.policy, settings.response
    )
    writes = [
        partial(TARIFFS.write, tariffs, output, scope),
        partial(WHAT_IF.write, what_if, output, scope),
    ]
    tariffs, what_if = run_together(forecasts.sparkSession, writes)
    return [
        tariffs,
        what_if,
        METRICS.write(
            metrics.run_metrics(what_if, settings.policy, scope), output, scope
        ),
    ]
