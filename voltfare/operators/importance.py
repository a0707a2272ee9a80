"""Permutation importance of the forecasters' feature groups (Breiman, 2001)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from voltfare.config import SEED
from voltfare.feeds import ZONE_HOUR
from voltfare.operators.categories import explode_categories, with_all_categories
from voltfare.operators.features import TARGET_COLUMNS
from voltfare.operators.forecast import FEATURE_COLUMNS, FEATURE_GROUPS, Forecaster
from voltfare.operators.joins import spread
from voltfare.operators.metrics import forecast_error, rmse
from voltfare.operators.ranking import with_running_total

BASELINE_GROUP = "none"
_ERROR_METRICS = {"rmse": "volume_kwh", "utilization_rmse": "utilization_rate"}


def permutation_importance(
    test_rows: DataFrame, forecaster: Forecaster, seed: int = SEED
) -> DataFrame:
    """Compute the RMSE with each group's columns permuted jointly, and its increase over the unpermuted baseline."""
    groups = {**FEATURE_GROUPS, BASELINE_GROUP: ()}
    categories = [
        {"feature_group": name, "feature_count": len(columns)}
        for name, columns in groups.items()
    ]
    permuted_columns = {
        column: when(col("feature_group") == name, col("donor")[column]).otherwise(
            col(column)
        )
        for name, columns in groups.items()
        for column in columns
    }
    variants = (
        with_permuted_features(test_rows, seed)
        .select("*", explode_categories(categories))
        .withColumns(permuted_columns)
    )
    errors = (
        rmse(forecast_error(quantity)).alias(name)
        for name, quantity in _ERROR_METRICS.items()
    )
    scores = (
        forecaster.predict(variants)
        .groupBy("feature_group")
        .agg(count("*").alias("test_rows"), *errors)
    )

    baseline = F.max(
        when(col("feature_group") == BASELINE_GROUP, struct(*_ERROR_METRICS))
    ).over(Window.partitionBy())
    increases = {
        f"{name}_increase": col(name) - baseline[name] for name in _ERROR_METRICS
    }
    return with_all_categories(
        scores.withColumns(increases),
        categories,
        ["feature_group"],
        zeros=["test_rows"],
    )


def with_permuted_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return keys, features and targets, plus a ``donor`` struct of features from a uniform permutation of the rows.

    Rows are numbered in two independent random orders and self-joined on the row number.
    """

    def with_random_index(salt: str, *columns: str) -> DataFrame:
        sort_keys = [xxhash64(lit(seed), lit(salt), *ZONE_HOUR), *ZONE_HOUR]
        return with_running_total(
            df.select(*ZONE_HOUR, *FEATURE_COLUMNS, *columns), lit(1), sort_keys
        )

    donors = with_random_index("donor").select(
        "before", struct(*FEATURE_COLUMNS).alias("donor")
    )
    return spread(
        with_random_index("receiver", *TARGET_COLUMNS).join(donors, "before"),
        *ZONE_HOUR,
    ).drop("before")
