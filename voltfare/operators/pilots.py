"""Dynamic pricing experiments: treatment assignment, start date detection and effect estimation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    date_add,
    dense_rank,
    desc,
    explode,
    floor,
    hour,
    lag,
    lead,
    lit,
    ln,
    percentile,
    pmod,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from voltfare.config import SEED, FeatureRules
from voltfare.functions.numeric import clip, coalesce_zero
from voltfare.operators import features
from voltfare.operators.impact import zone_classes
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import materialize

PILOT, CONTROL, USED = "pilot", "control", "used"
OUTCOMES = ("log_energy", "peak_utilization")
# An hourly price deviates if it differs from the daily median by more than this fraction, plus a rounding tolerance.
MIN_PRICE_SWING = 0.05
ROUNDING_TOLERANCE = 1e-9
MIN_DAYS_BEFORE = 2
# The 97.5th percentile of the normal distribution.
Z_95 = 1.959964
# There are two outcomes and four strata per calendar day, so aggregates on these keys are safe to broadcast.
_CELL_KEYS = ["outcome", "stratum", "day"]


def assign_pilot_arms(
    portfolio: DataFrame, zones: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each fixed-price zone a ``pair_no`` and an ``arm`` (pilot or control) for a matched-pair experiment.

    Zones are stratified by district type and charger class, then paired in order of utilization. A seeded hash selects
    the pilot in each pair. An unpaired zone gets its own pair number and is randomized independently.
    """
    fixed_price_zones = zones.filter(col("dynamic_pricing") == 0).withColumns(
        zone_classes()
    )
    stratum_cols = list(zone_classes())
    candidates = portfolio.join(fixed_price_zones, "grid").select(
        "grid", *stratum_cols, "avg_utilization_rate"
    )
    sort_keys = [F.round("avg_utilization_rate", 6), "grid"]
    ranked = with_running_total(
        materialize(candidates, "candidates"), lit(1), sort_keys, stratum_cols
    )
    paired = ranked.withColumn("pair_no", floor(col("before") / 2) + 1)
    pilot_index = pmod(xxhash64(lit(seed), *stratum_cols, "pair_no"), 2)
    return paired.withColumn(
        "arm", when(col("before") % 2 == pilot_index, PILOT).otherwise(CONTROL)
    ).drop("before")


def pilot_roles(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``grid, start_date, role`` for each zone, inferred from its price history.

    Dynamic pricing starts on the first date with a price deviation that recurs at the same hour on the next date with
    prices. This detects short daily surcharges and ignores one-off spikes. A zone flagged for dynamic pricing is a
    ``pilot``, unless it has no detected start (``no_start``) or too short a pre-period (``no_before``). Any other zone
    is a ``control``, unless a start is detected (``unflagged_start``) or its flag is ``unknown``.
    """
    price = col("historical_price_multiplier")
    day = col("day")
    priced = hourly.filter(price > 0).select(
        "grid", "hour_start", price, col("hour_start").cast("date").alias("day")
    )
    priced = priced.withColumn(
        "day_no", dense_rank().over(Window.partitionBy("grid").orderBy("day"))
    )
    priced = priced.withColumn(
        "usual", percentile(price, 0.5).over(Window.partitionBy("grid", "day"))
    )
    deviations = priced.filter(
        F.abs(price - col("usual"))
        > MIN_PRICE_SWING * col("usual") + ROUNDING_TOLERANCE
    )
    next_deviation_day = lead("day_no").over(
        Window.partitionBy("grid", hour("hour_start")).orderBy("day")
    )
    recurring = deviations.withColumn("again", next_deviation_day).filter(
        col("again") == col("day_no") + 1
    )
    start_dates = recurring.groupBy("grid").agg(
        F.min(day).alias("start_date"), (F.min("day_no") - 1).alias("days_before")
    )

    flag = col("dynamic_pricing")
    has_no_start = col("start_date").isNull()
    flagged_role = (
        when(has_no_start, "no_start")
        .when(col("days_before") < MIN_DAYS_BEFORE, "no_before")
        .otherwise(PILOT)
    )
    unflagged_role = when(has_no_start, CONTROL).otherwise("unflagged_start")
    role = (
        when(flag == 1, flagged_role)
        .when(flag == 0, unflagged_role)
        .otherwise("unknown")
    )
    return zones.join(start_dates, "grid", "left").select(
        "grid", "start_date", role.alias("role")
    )


def pilot_usage(
    observed: DataFrame, zones: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return ``grid, outcome, start_date, usage`` for each zone flagged for dynamic pricing.

    ``usage`` is ``used`` or an exclusion reason: one from ``pilot_roles``, ``no_readings`` if the outcome is missing
    before or after the start date, or ``no_control`` if there is no matching control.
    """
    return _prepare_study(observed, zones, rules)[1]


def pilot_effects(
    observed: DataFrame, zones: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Estimate the effect of a staggered dynamic pricing rollout, per start date (``cohort``) and overall ('all').

    Uses difference-in-differences: each pilot zone's pre/post change is compared with the change around the same
    date in fixed-price zones of the same district type and charger class. Treated zones never serve as controls,
    which avoids bias from staggered adoption (Callaway and Sant'Anna, 2021). Excluded zones are counted in
    'excluded: <reason>' cohorts with a null effect, so those cohorts and 'all' sum to the number of zones flagged
    for dynamic pricing.

    The outcomes are ``log_energy``, where 0.05 is roughly a 5% increase, and ``peak_utilization``. The standard error
    assumes independent zones and accounts for controls shared between cohorts. The confidence interval is at 95%.
    Both are null for a single-zone cohort.
    """
    matched, usage = _prepare_study(observed, zones, rules)
    is_pilot = col("is_pilot")
    change = col("change")
    matched = matched.withColumn(
        "cohort", explode(array(col("day").cast("string"), lit("all")))
    )
    weight = when(is_pilot, 1.0).otherwise(col("pilots_per_control"))
    per_zone = matched.groupBy("outcome", "cohort", "grid", "is_pilot").agg(
        F.sum(weight * (change - col("expected"))).alias("gap")
    )

    diff = col("gap")
    n_pilots = count_if(is_pilot)
    variance = (
        var_samp(when(is_pilot, diff)) / n_pilots
        + F.sum(when(~is_pilot, diff * diff)) / n_pilots / n_pilots
    )
    effects = per_zone.groupBy("outcome", "cohort").agg(
        n_pilots.alias("pilot_zones"),
        count_if(~is_pilot).alias("control_zones"),
        avg(when(is_pilot, diff)).alias("effect"),
        sqrt(variance).alias("std_error"),
    )
    margin = Z_95 * col("std_error")
    effects = effects.withColumns(
        {"ci_low": col("effect") - margin, "ci_high": col("effect") + margin}
    )
    excluded = usage.filter(col("usage") != USED).withColumn(
        "cohort", concat(lit("excluded: "), "usage")
    )
    excluded = excluded.groupBy("outcome", "cohort").agg(
        count("*").alias("pilot_zones")
    )
    return effects.unionByName(
        excluded.withColumn("control_zones", lit(0)), allowMissingColumns=True
    )


def _prepare_study(
    observed: DataFrame, zones: DataFrame, rules: FeatureRules
) -> tuple[DataFrame, DataFrame]:
    """Return the pre/post changes of matched pilots and controls, and the inclusion status of each flagged zone."""
    observed = materialize(observed, "observed")
    zones = materialize(zones.join(pilot_roles(observed, zones), "grid"), "roles")
    zone_days = _zone_days(observed, zones, rules)
    changes = materialize(_before_after_changes(zone_days), "pilot-changes")
    is_pilot = col("is_pilot")
    cell_stats = changes.groupBy(*_CELL_KEYS).agg(
        avg(when(~is_pilot, col("change"))).alias("expected"),
        try_divide(count_if(is_pilot), count_if(~is_pilot)).alias("pilots_per_control"),
    )
    matched = changes.join(
        broadcast(cell_stats.filter(col("pilots_per_control") > 0)), _CELL_KEYS
    )

    series_keys = ["grid", "outcome"]
    spans_start = (F.min("day") < F.min("start")) & (F.max("day") >= F.min("start"))
    date_coverage = (
        zone_days.filter(is_pilot).groupBy(*series_keys).agg(spans_start.alias("spans"))
    )
    matched_pilots = matched.filter(is_pilot).select(*series_keys, "is_pilot")
    flagged = zones.filter(col("dynamic_pricing") == 1).withColumn(
        "outcome", explode(lit(list(OUTCOMES)))
    )
    usage = (
        when(is_pilot, USED)
        .when(col("role") != PILOT, col("role"))
        .when(col("spans"), "no_control")
    )
    flagged = flagged.join(date_coverage, series_keys, "left").join(
        matched_pilots, series_keys, "left"
    )
    return matched, flagged.select(
        *series_keys, "start_date", usage.otherwise("no_readings").alias("usage")
    )


def _zone_days(observed: DataFrame, zones: DataFrame, rules: FeatureRules) -> DataFrame:
    """Return one row per pilot or control zone, day and outcome, dropping null values."""
    hour_start = col("hour_start")
    stratum = 2 * coalesce_zero((col("cbd") == 1).cast("int")) + coalesce_zero(
        (col("fast_count") > 0).cast("int")
    )
    eligible = zones.filter(col("role").isin(PILOT, CONTROL)).select(
        "grid",
        (col("role") == PILOT).alias("is_pilot"),
        stratum.alias("stratum"),
        col("start_date").alias("start"),
        when(col("pile_count") > 0, col("pile_count")).alias("charger_count"),
    )
    peak_load = when(
        features.is_peak_hour(hour_start, rules),
        features.utilization(col("charging_duration_hours")),
    )
    keys = ["grid", "is_pilot", "stratum", "start", "day"]
    daily = (
        observed.withColumn("day", hour_start.cast("date"))
        .join(eligible, "grid")
        .groupBy(*keys)
        .agg(
            ln(avg(clip(col("volume_kwh"), 0))).alias("log_energy"),
            avg(peak_load).alias("peak_utilization"),
        )
    )
    return materialize(
        daily.unpivot(keys, list(OUTCOMES), "outcome", "value").dropna(
            subset=["value"]
        ),
        "zone-days",
    )


def _before_after_changes(zone_days: DataFrame) -> DataFrame:
    """Compute the pre/post change at the start date for pilot zones, and at every date for control zones.

    The daily control mean is subtracted first, so missing days, such as a weekend, do not bias a zone's change.
    """
    control_means = (
        zone_days.filter(~col("is_pilot"))
        .groupBy(*_CELL_KEYS)
        .agg(avg("value").alias("usual"))
    )
    mean_residual = avg(col("value") - col("usual"))
    series_window = Window.partitionBy("grid", "outcome")
    pre_mean = mean_residual.over(
        series_window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    post_mean = mean_residual.over(
        series_window.orderBy(desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    )
    # Backfill each row's change over the missing days just before it, which have the same pre/post split.
    fill_dates = sequence(
        date_add(lag("day").over(series_window.orderBy("day")), 1), "day"
    )
    changes = zone_days.join(broadcast(control_means), _CELL_KEYS).withColumns(
        {"change": post_mean - pre_mean, "days": fill_dates}
    )
    changes = changes.withColumn("day", explode("days")).filter(
        ~col("is_pilot") | (col("day") == col("start"))
    )
    return changes.select(*_CELL_KEYS, "grid", "is_pilot", "change")
