"""Antibiotic stewardship metrics: hospital alerts, strain-antibiotic resistance, usage and recovery rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.dates import days_between
from cohortwatch.functions.labels import LABELS, flag_equals, map_label
from cohortwatch.functions.numbers import fill_null, percentage
from cohortwatch.operators.history import (
    WINDOW_DAYS,
    daily_window,
    daily_count,
    add_rolling_counts,
)
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.surveillance import (
    STRAIN_ANTIBIOTIC_KEYS,
    SEGMENT,
    alert_history,
    count_cases,
    filter_recent,
    explode_segments,
    recent_rate,
    with_resistance_rate,
)
from cohortwatch.schema import DATE, LABEL, OUTCOME, USAGE_KEYS

HOSPITAL = "hospital_id"
DAYS_PER_YEAR = 365.25

# Treatment outcomes included in recovery rates, where 1 means success.
RECOVERY_LABELS = {"Recovered": 1, "Not Recovered": 0}


def hospital_alerts(records: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return each hospital's current alert and the number of days its data lags the latest record overall."""
    alerts = recent_rate(
        count_cases(filter_non_null(records, HOSPITAL), HOSPITAL, DATE), HOSPITAL, days
    )
    days_stale = days_between("latest_date", records.agg(F.max(DATE)).scalar()).alias(
        "days_stale"
    )
    return alerts.select(
        HOSPITAL,
        "latest_date",
        days_stale,
        *alerts.drop(HOSPITAL, "latest_date").columns,
    )


def alert_episodes(records: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Group each hospital's consecutive critical days into episodes. Days without records do not end an episode."""
    is_critical = F.col("alert_level") == "critical"
    hospital_window = daily_window([HOSPITAL])
    # Gaps and islands: critical days with the same running count of non-critical days form one episode.
    daily_alerts = alert_history(
        count_cases(records, HOSPITAL, DATE), HOSPITAL, days
    ).withColumns(
        {
            "_run": F.count_if(~is_critical).over(hospital_window),
            "_is_last": F.lead(DATE).over(hospital_window).isNull(),
        }
    )
    return (
        daily_alerts.filter(is_critical)
        .groupBy(HOSPITAL, "_run")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            F.count("*").alias("observed_days"),
            F.max("recent_pct").alias("peak_pct"),
            F.min(F.struct(-F.col("recent_pct"), DATE))[DATE].alias("peak_date"),
            F.bool_or("_is_last").alias("ongoing"),
        )
        .drop("_run")
    )


def strain_hotspots(
    records: DataFrame, top_n: int = 5, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each region's ``top_n`` pairs by recent resistant cases, with the rate change from the prior period."""
    is_recent = F.col("days_back") < days
    is_resistant = flag_equals() == 1
    pair_counts = (
        filter_non_null(
            filter_recent(records, "region", 2 * days), *STRAIN_ANTIBIOTIC_KEYS
        )
        .groupBy("region", *STRAIN_ANTIBIOTIC_KEYS)
        .agg(
            F.count_if(is_recent).alias("recent_total"),
            F.count_if(is_recent & is_resistant).alias("recent_resistant"),
            F.count_if(~is_recent).alias("earlier_total"),
            F.count_if(~is_recent & is_resistant).alias("earlier_resistant"),
        )
        .filter("recent_resistant > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(
            F.desc("recent_resistant"), *STRAIN_ANTIBIOTIC_KEYS
        )
    )
    rate_change = percentage("recent_resistant", "recent_total") - percentage(
        "earlier_resistant", "earlier_total"
    )
    ranked_df = pair_counts.select(
        "region",
        rank.alias("place"),
        *pair_counts.columns[1:],
        rate_change.alias("change_points"),
    )
    return ranked_df.filter(F.col("place") <= top_n)


def hospital_antibiogram(records: DataFrame) -> DataFrame:
    """Compute yearly resistance rates per hospital, strain and antibiotic, with network-wide and prior-year rates."""
    valid_df = filter_non_null(
        records, HOSPITAL, DATE, *STRAIN_ANTIBIOTIC_KEYS
    ).withColumn("year", F.year(DATE))
    # Use a lookup join instead of a window because the number of hospitals per pair is unbounded.
    network_rates = count_cases(valid_df, "year", *STRAIN_ANTIBIOTIC_KEYS).select(
        "year",
        *STRAIN_ANTIBIOTIC_KEYS,
        F.col("total").alias(WEIGHT_COLUMN),
        percentage("resistant", "total").alias("network_pct"),
    )
    hospital_rates = with_resistance_rate(
        count_cases(valid_df, HOSPITAL, "year", *STRAIN_ANTIBIOTIC_KEYS)
    )
    joined_df = Lookup.build(network_rates, ["year", *STRAIN_ANTIBIOTIC_KEYS]).join(
        hospital_rates, HOSPITAL
    )
    previous_year_window = (
        Window.partitionBy(HOSPITAL, *STRAIN_ANTIBIOTIC_KEYS)
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return joined_df.withColumn(
        "previous_year_pct", F.max("resistant_pct").over(previous_year_window)
    )


def usage_resistance_link(records: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute the correlation between prior hospital usage and resistance for each antibiotic.

    Records with the same hospital, antibiotic and day share a usage value, so the correlation is computed
    from the daily series without joining back to the records.
    """
    label_aggs = F.count(map_label()).alias("labelled"), F.sum(flag_equals()).alias(
        "resistant"
    )
    series = add_rolling_counts(
        daily_count(records, USAGE_KEYS, *label_aggs), USAGE_KEYS, days
    ).filter("labelled > 0")
    usage = fill_null("prior_count").cast("double")
    labelled = F.col("labelled")
    resistant = F.col("resistant")

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(value * weight), F.sum(weight))

    resistant_mean = weighted_mean(usage, resistant)
    sensitive_mean = weighted_mean(usage, labelled - resistant)
    rate = F.sum(resistant) / F.sum(labelled)
    variance = F.when(
        F.min(usage) < F.max(usage),
        weighted_mean(usage * usage, labelled) - weighted_mean(usage, labelled) ** 2,
    )
    return series.groupBy("antibiotic").agg(
        F.sum(labelled).alias("labelled"),
        F.sum(resistant).alias("resistant"),
        resistant_mean.alias("mean_usage_resistant"),
        sensitive_mean.alias("mean_usage_sensitive"),
        # Pearson's correlation in its point-biserial form.
        (
            (resistant_mean - sensitive_mean)
            * F.sqrt(F.try_divide(rate * (1 - rate), variance))
        ).alias("correlation"),
    )


def emerging_resistance(records: DataFrame, z_threshold: float = 3.09) -> DataFrame:
    """Estimate the resistance trend and its significance per segment and strain-antibiotic pair.

    ``points_per_year`` is the least-squares slope of the resistant percentage over time, and ``z_score`` is the
    Cochran-Armitage trend statistic. A pair is ``emerging`` if its score exceeds ``z_threshold``; the default gives
    a false positive rate of about 0.1%. The slope is null if there is only one distinct date, and the score is null
    if the resistance flag is constant.
    """
    day = F.unix_date(DATE)
    is_resistant = flag_equals()
    slope = F.regr_slope(is_resistant, day)
    rate = F.avg(is_resistant)
    trends = (
        explode_segments(filter_non_null(records, DATE, *STRAIN_ANTIBIOTIC_KEYS))
        .groupBy(SEGMENT, *STRAIN_ANTIBIOTIC_KEYS)
        .agg(
            F.count("*").alias("total"),
            F.sum(is_resistant).alias("resistant"),
            (slope * 100 * DAYS_PER_YEAR).alias("points_per_year"),
            (
                slope
                * F.sqrt(F.try_divide(F.count("*") * F.var_pop(day), rate * (1 - rate)))
            ).alias("z_score"),
        )
    )
    return trends.withColumn(
        "emerging", fill_null(F.col("z_score") > z_threshold, False)
    )


def recovery_by_resistance(records: DataFrame) -> DataFrame:
    """Compare the recovery rates of resistant and sensitive cases for each antibiotic.

    ``excess_failures`` is how many more resistant cases would have recovered at the sensitive cases' rate. Only
    records with a known resistance label and outcome are included.
    """
    labelled_df = records.select(
        "antibiotic",
        map_label().alias(LABEL),
        map_label(OUTCOME, RECOVERY_LABELS).alias("recovered"),
    )
    outcomes = {
        name.lower(): F.when(F.col(LABEL) == label, F.col("recovered"))
        for name, label in LABELS.items()
    }
    rates = (
        filter_non_null(labelled_df, *labelled_df.columns)
        .groupBy("antibiotic")
        .agg(
            *(
                F.count(outcome).alias(f"{name}_cases")
                for name, outcome in outcomes.items()
            ),
            *(
                (100 * F.avg(outcome)).alias(f"{name}_recovered_pct")
                for name, outcome in outcomes.items()
            ),
        )
    )
    rate_difference = (
        F.col("sensitive_recovered_pct") - F.col("resistant_recovered_pct")
    ) / 100
    return rates.withColumn(
        "excess_failures", F.col("resistant_cases") * rate_difference
    )
