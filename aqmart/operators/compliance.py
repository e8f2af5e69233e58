"""Legal-limit compliance: exceedance counts per station, pollutant, period and year.

Three averaging periods are evaluated, each from the whole fact, flagged and
null readings included, with UTC years and days:

* ``1_hour``: readings strictly above the limit, counted row by row;
* ``24_hours``: days whose exact mean is strictly above the limit;
* ``1_year``: 1 when the year's mean of readings is strictly above the limit.

Rules are matched on pollutant and period only; distinct thresholds and
allowances each give a row. Means are never divided before a comparison:
``sum > limit * count`` is exact in decimals.

The three branches share their scans: they are written over the same fact
and daily-sum plans, so Spark reuses the shuffles between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.decimals import exact_mean, mean_above
from aqmart.functions.joins import sized_broadcast
from aqmart.functions.verdict import compliance_verdict
from aqmart.operators.marts import calendar_buckets, is_valid_reading

HOURLY = "1_hour"
DAILY = "24_hours"
ANNUAL = "1_year"
OZONE_8H = "8_hours_max"

RULE_COLUMNS = ["parameter_name", "averaging_period", "limit_value", "allowed_exceedances_per_year"]
SERIES_KEY = ["location_id", "parameter_name", "year"]
COUNT_COLUMNS = SERIES_KEY + ["limit_value", "allowed_exceedances_per_year", "no_of_exceedances"]
VERDICT_COLUMNS = [
    "location_id",
    "location_name",
    "parameter_name",
    "parameter_display_name",
    "unit",
    "limit_value",
    "averaging_period",
    "year",
    "no_of_exceedances",
    "allowed_exceedances_per_year",
    "result",
]


def distinct_rules(limit_rules: DataFrame, period: str) -> DataFrame:
    """Distinct (pollutant, threshold, allowance) rules of one averaging period.

    Validity dates, rule type, unit and hours are not part of the match, and
    repeated seeds collapse into one rule.
    """
    rules = (
        limit_rules.filter(F.col("averaging_period") == period)
        .select(*RULE_COLUMNS)
        .distinct()
        .drop("averaging_period")
    )
    return sized_broadcast(rules)


def limit_lookup(fact: DataFrame, limit_rules: DataFrame, period: str) -> DataFrame:
    """Each (station, pollutant, UTC year) series paired with its rules for ``period``."""
    series = calendar_buckets(fact).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return series.join(distinct_rules(limit_rules, period), "parameter_name").select(
        *SERIES_KEY, "limit_value", "allowed_exceedances_per_year"
    )


def hourly_exceedances(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """Readings strictly above each one-hour limit, per station, pollutant and UTC year."""
    rows = calendar_buckets(fact).join(distinct_rules(limit_rules, HOURLY), "parameter_name")
    return (
        rows.groupBy(*SERIES_KEY, "limit_value", "allowed_exceedances_per_year")
        .agg(F.count_if(F.col("value") > F.col("limit_value")).alias("no_of_exceedances"))
        .select(*COUNT_COLUMNS)
    )


def hourly_day_counts(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """Readings above each one-hour limit per station, pollutant and UTC day.

    Summed over a year's days these are ``hourly_exceedances``; kept per day
    they let an incremental job recount only the days new readings touched.
    """
    rows = calendar_buckets(fact).join(distinct_rules(limit_rules, HOURLY), "parameter_name")
    return rows.groupBy(*SERIES_KEY, "day", "limit_value", "allowed_exceedances_per_year").agg(
        F.count_if(F.col("value") > F.col("limit_value")).alias("no_of_exceedances")
    )


def daily_mean(fact: DataFrame) -> DataFrame:
    """Sum and count of non-null values per station, pollutant and UTC day, with their mean."""
    return (
        calendar_buckets(fact)
        .groupBy("location_id", "parameter_name", "year", "day")
        .agg(F.sum("value").alias("value_sum"), F.count("value").alias("value_count"))
        .withColumn(
            "daily_value",
            F.when(
                F.col("value_count") > 0,
                F.col("value_sum").cast("double") / F.col("value_count"),
            ),
        )
        .select(
            "location_id", "parameter_name", "year", "day", "value_sum", "value_count", "daily_value"
        )
    )


def daily_exceedances_from(daily: DataFrame, limit_rules: DataFrame) -> DataFrame:
    rows = daily.join(distinct_rules(limit_rules, DAILY), "parameter_name")
    above = mean_above(F.col("value_sum"), F.col("value_count"), F.col("limit_value"))
    return (
        rows.groupBy(*SERIES_KEY, "limit_value", "allowed_exceedances_per_year")
        .agg(F.count_if(above).alias("no_of_exceedances"))
        .select(*COUNT_COLUMNS)
    )


def daily_exceedances(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """Days whose exact mean is strictly above each 24-hour limit, per station, pollutant, year."""
    return daily_exceedances_from(daily_mean(fact), limit_rules)


def annual_exceedances_from(daily: DataFrame, limit_rules: DataFrame) -> DataFrame:
    # The year's mean of readings, rolled up from the daily sums and counts.
    yearly = daily.groupBy(*SERIES_KEY).agg(
        F.sum("value_sum").alias("year_sum"), F.sum("value_count").alias("year_count")
    )
    rows = yearly.join(distinct_rules(limit_rules, ANNUAL), "parameter_name")
    above = mean_above(F.col("year_sum"), F.col("year_count"), F.col("limit_value"))
    return rows.withColumn(
        "no_of_exceedances", F.when(above, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    ).select(*COUNT_COLUMNS)


def annual_exceedances(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """1 for each station-year whose mean of all readings is above an annual limit, else 0."""
    return annual_exceedances_from(daily_mean(fact), limit_rules)


def label_verdicts(
    counts: DataFrame, sites: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Add station and pollutant labels and the verdict; unlabelled rows drop out."""
    names = sized_broadcast(sites.select("location_id", "location_name"))
    labels = sized_broadcast(
        pollutants.select(
            "parameter_name",
            F.col("display_name").alias("parameter_display_name"),
            F.col("default_unit").alias("unit"),
        )
    )
    return (
        counts.join(names, "location_id")
        .join(labels, "parameter_name")
        .withColumn(
            "result",
            compliance_verdict(F.col("no_of_exceedances"), F.col("allowed_exceedances_per_year")),
        )
        .select(*VERDICT_COLUMNS)
    )


def exceedance_counts(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """The three periods' counts stacked and tagged with their averaging period."""
    daily = daily_mean(fact)
    hourly = hourly_exceedances(fact, limit_rules).withColumn("averaging_period", F.lit(HOURLY))
    days = daily_exceedances_from(daily, limit_rules).withColumn("averaging_period", F.lit(DAILY))
    years = annual_exceedances_from(daily, limit_rules).withColumn("averaging_period", F.lit(ANNUAL))
    return hourly.unionByName(days).unionByName(years)


def exceedance_counts_from_days(
    daily: DataFrame, hourly_days: DataFrame, limit_rules: DataFrame
) -> DataFrame:
    """``exceedance_counts`` rolled up from per-day partials.

    ``daily`` has the columns of ``daily_mean`` and ``hourly_days`` those of
    ``hourly_day_counts``, for whole station-years.
    """
    hourly = (
        hourly_days.groupBy(*SERIES_KEY, "limit_value", "allowed_exceedances_per_year")
        .agg(F.sum("no_of_exceedances").cast("bigint").alias("no_of_exceedances"))
        .select(*COUNT_COLUMNS)
        .withColumn("averaging_period", F.lit(HOURLY))
    )
    days = daily_exceedances_from(daily, limit_rules).withColumn("averaging_period", F.lit(DAILY))
    years = annual_exceedances_from(daily, limit_rules).withColumn("averaging_period", F.lit(ANNUAL))
    return hourly.unionByName(days).unionByName(years)


def limit_exceedances(
    fact: DataFrame, limit_rules: DataFrame, sites: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Per station, pollutant, period and year: exceedances and whether they break the allowance."""
    return label_verdicts(exceedance_counts(fact, limit_rules), sites, pollutants)


def exceedance_details(fact: DataFrame, limit_rules: DataFrame) -> DataFrame:
    """The individual hours and days behind each hourly and daily exceedance count."""
    hours = (
        calendar_buckets(fact)
        .join(distinct_rules(limit_rules, HOURLY), "parameter_name")
        .filter(F.col("value") > F.col("limit_value"))
        .select(
            "location_id",
            "parameter_name",
            F.lit(HOURLY).alias("averaging_period"),
            "limit_value",
            "allowed_exceedances_per_year",
            F.col("period_from").alias("period_start"),
            "sensor_id",
            F.col("value").alias("observed"),
        )
    )
    days = (
        daily_mean(fact)
        .join(distinct_rules(limit_rules, DAILY), "parameter_name")
        .filter(mean_above(F.col("value_sum"), F.col("value_count"), F.col("limit_value")))
        .select(
            "location_id",
            "parameter_name",
            F.lit(DAILY).alias("averaging_period"),
            "limit_value",
            "allowed_exceedances_per_year",
            F.col("day").cast("timestamp").alias("period_start"),
            F.lit(None).cast("string").alias("sensor_id"),
            exact_mean("value_sum", "value_count").alias("observed"),
        )
    )
    return hours.unionByName(days)


_EIGHT_HOURS_US = 8 * 3600 * 1_000_000


def ozone_8h_exceedances(
    fact: DataFrame, limit_rules: DataFrame, min_readings: int = 6
) -> DataFrame:
    """Days whose highest running 8-hour ozone mean is above the target, per station and year.

    The running mean at reading time ``t`` covers readings in ``(t - 8h, t]``
    and exists with at least ``min_readings`` of them. Rather than one window
    over a station's whole record, each UTC day is its own window partition,
    fed by its readings plus copies of the previous day's last eight hours;
    partitions stay one day long however long the record grows.
    """
    o3 = fact.filter((F.col("parameter_name") == "o3") & F.col("value").isNotNull()).select(
        "location_id",
        "value",
        F.unix_micros("period_from").alias("t"),
        F.to_date("period_from").alias("day"),
    )
    next_day_start = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
    own = o3.withColumn("slice_day", F.col("day")).withColumn("own", F.lit(True))
    carried = (
        o3.filter(F.col("t") > next_day_start - F.lit(_EIGHT_HOURS_US))
        .withColumn("slice_day", F.date_add("day", 1))
        .withColumn("own", F.lit(False))
    )
    window = (
        Window.partitionBy("location_id", "slice_day")
        .orderBy("t")
        .rangeBetween(-(_EIGHT_HOURS_US - 1), 0)
    )
    running = (
        own.unionByName(carried)
        .withColumn("w_sum", F.sum("value").over(window))
        .withColumn("w_count", F.count("value").over(window))
        .filter(F.col("own") & (F.col("w_count") >= min_readings))
    )
    rules = distinct_rules(limit_rules, OZONE_8H).filter(F.col("parameter_name") == "o3")
    day_flags = (
        running.withColumn("parameter_name", F.lit("o3"))
        .join(rules, "parameter_name")
        .groupBy("location_id", "day", "limit_value", "allowed_exceedances_per_year")
        .agg(F.max(mean_above(F.col("w_sum"), F.col("w_count"), F.col("limit_value"))).alias("hit"))
        .groupBy(
            F.col("location_id"),
            F.year("day").alias("year"),
            "limit_value",
            "allowed_exceedances_per_year",
        )
        .agg(F.count_if("hit").alias("no_of_exceedances"))
    )
    station_years = (
        o3.groupBy("location_id", F.year("day").alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("parameter_name", F.lit("o3"))
        .join(rules, "parameter_name")
        .select("location_id", "year", "limit_value", "allowed_exceedances_per_year")
    )
    key = ["location_id", "year", "limit_value", "allowed_exceedances_per_year"]
    counted = day_flags.withColumnsRenamed({k: f"counted_{k}" for k in key})
    # An allowance may be null, and such rules count as well.
    same = [F.col(k).eqNullSafe(F.col(f"counted_{k}")) for k in key]
    return station_years.join(counted, same, "left").select(
        *key, F.coalesce("no_of_exceedances", F.lit(0)).cast("bigint").alias("no_of_exceedances")
    )


# European Air Quality Index bands, upper bounds in µg/m³ for levels 1-5 of
# each pollutant (above the fifth bound is level 6), in the order
# good, fair, moderate, poor, very poor, extremely poor.
AQI_LEVELS = ["good", "fair", "moderate", "poor", "very_poor", "extremely_poor"]
AQI_UPPER_BOUNDS = {
    "pm25": [5, 15, 50, 90, 140],
    "pm10": [15, 45, 120, 195, 270],
    "o3": [60, 100, 120, 160, 180],
    "no2": [10, 25, 60, 100, 150],
    "so2": [20, 40, 125, 190, 275],
}


def _aqi_level(parameter: F.Column, mean: F.Column) -> F.Column:
    level = None
    for name, bounds in AQI_UPPER_BOUNDS.items():
        ladder = None
        for i, bound in enumerate(bounds, start=1):
            cond = mean <= F.lit(bound)
            ladder = F.when(cond, F.lit(i)) if ladder is None else ladder.when(cond, F.lit(i))
        ladder = ladder.otherwise(F.lit(len(bounds) + 1))
        level = (
            F.when(parameter == name, ladder)
            if level is None
            else level.when(parameter == name, ladder)
        )
    return level


def air_quality_index(fact: DataFrame) -> DataFrame:
    """Index level and dominant pollutant per station and UTC hour.

    Each indexed pollutant's valid readings are averaged per station and hour
    (exact decimal mean); the hour's level is the worst pollutant level, and
    the dominant pollutant is the one at that level (ties by name).
    """
    hourly = (
        valid_index_readings(fact)
        .groupBy("location_id", "hour_start", "parameter_name")
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
        .withColumn("mean_value", exact_mean("_sum", "_n"))
        .withColumn("level", _aqi_level(F.col("parameter_name"), F.col("mean_value")))
    )
    per_hour = hourly.groupBy("location_id", "hour_start").agg(
        F.max("level").alias("aqi_level"),
        F.min(
            F.struct((-F.col("level")).alias("neg_level"), F.col("parameter_name"))
        ).alias("_dom"),
        F.count(F.lit(1)).alias("pollutants_rated"),
    )
    levels = F.array(*[F.lit(x) for x in AQI_LEVELS])
    return per_hour.select(
        "location_id",
        "hour_start",
        F.col("aqi_level").cast("int").alias("aqi_level"),
        F.element_at(levels, F.col("aqi_level").cast("int")).alias("aqi_band"),
        F.col("_dom.parameter_name").alias("dominant_parameter"),
        F.col("pollutants_rated").cast("bigint").alias("pollutants_rated"),
    )


def valid_index_readings(fact: DataFrame) -> DataFrame:
    return fact.filter(
        is_valid_reading() & F.col("parameter_name").isin(list(AQI_UPPER_BOUNDS))
    ).withColumn("hour_start", F.date_trunc("hour", "period_from"))


def dominant_pollutants(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """How many of a station's rated hours each pollutant dominates, and its rank there.

    Equal numbers of hours are ranked in the order of ``AQI_UPPER_BOUNDS``. A station
    missing from ``sites`` has a null name.
    """
    hours = (
        air_quality_index(fact)
        .groupBy("location_id", F.col("dominant_parameter").alias("parameter_name"))
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    # One row per indexed pollutant at most in each window.
    station = Window.partitionBy("location_id")
    listed = F.array_position(F.array(*map(F.lit, AQI_UPPER_BOUNDS)), F.col("parameter_name"))
    names = sized_broadcast(sites.select("location_id", "location_name"))
    return (
        hours.withColumn("share", F.col("hours") / F.sum("hours").over(station))
        .withColumn("rank_no", F.row_number().over(station.orderBy(F.desc("hours"), listed)))
        .join(names, "location_id", "left")
        .select("location_id", "location_name", "parameter_name", "hours", "share", "rank_no")
    )


def unreliable_verdicts(
    fact: DataFrame,
    limit_rules: DataFrame,
    sites: DataFrame,
    pollutants: DataFrame,
    min_coverage: float = 75,
    min_hours: int = 18,
) -> DataFrame:
    """Verdicts that change, or cannot be given, when only reliable readings count.

    Reliable readings have a value, no flag and at least ``min_coverage`` percent coverage.
    For daily limits, only days with reliable readings in ``min_hours`` of their hours
    count. Both counts come from the same pass over the readings; the reliable one is
    null where nothing reliable is left to judge.
    """
    reliable = is_valid_reading() & F.coalesce(F.col("percent_complete") >= min_coverage, F.lit(False))
    rows = fact.select(
        "location_id",
        "parameter_name",
        F.year("period_from").alias("year"),
        F.to_date("period_from").alias("day"),
        F.hour("period_from").alias("hour"),
        "value",
        F.when(reliable, F.col("value")).alias("sure_value"),
    )
    rule = ["limit_value", "allowed_exceedances_per_year"]
    limit = F.col("limit_value")

    def counts(period: str, all_count: F.Column, any_sure: F.Column, sure_count: F.Column) -> list[F.Column]:
        return [
            F.lit(period).alias("averaging_period"),
            all_count.cast("bigint").alias("all_count"),
            F.when(any_sure, sure_count).cast("bigint").alias("reliable_count"),
        ]

    hourly = (
        rows.join(distinct_rules(limit_rules, HOURLY), "parameter_name")
        .groupBy(*SERIES_KEY, *rule)
        .agg(
            F.count_if(F.col("value") > limit).alias("_all"),
            F.count("sure_value").alias("_sure"),
            F.count_if(F.col("sure_value") > limit).alias("_above"),
        )
        .select(*SERIES_KEY, *rule, *counts(HOURLY, F.col("_all"), F.col("_sure") > 0, F.col("_above")))
    )
    seen_hour = F.when(F.col("sure_value").isNotNull(), F.expr("shiftleft(1, hour)"))
    daily = rows.groupBy(*SERIES_KEY, "day").agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.sum("sure_value").alias("sure_sum"),
        F.count("sure_value").alias("sure_count"),
        F.coalesce(F.bit_count(F.bit_or(seen_hour)), F.lit(0)).alias("sure_hours"),
    )
    above = mean_above(F.col("value_sum"), F.col("value_count"), limit)
    sure_above = mean_above(F.col("sure_sum"), F.col("sure_count"), limit)
    enough = (F.col("sure_hours") >= min_hours) & (F.col("sure_count") > 0)
    days = (
        daily.join(distinct_rules(limit_rules, DAILY), "parameter_name")
        .groupBy(*SERIES_KEY, *rule)
        .agg(
            F.count_if(above).alias("_all"),
            F.count_if(enough).alias("_sure"),
            F.count_if(enough & sure_above).alias("_above"),
        )
        .select(*SERIES_KEY, *rule, *counts(DAILY, F.col("_all"), F.col("_sure") > 0, F.col("_above")))
    )
    sums = ["value_sum", "value_count", "sure_sum", "sure_count"]
    years = (
        daily.groupBy(*SERIES_KEY)
        .agg(*[F.sum(c).alias(c) for c in sums])
        .join(distinct_rules(limit_rules, ANNUAL), "parameter_name")
        .select(
            *SERIES_KEY, *rule, *counts(ANNUAL, above.cast("int"), F.col("sure_count") > 0, sure_above.cast("int"))
        )
    )
    allowance = F.col("allowed_exceedances_per_year")
    return (
        hourly.unionByName(days)
        .unionByName(years)
        .filter(~F.col("all_count").eqNullSafe(F.col("reliable_count")))
        .join(sized_broadcast(sites.select("location_id")), "location_id", "left_semi")
        .join(sized_broadcast(pollutants.select("parameter_name")), "parameter_name", "left_semi")
        .select(
            "location_id",
            "parameter_name",
            "averaging_period",
            "year",
            *rule,
            "all_count",
            "reliable_count",
            compliance_verdict(F.col("all_count"), allowance).alias("all_result"),
            F.when(
                F.col("reliable_count").isNotNull(), compliance_verdict(F.col("reliable_count"), allowance)
            ).alias("reliable_result"),
        )
    )
