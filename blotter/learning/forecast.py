"""Forecast each district's monthly incident counts for one year from the preceding years.

A forecast is the district's expected annual total times the month's seasonal share. The total is
extrapolated by weighted linear regression on earlier totals, with the weight decay and trend
damping selected by backtesting on the most recent years. After the initial aggregation, all steps
operate on one row per district and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    sqrt,
)

from blotter.jobs import job
from blotter.models.staging import FIRST_YEAR, read_valid
from blotter.storage.scratch import materialize

# Hyperparameter grid: a year's weight relative to the next, and the fraction of the slope applied.
DECAYS = (0.9, 0.6, 0.3, 0.05)
TREND_DAMPING_FACTORS = (0.0, 0.5, 1.0)
BACKTEST_YEARS = 3
# Backtesting cannot show whether a level shift in the latest year will persist, so the forecast is
# clamped to within this fraction of the latest total, plus this many Poisson standard deviations.
MAX_DRIFT = 0.1
DRIFT_DEVIATIONS = 1
# Pseudocount used to smooth a district's seasonality toward the citywide seasonality.
SEASON_PRIOR_INCIDENTS = 5_000
# Surge threshold: this multiple of a month's baseline, plus this many Poisson standard deviations.
SURGE_FACTOR = 1.5
SURGE_DEVIATIONS = 4


def forecast_district_incidents(
    valid_df: DataFrame, year: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return 12 months of actual, prior-year and forecast counts for each district with history."""
    if year <= first_year:
        raise ValueError(f"A forecast for {year} needs history from before it")
    monthly_df = materialize(_count_monthly_incidents(valid_df, first_year, year))
    history_df = _cap_surges(monthly_df.where(col("year") < year))
    forecast_df = _compute_seasonal_shares(history_df).join(
        _forecast_annual_totals(history_df, first_year, year), "district"
    )
    actuals_df = monthly_df.groupBy("district", "month").agg(
        F.expr(f"sum(if(year = {year:d}, incidents, 0)) AS actual_incidents"),
        F.expr(f"sum(if(year = {year - 1:d}, incidents, 0)) AS naive_incidents"),
    )
    return forecast_df.join(actuals_df, ["district", "month"]).selectExpr(
        "district",
        f"make_date({year:d}, month, 1) AS month_start",
        "actual_incidents",
        "naive_incidents",
        "expected * season AS forecast_incidents",
    )


@job
def forecast_district_months(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast a holdout year of the current extract and return it alongside the actuals."""
    return forecast_district_incidents(read_valid(spark, data_dir), year)


def _count_monthly_incidents(
    valid_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count incidents per district, year and month, filling missing months with zero."""
    incidents_df = valid_df.selectExpr(
        "district", "year(incident_date) year", "month(incident_date) month"
    )
    counts_df = (
        incidents_df.where(
            isnotnull("district") & col("year").between(first_year, last_year)
        )
        .groupBy("district", "year", "month")
        .agg(count("*").alias("incidents"))
    )
    series_df = counts_df.groupBy("district").agg(
        F.expr(
            "map_from_entries(collect_list(struct(100 * year + month, incidents))) AS by_month"
        )
    )
    return (
        series_df.withColumn(
            "year", F.expr(f"explode(sequence({first_year:d}, {last_year:d}))")
        )
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .withColumn("incidents", F.expr("coalesce(by_month[100 * year + month], 0)"))
        .drop("by_month")
    )


def _cap_surges(history_df: DataFrame) -> DataFrame:
    """Cap monthly counts at the surge threshold so one-off spikes are not forecast to recur.

    A month's baseline is the greater of its year's median and its calendar month's median, so
    sustained increases and recurring seasonal peaks are not treated as surges.
    """
    medians = (
        median("incidents").over(Window.partitionBy("district", period))
        for period in ("year", "month")
    )
    baseline = greatest(*medians)
    threshold = ceil(SURGE_FACTOR * baseline + SURGE_DEVIATIONS * sqrt(baseline + 1))
    return history_df.withColumn("incidents", least("incidents", threshold))


def _compute_seasonal_shares(history_df: DataFrame) -> DataFrame:
    """Compute each month's smoothed share of the annual total for districts with incidents."""
    monthly_df = history_df.groupBy("district", "month").agg(
        F.sum("incidents").alias("own")
    )
    district_window = Window.partitionBy("district")
    totals_df = monthly_df.withColumn(
        "city", F.sum("own").over(Window.partitionBy("month"))
    ).withColumns(
        {
            "own_year": F.sum("own").over(district_window),
            "city_year": F.sum("city").over(district_window),
        }
    )
    prior = SEASON_PRIOR_INCIDENTS
    share_sql = f"(own + {prior} * city / city_year) / (own_year + {prior}) AS season"
    return totals_df.where("own_year > 0").selectExpr("district", "month", share_sql)


def _forecast_annual_totals(
    history_df: DataFrame, first_year: int, year: int
) -> DataFrame:
    """Forecast each district's `expected` total with the hyperparameters that backtest best."""
    totals_df = history_df.groupBy("district", "year").agg(
        F.sum("incidents").alias("total")
    )
    trials_df = _extrapolate_totals(
        totals_df, range(max(first_year + 1, year - BACKTEST_YEARS), year + 1)
    )
    param_columns = ["slope_share", "decay"]
    # Round the errors so that tie-breaking does not depend on floating-point summation order.
    error_sql = (
        f"round(sum(if(target < {year:d}, abs(expected - actual), 0)), 3) AS miss"
    )
    best_params_df = (
        trials_df.groupBy(*param_columns)
        .agg(F.expr(error_sql))
        .orderBy("miss", *param_columns)
        .limit(1)
    )
    return (
        trials_df.where(col("target") == year)
        .join(best_params_df, param_columns)
        .select("district", "expected")
    )


def _extrapolate_totals(totals_df: DataFrame, target_years: range) -> DataFrame:
    """Return `actual` and `expected` totals per district, `target` year and hyperparameter pair.

    Each `expected` total is forecast only from the years before its target year.
    """
    weighted_df = (
        totals_df.withColumn("target", explode(lit(list(target_years))))
        .withColumn("decay", explode(lit(list(DECAYS))))
        .withColumn("age", F.expr("target - year"))
        .withColumn("weight", F.expr("if(age > 0, pow(decay, age), 0)"))
    )
    moments = {
        "age": "age",
        "total": "total",
        "square": "age * age",
        "product": "age * total",
    }
    moments_df = weighted_df.groupBy("district", "target", "decay").agg(
        F.expr("sum(if(age = 0, total, 0)) AS actual"),
        F.expr("sum(if(age = 1, total, 0)) AS latest"),
        *(
            F.expr(f"sum(weight * {expr}) / sum(weight) AS {name}")
            for name, expr in moments.items()
        ),
    )
    slope_sql = "if(square - age * age > 1e-9, (age * total - product) / (square - age * age), 0)"
    trend_forecast = F.expr(f"total + slope_share * {slope_sql} * age")
    latest = col("latest")
    max_change = MAX_DRIFT * latest + DRIFT_DEVIATIONS * sqrt(latest + 1)
    expected = greatest(
        least(trend_forecast, latest + max_change), latest - max_change, lit(0)
    )
    grid_df = moments_df.withColumn(
        "slope_share", explode(lit(list(TREND_DAMPING_FACTORS)))
    )
    return grid_df.withColumn("expected", expected)
