"""Daily email volume forecasts per sender domain.

A forecast is the domain's recent daily level times its long-run day-of-week seasonality. Both are
exponentially weighted sums, so all domains are fitted in one aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.functions.times import to_epoch_day

LEVEL_HALF_LIFE_DAYS = 42
PROFILE_HALF_LIFE_DAYS = 364
# Pseudocount added to every weekday, which keeps a sparse domain's weekly profile nearly uniform.
PROFILE_PRIOR = 1.0


def domain_volume_forecast(
    emails: DataFrame, start_date: date, days: int = 28, min_emails: int = 50
) -> DataFrame:
    """Return forecast and actual daily message counts for `days` days from `start_date`.

    The model is fitted on earlier emails, and only domains with at least `min_emails` are forecast.
    """
    level_decay = 0.5 ** (7 / LEVEL_HALF_LIFE_DAYS)
    profile_decay = 0.5 ** (7 / PROFILE_HALF_LIFE_DAYS)
    # Decay weights by whole weeks to avoid day-of-week bias.
    daily_counts = (
        emails.withColumn(
            "ahead", to_epoch_day("date_ts") - (start_date - date(1970, 1, 1)).days
        )
        .filter(F.col("ahead") < days)
        .groupBy("from_2ld", "ahead")
        .count()
        .selectExpr(
            "*",
            "if(ahead < 0, count, 0) AS past",
            "greatest(-ahead - 1, 0) div 7 AS age",
        )
    )
    weekday_exprs = ", ".join(
        f"sum(if(pmod(ahead, 7) = {weekday}, past * pow({profile_decay}, age), 0))"
        f" + {PROFILE_PRIOR}"
        for weekday in range(7)
    )
    fitted = daily_counts.groupBy("from_2ld").agg(
        F.expr("sum(past) AS num_past"),
        F.expr(f"sum(past * pow({level_decay}, age)) * {1 - level_decay} AS per_week"),
        F.expr(f"array({weekday_exprs}) AS profile"),
        F.expr(
            "map_from_entries(collect_list(if(ahead < 0, NULL, (ahead, count)))) AS actuals"
        ),
    )
    return (
        fitted.filter(F.col("num_past") >= min_emails)
        .selectExpr(
            "*", "aggregate(profile, 0D, (total, day) -> total + day) AS profile_total"
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .select(
            "from_2ld",
            F.date_add(F.lit(start_date), "ahead").cast("string").alias("date"),
            F.expr("coalesce(actuals[ahead], 0) AS actual"),
            F.expr("per_week * profile[ahead % 7] / profile_total AS forecast"),
        )
    )
