"""Dashboard reports over the report table.

``clicks = sum(click)`` and ``wins = count(*)``.  A ``country`` argument of
``'All'`` keeps every row, an ISO3 code keeps that country.  Every report is
a grouped aggregate (map-side combined); shares divide by a total that is
a window over the already aggregated group table, whose size is bounded by
the number of groups (countries x hours at most), never by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.functions.numeric import click_class, percent_of_ratio, population_millions, ratio_half_up
from bidlens.functions.timefmt import weekday_order

# Creative sizes listed by the dashboard, in display order.
CREATIVE_SIZE_LEVELS = ["300x50", "300x100", "300x250", "300x600", "320x50", "320x100",
                        "320x480", "480x320", "728x90", "768x1024", "1024x768"]


def filter_country(report: DataFrame, country: str = "All") -> DataFrame:
    if country == "All":
        return report
    return report.filter(F.col("country_code") == F.lit(country))


def total_clicks(report: DataFrame) -> DataFrame:
    return report.agg(F.coalesce(F.sum("click"), F.lit(0)).cast("long").alias("total_clicks"))


def click_share_by_country_hour(report: DataFrame, country: str = "All") -> DataFrame:
    """Clicks, wins and share of all clicks (T before the filter) per country and hour.

    Groups are aggregated over all rows; T is a sum over that small group
    table, and the country filter applies afterwards, so the fact rows are
    read once.
    """
    keys = ["Country_name", "country_code", "Timestamp_hour"]
    g = report.groupBy(*keys).agg(F.sum("click").cast("long").alias("clicks"),
                                  F.count(F.lit(1)).alias("wins"))
    total = F.sum("clicks").over(Window.partitionBy())
    g = filter_country(g.withColumn("_T", total), country)
    return (g.select(*keys, "clicks", "wins",
                     percent_of_ratio(F.col("clicks"), F.col("_T"), 4).alias("click_share_pct"))
            .orderBy(*keys))


def wins_by_country(report: DataFrame, country: str = "All", min_wins: int = 50) -> DataFrame:
    g = filter_country(report, country).groupBy("country_code").agg(F.count(F.lit(1)).alias("wins"))
    if country == "All":
        g = g.filter(F.col("wins") > min_wins)
    return g.orderBy(F.desc("wins"), F.asc_nulls_last("country_code"))


def _mix_by_click(report: DataFrame, dim: str, country: str) -> DataFrame:
    g = filter_country(report, country).groupBy("click", dim).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("click")
    return (g.withColumn("share", F.col("rows") / F.sum("rows").over(w))
            .orderBy("click", F.desc("rows"), F.asc_nulls_last(dim)))


def os_mix_by_click(report: DataFrame, country: str = "All") -> DataFrame:
    return _mix_by_click(report, "os", country)


def device_mix_by_click(report: DataFrame, country: str = "All") -> DataFrame:
    return _mix_by_click(report, "device_type_name", country)


def ctr_by_weekday(report: DataFrame) -> DataFrame:
    """Click-through rate per local weekday in percent, Monday first, null last."""
    g = report.groupBy("day").agg(F.sum("click").cast("long").alias("clicks"),
                                  F.count(F.lit(1)).alias("wins"))
    return (g.select("day", "clicks", "wins",
                     percent_of_ratio(F.col("clicks"), F.col("wins"), 4).alias("ctr_pct"))
            .orderBy(weekday_order(F.col("day"))))


def ctr_by_country_weekday(report: DataFrame, country: str = "All") -> DataFrame:
    keys = ["Country_name", "country_code", "day"]
    g = (filter_country(report, country).groupBy(*keys)
         .agg(F.sum("click").cast("long").alias("clicks"), F.count(F.lit(1)).alias("wins"))
         .filter(F.col("clicks") > 0))
    return (g.select(*keys, "clicks", "wins",
                     ratio_half_up(F.col("clicks"), F.col("wins"), 3).alias("ctr"))
            .orderBy(F.asc_nulls_last("country_code"), weekday_order(F.col("day"))))


def top_device_makes(report: DataFrame, country: str = "All") -> DataFrame:
    return (filter_country(report, country).filter(F.col("click") == 1)
            .groupBy("country_code", "device_make").agg(F.count(F.lit(1)).alias("clicks"))
            .orderBy(F.desc("clicks"), F.asc_nulls_last("country_code"), F.asc_nulls_last("device_make")))


def top_sites(report: DataFrame, country: str = "All") -> DataFrame:
    site = F.col("app_site_name")
    return (filter_country(report, country)
            .filter((F.col("click") == 1) & site.isNotNull() & (site != F.lit("Unknown")))
            .groupBy("country_code", "app_site_name").agg(F.count(F.lit(1)).alias("clicks"))
            .orderBy(F.desc("clicks"), F.asc_nulls_last("country_code"), "app_site_name"))


def clicks_by_creative_size(report: DataFrame, country: str = "All") -> DataFrame:
    levels = F.array(*[F.lit(s) for s in CREATIVE_SIZE_LEVELS])
    pos = F.array_position(levels, F.col("creative_size"))
    sized = F.when(pos > 0, F.col("creative_size"))
    g = (filter_country(report, country).filter(F.col("click") == 1)
         .groupBy(sized.alias("creative_size")).agg(F.count(F.lit(1)).alias("clicks")))
    order = F.array_position(levels, F.col("creative_size"))
    return g.orderBy(F.when(order > 0, order).otherwise(F.lit(999)))


def click_share_by_price_band(report: DataFrame, country: str = "All") -> DataFrame:
    clicked = filter_country(report, country).filter(F.col("click") == 1)
    g = clicked.groupBy("win_interval").agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy()
    lower = F.when(F.col("win_interval").isNull(), F.lit(1e18)).otherwise(
        F.split(F.col("win_interval"), "-").getItem(0).cast("double"))
    return (g.withColumn("share", F.col("clicks") / F.sum("clicks").over(w))
            .orderBy(lower))


def click_share_by_country(report: DataFrame) -> DataFrame:
    keys = ["Country_name", "country_code"]
    g = report.groupBy(*keys).agg(F.sum("click").cast("long").alias("clicks"),
                                  F.count(F.lit(1)).alias("wins"))
    g = g.withColumn("_T", F.sum("clicks").over(Window.partitionBy())).filter(F.col("clicks") > 0)
    return (g.select(*keys, "clicks", "wins",
                     percent_of_ratio(F.col("clicks"), F.col("_T"), 3).alias("click_share_pct"))
            .orderBy(F.desc("clicks"), F.asc_nulls_last("country_code")))


def country_click_map(report: DataFrame, countries: DataFrame) -> DataFrame:
    """Every country with its clicks, wins, click share, population and map class."""
    stats = (report.groupBy("country_code")
             .agg(F.sum("click").cast("long").alias("clicks"), F.count(F.lit(1)).alias("wins"))
             .withColumn("_T", F.sum("clicks").over(Window.partitionBy()))
             .filter(F.col("country_code").isNotNull() & (F.col("clicks") > 0)))
    stats = stats.select("country_code", "clicks", "wins",
                         percent_of_ratio(F.col("clicks"), F.col("_T"), 3).alias("click_share_pct"))
    joined = countries.join(stats, countries["ISO3"] == stats["country_code"], "left")
    return (joined.select("ISO3", "NAME",
                          population_millions(F.col("POP2005")).alias("population_millions"),
                          "clicks", "wins", "click_share_pct",
                          click_class(F.col("clicks")).alias("click_class"))
            .orderBy("ISO3"))


def country_summary_text(click_map: DataFrame) -> DataFrame:
    """The map's label of every country, from the rows of :func:`country_click_map`; a missing number is NA."""
    share = F.regexp_replace(F.col("click_share_pct").cast("string"), r"\.0$", "")
    number = lambda c: F.coalesce(c.cast("string"), F.lit("NA"))
    text = F.concat(F.lit("Pays: "), F.col("NAME"), F.lit("<br/>Nombre de clics: "), number(F.col("clicks")),
                    F.lit("<br/>Nombre de win: "), number(F.col("wins")), F.lit("<br/>Taux de clics: "), number(share), F.lit("%<br/>"))
    return click_map.select("ISO3", text.alias("summary_text"))
