"""Dashboard queries over the daily summary.

They read the 'ALL' rows, one per day, cloud and model, so every window here
is partitioned by (cloud, model) or model and runs over a table whose size
grows with the time span only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.labels import change_label, direction, hourly_label, price_label
from acceltide.operators.summary import ALL_REGION

ONDEMAND_PRICE = "median_price_per_accel_hour_ondemand"
SPOT_PRICE = "median_price_per_accel_hour_spot"


def region_scope(summary: DataFrame, needle: str = "us") -> DataFrame:
    """Rows whose region contains ``needle`` (any case), plus 'ALL' rows; a
    substring test, so 'australiaeast' is kept. NULL regions drop."""
    r = F.col("region")
    return summary.filter(F.coalesce(F.lower(r).contains(needle.lower()) | (r == ALL_REGION),
                                     F.lit(False)))


def _all_rows(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("region") == ALL_REGION)


def latest_price_change(summary: DataFrame, price: str = ONDEMAND_PRICE) -> DataFrame:
    """Per cloud and model: the last row's price (NULL not skipped), the row
    before it, and the percent change between them."""
    w = Window.partitionBy("cloud", "accelerator_model").orderBy(F.desc("date"), F.desc("accelerator_type"))
    ranked = _all_rows(summary).select(
        "cloud", "accelerator_model", "date", F.col(price).alias("p"),
        F.lead(price).over(w).alias("prev"), F.row_number().over(w).alias("_rn"))
    latest = ranked.filter(F.col("_rn") == 1)
    change = F.when(F.col("p").isNotNull() & F.col("prev").isNotNull() & (F.col("prev") != 0),
                    F.lit(100.0) * (F.col("p") - F.col("prev")) / F.col("prev"))
    return latest.select("cloud", "accelerator_model", F.col("date").alias("latest_date"),
                         F.col("p").alias("latest_price"), F.col("prev").alias("previous_price"),
                         change.alias("change_pct"))


def series_change(summary: DataFrame, price: str = ONDEMAND_PRICE) -> DataFrame:
    """Per cloud and model after dropping NULL prices: the last price and its
    change from the previous point; 0 with one point or a previous price
    <= 0, never NULL."""
    rows = _all_rows(summary).filter(F.col(price).isNotNull())
    w = Window.partitionBy("cloud", "accelerator_model").orderBy(F.desc("date"), F.desc("accelerator_type"))
    ranked = rows.select("cloud", "accelerator_model", "date", F.col(price).alias("p"),
                         F.lead(price).over(w).alias("prev"), F.row_number().over(w).alias("_rn"))
    change = F.when(F.col("prev").isNotNull() & (F.col("prev") > 0),
                    F.lit(100.0) * (F.col("p") - F.col("prev")) / F.col("prev")).otherwise(F.lit(0.0))
    return ranked.filter(F.col("_rn") == 1).select(
        "cloud", "accelerator_model", F.col("date").alias("latest_date"),
        F.col("p").alias("current_price"), change.alias("change_pct"))


def overall_change(summary: DataFrame, price: str = ONDEMAND_PRICE) -> DataFrame:
    """Per model, clouds pooled: the latest price and its cloud, and the
    change from the first to the last point (ordered by date, cloud and type);
    NULL when the first price is 0."""
    rows = _all_rows(summary).filter(F.col(price).isNotNull())
    order = F.struct("date", "cloud", "accelerator_type")
    agg = rows.groupBy("accelerator_model").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(price, order).alias("_first"),
        F.max_by(F.struct("date", "cloud", F.col(price).alias("p")), order).alias("_last"))
    rise = F.col("_last.p") - F.col("_first")
    change = F.when(F.col("_n") >= 2, F.try_divide(F.lit(100.0) * rise, F.col("_first"))).otherwise(F.lit(0.0))
    return agg.select(
        "accelerator_model", F.col("_last.date").alias("latest_date"),
        F.col("_last.cloud").alias("latest_cloud"), F.col("_last.p").alias("latest_price"),
        change.alias("change_pct"), F.when(F.coalesce(change, rise) >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def price_series(summary: DataFrame, model: str = "H100", pricing_type: str = "ondemand") -> DataFrame:
    """The 'ALL' series of one model per cloud, ordered by cloud and date."""
    price = {"ondemand": ONDEMAND_PRICE, "spot": SPOT_PRICE}[pricing_type]
    return (_all_rows(summary).filter((F.col("accelerator_model") == model) & F.col(price).isNotNull())
            .select("cloud", "date", "accelerator_model", F.col(price).alias("price"))
            .orderBy("cloud", "date"))


def available_models(summary: DataFrame, accelerator_type: str = "GPU",
                     preferred: str = "H100") -> DataFrame:
    """Sorted distinct models of one type; ``preferred`` is the default when
    present, else the first model."""
    models = (summary.filter((F.col("accelerator_type") == accelerator_type)
                             & F.col("accelerator_model").isNotNull())
              .select("accelerator_model").distinct())
    w = Window.orderBy("accelerator_model")
    has_pref = F.max(F.col("accelerator_model") == preferred).over(Window.partitionBy())
    first = F.row_number().over(w) == 1
    is_default = F.when(has_pref, F.col("accelerator_model") == preferred).otherwise(first)
    return models.select("accelerator_model", is_default.alias("is_default")).orderBy("accelerator_model")


def top_discounts(summary: DataFrame, k: int = 3) -> DataFrame:
    """The k largest spot discounts, ties broken by the key ascending."""
    rows = summary.filter(F.col("spot_discount_median").isNotNull())
    order = [F.desc("spot_discount_median"), "date", "cloud", "region", "accelerator_type",
             "accelerator_model"]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "date", "cloud", "region",
                      "accelerator_type", "accelerator_model", "spot_discount_median",
                      ONDEMAND_PRICE, SPOT_PRICE)


def top_stress(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k most stressed 'ALL' points."""
    rows = _all_rows(summary).filter(F.col("stress_core").isNotNull())
    order = [F.desc("stress_core"), "date", "cloud", "accelerator_type", "accelerator_model"]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "date", "cloud",
                      "accelerator_type", "accelerator_model", "stress_core")


def cheapest_cloud_by_model(ondemand_summary: DataFrame) -> DataFrame:
    """Per day and model (types pooled): the cloud with the lowest median
    (ties to the first cloud name), the number of clouds compared and the
    lowest median among the other clouds. Each group holds at most one entry
    per cloud, so the sorted list is bounded by the number of clouds."""
    per_cloud = (_all_rows(ondemand_summary)
                 .groupBy("date", "accelerator_model", "cloud")
                 .agg(F.min(ONDEMAND_PRICE).alias("p")))
    ranked = per_cloud.groupBy("date", "accelerator_model").agg(
        F.sort_array(F.collect_list(F.struct("p", "cloud"))).alias("_c"))
    return ranked.select(
        "date", "accelerator_model",
        F.col("_c")[0]["cloud"].alias("cheapest_cloud"),
        F.col("_c")[0]["p"].alias("cheapest_price"),
        F.size("_c").cast("bigint").alias("clouds_compared"),
        F.get(F.col("_c"), 1)["p"].alias("next_price"))


def price_cards(summary: DataFrame, price: str = ONDEMAND_PRICE) -> DataFrame:
    """Dashboard cards: per cloud and model, the latest price as '$x.xx/hr'
    ('N/A' when missing) and its change from the previous date with an
    arrow, from ``latest_price_change``."""
    latest = latest_price_change(summary, price)
    return latest.select("cloud", "accelerator_model", "latest_date", "latest_price", "change_pct",
                         hourly_label("latest_price").alias("price_label"),
                         change_label("change_pct").alias("change_label"),
                         direction("change_pct").alias("direction"))


def price_table(summary: DataFrame, model: str = "H100", pricing_type: str = "ondemand") -> DataFrame:
    """The chart's data table: Date, Cloud, Model and 'Price/Hour' as text,
    ordered by cloud and date."""
    series = price_series(summary, model, pricing_type)
    return series.select(F.date_format("date", "yyyy-MM-dd").alias("Date"), F.col("cloud").alias("Cloud"),
                         F.col("accelerator_model").alias("Model"), price_label("price").alias("Price/Hour"),
                         "price").orderBy("Cloud", "Date").drop("price")


def dashboard_page(summary: DataFrame, accelerator_type: str = "GPU") -> DataFrame:
    """All figures of the dashboard page: one row per price type, model and
    cloud with the card, the chart's legend, the model's headline and the
    number of priced points. A cloud without a price of that type has NULL
    figures and 0 points."""
    keys = ["accelerator_model", "cloud"]
    models = available_models(summary, accelerator_type).select("accelerator_model")
    rows = _all_rows(summary).join(models, "accelerator_model", "left_semi")
    pages = []
    for pricing_type, price in (("ondemand", ONDEMAND_PRICE), ("spot", SPOT_PRICE)):
        cards = latest_price_change(rows, price).select(
            *keys, "latest_date", F.col("latest_price").alias("card_price"), F.col("change_pct").alias("card_change_pct"))
        legend = series_change(rows, price).select(
            *keys, F.col("current_price").alias("legend_price"), F.col("change_pct").alias("legend_change_pct"))
        headline = overall_change(rows, price).select(
            "accelerator_model", F.col("latest_price").alias("headline_price"),
            F.col("change_pct").alias("headline_change_pct"))
        points = rows.groupBy(*keys).agg(F.count(price).alias("points"))
        page = cards.join(legend, keys, "left").join(headline, "accelerator_model", "left").join(points, keys)
        pages.append(page.select(F.lit(pricing_type).alias("pricing_type"), *keys, *cards.columns[2:],
                                 *legend.columns[2:], *headline.columns[1:], "points"))
    return pages[0].unionByName(pages[1])
