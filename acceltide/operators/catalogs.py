"""Catalog extraction: provider catalogs to validated on-demand observations.

Catalog joins are on (offer_file, sku), which spreads one large offer file over
many tasks. The small location table is joined by equality and left to
adaptive execution, which broadcasts it after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.classify import (classify_aws, classify_azure,
                                          classify_gcp)
from acceltide.functions.numeric import is_finite, parse_decimal, safe_divide
from acceltide.functions.timestamps import utc_day
from acceltide.operators.quality import assert_cloud_label
from acceltide.sources.catalogs import gcp_unit_price
from acceltide.sources.tables import require_columns


def first_usd_price(terms: DataFrame) -> DataFrame:
    """Each SKU's on-demand price by the document's first-match order.

    A term's price is its first dimension (list order) whose USD text reads
    as a number, even zero; the SKU's price is its first term (``term_pos``
    order) with a non-zero price. Array functions pick the dimension inside
    the row; one aggregate per (offer_file, sku) picks the term."""
    require_columns(terms, ["offer_file", "sku", "term_code", "term_pos", "price_dimensions"],
                    "offer terms")
    priced_dims = F.filter(F.transform("price_dimensions", lambda d: parse_decimal(d["usd"])),
                           lambda x: x.isNotNull())
    term_price = F.get(priced_dims, 0)
    per_term = terms.select("offer_file", "sku", "term_code", "term_pos",
                            term_price.alias("price"))
    qualifying = F.when(F.coalesce(F.col("price") != 0, F.lit(False)),
                        F.struct("term_pos", "term_code", "price"))
    best = per_term.groupBy("offer_file", "sku").agg(F.min(qualifying).alias("_t"))
    return best.select("offer_file", "sku", F.col("_t.term_code").alias("term_code"),
                       F.col("_t.price").alias("price"))


def location_codes(locations: DataFrame) -> DataFrame:
    """Lower-cased display name to region code."""
    return locations.select(F.lower("location").alias("_loc"), F.col("region_code").alias("mapped_code"))


def aws_location_mapping(products: DataFrame, locations: DataFrame) -> DataFrame:
    """Per (region_code, location) of the offer products: product rows, the
    code the location table gives the location, and whether extraction keeps
    it (mapped to the file's own region, or the region is not listed)."""
    pairs = products.groupBy("region_code", F.col("attributes.location").alias("location")).agg(
        F.count(F.lit(1)).alias("products"))
    listed = locations.select(F.col("region_code").alias("_listed")).distinct()
    mapped = pairs.join(location_codes(locations), F.lower(pairs["location"]) == F.col("_loc"), "left")
    flagged = mapped.join(listed, mapped["region_code"] == listed["_listed"], "left")
    kept = F.coalesce(F.col("mapped_code") == F.col("region_code"), F.lit(False)) | F.col("_listed").isNull()
    return flagged.select("region_code", "location", "products", "mapped_code", kept.alias("kept"))


def collect_aws_ondemand(products: DataFrame, terms: DataFrame, locations: DataFrame) -> DataFrame:
    """Validated AWS on-demand GPU observations, one per kept product,
    stamped with the offer file's publication time."""
    require_columns(products, ["offer_file", "sku", "region_code", "published_at", "attributes"],
                    "offer products")
    cls = classify_aws("attributes.instanceType")
    prods = (products
             .filter((F.lower("attributes.tenancy") == "shared")
                     & (F.lower("attributes.operatingSystem") == "linux"))
             .select("offer_file", "sku", "region_code", "published_at",
                     F.col("attributes.instanceType").alias("instance_type"),
                     F.col("attributes.location").alias("location"), cls.alias("_c"))
             .filter(F.col("_c.accelerator_model").isNotNull()))
    listed = locations.select(F.col("region_code").alias("_listed")).distinct()
    with_loc = (prods.join(location_codes(locations), F.lower(prods["location"]) == F.col("_loc"), "left")
                .join(listed, F.col("region_code") == F.col("_listed"), "left"))
    kept = with_loc.filter(F.coalesce(F.col("mapped_code") == F.col("region_code"), F.lit(False))
                           | F.col("_listed").isNull())
    prices = first_usd_price(terms).filter(F.col("price").isNotNull())
    rows = kept.join(prices.select("offer_file", "sku", "price"), ["offer_file", "sku"], "inner")
    count = F.col("_c.accelerator_count")
    out = rows.select(
        "offer_file", "sku", F.col("published_at").alias("timestamp_utc"),
        utc_day("published_at").alias("date"), F.lit("aws").alias("cloud"),
        F.col("region_code").alias("region"), "instance_type",
        F.lit("GPU").alias("accelerator_type"),
        F.col("_c.accelerator_model").alias("accelerator_model"),
        count.alias("accelerator_count"),
        F.col("price").alias("price_hour_ondemand"),
        F.try_divide(F.col("price"), count).alias("price_per_accel_hour"))
    return assert_cloud_label(validate_collected(out), "aws")


def validate_collected(df: DataFrame) -> DataFrame:
    """Collector validation: count > 0 (NULL passes), finite price > 0, and a
    model and region present."""
    p = F.col("price_per_accel_hour")
    return df.filter(~F.coalesce(F.col("accelerator_count") <= 0, F.lit(False))
                     & F.coalesce(is_finite(p) & (p > 0), F.lit(False))
                     & F.col("accelerator_model").isNotNull() & F.col("region").isNotNull())


def azure_gpu_items(items: DataFrame) -> DataFrame:
    """The retail list's GPU compute consumption prices in USD."""
    sku = F.col("skuName")
    return items.filter((F.col("serviceFamily") == "Compute")
                        & (F.col("serviceName") == "Virtual Machines")
                        & (F.col("price_type") == "Consumption")
                        & (F.col("currencyCode") == "USD")
                        & (sku.contains("NC") | sku.contains("ND") | sku.contains("NV"))
                        & F.col("unitPrice").isNotNull() & (F.col("unitPrice") != 0))


def collect_azure_ondemand(items: DataFrame) -> DataFrame:
    """Validated Azure pay-as-you-go GPU observations, one per kept item
    occurrence (``read_azure_items`` rows)."""
    loc = F.col("location")
    region = F.lower(F.replace(F.when(loc.isNull() | (loc == ""), F.col("armRegionName")).otherwise(loc),
                               F.lit(" "), F.lit("")))
    # As a generator's output, the class is worked out once for each row; as a plain
    # column, the whole rule chain would be copied into every filter on it.
    rows = azure_gpu_items(items).select("*", F.inline(F.array(classify_azure("skuName")))).filter(
        F.col("accelerator_model").isNotNull())
    count = F.col("accelerator_count")
    out = rows.select(
        "page_url", F.col("meterId").alias("meter_id"),
        F.col("fetched_at").alias("timestamp_utc"), utc_day("fetched_at").alias("date"),
        F.lit("azure").alias("cloud"), region.alias("region"),
        F.col("skuName").alias("vm_sku"), F.lit("GPU").alias("accelerator_type"),
        "accelerator_model", "accelerator_count",
        F.col("unitPrice").alias("price_hour_payg"),
        F.try_divide(F.col("unitPrice"), count).alias("price_per_accel_hour"))
    return assert_cloud_label(validate_collected(out), "azure")


def collect_gcp_ondemand(pages: DataFrame, hour_unit: str = "hour") -> DataFrame:
    """Validated GCP hourly accelerator observations, one per SKU and service
    region; a missing region list means 'global', an empty one gives none."""
    require_columns(pages, ["page_token", "fetched_at", "skus"], "GCP SKU pages")
    skus = pages.select("page_token", "fetched_at", F.explode("skus").alias("s"))
    expr = F.get(F.col("s.pricingInfo"), 0)["pricingExpression"]
    tier = F.get(expr["tieredRates"], 0)
    unit = expr["usageUnit"]
    amount = gcp_unit_price(tier) * F.coalesce(expr["displayQuantity"], F.lit(1.0))
    priced = (skus.withColumn("_c", classify_gcp("s.description", "s.category.resourceFamily"))
              .filter(F.col("_c.accelerator_model").isNotNull() & tier.isNotNull()
                      & (tier["unitPrice"]["currencyCode"] == "USD")
                      & F.coalesce(F.lower(unit).contains(hour_unit), F.lit(False))
                      & (gcp_unit_price(tier) > 0))
              .select("page_token", "fetched_at", "_c",
                      F.col("s.skuId").alias("sku_id"), F.col("s.description").alias("machine_type"),
                      unit.alias("usage_unit"), F.col("s.category.resourceFamily").alias("resource_family"),
                      amount.alias("_price"),
                      F.coalesce(F.col("s.serviceRegions"), F.array(F.lit("global"))).alias("_regions")))
    rows = priced.select("*", F.explode("_regions").alias("_region"))
    out = rows.select(
        "page_token", "sku_id", F.lower("_region").alias("region"),
        F.col("fetched_at").alias("timestamp_utc"), utc_day("fetched_at").alias("date"),
        F.lit("gcp").alias("cloud"), "machine_type",
        F.col("_c.accelerator_type").alias("accelerator_type"),
        F.col("_c.accelerator_model").alias("accelerator_model"),
        F.lit(1.0).alias("accelerator_count"),
        F.col("_price").alias("price_hour_ondemand"), F.col("_price").alias("price_per_accel_hour"),
        "usage_unit", "resource_family")
    return assert_cloud_label(validate_collected(out), "gcp")


def classify_aws_catalog(instance_types: DataFrame) -> DataFrame:
    """Distinct instance types (column ``instance_type``) with their class."""
    cls = classify_aws("instance_type")
    return (instance_types.filter(F.col("instance_type").isNotNull()).distinct()
            .select("instance_type", cls["accelerator_type"].alias("accelerator_type"),
                    cls["accelerator_model"].alias("accelerator_model"),
                    cls["accelerator_count"].alias("accelerator_count")))


def classify_azure_catalog(items: DataFrame) -> DataFrame:
    """Distinct Azure sku names with their class."""
    names = items.select(F.col("skuName").alias("sku_name")).filter(F.col("sku_name").isNotNull()).distinct()
    cls = classify_azure("sku_name")
    return names.select("sku_name", cls["accelerator_type"].alias("accelerator_type"),
                        cls["accelerator_model"].alias("accelerator_model"),
                        cls["accelerator_count"].alias("accelerator_count"))


def classify_gcp_catalog(pages: DataFrame) -> DataFrame:
    """Distinct (description, resource family) pairs with their class."""
    pairs = (pages.select(F.explode("skus").alias("s"))
             .select(F.col("s.description").alias("description"),
                     F.col("s.category.resourceFamily").alias("resource_family"))
             .filter(F.col("description").isNotNull()).distinct())
    cls = classify_gcp("description", "resource_family")
    return pairs.select("description", "resource_family",
                        cls["accelerator_type"].alias("accelerator_type"),
                        cls["accelerator_model"].alias("accelerator_model"),
                        cls["accelerator_count"].alias("accelerator_count"))


def offer_join_audit(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Per offer file: distinct products, products without terms and term
    rows naming a SKU the file lacks, from one full outer join of the two
    per-(file, sku) tables."""
    p = products.select("offer_file", "sku").distinct().withColumn("_p", F.lit(True))
    t = terms.groupBy("offer_file", "sku").agg(F.count(F.lit(1)).alias("_terms"))
    both = p.join(t, ["offer_file", "sku"], "full_outer")
    has_p = F.col("_p").isNotNull()
    has_t = F.col("_terms").isNotNull()
    return both.groupBy("offer_file").agg(
        F.count_if(has_p).alias("products"),
        F.count_if(has_p & ~has_t).alias("products_without_terms"),
        F.coalesce(F.sum(F.when(~has_p, F.col("_terms"))), F.lit(0)).cast("bigint").alias("orphan_terms"))


def sku_price_changes(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Every change of a SKU's price between consecutive priced publications
    of its region (ordered by publication time, then file)."""
    prices = first_usd_price(terms).filter(F.col("price").isNotNull())
    rows = products.select("offer_file", "sku", "region_code", "published_at",
                           F.col("attributes.instanceType").alias("instance_type")).join(
        prices.select("offer_file", "sku", "price"), ["offer_file", "sku"], "inner")
    w = Window.partitionBy("region_code", "sku").orderBy("published_at", "offer_file")
    prev = rows.select("*", F.lag("published_at").over(w).alias("previous_published_at"),
                       F.lag("price").over(w).alias("previous_price"))
    changed = prev.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changed.select(
        "region_code", "sku", "published_at", "offer_file", "instance_type",
        "previous_published_at", "previous_price", "price",
        safe_divide(F.lit(100.0) * (F.col("price") - F.col("previous_price")), "previous_price")
        .alias("change_pct"))


def offer_price_history(archive: DataFrame) -> DataFrame:
    """Price of every archived product: that of its first term with a non-zero
    price, where a term's price is its first dimension's that is a number. NULL
    shows a gap."""
    def first(values: F.Column) -> F.Column:
        return F.get(values, F.lit(0))

    of_term = F.transform("terms", lambda t: first(F.filter(
        F.transform(t["priceDimensions"], lambda d: parse_decimal(d["usd"])), lambda p: p.isNotNull())))
    return archive.select("region_code", "sku", "published_at", "offer_file", "product_family", "instance_type",
                          first(F.filter(of_term, lambda p: p != 0)).alias("price"))
