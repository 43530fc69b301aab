"""Flattened views of landed provider catalogs.

The landed catalogs keep the providers' nesting (offer terms with price
dimension lists, Azure pages with item arrays, GCP pages with SKU arrays).
These readers flatten them with generators (``posexplode``) and array access,
which run inside the scan's stage with no shuffle, keeping each element's
document position for order-dependent rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.functions.numeric import parse_decimal
from acceltide.sources.tables import require_columns

AZURE_ITEM_FIELDS = ["currencyCode", "tierMinimumUnits", "retailPrice", "unitPrice",
                     "armRegionName", "location", "effectiveStartDate", "meterId", "meterName",
                     "productId", "skuId", "productName", "skuName", "serviceName", "serviceId",
                     "serviceFamily", "unitOfMeasure", "type", "isPrimaryMeterRegion", "armSkuName"]


def read_aws_offers(products: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per product, term and price dimension of each offer file.

    Products and terms join on (offer_file, sku); products without terms and
    terms without a product drop. ``usd`` is the dimension's text trimmed and
    read as a decimal number, else NULL.
    """
    require_columns(products, ["offer_file", "sku", "region_code", "published_at",
                               "product_family", "attributes"], "offer products")
    require_columns(terms, ["offer_file", "sku", "term_code", "term_pos", "price_dimensions"],
                    "offer terms")
    p = products.select(
        "offer_file", "sku", "region_code", "published_at", "product_family",
        F.col("attributes.instanceType").alias("instance_type"),
        F.col("attributes.location").alias("location"),
        F.col("attributes.tenancy").alias("tenancy"),
        F.col("attributes.operatingSystem").alias("operating_system"))
    t = terms.select("offer_file", "sku", "term_code", "term_pos",
                     F.posexplode("price_dimensions").alias("dim_pos", "dim"))
    return (p.join(t, ["offer_file", "sku"], "inner")
            .select("offer_file", "sku", "term_code", F.col("dim_pos").cast("int").alias("dim_pos"),
                    "region_code", "published_at", "product_family", "instance_type", "location",
                    "tenancy", "operating_system", F.col("term_pos").cast("int").alias("term_pos"),
                    F.col("dim.rateCode").alias("rate_code"), F.col("dim.unit").alias("unit"),
                    F.col("dim.usd").alias("usd_text"), parse_decimal("dim.usd").alias("usd")))


def read_azure_items(pages: DataFrame) -> DataFrame:
    """One row per item of every landed Azure page, as given; ``item_pos`` is
    the item's position in its page and ``price_type`` its ``type`` field."""
    require_columns(pages, ["page_url", "fetched_at", "items"], "Azure price pages")
    exploded = pages.select("page_url", "fetched_at",
                            F.posexplode("items").alias("item_pos", "item"))
    fields = [F.col(f"item.{f}").alias("price_type" if f == "type" else f) for f in AZURE_ITEM_FIELDS]
    return exploded.select("page_url", F.col("item_pos").cast("int").alias("item_pos"),
                           "fetched_at", *fields)


def gcp_unit_price(tier) -> F.Column:
    """USD amount of a tier: ``units`` (text, NULL as 0) + ``nanos`` / 1e9."""
    units = F.coalesce(parse_decimal(tier["unitPrice"]["units"]), F.lit(0.0))
    nanos = F.coalesce(tier["unitPrice"]["nanos"].cast("double"), F.lit(0.0))
    return F.when(tier.isNotNull(), units + nanos / F.lit(1e9))


def read_gcp_skus(pages: DataFrame) -> DataFrame:
    """One row per SKU of every landed GCP page, with the first pricing
    element and its first tier resolved."""
    require_columns(pages, ["page_token", "fetched_at", "skus"], "GCP SKU pages")
    exploded = pages.select("page_token", "fetched_at", F.posexplode("skus").alias("sku_pos", "s"))
    info = F.get(F.col("s.pricingInfo"), 0)
    expr = info["pricingExpression"]
    tier = F.get(expr["tieredRates"], 0)
    return exploded.select(
        "page_token", F.col("sku_pos").cast("int").alias("sku_pos"), "fetched_at",
        F.col("s.skuId").alias("sku_id"), F.col("s.description").alias("description"),
        F.col("s.category.resourceFamily").alias("resource_family"),
        F.col("s.category.resourceGroup").alias("resource_group"),
        F.col("s.category.usageType").alias("usage_type"),
        F.col("s.serviceRegions").alias("service_regions"),
        expr["usageUnit"].alias("usage_unit"),
        expr["displayQuantity"].alias("display_quantity"),
        tier["unitPrice"]["currencyCode"].alias("currency"),
        gcp_unit_price(tier).alias("unit_price"),
        F.when(expr["tieredRates"].isNull(), F.lit(0))
         .otherwise(F.size(expr["tieredRates"])).cast("int").alias("tier_count"),
    )
