"""Readers for raw landed provider documents (JSON), producing the same
flat tables the jobs take.

Offer files keep products and terms as JSON objects keyed by SKU, term code
and dimension code; reading them as maps and exploding with ``posexplode``
keeps document order, which the first-match price rules need. Each landed
document is one record, so a very large offer file is read by one task;
parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.sources.tables import as_utc_instants

_S = T.StringType()

OFFER_ATTRIBUTES = T.StructType([T.StructField(n, _S) for n in [
    "instanceType", "location", "tenancy", "operatingSystem", "preInstalledSw", "capacitystatus", "gpu",
    "vcpu", "memory", "licenseModel"]])

OFFER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("publicationDate", _S),
    T.StructField("products", T.MapType(_S, T.StructType([
        T.StructField("sku", _S), T.StructField("productFamily", _S),
        T.StructField("attributes", OFFER_ATTRIBUTES)]))),
    T.StructField("terms", T.StructType([
        T.StructField("OnDemand", T.MapType(_S, T.MapType(_S, T.StructType([
            T.StructField("effectiveDate", _S),
            T.StructField("priceDimensions", T.MapType(_S, T.StructType([
                T.StructField("rateCode", _S), T.StructField("unit", _S), T.StructField("description", _S),
                T.StructField("pricePerUnit", T.StructType([T.StructField("USD", _S)]))])))]))))])),
])


def read_offer_documents(spark: SparkSession, path: str, region_from_path: str = r"/([a-z]{2}(?:-[a-z]+)+-\d)/"):
    """Landed AWS offer documents to (products, terms) tables.

    ``offer_file`` is the document's path and ``region_code`` the region
    found in it; ``term_pos`` and dimension order follow the document."""
    docs = (spark.read.schema(OFFER_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
            .withColumn("offer_file", F.col("_metadata.file_path")))
    docs = docs.withColumn("region_code", F.regexp_extract("offer_file", region_from_path, 1))
    published = F.coalesce(F.to_timestamp("publicationDate"), F.col("_metadata.file_modification_time"))
    products = (docs.select("offer_file", "region_code", published.alias("published_at"),
                            F.explode("products").alias("sku", "p"))
                .select("offer_file", "region_code", "published_at", "sku",
                        F.col("p.productFamily").alias("product_family"), F.col("p.attributes").alias("attributes")))
    by_sku = docs.select("offer_file", F.explode("terms.OnDemand").alias("sku", "t"))
    terms = (by_sku.select("offer_file", "sku", F.posexplode("t").alias("term_pos", "term_code", "term"))
             .select("offer_file", "sku", "term_code", F.col("term_pos").cast("int").alias("term_pos"),
                     F.col("term.effectiveDate").alias("effective_date"),
                     F.transform(F.map_values("term.priceDimensions"), lambda d: F.struct(
                         d["rateCode"].alias("rateCode"), d["unit"].alias("unit"),
                         d["description"].alias("description"), d["pricePerUnit"]["USD"].alias("usd")))
                     .alias("price_dimensions")))
    return as_utc_instants(products), terms


def read_azure_pages(spark: SparkSession, path: str, items_schema: T.DataType) -> DataFrame:
    """Landed Azure retail price pages (``Items`` and ``NextPageLink``) as the
    page table: one row per page file."""
    schema = T.StructType([T.StructField("Items", items_schema), T.StructField("NextPageLink", _S)])
    pages = spark.read.schema(schema).option("multiLine", "true").json(path)
    return pages.select(F.col("_metadata.file_path").alias("page_url"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("Items").alias("items"), F.col("NextPageLink").alias("next_page_link"))


def read_gcp_pages(spark: SparkSession, path: str, skus_schema: T.DataType) -> DataFrame:
    """Landed GCP catalog pages (``skus`` and ``nextPageToken``) as the page table."""
    schema = T.StructType([T.StructField("skus", skus_schema), T.StructField("nextPageToken", _S)])
    pages = spark.read.schema(schema).option("multiLine", "true").json(path)
    return pages.select(F.col("_metadata.file_path").alias("page_token"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("skus"), F.coalesce("nextPageToken", F.lit("")).alias("next_page_token"))


SPOT_ENTRY = T.StructType([T.StructField("Timestamp", _S), T.StructField("SpotPrice", _S),
                           T.StructField("AvailabilityZone", _S), T.StructField("InstanceType", _S),
                           T.StructField("ProductDescription", _S)])


def read_spot_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed spot price history pages as raw ticks. Entries may sit under
    ``SpotPriceHistory`` or ``SpotPrices``; the polled region comes from a
    ``region=<code>`` folder and the delivery time from the file's time."""
    schema = T.StructType([T.StructField("SpotPriceHistory", T.ArrayType(SPOT_ENTRY)),
                           T.StructField("SpotPrices", T.ArrayType(SPOT_ENTRY)),
                           T.StructField("NextToken", _S)])
    pages = spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
    entries = pages.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"region=([^/]+)", 1).alias("region"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.explode(F.concat(F.coalesce("SpotPriceHistory", F.array()), F.coalesce("SpotPrices", F.array())))
        .alias("e"))
    return entries.select(
        "region", F.col("e.AvailabilityZone").alias("availability_zone"),
        F.col("e.InstanceType").alias("instance_type"), F.col("e.ProductDescription").alias("product_description"),
        F.col("e.SpotPrice").alias("spot_price"),
        F.to_timestamp("e.Timestamp").alias("tick_time"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
