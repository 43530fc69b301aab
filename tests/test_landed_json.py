import json
import os

from acceltide.operators.catalogs import collect_aws_ondemand, first_usd_price
from acceltide.sources.landed_json import read_offer_documents, read_spot_pages
from acceltide.sources.spot import read_spot_ticks


def write(path, doc):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(doc, fh)


def product(sku, it):
    return {"sku": sku, "productFamily": "Compute Instance",
            "attributes": {"instanceType": it, "location": "US East (N. Virginia)", "tenancy": "Shared",
                           "operatingSystem": "Linux"}}


def dims(*usd):
    return {f"d{i}": {"rateCode": f"r{i}", "unit": "Hrs", "description": "x", "pricePerUnit": {"USD": u}}
            for i, u in enumerate(usd)}


def test_offer_document_round_trip(spark, scratch):
    # A made-up offer document: four products, one without terms, and terms in document order.
    doc = {"publicationDate": "2024-05-01T00:00:00Z",
           "products": {"QX7": product("QX7", "g5.12xlarge"), "B2M": product("B2M", "g6.xlarge"),
                        "LL9": product("LL9", "p4d.24xlarge"), "Z0": product("Z0", "m6i.large")},
           "terms": {"OnDemand": {
               "QX7": {"t1": {"effectiveDate": "2024-01-01", "priceDimensions": dims("6.0")}},
               "B2M": {"t1": {"effectiveDate": "2024-01-01", "priceDimensions": dims("0.75")}},
               "LL9": {"t0": {"effectiveDate": "2024-01-01", "priceDimensions": dims("0.0", "5")},
                        "t9": {"effectiveDate": "2024-01-01", "priceDimensions": dims("32.0")}}}}}
    write(f"{scratch}/offers/us-east-1/index.json", doc)
    products, terms = read_offer_documents(spark, f"{scratch}/offers/us-east-1/index.json")
    assert products.count() == 4 and products.first().region_code == "us-east-1"
    prices = {r.sku: (r.term_code, r.price) for r in first_usd_price(terms).collect()}
    assert prices == {"QX7": ("t1", 6.0), "B2M": ("t1", 0.75), "LL9": ("t9", 32.0)}
    locations = spark.createDataFrame([("US East (N. Virginia)", "us-east-1")], "location string, region_code string")
    got = {r.sku: r.price_per_accel_hour for r in collect_aws_ondemand(products, terms, locations).collect()}
    assert got == {"QX7": 6.0, "B2M": 0.75, "LL9": 4.0}


def test_spot_pages_under_either_key(spark, scratch):
    # Made-up spot history pages, one under each key, below region folders.
    e = {"Timestamp": "2024-05-01T10:00:00Z", "SpotPrice": "1.25", "AvailabilityZone": "us-east-1a",
         "InstanceType": "g5.xlarge", "ProductDescription": "Linux/UNIX"}
    write(f"{scratch}/spot/region=us-east-1/p1.json", {"SpotPriceHistory": [e], "NextToken": ""})
    write(f"{scratch}/spot/region=eu-west-1/p1.json", {"SpotPrices": [dict(e, AvailabilityZone="eu-west-1a")]})
    ticks = read_spot_ticks(read_spot_pages(spark, f"{scratch}/spot"))
    rows = sorted((r.region, r.availability_zone, r.spot_price) for r in ticks.collect())
    assert rows == [("eu-west-1", "eu-west-1a", 1.25), ("us-east-1", "us-east-1a", 1.25)]
