import datetime as dt

from acceltide.operators import catalogs as cat
from acceltide.operators import spot as sp
from acceltide.sources.catalogs import read_gcp_skus
from acceltide.sources.spot import TICK_SCHEMA, read_spot_ticks
from acceltide.streaming.spot_stream import store_ticks

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def ticks(spark, rows):
    """rows: (zone, type, price text, tick_time, fetched_at); made-up polls."""
    data = [("us-east-1", z, t, "Linux/UNIX", p, tt, fa) for z, t, p, tt, fa in rows]
    return read_spot_ticks(spark.createDataFrame(data, TICK_SCHEMA))


def test_daily_median_per_accelerator(spark):
    f = T0 + dt.timedelta(days=1)
    t = ticks(spark, [("us-east-1a", "p5.48xlarge", "24", T0, f),
                      ("us-east-1b", "p5.48xlarge", "32", T0 + dt.timedelta(hours=1), f),
                      ("us-east-1c", "p5.48xlarge", "80", T0 + dt.timedelta(hours=2), f)])
    r = sp.collect_spot_daily(t).first()
    assert (r.price_hour_spot, r.price_per_accel_hour_spot, r.num_samples) == (32.0, 4.0, 3)
    assert (r.availability_zone, r.accelerator_model, r.pricing_type) == ("us-east-1c", "H100", "spot")


def test_dedupe_takes_latest_delivery(spark):
    f1, f2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    t = ticks(spark, [("a", "g5.xlarge", "1.0", T0, f1), ("a", "g5.xlarge", "1.0", T0, f1),
                      ("a", "g5.xlarge", None, T0, f2), ("a", "g5.xlarge", "2.0", T0, f2)])
    r = sp.dedupe_ticks(t).first()
    assert (r.spot_price, r.first_fetched_at, r.fetch_count) == (2.0, f1, 4)
    # The latest delivery decides even when it carries no readable price.
    f3 = T0 + dt.timedelta(days=3)
    t2 = t.unionByName(ticks(spark, [("a", "g5.xlarge", "n/a", T0, f3)]))
    assert sp.dedupe_ticks(t2).first().spot_price is None


def test_store_ticks_is_idempotent(spark, scratch):
    f1 = T0 + dt.timedelta(days=1)
    rows = [("a", "g5.xlarge", "1.0", T0, f1), ("a", "g5.xlarge", "1.0", T0, f1),
            ("b", "g5.xlarge", "3.0", T0 + dt.timedelta(hours=3), f1)]
    store = f"{scratch}/ticks"
    first = sorted(map(tuple, store_ticks(spark, ticks(spark, rows), store).collect()))
    again = sorted(map(tuple, store_ticks(spark, ticks(spark, rows), store).collect()))
    part = sorted(map(tuple, store_ticks(spark, ticks(spark, rows[:1]), store).collect()))
    assert first == again == part
    assert {r[-1] for r in first} == {2, 1}


def test_lookback_leaves_out_partial_first_day(spark):
    end = dt.datetime(2024, 3, 10, 6, 0, 0)
    rows = [("a", "g5.xlarge", "1.0", dt.datetime(2024, 3, 3, 12), end),
            ("a", "g5.xlarge", "2.0", dt.datetime(2024, 3, 5, 12), end),
            ("a", "g5.xlarge", "9.0", dt.datetime(2024, 3, 5, 13), end + dt.timedelta(hours=1))]
    out = sp.lookback_run(ticks(spark, rows), end).collect()
    assert [(r.date, r.price_hour_spot) for r in out] == [(dt.date(2024, 3, 5), 2.0)]


def test_estimates_fill_only_gaps(spark):
    f = T0 + dt.timedelta(days=1)
    observed = sp.collect_spot_daily(ticks(spark, [("a", "g5.xlarge", "1.0", T0, f)]))
    card = spark.createDataFrame([("g5.xlarge", 0.5, "2024-01-01", None), ("t3.micro", 0.01, "2024-01-01", None)],
                                 "instance_type string, spot_price_hour double, effective_from string, note string")
    out = sp.fill_spot_estimates(observed, card, "2024-03-01", "2024-03-02", ["us-east-1", "eu-west-1"])
    rows = {(r.region, r.date): r for r in out.collect()}
    assert len(rows) == 4
    assert rows[("us-east-1", dt.date(2024, 3, 1))].pricing_type == "spot"
    est = rows[("eu-west-1", dt.date(2024, 3, 2))]
    assert (est.pricing_type, est.price_hour_spot, est.data_source) == ("spot_estimated", 0.5, "rate_card")


DIM = "struct<rateCode:string,unit:string,description:string,usd:string>"


def test_first_usd_price_order(spark):
    terms = spark.createDataFrame(
        [("f", "s1", "t1", 0, [("r", "Hrs", "d", "0.0"), ("r", "Hrs", "d", "5")]),
         ("f", "s1", "t2", 1, [("r", "Hrs", "d", "2")]),
         ("f", "s2", "t1", 0, [("r", "Hrs", "d", "abc"), ("r", "Hrs", "d", "3")]),
         ("f", "s3", "t1", 0, [("r", "Hrs", "d", "pending")])],
        f"offer_file string, sku string, term_code string, term_pos int, price_dimensions array<{DIM}>")
    got = {r.sku: (r.term_code, r.price) for r in cat.first_usd_price(terms).collect()}
    assert got == {"s1": ("t2", 2.0), "s2": ("t1", 3.0), "s3": (None, None)}


def test_aws_observations_from_a_small_offer(spark):
    attrs = "struct<instanceType:string,location:string,tenancy:string,operatingSystem:string," \
            "preInstalledSw:string,capacitystatus:string,gpu:string,vcpu:string,memory:string,licenseModel:string>"
    va = "US East (N. Virginia)"
    products = spark.createDataFrame(
        [("f", "us-east-1", T0, s, "Compute Instance", (it, va, "Shared", "Linux", None, None, None, None, None, None))
         for s, it in [("H1", "g5.48xlarge"), ("H2", "g6e.xlarge"), ("H3", "c7g.medium")]],
        f"offer_file string, region_code string, published_at timestamp, sku string, product_family string, attributes {attrs}")
    terms = spark.createDataFrame(
        [("f", s, "t", 0, [("r", "Hrs", "d", usd)]) for s, usd in [("H1", "16.0"), ("H2", "1.25"), ("H3", "0.04")]],
        f"offer_file string, sku string, term_code string, term_pos int, price_dimensions array<{DIM}>")
    locations = spark.createDataFrame([(va, "us-east-1")], "location string, region_code string")
    got = {r.sku: (r.accelerator_model, r.accelerator_count, r.price_per_accel_hour)
           for r in cat.collect_aws_ondemand(products, terms, locations).collect()}
    assert got == {"H1": ("A10G", 1.0, 16.0), "H2": ("L40S", 1.0, 1.25)}


GCP_SKU = ("struct<skuId:string,name:string,description:string,category:struct<serviceDisplayName:string,"
           "resourceFamily:string,resourceGroup:string,usageType:string>,serviceRegions:array<string>,"
           "pricingInfo:array<struct<effectiveTime:string,pricingExpression:struct<usageUnit:string,"
           "usageUnitDescription:string,displayQuantity:double,tieredRates:array<struct<startUsageAmount:double,"
           "unitPrice:struct<currencyCode:string,units:string,nanos:bigint>>>>>>,serviceProviderName:string>")


def gcp_sku(sku_id, regions, unit="hour", units="2", nanos=500000000):
    price = [(None, (unit, None, None, [(0.0, ("USD", units, nanos))]))]
    return (sku_id, None, "Nvidia Tesla T4 GPU", (None, "Compute", "GPU", "OnDemand"), regions, price, None)


def test_gcp_regions_and_units(spark):
    pages = spark.createDataFrame(
        [("p1", T0, [gcp_sku("a", ["US-EAST1", "europe-west4"]), gcp_sku("b", None),
                     gcp_sku("c", []), gcp_sku("d", ["us-east1"], unit="h")], "")],
        f"page_token string, fetched_at timestamp, skus array<{GCP_SKU}>, next_page_token string")
    got = sorted((r.sku_id, r.region, r.price_per_accel_hour) for r in cat.collect_gcp_ondemand(pages).collect())
    assert got == [("a", "europe-west4", 2.5), ("a", "us-east1", 2.5), ("b", "global", 2.5)]
    flat = {r.sku_id: (r.unit_price, r.tier_count) for r in read_gcp_skus(pages).collect()}
    assert flat["a"] == (2.5, 1)


def test_sku_price_changes_and_join_audit(spark):
    attrs = "struct<instanceType:string,location:string,tenancy:string,operatingSystem:string," \
            "preInstalledSw:string,capacitystatus:string,gpu:string,vcpu:string,memory:string,licenseModel:string>"
    a = ("g5.xlarge", "US East (N. Virginia)", "Shared", "Linux", None, None, None, None, None, None)
    # Made-up publications of one region: the price moves once, then stays; sku9 has no terms.
    pubs = [("f1", T0, "1.0"), ("f2", T0 + dt.timedelta(days=30), "1.2"), ("f3", T0 + dt.timedelta(days=60), "1.2")]
    products = spark.createDataFrame(
        [(f, "us-east-1", t, "sku1", "Compute Instance", a) for f, t, _ in pubs]
        + [("f1", "us-east-1", T0, "sku9", "Compute Instance", a)],
        f"offer_file string, region_code string, published_at timestamp, sku string, product_family string, attributes {attrs}")
    terms = spark.createDataFrame(
        [(f, "sku1", "t", 0, [("r", "Hrs", "d", usd)]) for f, _, usd in pubs] + [("f2", "ghost", "t", 0, [("r", "Hrs", "d", "1")])],
        f"offer_file string, sku string, term_code string, term_pos int, price_dimensions array<{DIM}>")
    changes = cat.sku_price_changes(products, terms).collect()
    assert [(r.offer_file, r.previous_price, r.price, round(r.change_pct, 6)) for r in changes] == [("f2", 1.0, 1.2, 20.0)]
    audit = {r.offer_file: (r.products, r.products_without_terms, r.orphan_terms)
             for r in cat.offer_join_audit(products, terms).collect()}
    assert audit == {"f1": (2, 1, 0), "f2": (1, 0, 1), "f3": (1, 0, 0)}
