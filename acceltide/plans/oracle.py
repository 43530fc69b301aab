"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a common table expression over the landed tables, registered
as views under their own names. ``oracle_queries()`` composes them into one
statement per job; the test suite runs each statement in DuckDB and compares
its rows with the Spark job's. The SQL is a second, independent statement of
the same rules, not how the jobs run.
"""

from __future__ import annotations

from acceltide.functions.rules import AWS_PREFIX_RULES, AZURE_SKU_RULES, GCP_GPU_TOKENS, GCP_TPU_TOKENS


def _case(branches, default="NULL") -> str:
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in branches) + f" ELSE {default} END"


def aws_class_sql(c: str) -> tuple[str, str]:
    """(model, count) CASE expressions of the AWS prefix rules over column ``c``."""
    conds = [f"starts_with(lower({c}), '{p}')" for p, _, _ in AWS_PREFIX_RULES]
    return (_case([(x, f"'{m}'") for x, (_, m, _) in zip(conds, AWS_PREFIX_RULES)]),
            _case([(x, f"{n}") for x, (_, _, n) in zip(conds, AWS_PREFIX_RULES)], "0.0"))


def azure_class_sql(c: str) -> tuple[str, str]:
    """(model, count) CASE expressions of the Azure exact-then-contained rules."""
    name = f"replace(lower({c}), 'standard_', '')"
    word = f"regexp_extract({name}, '\\S+', 0)"
    conds = ([f"{name} = '{p}'" for p, _, _ in AZURE_SKU_RULES]
             + [f"contains({word}, '{p}')" for p, _, _ in AZURE_SKU_RULES])
    outs = AZURE_SKU_RULES + AZURE_SKU_RULES
    return (_case([(x, f"'{m}'") for x, (_, m, _) in zip(conds, outs)]),
            _case([(x, f"{n}") for x, (_, _, n) in zip(conds, outs)], "0.0"))


def gcp_class_sql(desc: str, family: str) -> tuple[str, str]:
    """(type, model) CASE expressions of the gated GCP rules."""
    d, f = f"lower({desc})", f"coalesce(lower({family}), '')"
    tpu = f"(contains({d}, 'tpu') OR contains({f}, 'tpu'))"
    gpu = f"(contains({d}, 'nvidia') OR contains({d}, 'gpu'))"
    branches = ([(f"{tpu} AND contains({d}, '{t}')", ("'TPU'", f"'TPU{t}'")) for t in GCP_TPU_TOKENS]
                + [(f"{gpu} AND contains({d}, '{t}')", ("'GPU'", f"'{t.split()[-1].upper()}'"))
                   for t in GCP_GPU_TOKENS])
    return (_case([(c, v[0]) for c, v in branches]), _case([(c, v[1]) for c, v in branches]))


def quantile_ctes(name: str, source: str, keys: list[str], value: str, specs) -> str:
    """CTEs ``<name>_vc``, ``<name>_rk`` and ``<name>``: per group the row
    count ``n`` and one column per (column, q, method) spec, by NumPy's
    'linear' interpolation ('lerp') or the mean of the middle pair
    ('midpoint'), computed from explicit order statistics."""
    k = ", ".join(keys)
    picks, finals = [], []
    for col, q, method in specs:
        pos = f"(CAST(n - 1 AS DOUBLE) * CAST({q} AS DOUBLE))"
        picks.append(f"max(v) FILTER (WHERE cum - c <= floor({pos}) AND floor({pos}) < cum) AS {col}_a")
        picks.append(f"max(v) FILTER (WHERE cum - c <= ceil({pos}) AND ceil({pos}) < cum) AS {col}_b")
        picks.append(f"max({pos} - floor({pos})) AS {col}_t")
        a, b, t = f"{col}_a", f"{col}_b", f"{col}_t"
        if method == "midpoint":
            finals.append(f"CASE WHEN {t} = 0 THEN {a} ELSE ({a} + {b}) / 2 END AS {col}")
        else:
            finals.append(f"CASE WHEN {t} >= 0.5 THEN {b} - ({b} - {a}) * (1 - {t}) "
                          f"ELSE {a} + ({b} - {a}) * {t} END AS {col}")
    return f"""{name}_vc AS (
  SELECT {k}, {value} AS v, count(*) AS c FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL
),
{name}_rk AS (
  SELECT *, sum(c) OVER (PARTITION BY {k} ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(c) OVER (PARTITION BY {k}) AS n
  FROM {name}_vc
),
{name}_pk AS (
  SELECT {k}, CAST(max(n) AS BIGINT) AS n, {", ".join(picks)} FROM {name}_rk GROUP BY {k}
),
{name} AS (
  SELECT {k}, n, {", ".join(finals)} FROM {name}_pk
)"""


def summary_ctes(name: str, source: str, value: str) -> str:
    """Per-key and per-cloud 'ALL' quantiles (median, p10, p90) of ``value``."""
    keys = "date, cloud, region, accelerator_type, accelerator_model"
    return f"""{name}_src AS (
  SELECT date, cloud, region, accelerator_type, accelerator_model, 0 AS lvl, {value} AS x FROM {source}
  UNION ALL
  SELECT date, cloud, NULL, accelerator_type, accelerator_model, 1 AS lvl, {value} FROM {source}
),
""" + quantile_ctes(name, f"{name}_src", keys.split(", ") + ["lvl"], "x",
                    [("p50", 0.5, "midpoint"), ("p10", 0.1, "lerp"), ("p90", 0.9, "lerp")])

# Typed on-demand observations: parsed stamps, family cloud, legacy upgrade.
TYPED_ONDEMAND_SQL = r"""
od_family AS (
  SELECT *,
    CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'aws_gpu_prices_') THEN 'aws'
         WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'azure_gpu_prices_') THEN 'azure'
         WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'gcp_accel_prices_') THEN 'gcp'
    END AS family,
    CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
           OR regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(timestamp_utc AS TIMESTAMP) END AS ts,
    CASE WHEN isnan(price_per_accel_hour) THEN NULL ELSE price_per_accel_hour END AS p_accel,
    CASE WHEN isnan(price_per_gpu_hour) THEN NULL ELSE price_per_gpu_hour END AS p_gpu
  FROM ondemand_history
),
typed_ondemand AS (
  SELECT source_file, ts AS timestamp_utc, CAST(ts AS DATE) AS date,
    coalesce(cloud, family) AS cloud, region,
    CASE family WHEN 'aws' THEN instance_type WHEN 'azure' THEN vm_sku WHEN 'gcp' THEN sku_id END AS sku,
    CASE WHEN family IN ('aws', 'azure') AND accelerator_type IS NULL THEN 'GPU'
         ELSE accelerator_type END AS accelerator_type,
    CASE WHEN family IN ('aws', 'azure') AND accelerator_type IS NULL
         THEN coalesce(accelerator_model, gpu_model) ELSE accelerator_model END AS accelerator_model,
    CASE WHEN family IN ('aws', 'azure') AND accelerator_type IS NULL
         THEN coalesce(accelerator_count, num_gpus) ELSE accelerator_count END AS accelerator_count,
    CASE WHEN family IN ('aws', 'azure') AND accelerator_type IS NULL
         THEN coalesce(p_accel, p_gpu) ELSE p_accel END AS price_per_accel_hour
  FROM od_family
)"""

# On-demand cleaning: valid price, non-NULL key, inclusive IQR fences.
CLEAN_ONDEMAND_SQL = TYPED_ONDEMAND_SQL + r""",
od_valid AS (
  SELECT * FROM typed_ondemand
  WHERE price_per_accel_hour IS NOT NULL AND isfinite(price_per_accel_hour)
    AND price_per_accel_hour > 0
    AND date IS NOT NULL AND cloud IS NOT NULL AND region IS NOT NULL
    AND accelerator_type IS NOT NULL AND accelerator_model IS NOT NULL
),
""" + quantile_ctes("od_bounds", "od_valid", ["date", "cloud", "region", "accelerator_type", "accelerator_model"], "price_per_accel_hour", [("q1", 0.25, "lerp"), ("q3", 0.75, "lerp")]) + r""",
od_flagged AS (
  SELECT v.*, b.q1 - 1.5 * (b.q3 - b.q1) AS lower_bound, b.q3 + 1.5 * (b.q3 - b.q1) AS upper_bound,
    b.n >= 4 AND NOT (v.price_per_accel_hour >= b.q1 - 1.5 * (b.q3 - b.q1)
                      AND v.price_per_accel_hour <= b.q3 + 1.5 * (b.q3 - b.q1)) AS is_outlier
  FROM od_valid v JOIN od_bounds b USING (date, cloud, region, accelerator_type, accelerator_model)
),
clean_ondemand AS (
  SELECT source_file, timestamp_utc, date, cloud, region, sku, accelerator_type, accelerator_model,
    accelerator_count, price_per_accel_hour
  FROM od_flagged WHERE NOT is_outlier
)"""

# Daily on-demand quantiles per key and per-cloud 'ALL' rollup.
ONDEMAND_SUMMARY_SQL = CLEAN_ONDEMAND_SQL + r""",
""" + summary_ctes("od_q", "clean_ondemand", "price_per_accel_hour") + r""",
od_summary AS (
  SELECT date, cloud, CASE WHEN lvl = 1 THEN 'ALL' ELSE region END AS region,
    accelerator_type, accelerator_model, n AS num_instances,
    round_even(p50 * 10000, 0) / 10000 AS median_price_per_accel_hour_ondemand,
    round_even(p10 * 10000, 0) / 10000 AS p10_price_per_accel_hour_ondemand,
    round_even(p90 * 10000, 0) / 10000 AS p90_price_per_accel_hour_ondemand
  FROM od_q
)"""

# Typed spot observations and their cleaning.
CLEAN_SPOT_SQL = r"""
typed_spot AS (
  SELECT source_file,
    CASE WHEN regexp_matches(timestamp_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
         THEN TRY_CAST(regexp_replace(timestamp_utc, 'Z$', '') AS TIMESTAMP) END AS timestamp_utc,
    cloud, pricing_type, region, instance_type, accelerator_type, accelerator_model,
    accelerator_count,
    CASE WHEN isnan(price_hour_spot) THEN NULL ELSE price_hour_spot END AS price_hour_spot,
    CASE WHEN isnan(price_per_accel_hour_spot) THEN NULL ELSE price_per_accel_hour_spot END AS price_per_accel_hour_spot,
    availability_zone,
    CASE WHEN regexp_matches(regexp_replace(spot_timestamp, '\+00:00Z$', '+00:00'),
                             '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$')
         THEN TRY_CAST(regexp_replace(spot_timestamp, '(\+00:00Z|\+00:00|Z)$', '') AS TIMESTAMP)
    END AS spot_timestamp,
    num_samples, data_source
  FROM spot_history
),
read_spot AS (
  SELECT source_file, timestamp_utc, CAST(timestamp_utc AS DATE) AS date, cloud, pricing_type,
    region, instance_type, accelerator_type, accelerator_model, accelerator_count, price_hour_spot,
    price_per_accel_hour_spot, availability_zone, spot_timestamp, num_samples, data_source
  FROM typed_spot
),
sp_valid AS (
  SELECT * FROM read_spot
  WHERE price_per_accel_hour_spot IS NOT NULL AND isfinite(price_per_accel_hour_spot)
    AND price_per_accel_hour_spot > 0
    AND date IS NOT NULL AND cloud IS NOT NULL AND region IS NOT NULL
    AND accelerator_type IS NOT NULL AND accelerator_model IS NOT NULL
),
""" + quantile_ctes("sp_bounds", "sp_valid", ["date", "cloud", "region", "accelerator_type", "accelerator_model"], "price_per_accel_hour_spot", [("q1", 0.25, "lerp"), ("q3", 0.75, "lerp")]) + r""",
clean_spot AS (
  SELECT v.* FROM sp_valid v JOIN sp_bounds b USING (date, cloud, region, accelerator_type, accelerator_model)
  WHERE b.n < 4 OR (v.price_per_accel_hour_spot >= b.q1 - 1.5 * (b.q3 - b.q1)
                    AND v.price_per_accel_hour_spot <= b.q3 + 1.5 * (b.q3 - b.q1))
),
""" + summary_ctes("sp_q", "clean_spot", "price_per_accel_hour_spot") + r""",
spot_summary AS (
  SELECT date, cloud, CASE WHEN lvl = 1 THEN 'ALL' ELSE region END AS region,
    accelerator_type, accelerator_model, n AS num_instances_spot,
    round_even(p50 * 10000, 0) / 10000 AS median_price_per_accel_hour_spot,
    round_even(p10 * 10000, 0) / 10000 AS p10_price_per_accel_hour_spot,
    round_even(p90 * 10000, 0) / 10000 AS p90_price_per_accel_hour_spot
  FROM sp_q
)"""

# Spot median, discount and spreads on every on-demand summary row.
MERGED_SUMMARY_SQL = ONDEMAND_SUMMARY_SQL + "," + CLEAN_SPOT_SQL + r""",
merged AS (
  SELECT o.date, o.cloud, o.region, o.accelerator_type, o.accelerator_model, o.num_instances,
    o.median_price_per_accel_hour_ondemand, o.p10_price_per_accel_hour_ondemand,
    o.p90_price_per_accel_hour_ondemand, s.median_price_per_accel_hour_spot,
    CASE WHEN s.median_price_per_accel_hour_spot IS NOT NULL AND o.median_price_per_accel_hour_ondemand > 0
      THEN round_even((1 - s.median_price_per_accel_hour_spot / o.median_price_per_accel_hour_ondemand) * 10000, 0) / 10000
    END AS spot_discount_median,
    CASE WHEN s.median_price_per_accel_hour_spot IS NOT NULL AND o.median_price_per_accel_hour_ondemand > 0
      THEN round_even((o.median_price_per_accel_hour_ondemand - s.median_price_per_accel_hour_spot) * 10000, 0) / 10000
    END AS spot_spread_abs,
    CASE WHEN s.median_price_per_accel_hour_spot IS NOT NULL AND o.median_price_per_accel_hour_ondemand > 0
      THEN round_even(100 * (1 - s.median_price_per_accel_hour_spot / o.median_price_per_accel_hour_ondemand) * 100, 0) / 100
    END AS spot_spread_pct
  FROM od_summary o LEFT JOIN spot_summary s
    ON o.date = s.date AND o.cloud = s.cloud AND o.region = s.region
   AND o.accelerator_type = s.accelerator_type AND o.accelerator_model = s.accelerator_model
)"""

# Series metrics, rolling z-scores and the stress index of the 'ALL' rows.
STRESS_SQL = r""",
st_series AS (
  SELECT date, cloud, accelerator_model, median_price_per_accel_hour_ondemand AS p
  FROM od_summary WHERE region = 'ALL'
),
st_lags AS (
  SELECT *, lag(p, 30) OVER w AS p30, lag(p, 60) OVER w AS p60,
    max(p) OVER (PARTITION BY cloud, accelerator_model ORDER BY date
                 ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS peak,
    count(*) OVER (PARTITION BY cloud, accelerator_model) AS n
  FROM st_series WINDOW w AS (PARTITION BY cloud, accelerator_model ORDER BY date)
),
st_metrics AS (
  SELECT date, cloud, accelerator_model, n,
    CASE WHEN p30 > 0 THEN (p - p30) / p30 END AS roc_30,
    CASE WHEN peak > 0 THEN (p - peak) / peak END AS dd_365,
    (p - 2 * p30 + p60) / 30 AS accel_30
  FROM st_lags
),
st_rolling AS (
  SELECT *,
    avg(roc_30) OVER f AS m_r, stddev_samp(roc_30) OVER f AS s_r, count(roc_30) OVER f AS c_r,
    avg(dd_365) OVER f AS m_d, stddev_samp(dd_365) OVER f AS s_d, count(dd_365) OVER f AS c_d,
    avg(accel_30) OVER f AS m_a, stddev_samp(accel_30) OVER f AS s_a, count(accel_30) OVER f AS c_a
  FROM st_metrics
  WINDOW f AS (PARTITION BY cloud, accelerator_model ORDER BY date ROWS BETWEEN 179 PRECEDING AND CURRENT ROW)
),
stress_components AS (
  SELECT date, cloud, accelerator_model, roc_30, dd_365, accel_30,
    CASE WHEN roc_30 IS NOT NULL AND c_r >= least(30, floor(n / 2)) AND s_r > 0
         THEN (roc_30 - m_r) / s_r ELSE 0.0 END AS z_roc_30,
    CASE WHEN dd_365 IS NOT NULL AND c_d >= least(30, floor(n / 2)) AND s_d > 0
         THEN (dd_365 - m_d) / s_d ELSE 0.0 END AS z_dd_365,
    CASE WHEN accel_30 IS NOT NULL AND c_a >= least(30, floor(n / 2)) AND s_a > 0
         THEN (accel_30 - m_a) / s_a ELSE 0.0 END AS z_accel_30
  FROM st_rolling
),
stress AS (
  SELECT date, cloud, accelerator_model,
    -0.4 * z_roc_30 - 0.4 * z_dd_365 - 0.2 * z_accel_30 + 0.0 AS stress_core
  FROM stress_components
)"""

# The 14-column daily summary.
SUMMARY_SQL = MERGED_SUMMARY_SQL + STRESS_SQL + r""",
summary AS (
  SELECT m.*, s.stress_core FROM merged m
  LEFT JOIN stress s ON m.date = s.date AND m.cloud = s.cloud AND m.accelerator_model = s.accelerator_model
)"""

# Typed spot ticks and their de-duplication.
TYPED_TICKS_SQL = r"""
typed_ticks AS (
  SELECT region, availability_zone, instance_type, product_description,
    CASE WHEN regexp_matches(trim(spot_price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(spot_price) AS DOUBLE) END AS spot_price,
    CAST(tick_time AS TIMESTAMP) AS tick_time, CAST(fetched_at AS TIMESTAMP) AS fetched_at
  FROM spot_ticks
)"""


def distinct_ticks_sql(source: str) -> str:
    """CTE ``distinct_ticks`` over the typed tick rows of ``source``."""
    return f"""
distinct_ticks AS (
  SELECT region, availability_zone, instance_type, product_description, tick_time,
    arg_max_null(spot_price, (fetched_at, spot_price IS NOT NULL, coalesce(spot_price, -1e308))) AS spot_price,
    min(fetched_at) AS first_fetched_at, count(*) AS fetch_count
  FROM {source} GROUP BY ALL
)"""


DISTINCT_TICKS_SQL = TYPED_TICKS_SQL + "," + distinct_ticks_sql("typed_ticks")

AWS_CLASS_SQL = r"""
CASE WHEN starts_with(lower({c}), 'p3.') THEN 'V100' WHEN starts_with(lower({c}), 'p3dn.') THEN 'V100'
     WHEN starts_with(lower({c}), 'p4d.') THEN 'A100' WHEN starts_with(lower({c}), 'p4de.') THEN 'A100'
     WHEN starts_with(lower({c}), 'p5.') THEN 'H100' WHEN starts_with(lower({c}), 'g4dn.') THEN 'T4'
     WHEN starts_with(lower({c}), 'g5.') THEN 'A10G' WHEN starts_with(lower({c}), 'g6.') THEN 'L4'
     WHEN starts_with(lower({c}), 'g6e.') THEN 'L40S' WHEN starts_with(lower({c}), 'p5e.') THEN 'H200' END"""

AWS_COUNT_SQL = r"""
CASE WHEN starts_with(lower({c}), 'p3.') THEN 1.0 WHEN starts_with(lower({c}), 'p3dn.') THEN 8.0
     WHEN starts_with(lower({c}), 'p4d.') THEN 8.0 WHEN starts_with(lower({c}), 'p4de.') THEN 8.0
     WHEN starts_with(lower({c}), 'p5.') THEN 8.0 WHEN starts_with(lower({c}), 'g4dn.') THEN 1.0
     WHEN starts_with(lower({c}), 'g5.') THEN 1.0 WHEN starts_with(lower({c}), 'g6.') THEN 1.0
     WHEN starts_with(lower({c}), 'g6e.') THEN 1.0 WHEN starts_with(lower({c}), 'p5e.') THEN 8.0
     ELSE 0.0 END"""

DAILY_SPOT_CHAIN_SQL = r"""
tracked AS (
  SELECT * FROM distinct_ticks
  WHERE spot_price IS NOT NULL AND product_description = 'Linux/UNIX'
    AND region IN ('us-east-1', 'us-west-2', 'eu-west-1')
    AND instance_type IN ('p3.2xlarge', 'p3.8xlarge', 'p3.16xlarge', 'p3dn.24xlarge',
      'p4d.24xlarge', 'p4de.24xlarge', 'p5.48xlarge', 'g4dn.xlarge', 'g4dn.2xlarge',
      'g4dn.4xlarge', 'g4dn.12xlarge', 'g5.xlarge', 'g5.2xlarge', 'g5.4xlarge', 'g5.12xlarge',
      'g6.xlarge', 'g6.2xlarge', 'g6.4xlarge', 'g6.12xlarge', 'g6e.xlarge', 'g6e.2xlarge',
      'g6e.4xlarge', 'g6e.12xlarge')
),
daily_agg AS (
  SELECT region, instance_type, CAST(tick_time AS DATE) AS date,
    quantile_cont(spot_price, 0.5) AS price_hour_spot, count(*) AS num_samples,
    max(tick_time) AS spot_timestamp, arg_max(availability_zone, (tick_time, availability_zone)) AS availability_zone
  FROM tracked GROUP BY ALL
),
daily_spot AS (
  SELECT region, instance_type, date, CAST(date AS TIMESTAMP) AS timestamp_utc, 'aws' AS cloud,
    'spot' AS pricing_type, 'GPU' AS accelerator_type,
    """ + AWS_CLASS_SQL.format(c="instance_type") + r""" AS accelerator_model,
    """ + AWS_COUNT_SQL.format(c="instance_type") + r""" AS accelerator_count,
    price_hour_spot,
    price_hour_spot / nullif(""" + AWS_COUNT_SQL.format(c="instance_type") + r""", 0) AS price_per_accel_hour_spot,
    availability_zone, spot_timestamp, num_samples
  FROM daily_agg
),
daily_spot_kept AS (
  SELECT * FROM daily_spot WHERE accelerator_count > 0 AND price_hour_spot > 0 AND price_per_accel_hour_spot > 0
)"""

DAILY_SPOT_SQL = DISTINCT_TICKS_SQL + "," + DAILY_SPOT_CHAIN_SQL


# Each SKU's first non-zero term price, in document order.
FIRST_USD_PRICE_SQL = r"""
usd_terms AS (
  SELECT offer_file, sku, term_code, term_pos,
    list_filter(list_transform(price_dimensions, lambda d:
      CASE WHEN regexp_matches(trim(d.usd), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
           THEN TRY_CAST(trim(d.usd) AS DOUBLE) END), lambda x: x IS NOT NULL)[1] AS price
  FROM aws_offer_terms
),
first_usd AS (
  SELECT offer_file, sku,
    arg_min(term_code, term_pos) FILTER (WHERE price IS NOT NULL AND price <> 0) AS term_code,
    arg_min(price, term_pos) FILTER (WHERE price IS NOT NULL AND price <> 0) AS price
  FROM usd_terms GROUP BY offer_file, sku
)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select


# Final statements, keyed by job name.
def oracle_queries() -> dict[str, str]:
    """DuckDB statements for the jobs whose result SQL can state exactly."""
    od, clean, osum = TYPED_ONDEMAND_SQL, CLEAN_ONDEMAND_SQL, ONDEMAND_SUMMARY_SQL
    spot = CLEAN_SPOT_SQL
    merged, summ = MERGED_SUMMARY_SQL, SUMMARY_SQL
    stress_only = ONDEMAND_SUMMARY_SQL + STRESS_SQL
    return {
        "read_ondemand": _with(od, "SELECT * FROM typed_ondemand"),
        "clean_ondemand": _with(clean, "SELECT * FROM clean_ondemand"),
        "iqr_outliers": _with(clean, """SELECT source_file, timestamp_utc, date, cloud, region, sku,
            accelerator_type, accelerator_model, accelerator_count, price_per_accel_hour,
            lower_bound, upper_bound FROM od_flagged WHERE is_outlier"""),
        "high_price_alerts": _with(od, """SELECT * FROM typed_ondemand
            WHERE price_per_accel_hour > 200 AND NOT isnan(price_per_accel_hour)"""),
        "quarantine_invalid_ondemand": _with(od, """SELECT * FROM typed_ondemand
            WHERE NOT coalesce(accelerator_count <= 0, false)
              AND price_per_accel_hour IS NOT NULL AND isfinite(price_per_accel_hour)
              AND price_per_accel_hour > 0 AND accelerator_model IS NOT NULL AND region IS NOT NULL"""),
        "cleaning_audit": _with(clean, """SELECT
            (SELECT count(*) FROM typed_ondemand) AS initial_rows,
            (SELECT count(*) FROM typed_ondemand WHERE NOT coalesce(price_per_accel_hour > 0
                 AND isfinite(price_per_accel_hour), false)) AS invalid_rows,
            (SELECT count(*) FROM typed_ondemand WHERE coalesce(price_per_accel_hour > 0
                 AND isfinite(price_per_accel_hour), false)) - (SELECT count(*) FROM od_valid) AS null_key_rows,
            (SELECT count(*) FROM od_flagged WHERE is_outlier) AS outlier_rows,
            (SELECT count(*) FROM clean_ondemand) AS final_rows,
            CASE WHEN (SELECT count(*) FROM typed_ondemand) > 0 THEN 100.0 * (SELECT count(*) FROM clean_ondemand)
                 / (SELECT count(*) FROM typed_ondemand) END AS retained_pct"""),
        "ondemand_price_summary": _with(osum, "SELECT * FROM od_summary"),
        "read_spot": _with(spot, "SELECT * FROM read_spot"),
        "clean_spot": _with(spot, "SELECT * FROM clean_spot"),
        "spot_price_summary": _with(spot, "SELECT * FROM spot_summary"),
        "validate_spot_history": _with(spot, """SELECT * FROM read_spot
            WHERE coalesce(accelerator_count > 0, false)
              AND coalesce(price_hour_spot > 0 AND NOT isnan(price_hour_spot), false)
              AND coalesce(price_per_accel_hour_spot > 0 AND NOT isnan(price_per_accel_hour_spot), false)
              AND accelerator_model IS NOT NULL AND instance_type IS NOT NULL"""),
        "latest_spot_snapshot": _with(spot, """SELECT * FROM read_spot
            WHERE date = (SELECT max(date) FROM read_spot)"""),
        "merge_spot": _with(merged, "SELECT * FROM merged"),
        "stress_components": _with(stress_only, "SELECT * FROM stress_components"),
        "stress_index": _with(stress_only, "SELECT * FROM stress"),
        "build_summary": _with(summ, "SELECT * FROM summary"),
        "region_scope": _with(summ, """SELECT * FROM summary
            WHERE contains(lower(region), 'us') OR region = 'ALL'"""),
        "summary_counts": _with(summ, """SELECT accelerator_type, cloud, count(*) AS rows,
            count(*) FILTER (WHERE region = 'ALL') AS all_rows FROM summary GROUP BY ALL"""),
        "spot_coverage": _with(summ, """SELECT count(median_price_per_accel_hour_spot) AS rows_with_spot,
            count(*) AS total_rows, avg(spot_discount_median) AS mean_discount FROM summary"""),
        "stress_audit": _with(summ, """SELECT
            (SELECT count(*) FROM (SELECT DISTINCT cloud, accelerator_model FROM summary WHERE region = 'ALL')) AS series,
            (SELECT count(*) FROM (SELECT cloud, accelerator_model FROM summary WHERE region = 'ALL'
                                   GROUP BY ALL HAVING count(*) < 30)) AS short_series,
            (SELECT count(stress_core) FROM summary) AS rows_with_stress"""),
        "top_discounts": _with(summ, """SELECT CAST(row_number() OVER (ORDER BY spot_discount_median DESC, date,
              cloud, region, accelerator_type, accelerator_model) AS INTEGER) AS rank,
            date, cloud, region, accelerator_type, accelerator_model, spot_discount_median,
            median_price_per_accel_hour_ondemand, median_price_per_accel_hour_spot
            FROM summary WHERE spot_discount_median IS NOT NULL
            ORDER BY rank LIMIT 3"""),
        "top_stress": _with(summ, """SELECT CAST(row_number() OVER (ORDER BY stress_core DESC, date, cloud,
              accelerator_type, accelerator_model) AS INTEGER) AS rank,
            date, cloud, accelerator_type, accelerator_model, stress_core
            FROM summary WHERE region = 'ALL' AND stress_core IS NOT NULL ORDER BY rank LIMIT 5"""),
        "price_series": _with(summ, """SELECT cloud, date, accelerator_model,
            median_price_per_accel_hour_ondemand AS price FROM summary
            WHERE region = 'ALL' AND accelerator_model = 'H100'
              AND median_price_per_accel_hour_ondemand IS NOT NULL ORDER BY cloud, date"""),
        "available_models": _with(summ, """SELECT accelerator_model,
            CASE WHEN bool_or(accelerator_model = 'H100') OVER () THEN accelerator_model = 'H100'
                 ELSE row_number() OVER (ORDER BY accelerator_model) = 1 END AS is_default
            FROM (SELECT DISTINCT accelerator_model FROM summary
                  WHERE accelerator_type = 'GPU' AND accelerator_model IS NOT NULL)
            ORDER BY accelerator_model"""),
        "latest_price_change": _with(summ, """SELECT cloud, accelerator_model, date AS latest_date,
              p AS latest_price, prev AS previous_price,
              CASE WHEN p IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN 100.0 * (p - prev) / prev END AS change_pct
            FROM (SELECT cloud, accelerator_model, date, median_price_per_accel_hour_ondemand AS p,
                    lead(median_price_per_accel_hour_ondemand) OVER w AS prev, row_number() OVER w AS rn
                  FROM summary WHERE region = 'ALL'
                  WINDOW w AS (PARTITION BY cloud, accelerator_model ORDER BY date DESC))
            WHERE rn = 1"""),
        "series_change": _with(summ, """SELECT cloud, accelerator_model, date AS latest_date, p AS current_price,
              CASE WHEN prev IS NOT NULL AND prev > 0 THEN 100.0 * (p - prev) / prev ELSE 0.0 END AS change_pct
            FROM (SELECT cloud, accelerator_model, date, median_price_per_accel_hour_ondemand AS p,
                    lead(median_price_per_accel_hour_ondemand) OVER w AS prev, row_number() OVER w AS rn
                  FROM summary WHERE region = 'ALL' AND median_price_per_accel_hour_ondemand IS NOT NULL
                  WINDOW w AS (PARTITION BY cloud, accelerator_model ORDER BY date DESC))
            WHERE rn = 1"""),
        "overall_change": _with(summ, """SELECT accelerator_model, last_date AS latest_date,
              last_cloud AS latest_cloud, last_p AS latest_price, change_pct,
              CASE WHEN change_pct >= 0 THEN 'up' ELSE 'down' END AS direction
            FROM (SELECT accelerator_model,
                    arg_max(date, (date, cloud)) AS last_date, arg_max(cloud, (date, cloud)) AS last_cloud,
                    arg_max(median_price_per_accel_hour_ondemand, (date, cloud)) AS last_p,
                    CASE WHEN count(*) >= 2 THEN 100.0 * (arg_max(median_price_per_accel_hour_ondemand, (date, cloud))
                         - arg_min(median_price_per_accel_hour_ondemand, (date, cloud)))
                         / arg_min(median_price_per_accel_hour_ondemand, (date, cloud)) ELSE 0.0 END AS change_pct
                  FROM summary WHERE region = 'ALL' AND median_price_per_accel_hour_ondemand IS NOT NULL
                  GROUP BY accelerator_model)"""),
        "cheapest_cloud_by_model": _with(osum, """SELECT date, accelerator_model,
              max(cloud) FILTER (WHERE rk = 1) AS cheapest_cloud, max(p) FILTER (WHERE rk = 1) AS cheapest_price,
              count(*) AS clouds_compared, max(p) FILTER (WHERE rk = 2) AS next_price
            FROM (SELECT date, accelerator_model, cloud, p,
                    row_number() OVER (PARTITION BY date, accelerator_model ORDER BY p, cloud) AS rk
                  FROM (SELECT date, accelerator_model, cloud, min(median_price_per_accel_hour_ondemand) AS p
                        FROM od_summary WHERE region = 'ALL' GROUP BY ALL))
            GROUP BY date, accelerator_model"""),
        "load_audit": _with(od, """SELECT CASE GROUPING(cloud, source_file) WHEN 0 THEN 'file'
                WHEN 1 THEN 'cloud' ELSE 'total' END AS level, cloud, source_file, count(*) AS rows,
              count(DISTINCT accelerator_model) AS models, count(DISTINCT accelerator_type) AS types
            FROM typed_ondemand GROUP BY ROLLUP (cloud, source_file)"""),
        "discover_models": _with(clean, """SELECT b.accelerator_model, b.rows_before,
              coalesce(a.rows_after, 0) AS rows_after
            FROM (SELECT accelerator_model, count(*) AS rows_before FROM typed_ondemand
                  WHERE accelerator_model IS NOT NULL GROUP BY ALL) b
            LEFT JOIN (SELECT accelerator_model, count(*) AS rows_after FROM clean_ondemand GROUP BY ALL) a
              ON a.accelerator_model = b.accelerator_model"""),
        "region_breakdown": _with(od, """SELECT cloud, region, count(DISTINCT sku) AS skus,
              coalesce(array_to_string(list_sort(list_distinct(list(accelerator_model))), ', '), '') AS models,
              min(price_per_accel_hour) FILTER (WHERE isfinite(price_per_accel_hour) AND price_per_accel_hour > 0) AS min_price,
              max(price_per_accel_hour) FILTER (WHERE isfinite(price_per_accel_hour) AND price_per_accel_hour > 0) AS max_price
            FROM typed_ondemand WHERE region IS NOT NULL GROUP BY cloud, region"""),
        "type_breakdown": _with(od, """SELECT accelerator_type,
              coalesce(array_to_string(list_sort(list_distinct(list(accelerator_model))), ', '), '') AS models,
              count(DISTINCT (cloud, region)) FILTER (WHERE cloud IS NOT NULL AND region IS NOT NULL) AS regions,
              min(price_per_accel_hour) FILTER (WHERE isfinite(price_per_accel_hour) AND price_per_accel_hour > 0) AS min_price,
              max(price_per_accel_hour) FILTER (WHERE isfinite(price_per_accel_hour) AND price_per_accel_hour > 0) AS max_price
            FROM typed_ondemand WHERE accelerator_type IS NOT NULL GROUP BY accelerator_type"""),
        "dataset_overview": _with(clean, """SELECT count(*) AS total_rows,
              count(*) FILTER (WHERE price_per_accel_hour > 0) AS priced_rows,
              CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE price_per_accel_hour > 0) / count(*) END AS priced_pct,
              array_to_string(list_sort(list_distinct(list(cloud))), ', ') AS providers,
              min(date) AS first_date, max(date) AS last_date FROM clean_ondemand"""),
        "regional_coverage": _with(clean, """SELECT cloud, count(DISTINCT region) AS regions, count(*) AS rows
            FROM clean_ondemand GROUP BY cloud"""),
        "model_frequency": _with(clean, """SELECT accelerator_model, count(*) AS rows,
              CAST(row_number() OVER (ORDER BY count(*) DESC, accelerator_model NULLS FIRST) AS INTEGER) AS rank
            FROM clean_ondemand GROUP BY accelerator_model"""),
        "model_price_stats": _with(clean, """SELECT cloud, accelerator_model, count(*) AS rows,
              round_even(min(price_per_accel_hour) * 1000, 0) / 1000 AS min_price,
              round_even(quantile_cont(price_per_accel_hour, 0.5) * 1000, 0) / 1000 AS median_price,
              round_even(max(price_per_accel_hour) * 1000, 0) / 1000 AS max_price,
              round_even(stddev_samp(price_per_accel_hour) * 1000, 0) / 1000 AS std_price
            FROM clean_ondemand WHERE price_per_accel_hour > 0 GROUP BY cloud, accelerator_model"""),
        "regional_median": _with(clean, """SELECT cloud, region, count(*) AS rows,
              quantile_cont(price_per_accel_hour, 0.5) AS median_price
            FROM clean_ondemand WHERE price_per_accel_hour > 0 AND accelerator_model = 'H100'
            GROUP BY cloud, region"""),
        "instance_counts": _with(clean, """SELECT cloud, accelerator_model, count(*) AS rows
            FROM clean_ondemand WHERE price_per_accel_hour > 0
              AND accelerator_model IN ('H100', 'A100', 'V100', 'T4') GROUP BY ALL"""),
        "price_box_stats": _with(clean + """,
            rows_ AS (SELECT accelerator_model, cloud, price_per_accel_hour AS p
              FROM clean_ondemand WHERE price_per_accel_hour > 0
                AND accelerator_model IN ('H100', 'A100', 'V100', 'T4')),
            """ + quantile_ctes("bq", "rows_", ["accelerator_model", "cloud"], "p",
                                [("q1", 0.25, "lerp"), ("median", 0.5, "lerp"), ("q3", 0.75, "lerp")]),
            """SELECT q.accelerator_model, q.cloud, q.n AS rows, q.q1, q.median, q.q3,
              min(r.p) FILTER (WHERE r.p >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.p <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
              max(r.p) FILTER (WHERE r.p >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.p <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
              count(*) FILTER (WHERE NOT (r.p >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.p <= q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
            FROM bq q JOIN rows_ r ON r.accelerator_model = q.accelerator_model AND r.cloud = q.cloud
            GROUP BY q.accelerator_model, q.cloud, q.n, q.q1, q.median, q.q3"""),
        "read_spot_ticks": _with(DISTINCT_TICKS_SQL, """SELECT region, availability_zone, instance_type,
            product_description, spot_price, tick_time, fetched_at FROM typed_ticks"""),
        "dedupe_spot_ticks": _with(DISTINCT_TICKS_SQL, "SELECT * FROM distinct_ticks"),
        "collect_aws_spot_daily": _with(DAILY_SPOT_SQL, "SELECT * FROM daily_spot_kept"),
        "late_tick_report": _with(DISTINCT_TICKS_SQL, """SELECT CAST(tick_time AS DATE) AS date, region,
              count(*) AS late_ticks,
              max(epoch_us(first_fetched_at) - epoch_us(tick_time)) / 3.6e9 AS max_delay_hours
            FROM distinct_ticks
            WHERE first_fetched_at > CAST(CAST(tick_time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 7 DAY
            GROUP BY ALL"""),
        "spot_tick_quality": _with(DISTINCT_TICKS_SQL, """SELECT region, instance_type, count(*) AS rows,
              count(*) FILTER (WHERE spot_price IS NULL) AS null_price_rows,
              count(*) FILTER (WHERE spot_price IS NOT NULL AND NOT regexp_matches(trim(spot_price),
                 '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')) AS unreadable_rows,
              count(*) FILTER (WHERE regexp_matches(trim(spot_price), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                 AND TRY_CAST(trim(spot_price) AS DOUBLE) = 0) AS zero_price_rows,
              count(*) - count(DISTINCT (availability_zone, product_description, tick_time)) AS repeated_rows
            FROM spot_ticks GROUP BY region, instance_type"""),
        "first_usd_price": _with(FIRST_USD_PRICE_SQL, "SELECT * FROM first_usd"),
        "classify_aws_catalog": """SELECT instance_type,
              CASE WHEN m IS NOT NULL THEN 'GPU' END AS accelerator_type, m AS accelerator_model,
              """ + AWS_COUNT_SQL.format(c="instance_type") + """ AS accelerator_count
            FROM (SELECT instance_type, """ + AWS_CLASS_SQL.format(c="instance_type") + """ AS m
                  FROM (SELECT attributes.instanceType AS instance_type FROM aws_offer_products
                        UNION SELECT instance_type FROM spot_ticks) WHERE instance_type IS NOT NULL)""",
        "offer_join_audit": """WITH p AS (SELECT DISTINCT offer_file, sku FROM aws_offer_products),
            t AS (SELECT offer_file, sku, count(*) AS n FROM aws_offer_terms GROUP BY ALL)
            SELECT coalesce(p.offer_file, t.offer_file) AS offer_file,
              count(p.sku) AS products,
              count(p.sku) FILTER (WHERE t.sku IS NULL) AS products_without_terms,
              coalesce(sum(t.n) FILTER (WHERE p.sku IS NULL), 0) AS orphan_terms
            FROM p FULL OUTER JOIN t ON p.offer_file = t.offer_file AND p.sku = t.sku
            GROUP BY 1""",
        "aws_location_mapping": """WITH pairs AS (SELECT region_code, attributes.location AS location,
                count(*) AS products FROM aws_offer_products GROUP BY ALL)
            SELECT p.region_code, p.location, p.products, l.region_code AS mapped_code,
              coalesce(l.region_code = p.region_code, false)
                OR p.region_code NOT IN (SELECT region_code FROM aws_locations) AS kept
            FROM pairs p LEFT JOIN aws_locations l ON lower(p.location) = lower(l.location)""",
        "read_azure_items": """SELECT page_url, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos,
              fetched_at, unnest(items, recursive := true)
            FROM azure_price_pages""",
        "spot_estimate_overlap": _with(spot, """SELECT date, region, instance_type,
              count(*) FILTER (WHERE pricing_type = 'spot') AS observed_rows,
              count(*) FILTER (WHERE pricing_type = 'spot_estimated') AS estimated_rows,
              quantile_cont(price_hour_spot, 0.5) FILTER (WHERE pricing_type = 'spot') AS observed_price,
              quantile_cont(price_hour_spot, 0.5) FILTER (WHERE pricing_type = 'spot_estimated') AS estimated_price,
              quantile_cont(price_hour_spot, 0.5) FILTER (WHERE pricing_type = 'spot_estimated')
                / quantile_cont(price_hour_spot, 0.5) FILTER (WHERE pricing_type = 'spot') AS ratio
            FROM read_spot WHERE price_hour_spot IS NOT NULL AND isfinite(price_hour_spot) AND price_hour_spot > 0
              AND date IS NOT NULL AND region IS NOT NULL AND instance_type IS NOT NULL
            GROUP BY ALL
            HAVING count(*) FILTER (WHERE pricing_type = 'spot') > 0
               AND count(*) FILTER (WHERE pricing_type = 'spot_estimated') > 0"""),
        **catalog_queries(),
        **spot_and_label_queries(),
    }


def catalog_queries() -> dict[str, str]:
    """Reference SQL for catalog flattening, classification and collection."""
    aws_m, aws_n = aws_class_sql("instance_type")
    az_m, az_n = azure_class_sql("skuName")
    az_m2, az_n2 = azure_class_sql("sku_name")
    g_t, g_m = gcp_class_sql("description", "resource_family")
    unit = "coalesce(CASE WHEN regexp_matches(trim(tier.unitPrice.units), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') " \
           "THEN TRY_CAST(trim(tier.unitPrice.units) AS DOUBLE) END, 0) + coalesce(CAST(tier.unitPrice.nanos AS DOUBLE), 0) / 1e9"
    gcp_rows = f"""
gcp_skus AS (
  SELECT page_token, fetched_at, CAST(pos AS INTEGER) AS sku_pos, s.skuId AS sku_id, s.description AS description,
    s.category.resourceFamily AS resource_family, s.category.resourceGroup AS resource_group,
    s.category.usageType AS usage_type, s.serviceRegions AS service_regions,
    s.pricingInfo[1].pricingExpression AS pe
  FROM (SELECT page_token, fetched_at, generate_subscripts(skus, 1) - 1 AS pos, unnest(skus) AS s FROM gcp_sku_pages)
),
gcp_tiers AS (SELECT *, pe.tieredRates[1] AS tier FROM gcp_skus)"""
    return {
        "read_gcp_skus": _with(gcp_rows, f"""SELECT page_token, sku_pos, fetched_at, sku_id, description,
              resource_family, resource_group, usage_type, service_regions, pe.usageUnit AS usage_unit,
              pe.displayQuantity AS display_quantity, tier.unitPrice.currencyCode AS currency,
              CASE WHEN tier IS NOT NULL THEN {unit} END AS unit_price,
              CAST(coalesce(len(pe.tieredRates), 0) AS INTEGER) AS tier_count
            FROM gcp_tiers"""),
        "classify_gcp_catalog": f"""SELECT description, resource_family, {g_t} AS accelerator_type,
              {g_m} AS accelerator_model, CASE WHEN {g_m} IS NULL THEN 0.0 ELSE 1.0 END AS accelerator_count
            FROM (SELECT DISTINCT s.description AS description, s.category.resourceFamily AS resource_family
                  FROM (SELECT unnest(skus) AS s FROM gcp_sku_pages)) WHERE description IS NOT NULL""",
        "classify_azure_catalog": f"""SELECT sku_name, CASE WHEN {az_m2} IS NOT NULL THEN 'GPU' END AS accelerator_type,
              {az_m2} AS accelerator_model, {az_n2} AS accelerator_count
            FROM (SELECT DISTINCT it.skuName AS sku_name FROM (SELECT unnest(items) AS it FROM azure_price_pages))
            WHERE sku_name IS NOT NULL""",
        "collect_gcp_ondemand": _with(gcp_rows + f""",
gcp_priced AS (
  SELECT page_token, fetched_at, sku_id, description AS machine_type, resource_family, pe.usageUnit AS usage_unit,
    {g_t} AS accelerator_type, {g_m} AS accelerator_model,
    ({unit}) * coalesce(pe.displayQuantity, 1.0) AS price, service_regions
  FROM gcp_tiers
  WHERE tier IS NOT NULL AND tier.unitPrice.currencyCode = 'USD'
    AND coalesce(contains(lower(pe.usageUnit), 'hour'), false) AND ({unit}) > 0
)""", """SELECT page_token, sku_id, region, fetched_at AS timestamp_utc, CAST(fetched_at AS DATE) AS date, 'gcp' AS cloud,
              machine_type, accelerator_type, accelerator_model, 1.0 AS accelerator_count,
              price AS price_hour_ondemand, price AS price_per_accel_hour, usage_unit, resource_family
            FROM (SELECT *, lower(unnest(coalesce(service_regions, ['global']))) AS region FROM gcp_priced
                  WHERE accelerator_model IS NOT NULL)
            WHERE isfinite(price) AND price > 0 AND region IS NOT NULL"""),
        "collect_azure_ondemand": f"""SELECT * FROM (
            SELECT page_url, meterId AS meter_id, fetched_at AS timestamp_utc, CAST(fetched_at AS DATE) AS date,
              'azure' AS cloud,
              lower(replace(CASE WHEN location IS NULL OR location = '' THEN armRegionName ELSE location END, ' ', '')) AS region,
              skuName AS vm_sku, 'GPU' AS accelerator_type, {az_m} AS accelerator_model, {az_n} AS accelerator_count,
              unitPrice AS price_hour_payg, unitPrice / nullif({az_n}, 0) AS price_per_accel_hour
            FROM (SELECT page_url, fetched_at, unnest(items, recursive := true) FROM azure_price_pages)
            WHERE serviceFamily = 'Compute' AND serviceName = 'Virtual Machines' AND "type" = 'Consumption'
              AND currencyCode = 'USD' AND (contains(skuName, 'NC') OR contains(skuName, 'ND') OR contains(skuName, 'NV'))
              AND unitPrice IS NOT NULL AND unitPrice <> 0)
          WHERE accelerator_model IS NOT NULL AND accelerator_count > 0 AND isfinite(price_per_accel_hour)
            AND price_per_accel_hour > 0 AND region IS NOT NULL""",
        "collect_aws_ondemand": _with(FIRST_USD_PRICE_SQL + f""",
aws_products AS (
  SELECT offer_file, sku, region_code, published_at, attributes.instanceType AS instance_type,
    attributes.location AS location
  FROM aws_offer_products
  WHERE lower(attributes.tenancy) = 'shared' AND lower(attributes.operatingSystem) = 'linux'
),
aws_kept AS (
  SELECT p.*, {aws_m} AS accelerator_model, {aws_n} AS accelerator_count
  FROM aws_products p LEFT JOIN aws_locations l ON lower(p.location) = lower(l.location)
  WHERE coalesce(l.region_code = p.region_code, false)
     OR p.region_code NOT IN (SELECT region_code FROM aws_locations)
)""", """SELECT k.offer_file, k.sku, k.published_at AS timestamp_utc, CAST(k.published_at AS DATE) AS date,
              'aws' AS cloud, k.region_code AS region, k.instance_type, 'GPU' AS accelerator_type,
              k.accelerator_model, k.accelerator_count, f.price AS price_hour_ondemand,
              f.price / k.accelerator_count AS price_per_accel_hour
            FROM aws_kept k JOIN first_usd f ON k.offer_file = f.offer_file AND k.sku = f.sku
            WHERE k.accelerator_model IS NOT NULL AND f.price IS NOT NULL AND k.accelerator_count > 0
              AND isfinite(f.price / k.accelerator_count) AND f.price / k.accelerator_count > 0"""),
        "read_aws_offers": """SELECT p.offer_file, p.sku, t.term_code, CAST(t.pos - 1 AS INTEGER) AS dim_pos, p.region_code,
              p.published_at, p.product_family, p.attributes.instanceType AS instance_type,
              p.attributes.location AS location, p.attributes.tenancy AS tenancy,
              p.attributes.operatingSystem AS operating_system, t.term_pos, t.d.rateCode AS rate_code,
              t.d.unit AS unit, t.d.usd AS usd_text,
              CASE WHEN regexp_matches(trim(t.d.usd), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                   THEN TRY_CAST(trim(t.d.usd) AS DOUBLE) END AS usd
            FROM aws_offer_products p
            JOIN (SELECT offer_file, sku, term_code, term_pos, generate_subscripts(price_dimensions, 1) AS pos,
                         unnest(price_dimensions) AS d FROM aws_offer_terms) t
              ON p.offer_file = t.offer_file AND p.sku = t.sku""",
    }


DAILY_COLUMNS = ("region, instance_type, date, timestamp_utc, cloud, pricing_type, accelerator_type, "
                 "accelerator_model, accelerator_count, price_hour_spot, price_per_accel_hour_spot, "
                 "availability_zone, spot_timestamp, num_samples")


def spot_and_label_queries() -> dict[str, str]:
    """Reference SQL for the lookback run, rate-card fill, label check and
    regional discounts."""
    card_m, card_n = aws_class_sql("instance_type")
    lookback = TYPED_TICKS_SQL + """,
lookback_end AS (SELECT CAST(CAST(max(tick_time) AS DATE) + 1 AS TIMESTAMP) AS end_ts FROM typed_ticks),
window_rows AS (
  SELECT t.* FROM typed_ticks t, lookback_end e
  WHERE t.fetched_at <= e.end_ts AND t.tick_time >= e.end_ts - INTERVAL 7 DAY AND t.tick_time < e.end_ts
),""" + distinct_ticks_sql("window_rows") + "," + DAILY_SPOT_CHAIN_SQL
    fill = DAILY_SPOT_SQL + f""",
fill_days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily_spot_kept
),
fill_card AS (
  SELECT instance_type, spot_price_hour, {card_m} AS accelerator_model, {card_n} AS accelerator_count
  FROM spot_rate_card
),
fill_grid AS (
  SELECT r.region, c.instance_type, d.date, c.spot_price_hour, c.accelerator_model, c.accelerator_count
  FROM fill_card c CROSS JOIN (VALUES ('us-east-1'), ('us-west-2'), ('eu-west-1')) r(region) CROSS JOIN fill_days d
  WHERE c.accelerator_model IS NOT NULL
)"""
    return {
        "spot_lookback_run": _with(lookback, f"""SELECT {DAILY_COLUMNS} FROM daily_spot_kept, lookback_end
            WHERE timestamp_utc >= end_ts - INTERVAL 7 DAY AND timestamp_utc < end_ts"""),
        "fill_spot_estimates": _with(fill, f"""SELECT {DAILY_COLUMNS}, CAST(NULL AS VARCHAR) AS data_source FROM daily_spot_kept
            UNION ALL
            SELECT g.region, g.instance_type, g.date, CAST(g.date AS TIMESTAMP), 'aws', 'spot_estimated', 'GPU',
              g.accelerator_model, g.accelerator_count, g.spot_price_hour, g.spot_price_hour / g.accelerator_count,
              NULL, NULL, NULL, 'rate_card'
            FROM fill_grid g ANTI JOIN daily_spot_kept o
              ON o.region = g.region AND o.instance_type = g.instance_type AND o.date = g.date"""),
        "check_cloud_labels": _with(TYPED_ONDEMAND_SQL, """SELECT source_file, family AS family_cloud, cloud, count(*) AS rows
            FROM od_family
            WHERE gpu_model IS NULL AND num_gpus IS NULL AND price_per_gpu_hour IS NULL
              AND (cloud IS NULL OR cloud IS DISTINCT FROM family)
            GROUP BY ALL"""),
        "spot_discount_by_region": _with(SUMMARY_SQL + ",\n" + quantile_ctes(
            "disc", "summary", ["cloud", "region", "accelerator_model"], "spot_discount_median",
            [("median_discount", 0.5, "midpoint")]), """SELECT d.cloud, d.region, d.accelerator_model,
              d.n AS days_with_spot, d.median_discount, e.min_discount, e.max_discount
            FROM disc d JOIN (SELECT cloud, region, accelerator_model, min(spot_discount_median) AS min_discount,
                                     max(spot_discount_median) AS max_discount
                              FROM summary WHERE spot_discount_median IS NOT NULL GROUP BY ALL) e
              ON d.cloud = e.cloud AND d.region = e.region AND d.accelerator_model = e.accelerator_model"""),
    }
