"""Exact group quantiles with NumPy's interpolation, at any group size.

Quantiles follow NumPy's 'linear' method: position ``(n - 1) * q`` in sorted
order, and between neighbours ``a`` and ``b`` with fraction ``t`` the value
``a + (b - a) * t`` when ``t < 0.5``, else ``b - (b - a) * (1 - t)``. The
'midpoint' method gives ``(a + b) / 2`` for the median of an even count, as
pandas' group median does. Matching these formulas to the last bit matters
because results are rounded half to even afterwards.

Plan: count rows per (group, value) with map-side combining, so each group
shrinks to its distinct values; running counts over those distinct values
(one window, partitioned by group) locate the order statistics; one
aggregate over the same partitioning picks them. Memory per group is bounded
by its distinct values, so a group holding a third of all rows costs time in
its task, never memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LERP = "lerp"
MIDPOINT = "midpoint"


def value_counts(df: DataFrame, keys, value: str) -> DataFrame:
    """Rows per (keys, value); NULL values are not counted."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))


def _order_stat(j: Column) -> Column:
    """Aggregate picking the value whose 0-based rank span contains ``j``."""
    return F.max(F.when((F.col("_cum") - F.col("_c") <= j) & (j < F.col("_cum")), F.col("_v")))


def _ranked(counts: DataFrame, keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("*", F.sum("_c").over(w).alias("_cum"),
                         F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))


def _picks(specs):
    n = F.col("_n")
    out = []
    for name, q, _method in specs:
        pos = (n - 1).cast("double") * F.lit(float(q))
        out.append((name, _order_stat(F.floor(pos)), _order_stat(F.ceil(pos)), F.max(pos - F.floor(pos))))
    return out


def _interpolate(name: str, method: str) -> Column:
    a, b, t = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_t")
    if method == MIDPOINT:
        return F.when(t == 0, a).otherwise((a + b) / F.lit(2.0))
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def quantiles_from_counts(counts: DataFrame, keys, specs, count_name: str = "n") -> DataFrame:
    """Per group: row count and one column per ``(name, q, method)`` spec,
    from a ``value_counts`` table."""
    keys = list(keys)
    aggs = [F.max("_n").alias(count_name)]
    for name, a, b, t in _picks(specs):
        aggs += [a.alias(f"_{name}_a"), b.alias(f"_{name}_b"), t.alias(f"_{name}_t")]
    stats = _ranked(counts, keys).groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(count_name).cast("bigint").alias(count_name)]
    out += [_interpolate(name, method).alias(name) for name, _q, method in specs]
    return stats.select(*out)


def with_group_quantiles(counts: DataFrame, keys, specs, count_name: str = "n") -> DataFrame:
    """Every ``value_counts`` row with its group's count and quantiles, as
    window aggregates over the group: no join back, one exchange."""
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    ranked = _ranked(counts, keys)
    cols = [F.max("_n").over(whole).cast("bigint").alias(count_name)]
    for name, a, b, t in _picks(specs):
        cols += [a.over(whole).alias(f"_{name}_a"), b.over(whole).alias(f"_{name}_b"),
                 t.over(whole).alias(f"_{name}_t")]
    staged = ranked.select(*counts.columns, *cols)
    return staged.select(*counts.columns, count_name,
                         *[_interpolate(name, method).alias(name) for name, _q, method in specs])


def group_quantiles(df: DataFrame, keys, value: str, specs, count_name: str = "n") -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, specs, count_name)
