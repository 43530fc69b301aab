"""Accelerator classification as column expressions.

Each classifier compiles an ordered rule list into one CASE chain that yields
the 1-based number of the first matching rule (0 for none); the type, model
and count are then looked up in a constant array by that number, so a whole catalog
is classified inside whole-stage codegen with no join and no Python.

The result is a struct of ``accelerator_type``, ``accelerator_model`` and
``accelerator_count``; no match gives NULL type and model and count 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acceltide.functions.numeric import col_
from acceltide.functions.rules import (AWS_PREFIX_RULES, AZURE_SKU_RULES, GCP_GPU_TOKENS,
                                       GCP_TPU_TOKENS)


def _first_match(conditions) -> Column:
    """1-based number of the first true condition, 0 when none is true."""
    expr = None
    for i, cond in enumerate(conditions, start=1):
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def _lookup(rule_no: Column, outcomes) -> Column:
    """Struct of the outcome ``(type, model, count)`` numbered ``rule_no``.

    It is taken whole from one constant array. A struct put together field by
    field would be taken apart again by the optimizer, which then
    writes the rule chain into each column that uses a field."""
    schema = "array<struct<accelerator_type: string, accelerator_model: string, accelerator_count: double>>"
    rows = [F.struct(F.lit(t), F.lit(m), F.lit(float(c))) for t, m, c in [(None, None, 0), *outcomes]]
    return F.get(F.array(*rows).cast(schema), rule_no)


def classify_aws(instance_type, rules=AWS_PREFIX_RULES) -> Column:
    """First rule whose prefix starts the lower-cased instance type."""
    s = F.lower(col_(instance_type))
    rule_no = _first_match([s.startswith(prefix) for prefix, _, _ in rules])
    return _lookup(rule_no, [("GPU", model, count) for _, model, count in rules])


def classify_azure(sku_name, rules=AZURE_SKU_RULES) -> Column:
    """Exact match on the normalised name, else the first pattern contained
    in its first white-space-delimited word."""
    s = F.replace(F.lower(col_(sku_name)), F.lit("standard_"), F.lit(""))
    first_word = F.regexp_extract(s, r"\S+", 0)
    exact = F.array_position(F.array(*[F.lit(pattern) for pattern, _, _ in rules]), s).cast("int")
    contained = _first_match([first_word.contains(pattern) for pattern, _, _ in rules])
    return _lookup(F.coalesce(F.nullif(exact, F.lit(0)), contained), [("GPU", model, count) for _, model, count in rules])


def classify_gcp(description, resource_family, tpu_tokens=GCP_TPU_TOKENS,
                 gpu_tokens=GCP_GPU_TOKENS) -> Column:
    """Gated substring rules: TPU tokens when 'tpu' appears in the description
    or family, then GPU tokens when 'nvidia' or 'gpu' appears in the
    description. Raw substrings, so 'l4' also matches 'l40s'."""
    d = F.lower(col_(description))
    fam = F.coalesce(F.lower(col_(resource_family)), F.lit(""))
    tpu_gate = d.contains("tpu") | fam.contains("tpu")
    gpu_gate = d.contains("nvidia") | d.contains("gpu")
    conditions = ([tpu_gate & d.contains(t) for t in tpu_tokens]
                  + [gpu_gate & d.contains(t) for t in gpu_tokens])
    outcomes = ([("TPU", "TPU" + t, 1) for t in tpu_tokens]
                + [("GPU", t.split()[-1].upper(), 1) for t in gpu_tokens])
    rule_no = F.when(d.isNull(), F.lit(0)).otherwise(_first_match(conditions))
    return _lookup(rule_no, outcomes)
