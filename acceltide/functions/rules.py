"""Default classification rules and tracked selections.

Rules are ordered: the first match wins, so the order below is significant.
Callers can pass their own lists to the classifiers in ``classify``.
"""

from __future__ import annotations

# AWS instance-type prefix -> (GPU model, GPUs per instance), first match wins.
# Counts are per family, not per size.
AWS_PREFIX_RULES = [
    ("p3.", "V100", 1.0),
    ("p3dn.", "V100", 8.0),
    ("p4d.", "A100", 8.0),
    ("p4de.", "A100", 8.0),
    ("p5.", "H100", 8.0),
    ("g4dn.", "T4", 1.0),
    ("g5.", "A10G", 1.0),
    ("g6.", "L4", 1.0),
    ("g6e.", "L40S", 1.0),
    ("p5e.", "H200", 8.0),
]

# Azure VM size pattern -> (GPU model, GPUs per VM). A name equal to a pattern
# takes that rule; otherwise the first pattern contained in the name's first
# word wins, in this order.
AZURE_SKU_RULES = [
    ("nc6s_v3", "V100", 1.0),
    ("nc12s_v3", "V100", 2.0),
    ("nc24s_v3", "V100", 4.0),
    ("nc4as_t4_v3", "T4", 1.0),
    ("nc8as_t4_v3", "T4", 2.0),
    ("nc16as_t4_v3", "T4", 4.0),
    ("nc64as_t4_v3", "T4", 4.0),
    ("nc24ads_a100_v4", "A100", 1.0),
    ("nc48ads_a100_v4", "A100", 2.0),
    ("nc96ads_a100_v4", "A100", 4.0),
    ("nd6s_v2", "P100", 1.0),
    ("nd12s_v2", "P100", 2.0),
    ("nd24s_v2", "P100", 4.0),
    ("nd40rs_v2", "V100", 8.0),
    ("nd96asr_v4", "A100", 8.0),
    ("nd96amsr_a100_v4", "A100", 8.0),
    ("nd96isr_h100_v5", "H100", 8.0),
    ("nv6", "M60", 0.5),
    ("nv12", "M60", 1.0),
    ("nv24", "M60", 2.0),
    ("nv6ads_a10_v5", "A10", 1.0),
    ("nv12ads_a10_v5", "A10", 1.0),
    ("nv18ads_a10_v5", "A10", 1.0),
    ("nv36ads_a10_v5", "A10", 1.0),
    ("nv36adms_a10_v5", "A10", 1.0),
    ("nv72ads_a10_v5", "A10", 2.0),
]

# GCP TPU generation tokens looked for in a TPU SKU description, in order.
GCP_TPU_TOKENS = ["v2", "v3", "v4", "v5e", "v5p"]

# GCP GPU tokens looked for in a GPU SKU description, in order; the model is
# the token's last word in upper case.
GCP_GPU_TOKENS = ["tesla k80", "tesla p100", "tesla p4", "tesla v100", "tesla t4",
                  "tesla a100", "l4", "h100", "a100", "v100", "t4", "p100", "k80"]

# Regions whose spot history is tracked, and the same regions' display names.
TRACKED_SPOT_REGIONS = ["us-east-1", "us-west-2", "eu-west-1"]

# Product whose spot prices are tracked.
TRACKED_SPOT_PRODUCT = "Linux/UNIX"

# Instance types whose spot prices are tracked.
TRACKED_SPOT_TYPES = [
    "p3.2xlarge", "p3.8xlarge", "p3.16xlarge", "p3dn.24xlarge",
    "p4d.24xlarge", "p4de.24xlarge", "p5.48xlarge",
    "g4dn.xlarge", "g4dn.2xlarge", "g4dn.4xlarge", "g4dn.12xlarge",
    "g5.xlarge", "g5.2xlarge", "g5.4xlarge", "g5.12xlarge",
    "g6.xlarge", "g6.2xlarge", "g6.4xlarge", "g6.12xlarge",
    "g6e.xlarge", "g6e.2xlarge", "g6e.4xlarge", "g6e.12xlarge",
]

# GPU models the report charts focus on.
MAIN_GPU_MODELS = ["H100", "A100", "V100", "T4"]

# Price per accelerator-hour (USD) above which an observation is flagged.
HIGH_PRICE_THRESHOLD = 200.0

# Landed file-name prefixes of the on-demand families and the cloud they name.
ONDEMAND_FAMILIES = [
    ("aws_gpu_prices_", "aws"),
    ("azure_gpu_prices_", "azure"),
    ("gcp_accel_prices_", "gcp"),
]
