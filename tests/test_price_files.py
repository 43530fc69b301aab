"""Price files of differing layouts, written by hand and read back."""

import csv
import gzip
import math

import pytest

from acceltide.sources.ondemand import LANDED_ONDEMAND_SCHEMA
from acceltide.sources.price_files import header_names, load_price_files, read_price_files

STAMP = "2024-03-01T06:00:00"


def write(path, header, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


@pytest.fixture()
def landing(tmp_path):
    write(tmp_path / "od/aws_gpu_prices_2024-03-01.csv",
          ["timestamp_utc", "region", "gpu_model", "num_gpus", "price_per_gpu_hour", "instance_type"],
          [STAMP, ' us "east", 1 ', "A100", "8", "3.5", "p4d\n24xlarge"], [STAMP, ' us "east", 1 ', "A100", "8", "3.5", "p4d\n24xlarge"])
    write(tmp_path / "od/deep/azure_gpu_prices_2024-03-01 [new].csv",
          ["price_per_accel_hour", "vm_sku", "accelerator_type", "accelerator_model", "cloud", "region", "timestamp_utc", "team"],
          ["Infinity", "NC\\6\r\ns", "GPU", "K80", "azure", "", STAMP, "blue"])
    write(tmp_path / "spot/aws_gpu_spot_prices_2024-03-01.csv",
          ["timestamp_utc", "cloud", "pricing_type", "instance_type", "accelerator_type", "price_per_accel_hour_spot"],
          ["2024-03-01T00:00:00Z", "aws", "spot", "g5.xlarge", "GPU", "0.25"])
    (tmp_path / "od/empty.csv").write_bytes(b"")
    (tmp_path / "od/page.csv").write_text("<html>not found</html>\n")
    (tmp_path / "od/cut.csv.gz").write_bytes(gzip.compress(b"timestamp_utc,region\n" * 99)[:20])
    (tmp_path / "spot/bytes.csv").write_bytes(bytes(range(256)))
    return tmp_path


def test_rows_by_column_name(spark, landing):
    rows, skipped = load_price_files(spark, f"{landing}/od", f"{landing}/spot")
    assert sorted(s.rsplit("/", 1)[1] for s in skipped) == ["bytes.csv", "cut.csv.gz", "empty.csv", "page.csv"]
    found = sorted(rows.collect(), key=lambda r: r["cloud"] + r["pricing_type"])
    legacy, again, spot, azure = found
    assert legacy == again
    assert legacy["region"] == ' us "east", 1 ' and legacy["sku"] == "p4d\n24xlarge"
    assert (legacy["cloud"], legacy["accelerator_type"], legacy["accelerator_model"]) == ("aws", "GPU", "A100")
    assert (legacy["accelerator_count"], legacy["price_per_accel_hour"]) == (8, 3.5)
    assert azure["sku"] == "NC\\6\r\ns" and azure["region"] is None and azure["accelerator_count"] is None
    assert math.isinf(azure["price_per_accel_hour"])
    assert (spot["pricing_type"], spot["sku"], spot["price_per_accel_hour"], spot["region"]) == ("spot", "g5.xlarge", .25, None)
    assert str(spot["date"]) == "2024-03-01"


def test_unknown_columns_are_kept_and_named(spark, landing):
    found = read_price_files(spark, f"{landing}/od", LANDED_ONDEMAND_SCHEMA)
    assert found.unknown == ["team"]
    assert found.rows.where("team = 'blue'").count() == 1


def test_missing_required_column_stops_the_load(spark, tmp_path):
    write(tmp_path / "od/aws_gpu_prices_2024-03-01.csv", ["timestamp_utc", "gpu_model", "num_gpus", "price_per_gpu_hour"], [STAMP, "A", 1, 1])
    write(tmp_path / "spot/a.csv", ["none"])
    with pytest.raises(ValueError, match="region"):
        load_price_files(spark, f"{tmp_path}/od", f"{tmp_path}/spot")


def test_no_usable_file_gives_no_rows(spark, tmp_path):
    write(tmp_path / "od/a.csv", ["nothing"], ["here"])
    rows, skipped = load_price_files(spark, f"{tmp_path}/od", f"{tmp_path}/od")
    assert rows.count() == 0 and len(skipped) == 2


def test_repeated_and_quoted_header_names():
    assert header_names('﻿region,"a ""b""",region, cloud ,') == ["region", 'a "b"', "region_3", "cloud", "column_5"]
