"""The default country map, used when no map file is provided."""

from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TARIFF_ZONES_FILE = files("edgemeter.sources") / "tariff_zones.csv"


def default_country_map(
    spark: SparkSession, csv_file: Traversable = _TARIFF_ZONES_FILE
) -> DataFrame:
    """Load the `country` to `region` map, with country codes double-quoted to match the logs."""
    lines = csv_file.read_text("utf-8").splitlines()
    pairs = (line.split(",") for line in lines if not line.startswith("#"))
    rows = [{"country": f'"{code}"', "region": region} for code, region in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
