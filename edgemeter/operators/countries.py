"""Parse the country-to-region mapping and assign billing regions to requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.model import REGIONS, UNMAPPED_REGION, LineClass
from edgemeter.operators.columns import split_fields
from edgemeter.operators.joins import join_lookup

_FIELDS = ("country", "region")


def country_map(lines: DataFrame, file_order: str = "line_no") -> DataFrame:
    """Return one row per country code, with the `region` from its last mapping.

    Quotes and case in country codes are preserved. `first_region` comes from the first mapping,
    and `mappings` is the mapping count. Lines without a valid billing region are ignored.
    """
    mappings = split_fields(lines, _FIELDS).filter(F.col("region").isin(*REGIONS))
    return mappings.groupBy("country").agg(
        F.max_by("region", file_order).alias("region"),
        F.min_by("region", file_order).alias("first_region"),
        F.count("*").alias("mappings"),
    )


def get_rejected_country_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that are not valid mappings, with a rejection `reason`."""
    reason = F.when(F.col("region").isNull(), LineClass.SHORT_ROW).when(
        ~F.col("region").isin(*REGIONS), "unknown_region"
    )
    parsed = split_fields(lines.filter(F.col("line") != ""), _FIELDS)
    return parsed.select(reason.alias("reason"), "line").filter(
        F.col("reason").isNotNull()
    )


def assign_region(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `region` by exact match on `country`. Unmatched rows get `UNMAPPED_REGION`."""
    joined = join_lookup(df, countries.select(*_FIELDS), "country", how="left")
    return joined.withColumn("region", F.coalesce("region", F.lit(UNMAPPED_REGION)))
