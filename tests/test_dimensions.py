"""Tests for the country map and domain registry dimensions."""

from collections import Counter

from edgemeter.operators.countries import assign_region
from edgemeter.plans.stages import builtin_country_map_usage
from edgemeter.settings import overridden
from edgemeter.sources.builtin_countries import default_country_map
from edgemeter.sources.files import read_country_map, read_domain_registry
from tests.support.inputs import make_df, write_files
from tests.support.results import assert_rows, to_multiset, run_sql


def test_country_map_preserves_quotes_and_reports_rejected_lines(spark, tmp_path):
    lines = [
        '"US"\tAPAC',
        '"NA"\tEMEA\tnote',
        "",
        '"US"\tJapan',
        "US\tNone",
        '"US"\tMars',
        '"DE"',
    ]
    write_files(tmp_path, {"map.tsv": lines})
    countries = read_country_map(
        spark, str(tmp_path / "map.tsv"), str(tmp_path / "report")
    )
    assert_rows(countries, ('"US"', "Japan", 2), ('"NA"', "EMEA", 1), ("US", "None", 1))
    report = spark.read.parquet(str(tmp_path / "report" / "rejected-country-lines"))
    assert_rows(report, ("unknown_region", '"US"\tMars'), ("short_row", '"DE"'))


def test_last_mapping_takes_precedence_across_input_splits(spark, tmp_path):
    write_files(
        tmp_path, {"map.tsv": [*['"US"\tAPAC', '"US"\tEMEA'] * 100, '"US"\tIndia']}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "170"}):
        assert_rows(
            read_country_map(spark, str(tmp_path / "map.tsv")), ('"US"', "India", 201)
        )


def test_registry_flags_duplicate_conflicting_and_short_rows(spark, tmp_path):
    lines = ["a\t1\tnull\t", "b\t1\tx\tp", "b\t1\tx\tp\tnote", "", "b\t2"]
    write_files(tmp_path, {"registry.tsv": [*lines, *["c\t1\tx\tp"] * 2, "c\t1\tx\tq"]})
    assert_rows(
        read_domain_registry(spark, str(tmp_path / "registry.tsv")),
        ("a", "1", "null", "", "ok"),
        *[("b", "1", "x", "p", "repeated")] * 2,
        ("b", "2", None, None, "short_row"),
        *[("c", "1", "x", "p", "conflict")] * 2,
        ("c", "1", "x", "q", "conflict"),
    )


def test_builtin_map_has_expected_country_count_per_region(spark):
    assert Counter(row.region for row in default_country_map(spark).collect()) == {
        "EMEA": 116,
        "APAC": 62,
        "North America": 31,
        "South America": 16,
        "Australia": 2,
        "Japan": 1,
        "India": 1,
    }


def test_builtin_map_uses_pricing_regions_rather_than_geography(spark):
    expected = {
        '"CD"': "APAC",
        '"UA"': "APAC",
        '"CK"': "North America",
        '"CR"': "South America",
    }
    expected |= {'"EU"': "EMEA", '"NA"': "EMEA", '"NZ"': "Australia"}
    expected |= dict.fromkeys(('"CN"', '"RS"', '"ZZ"', "US", '"us"', None), "None")
    requests = make_df(spark, "country string", *zip(expected))
    assert_rows(assign_region(requests, default_country_map(spark)), *expected.items())


def test_builtin_map_usage_matches_dict_lookup(spark, data_dir):
    region_by_country = dict(default_country_map(spark).collect())
    byte_totals, request_counts = Counter(), Counter()
    usage_by_country = run_sql(data_dir, builtin_country_map_usage, "usage_by_country")
    for domain, country, size, count in to_multiset(usage_by_country):
        key = (domain, region_by_country.get(country, "None"))
        byte_totals[key] += size
        request_counts[key] += count
    expected = (
        (*key, byte_totals[key], count) for key, count in request_counts.items()
    )
    assert_rows(builtin_country_map_usage(spark, data_dir), *expected)
