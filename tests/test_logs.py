"""Tests for parsing and classifying log lines. The malformed lines are synthetic."""

import re
from datetime import datetime
from random import Random

from edgemeter import settings
from edgemeter.defaults import BILLING_MONTH
from edgemeter.operators import logs
from tests.support.inputs import make_df, make_log_line
from tests.support.results import assert_rows

EXPECTED_CLASS_BY_LINE = {
    "": "blank_line",
    "#Fields: date time": "directive",
    " ": "bad_timestamp",
    f" #{make_log_line()}": "bad_timestamp",
    make_log_line("2024-02-30 12:00:00"): "bad_timestamp",
    make_log_line("0000-01-01 12:00:00"): "bad_timestamp",
    make_log_line("2024-03-01 12:00:60"): "bad_timestamp",
    make_log_line("2024-03-01 12:00:00.5"): "bad_timestamp",
    "2024-03-01\t12:00:00": "short_row",
    make_log_line(size="-").rpartition("\t")[0]: "short_row",
    make_log_line(size="-", uri="/index.html"): "no_domain",
    make_log_line(uri="/a.example.cdnedge.test"): "no_domain",
    make_log_line(size="1e3"): "bad_bytes",
    make_log_line(size=2**63): "bad_bytes",
    make_log_line("2024-3-9 1:2:3", size=" -5 ", status="oops"): "request",
    make_log_line(size=-(2**63)) + "\textra": "request",
}


def make_lines_df(spark, *lines):
    return make_df(spark, "line string", *zip(lines))


def test_classify_lines_assigns_first_matching_class(spark):
    classified_lines = logs.classify_lines(
        make_lines_df(spark, *EXPECTED_CLASS_BY_LINE)
    )
    assert_rows(
        classified_lines.select("line", "line_class"), *EXPECTED_CLASS_BY_LINE.items()
    )


def test_parse_lines_casts_fields_nulls_invalid_values_and_preserves_text(spark):
    valid_line = make_log_line(
        "2024-3-10 2:30:0", "+7", status=" 404", time_taken="1.50", cookie=' "a" '
    )
    invalid_line = make_log_line(
        size="7.0", status=str(2**31), time_taken="-1", cookie=""
    )
    parsed_lines = logs.parse_lines(make_lines_df(spark, valid_line, invalid_line, "x"))
    assert_rows(
        parsed_lines.select(
            "field_count", "ts", "status", "bytes", "time_taken", "cookie"
        ),
        (12, datetime(2024, 3, 10, 2, 30), 404, 7, 1.5, ' "a" '),
        (12, datetime(2024, 3, 10, 12), None, None, None, ""),
        (1, None, None, None, None, None),
    )


def test_domain_extraction_matches_non_greedy_reference_regex(spark):
    rng = Random(0)
    tokens = (
        "/",
        "/",
        ".",
        "a",
        "\n",
        "\U0001f600",
        "cdnedge",
        "test",
        ".cdnedge.test",
        "test/",
    )
    uris = {"".join(rng.choices(tokens, k=rng.randint(0, 10))) for _ in range(20_000)}
    matches = {uri: re.search("/(.+?).cdnedge.test/", uri, re.DOTALL) for uri in uris}
    assert sum(map(bool, matches.values())) > 500
    extracted_domains = logs.with_domain(make_df(spark, "uri string", *zip(uris)))
    assert_rows(
        extracted_domains,
        *((uri, match and match[1]) for uri, match in matches.items()),
    )


def test_malformed_lines_outside_period_are_not_rejected(spark):
    undated_line = make_log_line("never")
    in_period_line = make_log_line(size="-")
    out_of_period_line = make_log_line("2024-04-01 00:00:00", size="-")
    classified_lines = logs.classify_lines(
        make_lines_df(
            spark,
            "",
            "#",
            undated_line,
            in_period_line,
            out_of_period_line,
            make_log_line(),
        )
    )
    assert_rows(
        logs.get_rejected_lines(classified_lines, BILLING_MONTH).select(
            "line", "reason"
        ),
        ("", "blank_line"),
        (undated_line, "bad_timestamp"),
        (in_period_line, "bad_bytes"),
    )


def test_unattributed_lines_are_metered_as_zero_byte_requests(spark):
    lines = (
        make_log_line(size=9),
        make_log_line(size=9, uri="/"),
        "2024-03-01\t0:0:0",
        make_log_line(size="-"),
    )
    records = logs.to_usage_records(
        logs.classify_lines(make_lines_df(spark, *lines, ""))
    )
    unattributed_row = ("Invalid/Error", None, 0)
    assert_rows(
        records.select("domain", "country", "bytes"),
        ("a.example", '"US"', 9),
        *[unattributed_row] * 2,
    )


def test_host_suffix_and_log_file_prefix_are_configurable(spark):
    custom_host_line = make_log_line(uri="/b.example.edge+net.invalid/")
    rows = [
        ("net-1.gz", custom_host_line),
        ("net-2.gz", make_log_line()),
        ("cdnedge.gz", custom_host_line),
    ]
    cdn_conf = {
        settings.HOST_SUFFIX: "edge+net.invalid",
        settings.LOG_FILE_PREFIX: "net-",
    }
    with settings.overridden(spark, cdn_conf):
        filtered_lines = logs.filter_log_files(
            make_df(spark, "file_name string, line string", *rows)
        )
        classified_lines = logs.classify_lines(filtered_lines).select(
            "file_name", "domain"
        )
    assert_rows(classified_lines, ("net-1.gz", "b.example"), ("net-2.gz", None))
    assert settings.host_suffix(spark) == "cdnedge.test"
