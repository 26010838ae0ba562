"""Strict parsers for log and event fields. Malformed input returns null and never raises.

Spark's casts are more lenient than the log format (they accept fractions, offsets and control
characters), so each cast is guarded by a regex for the expected format.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\t\d\d?:\d\d?:\d\d?\z"
_PERIOD_BOUND_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_UNSIGNED_DECIMAL_PATTERN = r"^\d++(\.\d++)?\z"


def parse_log_time(line: Column) -> Column:
    """Parse the timestamp in the first two fields of a log line, ignoring the rest."""
    date_and_time = F.substring_index(line, "\t", 2)
    ts_text = F.replace(date_and_time, F.lit("\t"), F.lit(" "))
    return F.when(
        date_and_time.rlike(_LOG_TIME_PATTERN), ts_text.try_cast("timestamp_ntz")
    )


def parse_period_bound(text: Column) -> Column:
    """Parse an event's `start_date` or `end_date` as a timestamp."""
    return F.when(
        text.rlike(_PERIOD_BOUND_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing a sign and surrounding spaces. Return null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_unsigned_decimal(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return F.when(text.rlike(_UNSIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def extract_uri_domain(uri: Column, host_suffix: str) -> Column:
    """Return the customer domain in `/<domain>.<host suffix>/...`, or an empty string if absent."""
    return F.regexp_extract(uri, _domain_pattern(host_suffix), 1)


def may_contain_host_suffix(text: Column, host_suffix: str) -> Column:
    """Check that `text` contains every label of the host suffix, as any URI with a domain must."""
    return reduce(and_, (text.contains(label) for label in host_suffix.split(".")))


def extract_uri_path(uri: Column, host_suffix: str) -> Column:
    """Extract the object path from a URI with a domain, excluding the query string."""
    return F.concat(
        F.lit("/"), F.regexp_extract(uri, _domain_pattern(host_suffix) + "([^?]*)", 2)
    )


def extract_referer_host(referer: Column) -> Column:
    """Return the host of an HTTP or HTTPS referer, or an empty string for any other referer."""
    return F.regexp_extract(
        F.replace(referer, F.lit('"')), "(?i)^https?://([^/:?#]*)", 1
    )


def _domain_pattern(host_suffix: str) -> str:
    """Build a faster equivalent of the regex `/(.+?).<host suffix>/`, where dots are wildcards.

    A match from a later slash implies one from the first, so anchoring there keeps the search
    linear on long URIs without a domain. No match can end before the second slash, so the common
    case, which ends there, is tried first as a fast path that avoids the slow lazy quantifier.
    """
    literal_suffix = re.escape(f".{host_suffix}/")
    wildcard_suffix = (
        "".join(f".{re.escape(label)}" for label in host_suffix.split(".")) + "/"
    )
    return f"(?s)^[^/]*+/([^/]+(?={literal_suffix})|.+?){wildcard_suffix}"
