"""Metering constants: regions, metrics, line classes and record layouts."""

# The billing regions. Traffic from an unmapped country is billed under the string "None".
UNMAPPED_REGION = "None"
REGIONS = (
    "EMEA",
    "APAC",
    "North America",
    "South America",
    "Japan",
    "India",
    "Australia",
    UNMAPPED_REGION,
)

# Names that the billing system expects in events.
BANDWIDTH_METRIC = "bandwidthOut"
REQUEST_METRIC = "requestCount"
METRICS = (BANDWIDTH_METRIC, REQUEST_METRIC)
OFFER_MODEL = "CDN"

# Placeholder domain for a timestamped log line that cannot be attributed to a customer.
INVALID_DOMAIN = "Invalid/Error"

# The tab-separated fields of a log line, a registry line and a billing event, in file order.
LOG_FIELDS = (
    "date",
    "time",
    "client_ip",
    "method",
    "uri",
    "status",
    "bytes",
    "time_taken",
    "referer",
    "user_agent",
    "cookie",
    "country",
)
REGISTRATION_FIELDS = ("domain", "account_ref", "ssl_type", "project_id")
EVENT_FIELDS = (
    "metric",
    "event_id",
    "project_id",
    "resource_id",
    "domain",
    "offer_model",
    "start_date",
    "end_date",
    "region",
    "ssl_type",
    "value",
)

# The business key of a charge. A later event with the same key corrects an earlier one.
CHARGE_FIELDS = (
    "project_id",
    "domain",
    "ssl_type",
    "start_date",
    "end_date",
    "metric",
    "region",
)


class LineClass:
    """Log line classifications, grouped by how billing handles them."""

    BLANK = "blank_line"
    DIRECTIVE = "directive"
    BAD_TIMESTAMP = "bad_timestamp"
    OUTSIDE_PERIOD = "outside_period"
    SHORT_ROW = "short_row"
    NO_DOMAIN = "no_domain"
    BAD_BYTES = "bad_bytes"
    REQUEST = "request"

    # Counted as one zero-byte request to INVALID_DOMAIN.
    UNATTRIBUTED = (SHORT_ROW, NO_DOMAIN)
    # Never counted; any such line aborts billing in strict mode.
    FATAL = (BLANK, BAD_TIMESTAMP, BAD_BYTES)
    MALFORMED = UNATTRIBUTED + FATAL
