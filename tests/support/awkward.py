"""Generate a small warehouse dominated by edge-case values.

All data is synthetic, and much of it is deliberately malformed. The value pools are small so
that ties, duplicates and boundary cases occur often.
"""

from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

from edgemeter.model import EVENT_FIELDS, METRICS, REGIONS
from tests.support.inputs import make_log_line, make_numbered_rows, uri

DOMAINS = (
    *(
        "a.example",
        "A.Example",
        "www.a.example",
        "a.example.",
        "a.example ",
        "www.www.a.example",
    ),
    *("b.example", "grün.example", "GRÜN.example", "～.example", "\U0001f600.example"),
    *(
        "192.0.2.9",
        "Invalid/Error",
        ". ",
        "line\u2028break.example",
        '\'"quoted".example',
    ),
)
PROJECTS = ("p1", "p2", "P1", "", " ", "007", "a/b=c%20", "..", "null", "é", "x" * 300)
ACCOUNTS = ("1", "2", "", "a.example")
SSL_TYPES = ("null", "", '"san"', "shared")
COUNTRY_VALUES = (
    '"US"',
    '"DE"',
    '"JP"',
    '"NA"',
    '"XX"',
    '"ZZ"',
    "US",
    '"de"',
    ' "jp" ',
    "",
    '"ß"',
)
COUNTRY_LINES = (
    *(
        '"US"\tAPAC',
        '"DE"\tEMEA',
        "",
        '"JP"\tJapan\textra',
        '"US"\tIndia',
        '"DE"\tJapan',
        '"ZZ"',
    ),
    *(
        '"NA"\tEMEA',
        '"XX"\tNone',
        '"US"\tNorth America',
        '"DE"\tEMEA',
        '"JP"\tMars',
        "US\tAPAC",
    ),
)
EDGE_CASE_URIS = (
    *(
        "",
        "/",
        "/index.html",
        "/a.example.cdnedge.test",
        "/.cdnedge.test/",
        "//.cdnedge.test/",
    ),
    *(
        "http://a.example.cdnedge.test/",
        "/a.exampleXcdnedge\u0085test/x",
        "/a/cdnedge/test/",
    ),
    *("/a.example.cdnedge.test/cdnedge.test/", "/x?y/b.example.cdnedge.test/z?"),
    "/b.example.CDNEDGE.test/",
)
PATHS = (
    "/",
    "/a",
    "/A",
    "/a?v=1",
    "/?",
    "/b/c.png",
    "/%41",
    "/～",
    "/\U0001f600",
    "/d",
    "/e",
)
EDGE_CASE_TIMESTAMPS = (
    *(
        "2024-3-9 2:3:4",
        "2024-02-30 12:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05 12:00:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ),
    *(
        "2024-03-05 12:00:00.5",
        "2024-03-05 12:00:00Z",
        "2024-03-05 12:00",
        "24-03-05 12:00:00",
    ),
    *(
        "2024-03-05 12:00:00 ",
        "2024-03-05 12:00:00\u2028",
        "٢٠٢٤-03-05 12:00:00",
        "2024-03-05 ",
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        "-",
        "",
        "1.5",
        "1e3",
        " 7 ",
        "+8",
        "- 9",
        "\x0b5",
        "5\u0085",
        "٥",
        "0" * 30 + "6",
        "1.",
    ),
    *(
        "3000000000",
        "9223372036854775808",
        "-9223372036854775809",
        "NaN",
        "0x10",
        "1_000",
    ),
)
BASE_TIMESTAMPS = (
    *(
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 1),
        datetime(2024, 3, 4, 12),
    ),
    *(
        datetime(2024, 3, 9, 12),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 12),
    ),
    *(
        datetime(2024, 3, 11, 12),
        datetime(2024, 3, 25),
        datetime(2024, 3, 31, 23, 59, 59),
    ),
)
OFFSET_SECONDS = (
    0,
    0,
    0,
    1,
    -1,
    30,
    59,
    60,
    -59,
    299,
    300,
    1800,
    1801,
    3600,
    -1800,
    5401,
)
SIZES = (0, 1, 1, 5, 700, -3, -400_000, 600_000, 1_000_000, 3_000_000_000)
CLIENTS = (
    "192.0.2.1",
    "192.0.2.2",
    "198.51.100.7",
    "2001:db8:1::1",
    "2001:db8:2::1",
    "",
    None,
)
USER_AGENTS = ('"-"', '"Reader/1"', '"Reader/2"', '"b-o-t"', None)
REFERERS = (
    *(
        '"-"',
        '"https://A.example/x"',
        '"HTTP://www.a.example:80"',
        '"http://o"ther.example?q"',
    ),
    *(
        '"https://"',
        '"ftp://b.example"',
        ' "http://b.example"',
        '"http://GRÜN.example#t"',
        None,
    ),
)
PERIOD_BOUNDS = (
    *("2023-09-04T12:00:00Z", "2023-09-11T12:00:00Z", "2023-09-11T12:00:01Z"),
    *("2023-09-08T00:00:00Z", "2023-11-05T01:30:00Z", "2024-03-10T02:30:00Z"),
    *("2023-9-4T12:00:00Z", "2023-02-30T00:00:00Z", "0000-01-01T00:00:00Z"),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "log_lines": _generate_log_lines(rng),
        "registry_lines": _generate_registry_lines(rng),
        "country_lines": make_numbered_rows(COUNTRY_LINES),
        "access_log": _generate_access_log(rng),
        "registry_exports": _generate_registry_exports(rng),
        "usage_snapshots": _generate_usage_snapshots(rng),
        "billing_ledger": _generate_billing_ledger(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_pick_edge_case(
    rng: Random, edge_cases: tuple, default: object, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_uri(rng: Random) -> str:
    domain = _maybe_pick_edge_case(rng, DOMAINS, DOMAINS[0], share=0.7)
    return _maybe_pick_edge_case(rng, EDGE_CASE_URIS, uri(domain, rng.choice(PATHS)))


def _generate_log_line(rng: Random, dirt: float) -> str:
    line = make_log_line(
        time=_maybe_pick_edge_case(
            rng, EDGE_CASE_TIMESTAMPS, str(_generate_timestamp(rng)), dirt
        ),
        size=_maybe_pick_edge_case(rng, EDGE_CASE_NUMBERS, rng.choice(SIZES), dirt),
        country=rng.choice(COUNTRY_VALUES),
        uri=_generate_uri(rng),
        status=_maybe_pick_edge_case(rng, EDGE_CASE_NUMBERS, "200"),
        time_taken=_maybe_pick_edge_case(rng, EDGE_CASE_NUMBERS, "3"),
    )
    mutated_line = _maybe_pick_edge_case(
        rng, (f"{line}\t", line.rpartition("\t")[0], f"#{line}"), line
    )
    return _maybe_pick_edge_case(
        rng, ("", " ", "\t", f" {line}", line[:19]), mutated_line, dirt / 2
    )


def _generate_log_lines(rng: Random) -> list[dict]:
    files = {
        f"cdnedge_{index}.gz": [
            _generate_log_line(rng, dirt=0.25 * (index % 2)) for _ in range(line_count)
        ]
        for index, line_count in enumerate((10, 200, 47, 153, 1, 30, 64))
    }
    base_lines = files["cdnedge_0.gz"]
    dirty_lines = files["cdnedge_5.gz"]
    periodic_lines = [
        make_log_line(
            str(BASE_TIMESTAMPS[1] + timedelta(minutes=5 * slot)),
            slot % 97 - 5,
            "b.example",
        )
        for slot in range(600)
    ]
    files |= {
        "cdnedge.gz": ["#Version: 1.0"],
        "cdnedge only directives.gz": ["#Version: 1.0"],
        "cdnedge copy+1 [a]%20#.gz": ["#Remark: sent again", *base_lines],
        "cdnedge_çopy{2}.gz": base_lines,
        "cdnedge_dirty_copy.gz": dirty_lines,
        "cdnedge_reversed.gz": base_lines[::-1],
        "cdnedge_cut=short.gz": dirty_lines[:-7],
        "cdnedge_doubled.gz": base_lines * 2,
        "cdnedge_byte_order_mark.gz": [f"\ufeff{make_log_line()}", make_log_line()],
        "cdnedge_steady.gz": [*periodic_lines, "#End"],
        **dict.fromkeys(
            ("CDNEDGE_1.gz", "cdnedge_1.gz.tmp", "_cdnedge.gz", "other.log"),
            dirty_lines,
        ),
    }
    month_close = datetime(2024, 4, 1, 6)
    delivery_times = (
        *BASE_TIMESTAMPS,
        datetime(2024, 3, 11),
        month_close,
        month_close - timedelta(microseconds=1),
    )
    return [
        row
        | {
            "line_no": row["line_no"] * 3 - 10,
            "edge": rng.choice(("e1", "e2", "", None)),
        }
        for name, lines in files.items()
        for row in make_numbered_rows(
            lines, file_name=name, delivered_at=rng.choice(delivery_times)
        )
    ]


def _generate_registry_lines(rng: Random) -> list[dict]:
    domains = (*DOMAINS[::2], "a.example", "idle.example", "", "/B.example.")
    field_choices = (domains, ACCOUNTS, SSL_TYPES, PROJECTS)
    lines = ["\t".join(map(rng.choice, field_choices)) for _ in range(24)]
    malformed_lines = [
        "",
        " ",
        "b.example",
        "a.example\t1\tnull",
        "\t\t\t",
        "c.example\t1\tnull\tp1\textra",
    ]
    return make_numbered_rows(
        [
            *lines,
            *lines[:3],
            *malformed_lines,
            "c.example\t1\tnull\tp1",
            "d.example\t1\tnull\tp9",
        ]
    )


def _generate_access_log(rng: Random) -> list[dict]:
    def generate_request() -> dict:
        ts = _generate_timestamp(rng) + timedelta(
            microseconds=rng.choice((0, 0, 1, 999_999))
        )
        outlier_timestamps = (
            None,
            datetime(1969, 12, 31, 22),
            datetime(1500, 1, 1),
            datetime(9000, 1, 1),
        )
        return {
            "ts": _maybe_pick_edge_case(rng, outlier_timestamps, ts, share=0.05),
            "client_ip": rng.choice(CLIENTS),
            "method": rng.choice(("GET", "GET", "get", "", None)),
            "uri": _maybe_pick_edge_case(
                rng, (None, uri("new\nline")), _generate_uri(rng), share=0.03
            ),
            "status": rng.choice((99, 100, 200, 200, 304, 404, 599, 600, -200, None)),
            "bytes": rng.choice((*SIZES, None)),
            "time_taken": rng.choice(
                (0.0, -0.0, 2.5, -1.0, float("nan"), float("-inf"), None)
            ),
            "referer": rng.choice(REFERERS),
            "user_agent": rng.choice(USER_AGENTS),
            "cookie": rng.choice(('"-"', "", None)),
            "country": rng.choice((*COUNTRY_VALUES, None)),
        }

    requests = [generate_request() for _ in range(700)]
    bot_requests = [
        generate_request()
        | {"ts": BASE_TIMESTAMPS[2], "client_ip": client, "user_agent": agent}
        for client, agent in (
            (CLIENTS[1], '"RoBoT"'),
            (None, "prefetch"),
            ("", "Probe"),
        )
        * 2
    ]
    near_duplicates = [
        row | {"cookie": rng.choice(("", None))} for row in requests[:60]
    ]
    delays = (0, 0, 2, 1800, 7200, -7200, 7200.000001, -7201, 400_000)
    rows = [*requests, *bot_requests, *requests[:80], *near_duplicates]
    return [
        row
        | {
            "record_id": record_id - 5,
            "received_at": (row["ts"] or BASE_TIMESTAMPS[0]) + delay,
        }
        for record_id, row in enumerate(rng.sample(rows, len(rows)))
        for delay in [timedelta(seconds=rng.choice(delays))]
    ]


def _generate_registry_exports(rng: Random) -> list[dict]:
    entries = [
        {
            "domain": rng.choice((*DOMAINS, "a.example", "", None)),
            "account_ref": rng.choice((*ACCOUNTS, *[None] * 12)),
            "ssl_type": rng.choice((*SSL_TYPES, None)),
            "project_id": rng.choice((*PROJECTS, *"ABCDEFGHIJKLMNOP", None, None)),
        }
        for _ in range(30)
    ]
    entries += [entry | {"ssl_type": "edited"} for entry in entries[:10]] + entries[:5]
    export_times = (
        *BASE_TIMESTAMPS[2:6],
        BASE_TIMESTAMPS[7] + timedelta(microseconds=1),
        datetime(2024, 4, 8),
    )
    rows = [
        entry | {"exported_at": ts}
        for ts in export_times
        for entry in rng.sample(entries, 32)
    ]
    return [*rows, {"exported_at": datetime(2024, 3, 11)}]


def _generate_usage_snapshots(rng: Random) -> list[dict]:
    def generate_region_counters(scale: int) -> list[dict | None] | None:
        regions = _maybe_pick_edge_case(
            rng, (REGIONS[::-1], REGIONS[:3] * 2, ("Mars", None), ()), REGIONS
        )
        entries = [
            {
                "region": region,
                "bytes_out": _maybe_pick_edge_case(
                    rng, (None, -scale), scale * rng.randint(5, 9), 0.03
                ),
                "request_count": _maybe_pick_edge_case(
                    rng, (None,), scale * rng.randint(0, 3), 0.03
                ),
            }
            for region in regions
        ]
        return _maybe_pick_edge_case(rng, (None, [None, *entries]), entries, share=0.04)

    rows = []
    for day in (day for day in range(110) if day % 17 != 3 and not 36 < day < 68):
        usage_date = date(2023, 10, 25) + timedelta(days=day)
        for hour, (index, domain) in product(
            range(1 + (day % 9 == 0)), enumerate(DOMAINS[:8])
        ):
            scale = (
                0
                if (day // 13 + index) % 4 == 0
                else _maybe_pick_edge_case(rng, (40,), 1, share=0.06)
            )
            rows += [
                {
                    "run_at": datetime.combine(usage_date, time(hour))
                    + timedelta(days=1),
                    "usage_date": usage_date,
                    "domain": domain,
                    "project_id": rng.choice(("p1", "", "tab\tand\r\nbreak", None)),
                    "ssl_type": rng.choice((*SSL_TYPES, None)),
                    "by_region": generate_region_counters(scale),
                }
                for _ in range(_maybe_pick_edge_case(rng, (0, 2), 1, share=0.06))
            ]
    return rows


def _generate_billing_ledger(rng: Random) -> list[dict]:
    boundary_ts = datetime(2023, 10, 2, 6)
    run_times = (
        datetime(2023, 3, 12, 2, 30),
        boundary_ts - timedelta(microseconds=1),
        boundary_ts,
        BASE_TIMESTAMPS[4],
    )
    periods = [tuple(rng.choices(PERIOD_BOUNDS, k=2)) for _ in range(8)] + [
        PERIOD_BOUNDS[:2],
        PERIOD_BOUNDS[2:5:2],
    ]
    rows = []
    for run_at, project_id, domain in product(
        run_times, ("p1", "", 'a\t"b"\r\n'), DOMAINS[6:8]
    ):
        for metric, region in product((*METRICS, "other"), (*REGIONS, "Mars")):
            start_date, end_date = _maybe_pick_edge_case(
                rng, periods, periods[-1], share=0.05
            )
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                event_id = rng.choice("aB～\U0001f600")
                value = rng.randint(-1, 1)
                event = (
                    metric,
                    event_id,
                    project_id,
                    "r",
                    domain,
                    "CDN",
                    start_date,
                    end_date,
                )
                row = dict(
                    zip(EVENT_FIELDS, (*event, region, " null ", value), strict=True)
                )
                null_override = _maybe_pick_edge_case(
                    rng, tuple({name: None} for name in EVENT_FIELDS[1:]), {}, 0.05
                )
                rows.append(row | null_override | {"run_at": run_at})
    return [
        *rows,
        rows[0] | {"metric": "other", "domain": "nothing-but-others.example"},
    ]
