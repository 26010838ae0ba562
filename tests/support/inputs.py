"""Build rows, files and warehouses for tests. All addresses, domains and IDs are synthetic."""

import gzip
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_COUNTERS_TYPE = pa.struct(
    {"region": _TEXT, "bytes_out": _NUMBER, "request_count": _NUMBER}
)


def _string_fields(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), _TEXT)


_SCHEMAS = {
    "log_lines": {
        "file_name": _TEXT,
        "line_no": _NUMBER,
        "edge": _TEXT,
        "delivered_at": _TIME,
        "line": _TEXT,
    },
    "registry_lines": {"line_no": _NUMBER, "line": _TEXT},
    "country_lines": {"line_no": _NUMBER, "line": _TEXT},
    "access_log": {
        "record_id": _NUMBER,
        "received_at": _TIME,
        "ts": _TIME,
        **_string_fields("client_ip method uri"),
        "status": pa.int32(),
        "bytes": _NUMBER,
        "time_taken": pa.float64(),
        **_string_fields("referer user_agent cookie country"),
    },
    "registry_exports": {
        "exported_at": _TIME,
        **_string_fields("domain account_ref ssl_type project_id"),
    },
    "usage_snapshots": {
        "run_at": _TIME,
        "usage_date": pa.date32(),
        **_string_fields("domain account_ref project_id ssl_type"),
        "by_region": pa.list_(_COUNTERS_TYPE),
    },
    "billing_ledger": {
        "run_at": _TIME,
        **_string_fields("metric event_id project_id resource_id domain offer_model"),
        **_string_fields("start_date end_date region ssl_type"),
        "value": _NUMBER,
    },
}

COUNTRIES = (
    '"US"\tNorth America',
    '"DE"\tEMEA',
    '"JP"\tJapan',
    '"NA"\tEMEA',
    '"NZ"\tAustralia',
)
REGISTRY = (
    "a.example\t1\tnull\tp-a",
    "twice.example\t2\tshared\tp-1",
    "twice.example\t3\tcustom\tp-2",
    "idle.example\t4\t\t",
)


def uri(domain: str, path: str = "/") -> str:
    return f"/{domain}.cdnedge.test{path}"


def make_log_line(
    time: str = "2024-03-10 12:00:00",
    size: int | str = 1,
    domain: str = "a.example",
    country: str = '"US"',
    **overrides: str,
) -> str:
    """Build a log line from valid defaults. Arguments are not validated and may be malformed."""
    fields = {
        "time": time.replace(" ", "\t", 1),
        "client_ip": "192.0.2.1",
        "method": "GET",
        "uri": uri(domain),
        "status": "200",
        "bytes": str(size),
        "time_taken": "0",
        "referer": '"-"',
        "user_agent": '"-"',
        "cookie": '"-"',
        "country": country,
    }
    return "\t".join((fields | overrides).values())


def make_feed_record(
    record_id: int, time: str, size: int | None = 1, **overrides: object
) -> dict:
    """Build a feed record, by default a request to a.example received at its event time."""
    ts = datetime.fromisoformat(time)
    record = {"record_id": record_id, "received_at": ts, "ts": ts, "bytes": size}
    return (
        record
        | {"client_ip": "192.0.2.1", "uri": uri("a.example"), "country": '"US"'}
        | overrides
    )


def make_numbered_rows(lines: Iterable[str], **columns: object) -> list[dict]:
    """Build one row per line, with a 1-based line number and any extra columns."""
    return [
        {"line_no": line_no, "line": line, **columns}
        for line_no, line in enumerate(lines, 1)
    ]


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid the cost of starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[name]))


def write_warehouse(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all warehouse tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files, gzip-compressing those whose names end in `.gz`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


def write_input_folder(
    folder: Path, logs: Mapping[str, Iterable[str]], registry: Iterable[str] = REGISTRY
) -> str:
    return write_files(
        folder, {"domains_map.tsv": registry, "country_map.tsv": COUNTRIES, **logs}
    )
