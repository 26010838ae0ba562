"""Helpers for comparing results with expected rows and DuckDB output."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from edgemeter.crosscheck import load_duckdb_sql
from edgemeter.model import METRICS
from edgemeter.sources.warehouse import TABLE_SCHEMAS

_UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    assert to_multiset(actual) == to_multiset(expected)


def run_sql(data_dir: str, query: Callable, name: str | None = None) -> pa.Table:
    """Run a query's DuckDB SQL, or the sibling statement given by `name`, against a warehouse."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_duckdb_sql(query, name)).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    actual_rows = to_multiset(actual_table)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def assert_distinct_uuids(events: DataFrame) -> None:
    table = events.select("event_id", "resource_id").toArrow()
    ids = table["event_id"].to_pylist() + table["resource_id"].to_pylist()
    assert all(map(_UUID_PATTERN.fullmatch, ids))
    assert len(set(ids)) == len(ids)


def charges(events: DataFrame) -> dict[tuple[str, str], tuple[int, int]]:
    """Sum bytes and requests by project and region, omitting groups where both are zero."""
    totals = Counter()
    for event in events.collect():
        totals[event.project_id, event.region, event.metric] += event.value
    return {
        key[:2]: tuple(totals[(*key[:2], metric)] for metric in METRICS)
        for key, total in totals.items()
        if total
    }


def file_contents(folder: Path | str) -> dict[Path, bytes]:
    """Read all files under a folder recursively, so tests can verify that a job changed nothing."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
