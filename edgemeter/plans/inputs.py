"""Billing run inputs and the single-pass aggregation of the logs."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from edgemeter import settings
from edgemeter.errors import InvalidArgumentError, NothingToBillError
from edgemeter.functions.fields import may_contain_host_suffix
from edgemeter.model import LineClass
from edgemeter.operators import logs
from edgemeter.operators.countries import (
    assign_region,
    country_map,
    get_rejected_country_lines,
)
from edgemeter.operators.registry import registrations, get_rejected_registry_lines
from edgemeter.operators.usage import to_profile, to_snapshot, aggregate_usage
from edgemeter.period import Period
from edgemeter.sources.builtin_countries import default_country_map
from edgemeter.sources.files import (
    COUNTRY_FILE,
    REGISTRY_FILE,
    read_log_lines,
    read_ordered_lines,
    exclude_listed_files,
)
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location

# Diagnostic columns for malformed lines, mapped to their source columns in the classified lines.
_DIAGNOSTIC_COLUMNS = {
    "source_file": "file_name",
    "reason": "line_class",
    "line": "line",
}


@dataclass(frozen=True)
class BillingInput:
    """Raw log lines, the two dimension tables, and the rejected lines of each dimension file."""

    log_lines: DataFrame
    registrations: DataFrame
    countries: DataFrame
    rejected: dict[str, DataFrame]

    @classmethod
    def from_folder(
        cls,
        folder: Location,
        builtin_countries: bool = False,
        skip_list: str | None = None,
    ) -> "BillingInput":
        """Read the gzip logs, registry and country map (unless built in) from a folder."""
        registry_lines = _read_required(folder / REGISTRY_FILE)
        rejected = {REGISTRY_FILE: get_rejected_registry_lines(registry_lines)}
        if builtin_countries:
            countries = default_country_map(folder.spark)
        else:
            country_lines = _read_required(folder / COUNTRY_FILE)
            countries = country_map(country_lines, file_order="position")
            rejected[COUNTRY_FILE] = get_rejected_country_lines(country_lines)
        log_lines = exclude_listed_files(
            read_log_lines(folder.spark, folder.path), skip_list
        )
        return cls(log_lines, registrations(registry_lines), countries, rejected)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "BillingInput":
        """Read the billing input from the warehouse's raw line tables."""
        rejected = {
            REGISTRY_FILE: get_rejected_registry_lines(
                warehouse.table("registry_lines")
            ),
            COUNTRY_FILE: get_rejected_country_lines(warehouse.table("country_lines")),
        }
        return cls(
            warehouse.log_lines(),
            warehouse.registrations(),
            warehouse.countries(),
            rejected,
        )

    def require_requests(self, absent_hosts: Collection[str] = ()) -> None:
        """Raise `NothingToBillError` if the logs contain no requests, regardless of date.

        The scan stops at the first request, and is skipped if the host is in `absent_hosts`.
        """
        spark = self.log_lines.sparkSession
        host = settings.host_suffix(spark)
        if host not in absent_hosts:
            candidates = self.log_lines.filter(
                may_contain_host_suffix(F.col("line"), host)
            )
            if _has_rows(logs.filter_requests(logs.classify_lines(candidates))):
                return
        if not _has_rows(self.log_lines):
            pattern = f"{settings.log_file_prefix(spark)}*{settings.LOG_FILE_SUFFIX}"
            raise NothingToBillError("no_logs", f"no log matches {pattern}")
        raise NothingToBillError("no_requests", f"no request is for {host}")

    def tally(self, period: Period, *keys: Column | str) -> DataFrame:
        """Aggregate the logs for a billing run in one scan and one shuffle.

        Usage is grouped by domain, region and any extra `keys`. Malformed lines get separate rows
        with `source_file`, `reason` and `line`; unmetered ones have a null domain. This lets
        billing, quarantine and strict validation run without rescanning the logs.
        """
        classified = logs.classify_lines(logs.drop_directives(self.log_lines))
        metered = logs.with_metered_values(logs.drop_other_periods(classified, period))
        diagnostic_cols = (
            F.when(~logs.is_request(), F.col(source_col)).alias(name)
            for name, source_col in _DIAGNOSTIC_COLUMNS.items()
        )
        with_region = assign_region(metered, self.countries)
        return aggregate_usage(with_region, "domain", "region", *keys, *diagnostic_cols)

    def snapshot(self, totals: DataFrame) -> DataFrame:
        """Build a per-registration usage snapshot from the output of `tally`."""
        return to_snapshot(self.registrations, to_profile(totals))

    def quarantine(self, totals: DataFrame) -> DataFrame:
        """Return each input file's distinct malformed lines, with `reason` and `occurrences`."""
        quarantine = totals.filter(F.col("reason").isNotNull()).select(
            *_DIAGNOSTIC_COLUMNS, F.col("request_count").alias("occurrences")
        )
        for file_name, lines in self.rejected.items():
            with_source = lines.withColumn("source_file", F.lit(file_name))
            counts = with_source.groupBy(*_DIAGNOSTIC_COLUMNS).agg(
                F.count("*").alias("occurrences")
            )
            quarantine = quarantine.unionByName(counts)
        return quarantine


class HostObserver:
    """Records which hosts appear during one run's scan, for later runs over the same logs."""

    def __init__(self, host_suffixes: Iterable[str] = ()) -> None:
        self._hosts = sorted(set(host_suffixes))
        self._scan: Observation | None = None

    def watching(self, source: BillingInput) -> BillingInput:
        """Return `source` with a host observation attached, on the first call only.

        The next action on the returned log lines must be a full scan.
        """
        if self._scan is not None or not self._hosts:
            return source
        self._scan = Observation()
        metrics = (
            F.bool_or(may_contain_host_suffix(F.col("line"), host)).alias(host)
            for host in self._hosts
        )
        return replace(source, log_lines=source.log_lines.observe(self._scan, *metrics))

    def absent_hosts(self) -> set[str]:
        """Return the hosts not found in any log line, or an empty set before a scan."""
        # Adaptive query execution prunes empty stages from the plan, losing their observed metrics.
        if self._scan is None or self._scan._jo.getRow().length() == 0:
            return set()
        return {
            host for host, is_present in self._scan.get.items() if is_present is False
        }


def filter_fatal_lines(totals: DataFrame) -> DataFrame:
    """Filter the output of `BillingInput.tally` to lines whose usage cannot be determined."""
    return totals.filter(F.col("reason").isin(*LineClass.FATAL))


def _has_rows(df: DataFrame) -> bool:
    """Return whether `df` has any rows.

    Uses `take`, which starts with the first partition; `isEmpty` launches a task per partition.
    """
    return bool(df.select(F.lit(True)).take(1))


def _read_required(file: Location) -> DataFrame:
    if not file.exists():
        raise InvalidArgumentError(f"the input file {file} is missing")
    return read_ordered_lines(file.spark, file.path)
