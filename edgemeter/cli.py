"""Meter the usage of a content delivery network from its access logs."""

import inspect
import logging
import sys
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from edgemeter import settings
from edgemeter.catalog import QUERIES
from edgemeter.errors import InvalidArgumentError, MeteringError
from edgemeter.period import Period, parse_bound
from edgemeter.plans.archives import verify_archives
from edgemeter.plans.backfill import backfill
from edgemeter.plans.billing import OnFatalLine, RunOptions, resume_billing, run_billing
from edgemeter.plans.daily_usage import DailyUsageTable
from edgemeter.plans.ingest import LogStore
from edgemeter.plans.inputs import BillingInput
from edgemeter.plans.log_archive import LogArchive
from edgemeter.plans.networks import Network, bill_networks
from edgemeter.plans.rebill import rebill_from_logs
from edgemeter.plans.run_audit import audit_run
from edgemeter.sinks.snapshots import SNAPSHOT_FORMATS
from edgemeter.sinks.tables import write_table
from edgemeter.sources.builtin_countries import default_country_map
from edgemeter.sources.files import list_log_files, read_country_map, read_log_lines
from edgemeter.sources.warehouse import Warehouse
from edgemeter.storage.location import Location
from edgemeter.streaming.alerts import UsageAlerts
from edgemeter.streaming.closing import MonthlyClose
from edgemeter.streaming.deduplication import DeduplicatedUsage
from edgemeter.streaming.job import StreamJob, read_stream
from edgemeter.streaming.routing import LineRouter
from edgemeter.streaming.totals import BillingTotals, HourlyUsage
from edgemeter.streaming.visits import ClientVisits

log = logging.getLogger(__name__)

# Parsers for `--set NAME=VALUE` values, keyed by the query parameter's type.
_PARAMETER_PARSERS = {
    Period: Period.parse,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}

# Maps each streaming job to the warehouse table that defines its input schema.
_STREAM_INPUTS = {
    "billing-totals": "log_lines",
    "monthly-close": "log_lines",
    "route-lines": "log_lines",
    "hourly-usage": "access_log",
    "deduplicated-usage": "access_log",
    "usage-alerts": "access_log",
    "client-visits": "access_log",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 2 for a usage error and 1 for a rejected job."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in QUERIES.items()
        }
        sys.stdout.write(
            "".join(f"{name:<29}{summary}\n" for name, summary in summaries.items())
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("edgemeter").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"edgemeter {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    overrides = {
        settings.LOG_FILE_PREFIX: args.log_prefix,
        settings.HOST_SUFFIX: args.host_suffix,
    }
    start_time = time.monotonic()
    try:
        with settings.overridden(
            spark, {key: value for key, value in overrides.items() if value}
        ):
            args.run(spark, args)
    except (MeteringError, AnalysisException, FileNotFoundError) as error:
        # Spark raises AnalysisException if the input is missing or the output already exists.
        print(f"edgemeter {args.command}: {error}", file=sys.stderr)
        return 1
    log.info("%s finished in %.1f seconds", args.command, time.monotonic() - start_time)
    return 0


def _bill(spark: SparkSession, args: Namespace) -> None:
    """Write a period's usage snapshot and billing events."""
    options = RunOptions(
        on_fatal_line=OnFatalLine(args.on_fatal_line),
        stable_ids=args.stable_ids,
        builtin_countries=args.builtin_countries,
        skip_list=args.skip_list,
        allow_empty=args.allow_empty,
        snapshot_format=args.snapshot_format,
    )
    job = resume_billing if args.resume else run_billing
    job(spark, args.input, args.output, args.start, args.end, options)


def _rebill(spark: SparkSession, args: Namespace) -> None:
    """Rebill a period from all its logs, including late arrivals, and write the adjustments."""
    options = RunOptions(
        on_fatal_line=OnFatalLine(args.on_fatal_line),
        builtin_countries=args.builtin_countries,
        skip_list=args.skip_list,
        allow_empty=args.allow_empty,
    )
    rebill_from_logs(spark, args.input, args.output, args.start, args.end, options)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Bill consecutive 24-hour periods, skipping those already completed."""
    input_dir = Location(spark, args.input)
    source = BillingInput.from_folder(input_dir, args.builtin_countries, args.skip_list)
    backfill(
        source,
        Location(spark, args.output),
        args.first_start,
        args.days,
        args.allow_empty,
    )


def _bill_networks(spark: SparkSession, args: Namespace) -> None:
    """Bill multiple networks from one folder, each identified by file prefix and host suffix."""
    options = RunOptions(
        builtin_countries=args.builtin_countries, allow_empty=args.allow_empty
    )
    networks = [Network(*network) for network in args.network]
    bill_networks(
        spark, args.input, args.output, Period(args.start, args.end), networks, options
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a run's event files with its snapshot and with the logs in the input folder."""
    period = Period(args.start, args.end)
    audit_run(
        spark, args.input, args.run_dir, period, args.output, args.builtin_countries
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add new gzip logs to a daily archive, excluding visitor fields."""
    LogArchive(Location(spark, args.output)).add(read_log_lines(spark, args.input))


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Find corrupt gzip logs that need to be fetched again."""
    verify_archives(spark, args.input, args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load new gzip logs into a typed request table."""
    LogStore(Location(spark, args.output)).load(args.input, args.skip_list)


def _merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of gzip logs into the daily usage table."""
    if list_log_files(spark, args.input).isEmpty():
        raise InvalidArgumentError(
            f"{args.input} holds no log files; the id has not been used up"
        )
    path = args.country_map
    countries = read_country_map(spark, path) if path else default_country_map(spark)
    table = DailyUsageTable(Location(spark, args.output))
    table.merge_delivery(args.delivery_id, read_log_lines(spark, args.input), countries)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the input folder."""
    stream = read_stream(
        spark, args.input, _STREAM_INPUTS[args.name], args.files_per_batch
    )
    while True:
        # Rebuild the job on every iteration to pick up changes to the country map.
        _build_stream_job(spark, args).catch_up(stream)
        if args.every is None:
            return
        time.sleep(args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the warehouse in the input folder and save the result as a table."""
    query = QUERIES[args.name]
    output = Location(spark, args.output)
    if (output / args.result).exists():
        raise InvalidArgumentError(
            f"{output / args.result} exists; name another with --result"
        )
    parameters = inspect.signature(query).parameters
    kwargs = {"output_dir": args.output} if "output_dir" in parameters else {}
    for assignment in args.set:
        name, _, text = assignment.partition("=")
        kwargs[name] = _parse_parameter(parameters.get(name), assignment, text)
    write_table(query(spark, args.input, **kwargs), output, args.result)


def _parse_parameter(
    parameter: inspect.Parameter | None, assignment: str, text: str
) -> object:
    is_optional = (
        parameter is not None and parameter.default is not inspect.Parameter.empty
    )
    if not is_optional or parameter.annotation not in _PARAMETER_PARSERS:
        raise InvalidArgumentError(f"{assignment}: the query has no such parameter")
    try:
        return _PARAMETER_PARSERS[parameter.annotation](text)
    except ValueError as error:
        raise InvalidArgumentError(f"{assignment}: {error}") from error


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    def require_option(option: str) -> str:
        if getattr(args, option) is None:
            raise InvalidArgumentError(f"{args.name} needs --{option}")
        return getattr(args, option)

    def get_warehouse() -> Warehouse:
        return Warehouse(spark, require_option("warehouse"))

    output = Location(spark, args.output)
    match args.name:
        case "billing-totals":
            period = Period(require_option("start"), require_option("end"))
            dimensions = (get_warehouse().registrations(), get_warehouse().countries())
            return BillingTotals(output, period, *dimensions)
        case "monthly-close":
            return MonthlyClose(
                output, get_warehouse().registrations(), get_warehouse().countries()
            )
        case "route-lines":
            return LineRouter(output, get_warehouse().countries())
        case "hourly-usage":
            return HourlyUsage(output, get_warehouse().countries())
        case "deduplicated-usage":
            return DeduplicatedUsage(output)
        case "usage-alerts":
            return UsageAlerts(output)
        case _:
            return ClientVisits(output)


def _validate_period_bound(text: str) -> str:
    try:
        parse_bound(text)
    except InvalidArgumentError as error:
        raise ArgumentTypeError(str(error)) from error
    return text


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="edgemeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "-i", "--input", required=True, help="the folder to read"
        )
        subparser.add_argument(
            "-o", "--output", required=True, help="the folder to write"
        )
        subparser.add_argument(
            "--log-prefix", help="what the names of log files start with"
        )
        subparser.add_argument(
            "--host-suffix", help="the host name that follows a domain in a URI"
        )
        return subparser

    bill_cmd = add_command("bill", _bill)
    _add_period_options(bill_cmd, required=True)
    _add_builtin_countries_option(bill_cmd)
    _add_on_fatal_line_option(bill_cmd)
    bill_cmd.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    bill_cmd.add_argument(
        "--stable-ids", action="store_true", help="give the same UUIDs on a rerun"
    )
    bill_cmd.add_argument(
        "--snapshot-format", choices=SNAPSHOT_FORMATS, default=SNAPSHOT_FORMATS[0]
    )

    rebill_cmd = add_command("rebill", _rebill)
    _add_period_options(rebill_cmd, required=True)
    _add_builtin_countries_option(rebill_cmd)
    _add_on_fatal_line_option(rebill_cmd)

    backfill_cmd = add_command("backfill", _backfill)
    backfill_cmd.add_argument(
        "--first-start", type=_validate_period_bound, required=True, metavar="TIME"
    )
    backfill_cmd.add_argument(
        "--days", type=int, required=True, help="the number of periods"
    )
    _add_builtin_countries_option(backfill_cmd)

    networks_cmd = add_command("bill-networks", _bill_networks)
    networks_cmd.add_argument(
        "--network",
        nargs=2,
        action="append",
        required=True,
        metavar=("PREFIX", "SUFFIX"),
    )
    audit_cmd = add_command("audit", _audit)
    audit_cmd.add_argument(
        "--run", dest="run_dir", required=True, help="the run's output folder"
    )
    for cmd in (networks_cmd, audit_cmd):
        _add_period_options(cmd, required=True)
        _add_builtin_countries_option(cmd)
    for cmd in (bill_cmd, rebill_cmd, backfill_cmd, networks_cmd):
        cmd.add_argument(
            "--allow-empty", action="store_true", help="bill zeros without requests"
        )

    add_command("archive", _archive)
    add_command("verify", _verify)
    ingest_cmd = add_command("ingest", _ingest)
    for reader_cmd in (bill_cmd, rebill_cmd, backfill_cmd, ingest_cmd):
        help_text = (
            "a text list of log files to leave out, such as `fetch-again` from `verify`"
        )
        reader_cmd.add_argument("--skip-list", metavar="PATH", help=help_text)

    merge_cmd = add_command("merge-delivery", _merge_delivery)
    merge_cmd.add_argument(
        "--delivery-id", required=True, help="a delivery is merged once per id"
    )
    merge_cmd.add_argument(
        "--country-map", metavar="FILE", help="default: the built-in map"
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("name", choices=_STREAM_INPUTS)
    stream_cmd.add_argument(
        "--warehouse", help="the folder with the registry and country tables"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all new files"
    )
    stream_cmd.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking for new files"
    )
    _add_period_options(stream_cmd, required=False)

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command `list`"
    )
    query_cmd.add_argument(
        "--result", default="result", help="the table's name in the output folder"
    )
    query_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, such as period=2024-03-01T00:00:00Z/2024-03-31T23:59:59Z",
    )

    subparsers.add_parser("list", help="Show the queries and what they are for.")
    return parser


def _add_period_options(parser: ArgumentParser, required: bool) -> None:
    for flag, bound in (("--start", "first"), ("--end", "last")):
        help_text = f"the period's {bound} second, as YYYY-MM-DDTHH:MM:SSZ"
        parser.add_argument(
            flag,
            type=_validate_period_bound,
            required=required,
            metavar="TIME",
            help=help_text,
        )


def _add_builtin_countries_option(parser: ArgumentParser) -> None:
    help_text = "use the built-in country map instead of the input folder's"
    parser.add_argument("--builtin-countries", action="store_true", help=help_text)


def _add_on_fatal_line_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--on-fatal-line",
        choices=[choice.value for choice in OnFatalLine],
        default=OnFatalLine.QUARANTINE.value,
        help="what to do about a blank line, a bad time or unreadable bytes",
    )
