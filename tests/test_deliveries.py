"""Tests for verifying, loading and merging log deliveries. The corrupt files are synthetic."""

import gzip
from datetime import date
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from edgemeter.operators.countries import country_map
from edgemeter.plans.archives import verify_archives
from edgemeter.plans.daily_usage import DailyUsageTable
from edgemeter.plans.ingest import LogStore, summarize_load
from edgemeter.settings import overridden
from edgemeter.sources.files import list_log_files, read_log_lines
from edgemeter.storage.location import Location
from tests.support.faults import SimulatedCrash, interrupt_before_marker
from tests.support.inputs import COUNTRIES, make_df, make_log_line, write_files
from tests.support.results import assert_rows, file_contents

SPECIAL_CHARS_FILE_NAME = "cdnedge [1]+{2}%20é.gz"


def test_read_log_lines_ignores_non_log_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {SPECIAL_CHARS_FILE_NAME: ["a", ""], "cdnedge.log": ["b"], "CDNEDGE.gz": ["c"]},
    )
    assert_rows(
        read_log_lines(spark, folder),
        (SPECIAL_CHARS_FILE_NAME, "a"),
        (SPECIAL_CHARS_FILE_NAME, ""),
    )


@pytest.mark.parametrize(
    "subfolder", ["archive", "month=2", "store/log_date=2024-03-01"]
)
def test_read_log_lines_ignores_subfolders(spark, tmp_path, subfolder):
    write_files(tmp_path / subfolder, {"cdnedge_old.gz": ["b"]})
    assert_rows(read_log_lines(spark, str(tmp_path)))
    folder = write_files(tmp_path, {"cdnedge.gz": ["a"]})
    assert_rows(read_log_lines(spark, folder), ("cdnedge.gz", "a"))


def test_corrupt_archives_are_reported_with_null_metrics(spark, tmp_path):
    small_archive = gzip.compress(
        f"#Version\r\n{make_log_line(size=5)}\n\n{make_log_line(size=-2)}".encode()
    )
    large_archive = gzip.compress(f"{make_log_line(size=2)}\n".encode() * 60_000)
    corrupt_files = {
        "cdnedge_no_trailer.gz": small_archive[:-8],
        "cdnedge_cut_late.gz": large_archive[:-20],
        "cdnedge_cut_early.gz": small_archive[:3],
        "cdnedge_no_bytes.gz": b"",
        "cdnedge_bad_checksum.gz": small_archive[:-8] + bytes(4) + small_archive[-4:],
        "cdnedge_plain_text.gz": b"not gzip",
    }
    valid_files = {
        SPECIAL_CHARS_FILE_NAME: small_archive,
        "cdnedge_2.gz": large_archive * 2,
        "cdnedge_0.gz": gzip.compress(b""),
    }
    folder = tmp_path / "log folder"
    folder.mkdir()
    for name, content in (corrupt_files | valid_files | {"stray.gz": b"?"}).items():
        (folder / name).write_bytes(content)

    assert_rows(
        verify_archives(spark, str(folder), str(tmp_path / "output")),
        (SPECIAL_CHARS_FILE_NAME, True, 4, 2, 3),
        ("cdnedge_2.gz", True, 120_000, 120_000, 240_000),
        ("cdnedge_0.gz", True, 0, 0, 0),
        *((name, False, None, None, None) for name in corrupt_files),
    )
    assert_rows(
        spark.read.text(str(tmp_path / "output" / "fetch-again")), *zip(corrupt_files)
    )


def test_each_log_file_is_loaded_once(spark, tmp_path):
    store = LogStore(Location(spark, tmp_path / "store"))
    store.load(write_files(tmp_path / "logs", {"stray.gz": [make_log_line()]}))
    assert store.requests().count() == 0

    initial_lines = [
        "#Version",
        make_log_line(size=2),
        make_log_line(size=2),
        "garbage",
    ]
    store.load(write_files(tmp_path / "logs", {SPECIAL_CHARS_FILE_NAME: initial_lines}))
    # Loaded files are never reread, so corrupting one does not affect later loads.
    (tmp_path / "logs" / SPECIAL_CHARS_FILE_NAME).write_bytes(b"not gzip")
    late_lines = [make_log_line(size=5), make_log_line("0001-01-01 0:0:0", 7)]
    folder = write_files(
        tmp_path / "logs", {"cdnedge_late.gz": late_lines, "cdnedge_idle.gz": ["#"]}
    )
    store.load(folder, files_per_load=1)
    files_before = file_contents(tmp_path / "store")
    store.load(folder)

    assert file_contents(tmp_path / "store") == files_before
    assert_rows(
        store.loaded_files(),
        (SPECIAL_CHARS_FILE_NAME,),
        ("cdnedge_late.gz",),
        ("cdnedge_idle.gz",),
    )
    assert_rows(
        store.quarantine(), (SPECIAL_CHARS_FILE_NAME, "bad_timestamp", "garbage")
    )
    assert_rows(
        summarize_load(store.requests()).drop("domains", "first_ts", "last_ts"),
        (SPECIAL_CHARS_FILE_NAME, date(2024, 3, 10), 2, 4),
        ("cdnedge_late.gz", date(2024, 3, 10), 1, 5),
        ("cdnedge_late.gz", date(1, 1, 1), 1, 7),
    )


def test_batched_load_lists_folder_once(spark, tmp_path):
    store = LogStore(Location(spark, tmp_path / "store"))
    folder = write_files(
        tmp_path / "logs", {f"cdnedge_{n}.gz": [make_log_line()] for n in range(3)}
    )
    with mock.patch(
        "edgemeter.plans.ingest.list_log_files", wraps=list_log_files
    ) as list_files_spy:
        store.load(folder, files_per_load=1)
    assert (list_files_spy.call_count, store.requests().count()) == (1, 3)


def test_corrupt_file_is_not_partially_loaded_and_can_be_skipped_then_retried(
    spark, tmp_path
):
    files = {
        "cdnedge_1.gz": [make_log_line()],
        "cdnedge_2.gz": [make_log_line(size=n) for n in range(500)],
    }
    folder = write_files(tmp_path / "logs", files)
    corrupt_file = tmp_path / "logs" / "cdnedge_2.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-20])
    store = LogStore(Location(spark, tmp_path / "store"))
    ignore_corrupt_files = overridden(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    )
    with ignore_corrupt_files, pytest.raises(Py4JJavaError, match="cdnedge_2.gz"):
        store.load(folder)

    verify_archives(spark, folder, str(tmp_path / "verified"))
    store.load(folder, skip_list=str(tmp_path / "verified" / "fetch-again"))
    assert store.requests().count() == 1
    store.load(write_files(tmp_path / "logs", files))
    assert store.requests().count() == 501


def test_interrupted_load_commits_no_rows(spark, tmp_path):
    store = LogStore(Location(spark, tmp_path / "store"))
    folder = write_files(tmp_path / "logs", {"cdnedge.gz": [make_log_line(), ""]})
    with interrupt_before_marker("loads"), pytest.raises(SimulatedCrash):
        store.load(folder)
    assert (store.requests().count(), store.quarantine().count()) == (0, 0)
    store.load(folder)
    assert (store.requests().count(), store.quarantine().count()) == (1, 1)


def test_merge_delivery_is_idempotent(spark, tmp_path):
    def merge(delivery_id, *lines):
        lines_df = make_df(
            spark,
            "file_name string, line string",
            *(("cdnedge.gz", line) for line in lines),
        )
        table.merge_delivery(delivery_id, lines_df, countries)

    countries = country_map(
        make_df(spark, "line_no bigint, line string", *enumerate(COUNTRIES))
    )
    table = DailyUsageTable(Location(spark, tmp_path))
    merge(
        "monday", make_log_line(size=1), make_log_line(size=1), make_log_line(uri="/")
    )
    for _ in range(2):
        merge(
            "tuesday",
            make_log_line(size=-5),
            make_log_line("2019-01-01 0:0:0", 9, country='"JP"'),
        )
    assert_rows(
        table.read(),
        (date(2024, 3, 10), "a.example", "North America", -3, 3),
        (date(2019, 1, 1), "a.example", "Japan", 9, 1),
    )
