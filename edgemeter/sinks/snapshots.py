"""Saved usage snapshots: one nested record per registration."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from edgemeter.errors import SnapshotExistsError
from edgemeter.period import Period
from edgemeter.storage.location import Location

SNAPSHOT_COLUMNS = {
    "domain": "string",
    "account_ref": "string",
    "project_id": "string",
    "ssl_type": "string",
    "bytes_by_region": "map<string, bigint>",
    "requests_by_region": "map<string, bigint>",
}
SNAPSHOT_FORMATS = ("parquet", "json")

# Written last, so a folder without this marker is incomplete.
_MARKER_FILE = "_snapshot.json"


@dataclass(frozen=True)
class SavedSnapshot:
    """A reference to a fully written snapshot."""

    location: Location
    period: Period
    snapshot_id: str
    file_format: str

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SNAPSHOT_COLUMNS.items()
        )
        return self.location.spark.read.load(
            self.location.path, self.file_format, schema
        )


def find_snapshot(location: Location) -> SavedSnapshot | None:
    """Return the snapshot in a folder, or None if it is missing or incomplete."""
    marker = (location / _MARKER_FILE).read_json()
    if marker is None:
        return None
    return SavedSnapshot(
        location, Period(**marker["period"]), marker["id"], marker["format"]
    )


def require_new_location(location: Location) -> None:
    """Raise if the snapshot folder already exists, to prevent billing a period twice."""
    if location.exists():
        raise SnapshotExistsError(f"the snapshot folder {location} exists already")


def write_snapshot(
    snapshot: DataFrame,
    location: Location,
    period: Period,
    file_format: str = "parquet",
    replace_unfinished: bool = False,
) -> SavedSnapshot:
    """Write a period's snapshot to a new folder. A complete snapshot is never overwritten."""
    if not replace_unfinished or find_snapshot(location) is not None:
        require_new_location(location)
    mode = "overwrite" if replace_unfinished else "errorifexists"
    snapshot.select(*SNAPSHOT_COLUMNS).write.save(location.path, file_format, mode)
    snapshot_id = uuid.uuid4().hex
    marker = {"period": asdict(period), "id": snapshot_id, "format": file_format}
    (location / _MARKER_FILE).write_json(marker)
    return SavedSnapshot(location, period, snapshot_id, file_format)
