"""The output folder of one billing period."""

from pyspark.sql import DataFrame

from edgemeter.errors import PeriodMismatchError, IncompleteOutputError
from edgemeter.operators.events import to_billing_events
from edgemeter.period import Period
from edgemeter.sinks.events import EVENT_FOLDER, read_event_files, write_event_files
from edgemeter.sinks.snapshots import (
    SavedSnapshot,
    find_snapshot,
    require_new_location,
    write_snapshot,
)
from edgemeter.storage.location import Location


class RunFolder:
    """Tracks the outputs and progress of a period's billing run.

    `output-files/` holds the initial snapshot, `revisions/<n>/output-files/` the rebill snapshots,
    and `events/` the events of the latest snapshot. Events count as published only when their
    marker file references that snapshot, so partial or stale files are never treated as complete.
    """

    def __init__(self, root: Location) -> None:
        self.root = root
        self.snapshot_folder = root / "output-files"
        self._revisions = root / "revisions"
        self._publication = root / EVENT_FOLDER / "_published.json"

    def require_unbilled(self) -> None:
        """Raise if the folder already contains a snapshot, complete or not."""
        require_new_location(self.snapshot_folder)
        require_new_location(self._revisions)

    def require_free_for(self, period: Period) -> None:
        """Raise if the snapshot folder exists without an attempt marker for this period."""
        if not self._attempt(period).exists():
            require_new_location(self.snapshot_folder)

    def snapshot(self, period: Period | None = None) -> SavedSnapshot | None:
        """Return the latest complete snapshot, if any. Raise if a given `period` does not match."""
        latest_run = [self, *self._saved_revisions()][-1]
        saved = find_snapshot(latest_run.snapshot_folder)
        if saved and period and saved.period.padded() != period.padded():
            raise PeriodMismatchError(
                f"{self.root} holds the period {saved.period}, not {period}"
            )
        return saved

    def save_snapshot(
        self, df: DataFrame, period: Period, file_format: str = "parquet"
    ) -> None:
        """Save the period's snapshot, overwriting partial output from an interrupted attempt."""
        self.require_free_for(period)
        if not self._attempt(period).exists():
            self._attempt(period).write_json({})
        write_snapshot(
            df, self.snapshot_folder, period, file_format, replace_unfinished=True
        )

    def next_revision(self) -> "RunFolder":
        """Return the folder for the next rebill's snapshot and adjustments."""
        return RunFolder(self._revisions / f"{len(self._saved_revisions()) + 1:04d}")

    def unpublished_revision(self, period: Period) -> "RunFolder | None":
        """Return the latest revision if its snapshot is saved but its events are unpublished."""
        revisions = self._saved_revisions() if self.snapshot(period) else []
        return revisions[-1] if revisions and not self.is_published() else None

    def is_published(self) -> bool:
        saved = self.snapshot()
        marker = self._publication.read_json()
        return bool(saved and marker and marker["snapshot_id"] == saved.snapshot_id)

    def publish(self, stable_ids: bool = False) -> None:
        """Write the events of the latest snapshot, unless they are already published."""
        saved = self.snapshot()
        if saved is None:
            raise IncompleteOutputError(f"{self.root} holds no finished snapshot")
        if not self.is_published():
            # Snapshots are mostly zeros and compress well, so rebalance to avoid oversized tasks.
            snapshot = saved.read().hint("rebalance")
            write_event_files(
                to_billing_events(snapshot, saved.period, stable_ids), self.root
            )
            self._publication.write_json({"snapshot_id": saved.snapshot_id})

    def require_published(self, period: Period | None = None) -> SavedSnapshot:
        """Return the latest snapshot, or raise if its events are not published."""
        saved = self.snapshot(period)
        if not self.is_published():
            raise IncompleteOutputError(f"{self.root} holds no published events")
        return saved

    def events(self) -> DataFrame:
        """Read the published events."""
        self.require_published()
        return read_event_files(self.root)

    def _attempt(self, period: Period) -> Location:
        return self.root / f"_begun-{period.label}.json"

    def _saved_revisions(self) -> list["RunFolder"]:
        folders = (
            RunFolder(self._revisions / name) for name in self._revisions.names()
        )
        return [folder for folder in folders if find_snapshot(folder.snapshot_folder)]
