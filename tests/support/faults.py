"""Fault injection helpers that crash a job just before or after it writes a marker."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from edgemeter.storage.location import Location


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def interrupt_before_marker(folder: str) -> Iterator[None]:
    """Let jobs write their data, then crash them before they write a marker under `folder`."""
    original_write_json = Location.write_json

    def write_or_crash(marker: Location, content: dict) -> None:
        if f"/{folder}/" in marker.path:
            raise SimulatedCrash(marker.path)
        original_write_json(marker, content)

    with patch.object(Location, "write_json", write_or_crash):
        yield


@contextmanager
def interrupt_after_marker() -> Iterator[None]:
    """Crash a job right after it writes a marker, so its caller never sees the write succeed."""
    original_write_json = Location.write_json

    def write_and_crash(marker: Location, content: dict) -> None:
        original_write_json(marker, content)
        raise SimulatedCrash(marker.path)

    with patch.object(Location, "write_json", write_and_crash):
        yield
