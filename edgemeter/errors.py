"""Exceptions that callers are expected to handle or report to an operator."""


class MeteringError(Exception):
    """Base class for errors explicitly raised by this library."""


class InvalidArgumentError(MeteringError, ValueError):
    """An argument or a setting is missing or malformed."""


class SnapshotExistsError(MeteringError):
    """The snapshot folder already exists, so the period has probably been billed."""


class PeriodMismatchError(MeteringError):
    """The output folder contains usage for a different period."""


class IncompleteOutputError(MeteringError):
    """The requested output has not been fully written."""


class FatalLogLineError(MeteringError):
    """A strict run encountered a log line whose usage cannot be determined."""


class OutOfOrderFeedError(MeteringError):
    """A stream that relies on arrival order received an out-of-order batch."""


class NothingToBillError(MeteringError):
    """The input would produce an all-zero bill. `reason` is `no_logs` or `no_requests`."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(f"{message}; a bill of zeros has to be allowed explicitly")
        self.reason = reason
