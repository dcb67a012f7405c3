"""Exceptions for expected job failures."""

from collections.abc import Iterable


class JobError(Exception):
    """Base class for errors that abort a job with a user-facing message."""


class SettingsError(JobError, ValueError):
    """The job configuration is invalid or unsupported. Raised before any call or write."""


class MissingColumnsError(SettingsError):
    """A source is missing required columns."""

    def __init__(
        self, missing: Iterable[str], source_name: str, available: Iterable[str]
    ):
        self.missing = sorted(set(missing))
        super().__init__(
            f"{source_name} has no column {', '.join(self.missing)}; it has {', '.join(available)}"
        )


class CategorizationAborted(JobError):
    """A batch of values exhausted its retries, so nothing was loaded."""

    def __init__(
        self,
        column_name: str,
        batch_index: int,
        attempts: int,
        reason: str,
        total_batches: int,
    ):
        self.column_name = column_name
        self.batch_index = batch_index
        self.attempts = attempts
        self.total_batches = total_batches
        super().__init__(
            f"batch {batch_index} of column '{column_name}' failed {attempts} attempts: {reason}"
        )


class LoadAborted(JobError):
    """The API rejected a batch on every attempt. Earlier batches are not rolled back."""

    def __init__(self, batch_index: int, attempts: int, reason: str, result):
        self.batch_index = batch_index
        self.attempts = attempts
        self.result = result
        super().__init__(
            f"load batch {batch_index} was not accepted in {attempts} attempts: {reason}"
        )


def require_at_least(minimum: int, **settings: float | None) -> None:
    """Raise ``SettingsError`` if any setting is below ``minimum``. None values are skipped."""
    for name, value in settings.items():
        if value is not None and value < minimum:
            raise SettingsError(f"{name} must be at least {minimum}, not {value}")


def require_non_blank(**settings: str | None) -> None:
    """Raise a single ``SettingsError`` listing any settings that are unset or blank."""
    missing = [
        name for name, value in settings.items() if not (value and value.strip())
    ]
    if missing:
        raise SettingsError(f"missing setting: {', '.join(missing)}")


def get_root_cause_message(error: Exception) -> str:
    """Return the root cause's message without the Java stack trace."""
    cause = getattr(error, "java_exception", None)
    if cause is None:
        return str(error)
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
