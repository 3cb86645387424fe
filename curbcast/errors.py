"""Exceptions for invalid job input or configuration, as opposed to failures in Spark itself."""

from __future__ import annotations

from collections.abc import Iterable


class CurbcastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingMonthError(CurbcastError, FileNotFoundError):
    """An explicitly requested month is missing from the input."""


class MissingColumnError(CurbcastError, ValueError):
    """A required column is missing from the input."""


class MissingForecastError(CurbcastError, ValueError):
    """A store has no predictions at all, or none of some model for a zone that was asked for by name."""


class InvalidSettingError(CurbcastError, ValueError):
    """A parameter or session setting has an unsupported value."""


class RowCountError(CurbcastError):
    """A job's output row count does not reconcile with its input."""


class ConvergenceError(CurbcastError):
    """An iterative fit did not converge."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing from ``columns``."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks {', '.join(missing)}; it has {', '.join(columns)}"
        )
