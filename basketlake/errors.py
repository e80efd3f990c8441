"""Custom exceptions raised to abort a job."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

LOSSY_CAST_ERROR_PREFIX = "A value would change if stored: "


class DataQualityError(ValueError):
    """The data failed a quality check required for publishing."""


class DataContractError(DataQualityError):
    """A dataset does not match its declared schema, or the contract itself is invalid."""


@contextmanager
def reporting_lossy_casts() -> Iterator[None]:
    """Re-raise lossy cast failures, which only surface when a Spark job runs, as ``DataContractError``."""
    try:
        yield
    except Exception as error:
        if match := re.search(f"{LOSSY_CAST_ERROR_PREFIX}(.*?);", str(error)):
            raise DataContractError(match[1]) from error
        raise


class MissingHolidaysError(DataQualityError):
    """The load requires holiday data, but it is missing for a year with sales."""


class CheckpointLostError(RuntimeError):
    """A stream has existing output but no checkpoint, so restarting would drop or duplicate records."""


class EmptyBronzeError(LookupError):
    """A rebuild was requested, but the Bronze layer contains no sales."""


class NotPublishedError(LookupError):
    """The requested dataset has not been published by a completed run."""


class UnknownCursorError(LookupError):
    """The requested cursor does not exist in the control table."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; the job must be retried from the latest state."""
