"""Delete snapshots superseded by later publications."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from basketlake.plans.lake import Lake

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionResult:
    """Expired folders that were deleted (``freed``) or skipped because another application created them (``left``)."""

    freed: list[str]
    left: list[str]


def apply_retention(lake: Lake, keep_publications: int = 1) -> RetentionResult:
    """Delete data not needed by the last ``keep_publications`` publications or by a running load.

    This covers superseded snapshots and uncommitted data from aborted loads. Only folders written through this
    ``lake`` instance are deleted, never paths read from storage. Bronze, cursors, commits and run records are
    retained. Folders are deleted one at a time, so an interrupted cleanup is safe to retry.
    """
    expired_paths = set(lake.snapshots().expired(keep_publications))
    deleted_paths = []
    for folder in list(lake.own_folders):
        if folder.path in expired_paths:
            folder.discard()
            lake.own_folders.remove(folder)
            deleted_paths.append(folder.path)
            LOG.info("freed %s", folder.path)
    return RetentionResult(
        sorted(deleted_paths), sorted(expired_paths.difference(deleted_paths))
    )
