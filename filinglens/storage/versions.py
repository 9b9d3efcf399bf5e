"""Versioned exports that can be safely rerun against the same destination.

Each run writes a new numbered subdirectory, which is committed by an empty marker file of the same name
under `_complete`. Readers use the latest completed version, so they never see a partial export,
and nothing has to be overwritten or deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from filinglens.scratch import new_scratch_path
from filinglens.sources.files import FileSystemPath


@contextmanager
def new_version(
    spark: SparkSession, destination: str | None, purpose: str
) -> Iterator[str]:
    """Yield an export directory and commit it as the destination's current version if the block succeeds.

    Uses a scratch directory if no destination is given.
    """
    destination = destination or new_scratch_path(spark, purpose)
    version = (
        max(
            (
                int(name.split("-")[0])
                for name in _list_completed_versions(spark, destination)
            ),
            default=0,
        )
        + 1
    )
    name = f"{version:06d}-{uuid.uuid4().hex[:12]}"
    yield f"{destination}/{name}"
    FileSystemPath(spark, f"{destination}/_complete/{name}").touch()


def get_current_version(spark: SparkSession, destination: str) -> str | None:
    """Return the path of the latest completed export under `destination`, or None if there is none."""
    return max(
        (
            f"{destination}/{name}"
            for name in _list_completed_versions(spark, destination)
        ),
        default=None,
    )


def _list_completed_versions(spark: SparkSession, destination: str) -> list[str]:
    return FileSystemPath(spark, f"{destination}/_complete").names()
