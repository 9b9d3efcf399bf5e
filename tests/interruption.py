"""Fault injection that fails a job between its write and its commit."""

from contextlib import contextmanager

import pytest

from filinglens.sources.files import FileSystemPath


@contextmanager
def stopped_before_commit(table: str):
    """Interrupt the enclosed job after it writes rows to `table` but before it commits, and assert that it fails."""
    original_touch = FileSystemPath.touch

    def touch_or_raise(path: FileSystemPath) -> None:
        if f"/{table}/_commits/" in path.uri():
            raise InterruptedError("stopped by the test")
        original_touch(path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystemPath, "touch", touch_or_raise)
        yield
