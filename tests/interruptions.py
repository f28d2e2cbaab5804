"""Helpers for injecting job failures and detecting modified files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping(owner: object, function: str, at_call: int = 1) -> Iterator[None]:
    """Inject a failure on call number ``at_call`` to ``owner.function`` and expect the block to raise."""
    original, calls = getattr(owner, function), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == at_call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, fail_on_nth_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
