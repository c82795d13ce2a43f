"""Inject a failure at a chosen point in a job to simulate a node crash."""

from contextlib import contextmanager

import pytest


@contextmanager
def stopped_before(module, ending: str):
    """Fail just before ``module`` writes to a path with suffix ``ending``; expect the block to raise."""

    def inject_failure(write_fn):
        def write_or_fail(source, path, *args):
            if path.endswith(ending):
                raise RuntimeError("stopped on purpose")
            return write_fn(source, path, *args)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch:
        for name in ("write_note", "overwrite_table"):
            patch.setattr(module, name, inject_failure(getattr(module, name)))
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def get_file_mtimes(directory) -> dict:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
