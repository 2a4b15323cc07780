"""Fault injection for simulating crashes during table commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from postroom.sources.table import StoredTable


@contextmanager
def crash_at_commit(path: str, tag: str, *, after: bool = False) -> Iterator[None]:
    """Inject a crash once a commit's files are written, and assert that the job fails.

    The crash occurs before the commit is finalized, or just after it if `after` is true.
    """
    original_finish = StoredTable._finish

    def finish_or_crash(table, commit, *args, **kwargs):
        if (table.path, commit.tag) != (path, tag):
            return original_finish(table, commit, *args, **kwargs)
        if after:
            original_finish(table, commit, *args, **kwargs)
        raise OSError("made-up crash")

    with patch.object(StoredTable, "_finish", finish_or_crash):
        with pytest.raises(Exception, match="made-up crash"):
            yield
