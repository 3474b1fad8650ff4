"""Fault injection helpers that simulate a node failure just before a commit or rename."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stormledger.sources.commits import VersionedFolder
from stormledger.sources.files import Folder

STOP_MESSAGE = "stopped for the test"


@contextmanager
def stopped_before_commit(folder_name, after=0):
    """Allow ``after`` commits to ``folder_name``, then fail the next one and assert that the enclosed job raises."""
    original_commit = VersionedFolder.commit
    allowed_commits = iter(range(after))

    def commit_or_fail(folder, record, base):
        if folder.path.endswith(folder_name) and next(allowed_commits, None) is None:
            raise RuntimeError(STOP_MESSAGE)
        original_commit(folder, record, base)

    with patch.object(VersionedFolder, "commit", commit_or_fail), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


@contextmanager
def stopped_before_move(target_start):
    """Fail a rename from ``_history`` to a name starting with ``target_start`` and assert that the job raises."""
    original_move = Folder.move

    def move_or_fail(folder, source, target):
        if target.startswith(target_start) and source.startswith("_history"):
            raise RuntimeError(STOP_MESSAGE)
        original_move(folder, source, target)

    with patch.object(Folder, "move", move_or_fail), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield
