"""Fault injection that fails a job after it writes data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from spendmatch.sources.folders import Location


@contextmanager
def stopped_before_commit(commits_allowed: int = 0) -> Iterator[None]:
    """Allow ``commits_allowed`` commits, then fail the next one. The block must raise the injected error."""
    original_publish = Location.publish
    commit_counter = count()

    def publish_or_fail(folder: Location, name: str, text: str) -> None:
        if next(commit_counter) >= commits_allowed:
            raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "publish", publish_or_fail)
        yield
