"""Fault injection helpers for interrupting jobs mid-run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tickvault.sources.versions import VersionedFolder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping(after_versions: int, just_before_next: bool = True) -> Iterator[None]:
    """Inject a failure after `after_versions` versions have been published.

    If `just_before_next` is true, fail once the next version is staged. Otherwise, fail immediately.
    """
    original_publish = VersionedFolder.publish
    attempt_counter = count(1)

    def publish_or_fail(folder: VersionedFolder, staging: str) -> bool:
        attempt = next(attempt_counter)
        if attempt > after_versions:
            raise InjectedFailure(INJECTED_FAILURE_MESSAGE)
        published = original_publish(folder, staging)
        if attempt == after_versions and not just_before_next:
            raise InjectedFailure(INJECTED_FAILURE_MESSAGE)
        return published

    with patch.object(VersionedFolder, "publish", publish_or_fail):
        yield


def run_with_failure_after_each_write(run_job: Callable[[], object]) -> None:
    for attempt in range(20):
        try:
            with stopping(after_versions=1, just_before_next=False):
                run_job()
        except (InjectedFailure, StreamingQueryException) as error:
            assert INJECTED_FAILURE_MESSAGE in str(error)
        else:
            assert attempt > 0, "the job was never stopped"
            return
    pytest.fail("the job makes no progress")
