"""An atomically updated version pointer that is safe for uncoordinated concurrent writers."""

import json
import random
import time
import uuid
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import SparkSession

from starloom.storage.files import Location

MAX_ATTEMPTS = 8
_INITIAL_BACKOFF_SECONDS = 0.05

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. No part of the failed write is visible."""


def retry_when_overtaken(
    change: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry ``change`` on write conflicts with exponential backoff, up to ``MAX_ATTEMPTS``."""

    @wraps(change)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for attempt in range(MAX_ATTEMPTS - 1):
            try:
                return change(*args, **kwargs)
            except ConcurrentWriteError:
                time.sleep(random.uniform(0, _INITIAL_BACKOFF_SECONDS * 2**attempt))
        return change(*args, **kwargs)

    return wrapper


class VersionPointer:
    """A log of JSON records numbered from 1. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._highest_seen = 0

    def highest(self) -> int:
        """Return the current version number, or 0 if nothing has been committed.

        Version numbers are contiguous, so no directory listing is needed.
        """
        version, step = self._highest_seen, 1
        while step:
            if self._record(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._highest_seen = version
        return version

    def read(self, version: int) -> dict:
        return json.loads(self._record(version).read_text())

    def publish(self, version: int, record: dict) -> None:
        """Atomically commit ``record`` as the given version.

        Renaming a directory onto an existing one never replaces its files, so the first writer
        wins.
        """
        payload = json.dumps(record)
        staging_dir = self._folder / f"draft-{uuid.uuid4().hex}"
        (staging_dir / "version.json").write_text(payload)
        staging_dir.rename(self._folder / str(version))
        if self._record(version).read_text() != payload:
            raise ConcurrentWriteError(
                f"{self._folder.path} was changed by another writer"
            )

    def _record(self, version: int) -> Location:
        return self._folder / f"{version}/version.json"
