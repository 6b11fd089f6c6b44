"""Atomic commits for table data.

Data is always written to a new folder, which becomes visible only once a numbered commit file
references it. A job that fails midway leaves the previous version intact; nothing is overwritten.

    table/_commits/000000002.json      {"folder": "v000000002-3f9c01ab", ...}
    table/v000000002-3f9c01ab/part-00000.parquet
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from comarca.storage import filesystem

_VERSION_FOLDER_PATTERN = re.compile(r"v\d{9}-[0-9a-f]{8}")


@dataclass(frozen=True)
class Commit:
    """A table `version`, with its data `folder`, that folder's `name` and its metadata (`facts`)."""

    version: int
    name: str
    folder: str
    facts: dict[str, Any]


class CommitLog:
    """The log of committed versions under a path. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._entries = f"{path}/_commits"

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        if not (version := self._last_version()):
            return None
        metadata = json.loads(
            filesystem.read_text(self._spark, f"{self._entries}/{version:09d}.json")
        )
        name = metadata.pop("folder")
        return Commit(version, name, f"{self._path}/{name}", metadata)

    def folders(self) -> list[str]:
        """List all version folders, including uncommitted ones."""
        names = filesystem.list_names(self._spark, self._path)
        return [
            f"{self._path}/{name}"
            for name in names
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def new_folder(self, version: int) -> str:
        """Return a unique folder path for a version."""
        return f"{self._path}/v{version:09d}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator[Commit]:
        """Yield a pending commit to write data and metadata to, and publish it on success."""
        pending_commit = self.draft(**metadata)
        yield pending_commit
        self.publish(pending_commit)

    def draft(self, **metadata: Any) -> Commit:
        """Prepare the next commit, which takes effect only once it is published."""
        version = self._last_version() + 1
        folder = self.new_folder(version)
        return Commit(version, folder.rpartition("/")[2], folder, metadata)

    def publish(self, pending_commit: Commit) -> None:
        """Publish a fully written pending commit as the latest version."""
        entry = json.dumps({"folder": pending_commit.name, **pending_commit.facts})
        filesystem.create_text(
            self._spark, self._entries, f"{pending_commit.version:09d}.json", entry
        )

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

        def is_unused(version: int) -> bool:
            return not filesystem.exists(
                self._spark, f"{self._entries}/{version:09d}.json"
            )

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
