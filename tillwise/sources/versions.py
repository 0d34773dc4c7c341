"""Immutable versioned directories that become visible to readers only once marked complete."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillwise import files

COMPLETION_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """A version number and its directory path."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """The version directories ``v1``, ``v2``, ... under ``root``. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """List the completed versions in numeric rather than lexicographic order."""
        return self._parse(
            marker.parent.name
            for marker in files.glob(self.spark, self.root, f"v*/{COMPLETION_MARKER}")
        )

    def latest(self) -> Version | None:
        """Return the latest completed version, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield the next version and mark it complete if the block exits without an error.

        Numbers of incomplete versions are skipped, so their partial output is never read or mixed with new data.
        """
        existing_versions = self._parse(
            path.name for path in files.glob(self.spark, self.root, "v*")
        )
        next_number = (
            max((version.number for version in existing_versions), default=0) + 1
        )
        version = Version(next_number, f"{self.root}/v{next_number}")
        yield version
        files.write_json(
            self.spark, f"{version.path}/{COMPLETION_MARKER}", {"version": next_number}
        )

    def _parse(self, dir_names: Iterable[str]) -> list[Version]:
        matches = [re.fullmatch(r"v(\d+)", dir_name) for dir_name in dir_names]
        return sorted(
            Version(int(match[1]), f"{self.root}/{match[0]}")
            for match in matches
            if match
        )
