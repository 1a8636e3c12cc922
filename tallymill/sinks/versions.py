"""Versioned output directories with atomic commits.

Overwriting a directory in place deletes the old output before the new one exists, and destroys unrelated
data if the path is mistyped. Instead, each write goes to a new numbered subdirectory and is committed by
its ``_SUCCESS`` marker. If a job fails partway, readers still see the previous version.
A directory supports concurrent readers, but only one writer at a time.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    url_decode,
)

from tallymill.filesystem import Location, list_files

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d{10})(?:-since-(?P<since>\d+))?(?:-for-(?P<label>.+))?"
)
_VERSION_DIR_PATTERN = r"^.*/v0\d{9}(?:-since-\d+)?(?:-for-[^/]+)?(?=/)"

WriteFn = Callable[[str], None]


@dataclass(frozen=True, order=True)
class Version:
    """A single write. It supersedes earlier versions numbered ``since`` or higher, so ``since=0`` supersedes all."""

    number: int
    since: int
    label: str
    name: str


class VersionedDirectory:
    """Manages the versions of an output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._location = Location(spark, path)
        self._written: set[Version] = set()
        self._sizes: dict[Version, int] = {}

    def path_of(self, version: Version) -> str:
        return f"{self._path}/{version.name}"

    def size_of(self, version: Version) -> int:
        """Return the size of a committed version in bytes. Cached, since committed versions are immutable."""
        if version not in self._sizes:
            self._sizes[version] = Location(self._spark, self.path_of(version)).size()
        return self._sizes[version]

    def live(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        live_versions: list[Version] = []
        for version in reversed(self._started()):
            if (
                not live_versions or version.number < live_versions[0].since
            ) and self._is_finished(version):
                live_versions.insert(0, version)
        return live_versions

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need. Their owner is responsible for deleting them."""
        live_versions = self.live()
        return [
            self.path_of(v)
            for v in self._started()
            if live_versions and v < live_versions[-1] and v not in live_versions
        ]

    def add(self, write: WriteFn, since: int | None, label: str = "") -> Version:
        """Call ``write`` with a new version path and commit it. With ``since=None`` it supersedes nothing."""
        if since is not None:
            self._remove_own_superseded()
        number = max((version.number for version in self._started()), default=0) + 1
        since = number if since is None else since
        name = (
            f"v{number:010d}"
            + (f"-since-{since}" if since else "")
            + (f"-for-{label}" if label else "")
        )
        version = Version(number, since, label, name)
        write(self.path_of(version))
        self._location.touch(f"{name}/{_SUCCESS_MARKER}")
        self._written.add(version)
        return version

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._location.names())
        )
        return sorted(
            Version(int(m["number"]), int(m["since"] or 0), m["label"] or "", m.string)
            for m in matches
        )

    def _is_finished(self, version: Version) -> bool:
        return version in self._written or self._location.holds(
            f"{version.name}/{_SUCCESS_MARKER}"
        )

    def _remove_own_superseded(self) -> None:
        """Delete superseded versions written by this instance, so a long-running stream does not fill the disk.

        This runs before a superseding write, so in-flight readers have until the next such write to finish.
        """
        live_versions = self.live() if self._written else []
        for version in self._written.difference(live_versions):
            Location(self._spark, self.path_of(version)).remove()
            self._written.remove(version)
            self._sizes.pop(version, None)


def publish(spark: SparkSession, output: str, write: WriteFn) -> str:
    """Atomically replace ``output`` with a new version produced by ``write`` and return that version's path."""
    output_dir = VersionedDirectory(spark, output)
    path = output_dir.path_of(output_dir.add(write, since=0))
    log.info("published %s", path)
    return path


def get_published_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest committed version of ``output``."""
    output_dir = VersionedDirectory(spark, output)
    live_versions = output_dir.live()
    if not live_versions:
        raise FileNotFoundError(f"nothing has been published in {output}")
    return output_dir.path_of(live_versions[-1])


def is_live_file(spark: SparkSession, root_path: str, file_uri: Column) -> Column:
    """Return a predicate on the URL-encoded ``file_uri`` that excludes stale versions under ``root_path``."""
    if re.search(_VERSION_DIR_PATTERN, f"{root_path}/"):
        return lit(True)
    dirs_df = list_files(spark, root_path).select(
        regexp_substr("path", lit(_VERSION_DIR_PATTERN)).alias("folder")
    )
    version_dirs = {row.folder for row in dirs_df.dropna().distinct().collect()}
    outputs = [
        VersionedDirectory(spark, output)
        for output in {d.rpartition("/")[0] for d in version_dirs}
    ]
    stale_dirs = version_dirs - {
        output.path_of(version) for output in outputs for version in output.live()
    }
    if not stale_dirs:
        return lit(True)
    path = url_decode(replace(file_uri, lit("+"), lit("%2B")))
    return ~regexp_extract(path, _VERSION_DIR_PATTERN, 0).isin(sorted(stale_dirs))
