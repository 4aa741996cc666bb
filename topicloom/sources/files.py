"""Folder utilities and atomic writes for any file system that Spark supports."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from topicloom.cluster import get_shared_folder

logger = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = r"v(\d+)-(full|add)-([\w.]*)-\w+"
_VERSION_PATH_PATTERN = re.compile(
    rf"(?P<output>.*?)/(?P<name>{_VERSION_NAME_PATTERN})(?:/|\Z)"
)


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, for use by processes with a different working directory."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield the names in this folder that match a glob pattern, in descending order."""
        if self.is_folder():
            for status in reversed(
                self._system.globStatus(self._path.suffix(f"/{pattern}"))
            ):
                yield status.getPath().getName()

    def matches(self) -> list[tuple[str, bool]]:
        """Expand this path as a glob and return ``(path, is_folder)`` for each non-hidden match."""
        entries = (
            (status.getPath().toString(), status)
            for status in self._system.globStatus(self._path) or []
        )
        return [
            (path, status.isDirectory())
            for path, status in entries
            if not re.search(r"/[_.][^/]*\Z", path)
        ]

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class UniqueFolder(HadoopPath):
    """A uniquely named folder that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = UniqueFolder(spark, get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder.path


class Version(NamedTuple):
    """A committed write: either a full snapshot or an increment on top of earlier versions."""

    number: int
    is_full: bool
    label: str
    name: str


class VersionedFolder:
    """An output folder with atomic, versioned writes.

    Each write goes to a new subfolder and is committed by an empty marker file, so no atomic
    rename is needed. An interrupted job leaves the previous output current, and data from earlier
    runs is never overwritten. Assumes a single writer at a time.
    """

    _MARKER = re.compile(rf"_({_VERSION_NAME_PATTERN})\.done")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made: list[UniqueFolder] = []

    def newest_first(self, label: str = "*") -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by label."""
        for name in HadoopPath(self.spark, self.path).names(
            f"_v*-{{full,add}}-{label}-*.done"
        ):
            if marker := self._MARKER.fullmatch(name):
                name, number, kind, version_label = marker.groups()
                yield Version(int(number), kind == "full", version_label, name)

    def has(self, label: str = "*") -> bool:
        """Return whether any version was ever committed, optionally filtered by label."""
        return any(self.newest_first(label))

    def was_written_to(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return any(HadoopPath(self.spark, self.path).names("v[0-9]*-{full,add}-*"))

    def current(self) -> list[Version]:
        """Return the latest full version and all subsequent incremental versions."""
        versions = []
        for version in self.newest_first():
            versions.insert(0, version)
            if version.is_full:
                break
        return versions

    def current_paths(self) -> list[str]:
        """Return the paths of the :meth:`current` versions. Raise ``FileNotFoundError`` if there are none."""
        if not (versions := self.current()):
            raise FileNotFoundError(f"no complete output in {self.path}")
        return [f"{self.path}/{version.name}" for version in versions]

    def holds(self, label: str) -> bool:
        """Return whether the current output consists of a single version with this label."""
        return [version.label for version in self.current()] == [label]

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded and aborted writes. No reader needs them, so their owner may delete them.

        Writes that may still be in progress are excluded.
        """
        current_versions = {version.name: version.number for version in self.current()}
        matches = filter(
            None,
            (
                re.fullmatch(_VERSION_NAME_PATTERN, name)
                for name in HadoopPath(self.spark, self.path).names()
            ),
        )
        candidate_names = (
            match[0]
            for match in matches
            if int(match[1]) <= max(current_versions.values(), default=0)
        )
        return sorted(
            f"{self.path}/{name}"
            for name in candidate_names
            if name not in current_versions
        )

    @contextmanager
    def new_version(self, full: bool = True, label: str = "") -> Iterator[str]:
        """Yield the path of an empty version folder, committing it on success and deleting it on failure."""
        if not re.fullmatch(r"[\w.]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '.': {label!r}"
            )
        number = 1 + next((version.number for version in self.newest_first()), 0)
        kind = "full" if full else "add"
        folder = UniqueFolder(self.spark, self.path, f"v{number:09d}-{kind}-{label}")
        try:
            yield folder.path
        except Exception:
            folder.remove()
            raise
        HadoopPath(self.spark, f"{self.path}/_{folder.name}.done").create_file()
        self._made.append(folder)
        logger.info("committed %s", folder.path)

    def drop_superseded(self) -> None:
        """Delete superseded versions written by this instance to reclaim storage."""
        current_names = {version.name for version in self.current()}
        for folder in self._made:
            if folder.name not in current_names:
                folder.remove()
        self._made = [folder for folder in self._made if folder.name in current_names]


def list_committed_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Resolve a file, folder or glob to input paths, keeping only current versions of job outputs at any depth.

    A pattern that explicitly names a version is returned unchanged. Raise ``FileNotFoundError`` if
    it names an output with no committed version.
    """
    if _VERSION_PATH_PATTERN.match(pattern):
        return [pattern]
    if (output_folder := VersionedFolder(spark, pattern)).was_written_to():
        return output_folder.current_paths()
    matches = HadoopPath(spark, pattern).matches()
    return (
        [
            path
            for match in matches
            for path in _list_committed_paths_recursive(spark, *match)
        ]
        if matches
        else [pattern]
    )


def _list_committed_paths_recursive(
    spark: SparkSession, path: str, is_folder: bool
) -> list[str]:
    escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", path)
    if version_match := _VERSION_PATH_PATTERN.match(path):
        current_versions = VersionedFolder(spark, version_match["output"]).current()
        return (
            [escaped_path]
            if any(
                version.name == version_match["name"] for version in current_versions
            )
            else []
        )
    if not is_folder:
        return [escaped_path]
    if (output_folder := VersionedFolder(spark, path)).was_written_to():
        return [f"{escaped_path}/{version.name}" for version in output_folder.current()]
    children = HadoopPath(spark, f"{escaped_path}/*").matches()
    if not any(is_folder for _, is_folder in children):
        return [escaped_path]
    return [
        subpath
        for child in children
        for subpath in _list_committed_paths_recursive(spark, *child)
    ]
