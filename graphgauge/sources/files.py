"""Hadoop file system helpers and a commit protocol for crash-safe outputs.

Each output is written once to an empty folder, and its success marker is written last. Reruns
write to the next numbered version. Nothing is renamed or overwritten, so the protocol also works
on object stores. Assumes a single writer per folder.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v([0-9]{5,})")


@dataclass(frozen=True)
class Folder:
    """A path, together with the session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path``."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        fs, hadoop_path = self.resolve()
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, hadoop_path = self.resolve()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Names of the folder's direct children; none if it does not exist."""
        fs, hadoop_path = self.resolve()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def create(self) -> None:
        fs, hadoop_path = self.resolve()
        fs.mkdirs(hadoop_path)

    def fingerprint(self) -> dict[str, Any]:
        """Return a fingerprint that changes when a file in the tree is added, removed or modified."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        (digest,) = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        # Also count the children: the scan skips empty files, which still count as blocks.
        fs, hadoop_path = self.resolve()
        return {
            "path": self.path,
            "files": digest,
            "children": len(fs.listStatus(hadoop_path)),
        }

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, hadoop_path = (self / name).resolve()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        fs, hadoop_path = (self / name).resolve()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def is_complete(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order, including incomplete versions."""
        matches = map(_VERSION_PATTERN.fullmatch, self.names())
        return sorted(int(match[1]) for match in matches if match)

    def version(self, number: int) -> Folder:
        return self / f"v{number:05d}"

    def latest_version(self) -> Folder | None:
        """Return the latest complete version, or ``None`` if there is none."""
        newest_first = map(self.version, reversed(self.versions()))
        return next(
            (version for version in newest_first if version.is_complete()), None
        )

    def next_version(self) -> Folder:
        return self.version(max(self.versions(), default=0) + 1)


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield an empty output folder and mark it complete if the write succeeds."""
    output = Folder(spark, path)
    if output.names():
        raise FileExistsError(f"refusing to overwrite {path}")
    yield output
    if not output.is_complete():
        output.write_text(SUCCESS_MARKER, "")


def build_once(
    stage: Folder, settings: Mapping[str, Any], build_fn: Callable[[str], Any]
) -> Folder:
    """Return the latest complete version of ``stage`` if it was built with these settings.

    Otherwise call ``build_fn`` with the path of a new version, which it must write and mark
    complete. Older versions are never reused, because readers always open the latest.
    """
    settings_file = "_SETTINGS.json"
    settings_json = json.dumps(settings, sort_keys=True)
    latest = stage.latest_version()
    if (
        latest
        and (latest / settings_file).exists()
        and latest.read_text(settings_file) == settings_json
    ):
        return latest
    version = stage.next_version()
    build_fn(version.path)
    version.write_text(settings_file, settings_json)
    return version
