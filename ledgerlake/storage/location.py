"""File and folder operations on any filesystem that Spark can read and write."""

import json
import re
import string
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_SEPARATOR = "\0\0"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem, usable on executors, and a path."""
    encoded_uri = quote(uri, safe=string.punctuation)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", encoded_uri))


class Location:
    """A path on a Hadoop-compatible filesystem, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, for when Spark would resolve it against another directory."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, portable to other filesystem clients."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def names(self, glob: str = "*") -> list[str]:
        """Return sorted entry names matching ``glob``, or an empty list if the folder is missing.

        The listing is fetched from the JVM as one string to avoid several Py4J calls per entry.
        """
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        entries = filesystem.listStatus(
            path, self._java("org.apache.hadoop.fs.GlobFilter")(glob)
        )
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            self._java("scala.Predef").genericWrapArray(paths).mkString(_SEPARATOR)
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split(_SEPARATOR) if entry
        )

    def size_bytes(self) -> int:
        """Return the size of this file or of all files under this folder, or 0 if it is missing."""
        filesystem, path = self._resolve()
        return (
            filesystem.getContentSummary(path).getLength()
            if filesystem.exists(path)
            else 0
        )

    def rename_to(self, target: "Location") -> None:
        """Rename this folder, raising ``OSError`` rather than overwriting an existing target."""
        filesystem, path = self._resolve()
        renamed = not target.exists() and filesystem.rename(path, target._resolve()[1])
        # If the target was created concurrently, Hadoop moves this folder into it instead.
        if not renamed or (target / path.getName()).exists():
            raise OSError(
                f"could not rename {self} to {target}; is another job writing there?"
            )

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any]:
        """Parse this file as JSON, returning an empty dict if it does not exist."""
        return json.loads(self.read_text()) if self.exists() else {}

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write text to this file, failing if it already exists unless ``replace`` is set."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Location):
    """A newly created, uniquely named folder, and therefore the only location ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder now rather than on application exit."""
        filesystem, path = self._resolve()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)
