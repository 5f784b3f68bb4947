"""File operations not covered by the DataFrame API, for any file system Spark can access."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


def tasks_can_open(uri: str) -> bool:
    """Return whether the URI is accessible from Python, rather than only from Spark's readers.

    The check runs on the driver and assumes executors have the same libraries and credentials.
    """
    try:
        file_system, path = resolve_arrow_filesystem(uri)
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, ArrowException):
        return False


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._locate(name)).getLength()

    def uri(self, name: str) -> str:
        return self._files.makeQualified(self._locate(name)).toUri().toASCIIString()

    def create_subfolder(self, name: str) -> str:
        """Create the subfolder if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._locate(name))
        return self.uri(name)

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a temporary subfolder and delete it recursively on exit."""
        name = f"matchform-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class CommitLog(Folder):
    """A folder whose data becomes visible only once a versioned manifest references it.

    Writers write data to a unique path and then commit one manifest. A job that fails midway
    leaves only unreferenced data, so readers continue to see the last committed snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._written: dict[str, int] = {}

    def version(self) -> int:
        """Return the number of commits, using binary search because streams create many."""

        def is_uncommitted(version: int) -> bool:
            return not self.holds(self._note_name(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def latest(self) -> dict | None:
        """Return the latest manifest, including its `version`, or None if there are no commits."""
        version = self.version()
        return self.read_json(self._note_name(version)) if version else None

    def require_latest(self) -> dict:
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been committed at {self.root}")
        return manifest

    def commit(self, manifest: dict, follows: dict | None) -> None:
        """Commit the version after the base manifest `follows`, failing if it already exists."""
        version = follows["version"] + 1 if follows else 1
        self.create_json(self._note_name(version), {**manifest, "version": version})

    def fresh_name(self) -> str:
        """Allocate a unique relative path for the next commit's data."""
        name = f"data/{uuid.uuid4().hex}"
        self._written[name] = self.version() + 1
        return name

    def remove_own(
        self, before_version: int, get_references: Callable[[dict], Collection[str]]
    ) -> None:
        """Delete data paths this instance allocated for commits before `before_version`, unless
        that version's manifest still references them. Pre-existing data is never deleted.
        """
        if candidates := [
            name for name, version in self._written.items() if version < before_version
        ]:
            referenced = get_references(self.read_json(self._note_name(before_version)))
            for name in (name for name in candidates if name not in referenced):
                self._files.delete(self._locate(name), True)
                del self._written[name]

    @staticmethod
    def _note_name(version: int) -> str:
        return f"commits/{version:012d}.json"
