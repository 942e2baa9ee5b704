"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(str(root))
        self._system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._system.makeQualified(root_path).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted paths directly under `folder`, excluding marker and hidden files."""
        if not self.exists(folder):
            return []
        paths = (
            entry.getPath().toString()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(
            path for path in paths if not base_name(path).startswith(("_", "."))
        )

    def expand(self, paths: Iterable[str], around: Iterable[str]) -> list[str]:
        """Return `paths`, replacing each parent folder of a file in `around` with that folder's files."""
        folders = set(map(parent, around))
        return [
            entry
            for path in paths
            for entry in (self.children(path) if path in folders else [path])
        ]

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, path: str, target: str) -> None:
        """Move a file or folder to `target`, which must not already exist."""
        self._system.mkdirs(self._path(parent(target)))
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"Cannot move {path} to {target}.")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically write a file in a new, dedicated folder. Return False if another writer published first.

        A staging folder is renamed into place because, unlike a file rename, this cannot overwrite the target.
        """
        staging_folder = f"{parent(parent(path))}/_draft-{uuid4().hex}"
        stream = self._system.create(
            self._path(f"{staging_folder}/{base_name(path)}"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.rename(self._path(staging_folder), self._path(parent(path)))
        return self.read_text(path) == text


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named folder created under `within` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, within: str, label: str):
        super().__init__(spark, f"{within}/fillhouse-{label}-{uuid4().hex}")
        self._made = self._path(self.root)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def base_name(path: str) -> str:
    return path.rpartition("/")[2]
