"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, url: str):
        self.url = url
        self._path = spark._jvm.org.apache.hadoop.fs.Path(url)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme resolved by this session."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._system.makeQualified(self._path).depth()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.url} to {target.url}")

    def remove(self) -> None:
        """Recursively delete a directory created by the caller."""
        self._system.delete(self._path, True)

    def fingerprint(self) -> list[tuple[str, int, int, int]]:
        """Return the path, modification time, file count and size of each path or glob match."""
        matches = []
        for status in self._system.globStatus(self._path) or []:
            path = status.getPath()
            summary = self._system.getContentSummary(status.getPath())
            mtime = status.getModificationTime()
            matches.append(
                (path.toString(), mtime, summary.getFileCount(), summary.getLength())
            )
        if not matches:
            raise FileNotFoundError(self.url)
        return sorted(matches)
