"""I/O for small individual files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFiles:
    """File system client that uses the session's Hadoop configuration, so object stores work too."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        # Bypass local checksum files, which would cause read errors after a manual edit.
        return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def last_to_first(self, pattern: str) -> Iterator[str]:
        """Iterate over glob matches in descending order, fetching each path lazily from the JVM."""
        fs, hadoop_path = self._resolve(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def any_match(self, pattern: str) -> bool:
        fs, hadoop_path = self._resolve(pattern)
        return bool(fs.globStatus(hadoop_path))

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def move(self, source: str, target: str) -> None:
        """Move a file, raising ``OSError`` if the target exists or the rename fails."""
        fs, target_path = self._resolve(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target}")
