"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Compression options for each output format.
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"},
    "json": {"compression": "gzip", "zlib.compress.level": "FOUR"},
}


@dataclass(frozen=True)
class SharedPath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """List the entry names in this directory in sorted order."""
        file_system, path = self._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def stamp(self) -> tuple[int, int, int]:
        """Return the file count, size and modification time, used to detect a replaced input."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not exist yet."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.unfinished")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self} was written by another job")

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist yet, and delete it when Spark exits."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(str(self))
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def delete(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
