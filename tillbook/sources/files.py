"""Lightweight metadata operations on Spark's configured file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(self.location).getFileSystem(hadoop_conf)

    @property
    def absolute(self) -> str:
        """The directory's fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry in the directory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def last_name(self, pattern: str, default: str) -> str:
        """Return the base name of the last glob match in sort order, or ``default`` if none."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else default

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the target already exists.
        """
        target_path = self._entry(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def _entry(self, name: str):
        return self._new_path(self.path(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []
