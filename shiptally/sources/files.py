"""Small-file I/O and directory listings on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through Hadoop's FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._at(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        matches = self._fs.globStatus(self._at(pattern)) or ()
        depth = len(pattern.split("/"))
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(temp_path, self._at(name))

    def _at(self, name: str):
        return self._path_class(self / name)


class OwnedFolder(HadoopFolder):
    """A directory with a unique name generated by this run, and so the only kind it may delete."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        super().__init__(spark, f"{path_prefix}{uuid4().hex}")
        self.name = self.path.rpartition("/")[2]

    def discard(self) -> None:
        self._fs.delete(self._path_class(self.path), True)
