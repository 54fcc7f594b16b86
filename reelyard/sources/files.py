"""Small-file operations on any file system that Spark can access: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the Hadoop file system that the session is configured with."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this is a non-empty file or a folder that contains one."""
        return self.exists() and self._fs.getContentSummary(self._path).getLength() > 0

    def child_names(self) -> list[str]:
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists."""
        temp_file = self._child_of(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "SharedPath") -> None:
        """Rename this path. Raises `FileExistsError` if the target already exists or the rename is rejected."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.qualified())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary subfolder."""
        folder = self._child_of(self._path, f"{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        return TemporaryFolder(folder)

    def _child_of(self, parent, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{parent.toString()}/{name}")


class TemporaryFolder:
    """A folder newly created by this application and deleted on exit. The library deletes no other kind of path."""

    def __init__(self, folder: SharedPath):
        self._fs, self._path = folder._fs, folder._path
        self._fs.deleteOnExit(self._path)
        self.path = folder.qualified()

    def remove(self) -> None:
        """Delete the folder immediately rather than on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
