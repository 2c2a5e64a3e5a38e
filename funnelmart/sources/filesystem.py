"""Small-file access through the session's Hadoop configuration, supporting any path that Spark can read."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class Folder:
    """A folder on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which is valid on any machine."""
        return self._fs.makeQualified(self._path(self.root)).toUri().toASCIIString()

    def create(self) -> str:
        """Create the folder if it does not exist and return its URI."""
        self._fs.mkdirs(self._path(self.root))
        return self.uri

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(self.path(name)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path(self.root)).getLength()

    def edition(self, name: str) -> str:
        """Return a fingerprint of the path, size and modification time of a file, or of all files under a subfolder."""
        status = self._fs.getFileStatus(self._path(self.path(name)))
        if status.isFile():
            return f"{status.getPath().toString()}/{status.getLen()}/{status.getModificationTime()}"
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path(name))
        )
        fingerprint_expr = "concat_ws('/', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
        return files.selectExpr(fingerprint_expr).first()[0]

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = (
            self._fs.listStatus(self._path(self.path(subfolder)))
            if self.exists(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(self.path(pattern)))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(self.path(name))
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))
