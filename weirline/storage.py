"""Directory and small-file utilities for any file system accessible to the Spark session."""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from weirline.session import is_single_machine


def get_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_temp_root() -> str:
    root = tempfile.mkdtemp(prefix="weirline-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _hidden_sibling(self) -> "Location":
        return Location(
            self.spark, f"{self._path.getParent()}/_staged-{uuid.uuid4().hex}"
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        # Py4J calls are slow, so fetch all paths as a single string: {dir/a,dir/b}
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing to a staging file and renaming it."""
        staging_file = self._hidden_sibling()
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def publish_parquet(self, writer: DataFrameWriter) -> "OwnFolder":
        """Create this Parquet directory atomically by writing to a staging path and renaming it."""
        staging_dir = self._hidden_sibling()
        writer.parquet(staging_dir.path)
        staging_dir.move_to(self)
        return OwnFolder(self)


class OwnFolder:
    """A directory created by this process, which may delete only the directories it owns."""

    def __init__(self, location: Location):
        self._location = location

    def remove(self) -> None:
        self._location._files.delete(self._location._path, True)
