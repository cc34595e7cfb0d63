"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of a folder's newest entry, in epoch milliseconds."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return max(
        (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
        default=0,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def basename(path: str) -> str:
    """Return the final component of a path."""
    return path.rpartition("/")[2]


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of a file or of each folder entry, skipping the hidden entries Spark ignores."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    sizes_by_path = {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        entry: size
        for entry, size in sorted(sizes_by_path.items())
        if not basename(entry).startswith(("_", "."))
    }


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise OSError if `new_path` already exists or the rename fails."""
    fs, source_path = _resolve_filesystem(spark, path)
    _, target_path = _resolve_filesystem(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename '{path}' to '{new_path}'")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file, failing rather than overwriting if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parent folders."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder and register it for deletion when the application exits."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with `make_temporary_folder`. Any other path is ignored."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
