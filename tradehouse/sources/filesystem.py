"""File and directory operations that Spark lacks, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _java(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, in the form that Spark's readers expect."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded URI of ``path``, for use outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid a Py4J round trip per entry.
    paths = _java(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def list_numeric_entries(spark: SparkSession, folder: str) -> list[int]:
    """Return the numeric entry names in ``folder`` as integers, in ascending order."""
    return sorted(int(name) for name in list_names(spark, folder) if name.isdecimal())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> float:
    """Return the file's modification time, in seconds since the epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, so readers see no partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, draft)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Cannot write {path}; is another job writing there?")


def write_marker(spark: SparkSession, folder: str, number: int, *more: int) -> None:
    """Write a marker file named ``number`` containing ``number`` and ``more``, comma-separated."""
    staging_path = f"{folder}/_{number}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.writeBytes(",".join(map(str, [number, *more])) + "\n")
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{number}")


def read_marker(spark: SparkSession, path: str) -> list[int]:
    """Read the numbers stored in a marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return [int(number) for number in bytes(stream.readAllBytes()).split(b",")]
    finally:
        stream.close()
