"""Hadoop FileSystem helpers that support local, HDFS and object store paths."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location, using the session's Hadoop configuration."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(get_hadoop_conf(spark)), path


def get_physical_uri(spark: SparkSession, location: str) -> str:
    """Return the physical URI of an existing location, resolving any mount points."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.resolvePath(path).toUri().toASCIIString()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, using Spark's default scheme and authority if omitted."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or [])


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths that match a glob pattern. Intended for small listings."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def move(spark: SparkSession, location: str, unused_location: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the destination exists."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, location
    ), resolve_hadoop_path(spark, unused_location)
    if file_system.exists(target):
        raise FileExistsError(f"{unused_location} exists already.")
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"{location} could not be moved to {unused_location}.")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, such as a journal entry. Fail if the file already exists."""
    temp_location = f"{location.rpartition('/')[0]}/.writing-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
