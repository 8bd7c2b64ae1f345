"""Directory listing and small-file I/O on any file system that Spark can access."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

SUCCESS_MARKER = "_SUCCESS"
_STREAM_LOG = "_spark_metadata"

# Writer option that forces the _SUCCESS marker even if the cluster has disabled it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def join(folder: str, *segments: str) -> str:
    """Join path segments with forward slashes, which URIs use on every platform."""
    return "/".join([str(folder).rstrip("/"), *segments])


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker or a streaming commit log."""
    return any(
        exists(spark, join(folder, marker)) for marker in (SUCCESS_MARKER, _STREAM_LOG)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``.

    Spark performs the listing, so no file names are transferred to Python.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal(path))
    )
    return files.drop("content")


def fingerprint_files(spark: SparkSession, path: str | None) -> list[int] | None:
    """Return the data file count and a hash of their paths, sizes and modification times."""
    if path is None or not exists(spark, path):
        return None
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return list(list_files(spark, path).agg(count("*"), digest).first())


def _name_pattern(extension: str) -> str:
    """Build a glob for non-hidden file names with the given extension, ignoring case."""
    return "[!._]*" + "".join(f"[{char.lower()}{char.upper()}]" for char in extension)


def glob_by_extension(spark: SparkSession, path: str, extension: str) -> str:
    """Return a Spark glob for a directory's entries with ``extension``, or for a single file."""
    fs, hadoop_path = locate(spark, path)
    is_dir = fs.getFileStatus(hadoop_path).isDirectory()
    return join(literal(path), _name_pattern(extension)) if is_dir else literal(path)


def _list_statuses(
    spark: SparkSession, folder: str, extension: str
) -> Sequence[JavaObject]:
    """Return the matching ``FileStatus`` objects, which stay in the JVM until accessed."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_name_pattern(extension))
    return fs.listStatus(hadoop_path, glob_filter)


def count_entries(spark: SparkSession, folder: str, extension: str = "") -> int:
    """Count the entries :func:`list_folder` would return, without fetching them from the JVM."""
    return len(_list_statuses(spark, folder, extension))


def has_entries(spark: SparkSession, folder: str, extension: str = "") -> bool:
    """Return whether :func:`list_folder` would find any entries."""
    return count_entries(spark, folder, extension) > 0


def list_folder(
    spark: SparkSession, folder: str, extension: str = ""
) -> list[FileEntry]:
    """List the entries that Spark would read, sorted by name.

    A file path returns that file, and a missing path returns an empty list. Each entry costs
    several JVM calls, so use this only for small directories.
    """
    entries = []
    for status in _list_statuses(spark, folder, extension):
        path = status.getPath().toString()
        entries.append(FileEntry(path.rpartition("/")[2], path, status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = locate(spark, path)
    jvm = spark._jvm
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode("utf-8")


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode("utf-8"), overwrite)
