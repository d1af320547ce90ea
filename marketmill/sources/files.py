"""File operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def absolute(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves to the same location in every session."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the directory and its parents if they don't exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def make_scratch_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named temporary directory that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from the `source` directory into `target`. Do nothing if `source` doesn't exist."""
    fs, source_path = _resolve(spark, source)
    target_path = _resolve(spark, target)[1]
    for status in fs.listStatus(source_path) if fs.exists(source_path) else ():
        if not fs.rename(
            status.getPath(), target_path.suffix(f"/{status.getPath().getName()}")
        ):
            raise OSError(f"Could not move {status.getPath().toString()} to {target}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def invalidate_file_listings(spark: SparkSession) -> None:
    """Invalidate the session's cached file listings for catalog tables, which path-based writes don't refresh."""
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    write_bytes(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file, or an empty string if it doesn't exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
