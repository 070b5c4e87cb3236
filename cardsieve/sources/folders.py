"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def join_path(location: str, *names: str) -> str:
    """Append path components to a base location."""
    return "/".join([str(location).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Errors other than a missing path propagate."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path, without scheme or host."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names, excluding those Spark treats as hidden. Return an empty list if it is missing."""
    fs, path = _get_filesystem_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def iter_data_files(spark: SparkSession, location: str) -> Iterator[str]:
    """Lazily yield the non-hidden files at a location, recursing into subdirectories."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return
    listing = fs.listStatusIterator(path)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            entry_path = status.getPath().toString()
            yield from (
                iter_data_files(spark, entry_path)
                if status.isDirectory()
                else [entry_path]
            )


def get_size_and_file_count(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a location, including subdirectories."""
    fs, path = _get_filesystem_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getLength(), summary.getFileCount()


class ScratchFolder:
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._files, self._path = _get_filesystem_and_path(spark, self.location)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Fails if the target exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another job writing there?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file. Fails if it exists."""
    write_bytes(spark, location, [text.encode()])


def write_bytes(spark: SparkSession, location: str, pieces: Iterable[bytes]) -> None:
    """Create a file from an iterable of byte chunks. Fails if it exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        for chunk in pieces:
            stream.write(chunk)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str, limit: int) -> bytes:
    """Read up to ``limit`` bytes from the start of a file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()
