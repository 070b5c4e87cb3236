"""Restore CSV files from an archive table of ``(folder, file_name, line_no, line_text)``."""

from pyspark.sql import DataFrame

from cardsieve.sources.folders import join_path

LINES_PER_CHUNK = 250_000


def unpack_archive(archive: DataFrame, location: str) -> None:
    """Write the archived files to a new location, with each folder at the path given by ``archived_folder``.

    Large files are split into chunks so that tasks can write them in parallel. Each chunk is a standalone
    CSV file with a header; the ``skipped_lines`` partition in its path records its line offset.
    """
    partition_keys = ["folder", "file_name", "skipped_lines"]
    lines = archive.selectExpr(
        "folder",
        "file_name",
        f"(line_no - 2) div {LINES_PER_CHUNK} * {LINES_PER_CHUNK} AS skipped_lines",
        "line_no",
        "line_text",
    )
    headerless_chunks = lines.filter(
        f"line_no > {LINES_PER_CHUNK} AND line_no = skipped_lines + 2"
    ).select(partition_keys)
    headers = lines.filter("line_no = 1").drop("skipped_lines")
    (
        lines.unionByName(headerless_chunks.join(headers, ["folder", "file_name"]))
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_keys)
        .option("maxRecordsPerFile", 0)
        .text(location, lineSep="\n")
    )


def archived_folder(location: str, folder: str) -> str:
    """Return the path where ``unpack_archive`` writes a folder. The folder name must not require escaping."""
    return join_path(location, f"folder={folder}")
