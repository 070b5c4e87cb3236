"""Queries over CSV exports, which are archived line by line in ``export_lines`` and read by jobs as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.plans.ingest import (
    export_transactions,
    exports_to_clean_table,
    ingest_csv_cells,
    ingest_exports,
)
from cardsieve.queries.inputs import (
    FEATURE_LIST,
    OUTLIER_FILTER_CTE,
    NAN_TO_NULL_FEATURES_SQL,
    load_main_transactions,
)
from cardsieve.schema import CSV_COLUMN_NAMES, FEATURES
from cardsieve.session import new_scratch_path
from cardsieve.sources.csv_exports import file_shapes, rejected_lines
from cardsieve.sources.csv_lines import read_lines, with_headers
from cardsieve.sources.csv_tables import infer_columns
from cardsieve.sources.line_archive import archived_folder, unpack_archive
from cardsieve.sources.tables import find_first_available, load_table

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NULL_MARKERS_SQL = "('', 'NA', 'NaN', 'null')"
_FIELDS_CTE = """split AS MATERIALIZED (
    SELECT *, line_no > 1 AND trim(line_text, ' ' || chr(13)) <> '' AS is_record,
        len(regexp_extract_all(line_text, '"')) % 2 = 1 AS unclosed,
        [if(f LIKE '"%"', trim(replace(f[2:-2], '""', '"'), ' '), f) FOR f IN [trim(g, ' ') FOR g IN regexp_extract_all(
            regexp_replace(if(line_no = 1, ltrim(line_text, chr(65279)), line_text), '\\r$', '') || ',',
            '((?:[^,"]|"[^"]*")*),', 1)]] AS fields
    FROM export_lines),
lines AS (
    SELECT split.*, top.fields AS header, top.unclosed AS header_unclosed
    FROM split JOIN split top ON top.file_name = split.file_name AND top.line_no = 1)"""
VALIDATED_LINES_CTE = f"""{_FIELDS_CTE},
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN header_unclosed OR list_sort(header) <> {sorted(CSV_COLUMN_NAMES.values())} THEN 'header'
        WHEN unclosed OR len(fields) <> 31 THEN 'field_count'
        WHEN len([f FOR f IN fields IF f IN {_NULL_MARKERS_SQL}
                  OR (regexp_full_match(f, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(f AS DOUBLE)))]) < 31 THEN 'number'
        WHEN try_cast(fields[list_position(header, 'Class')] AS DOUBLE) NOT IN (0, 1, 'nan'::DOUBLE) THEN 'label'
    END AS reason
    FROM lines WHERE is_record),
typed AS (
    SELECT folder, file_name, line_no, {", ".join(
        f"nullif(try_cast(fields[list_position(header, '{csv_name}')] AS DOUBLE), 'nan'::DOUBLE) AS {name}"
        for name, csv_name in CSV_COLUMN_NAMES.items()
    )}
    FROM judged WHERE reason IS NULL),
records AS (SELECT * REPLACE (label::INT AS label) FROM typed)"""


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new scratch directory and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    unpack_archive(load_table(spark, data_dir, "export_lines"), export_dir)
    return export_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into one typed table, matching columns by name and quarantining malformed lines."""
    return ingest_exports(
        spark, unpack_exports(spark, data_dir), new_scratch_path(spark, "ingest")
    )


CSV_INGEST_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT * EXCLUDE (folder) FROM records"


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line that ingestion would reject, with the first validation rule it fails."""
    return rejected_lines(with_headers(load_table(spark, data_dir, "export_lines")))


CSV_REJECTED_LINES_SQL = f"""WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each export from all of its lines."""
    return infer_columns(read_lines(spark, unpack_exports(spark, data_dir)))


CSV_INFER_SCHEMA_SQL = f"""WITH {_FIELDS_CTE},
cells AS (
    SELECT file_name, is_record AND fields <> header AS used, unnest(range(len(header)))::INT AS pos,
        unnest(header) AS column_name, unnest(fields) AS field
    FROM lines WHERE NOT unclosed AND len(fields) = len(header))
SELECT file_name, pos, column_name, CASE
    WHEN count(x) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(x, '{_DECIMAL_PATTERN}')) THEN 'double'
    ELSE 'string' END AS inferred_type, count(x) AS n_values
FROM (SELECT *, if(used AND field NOT IN {_NULL_MARKERS_SQL}, field, NULL) AS x FROM cells)
GROUP BY file_name, pos, column_name"""


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CSV value with types inferred per file, quarantining lines that do not match the header."""
    return ingest_csv_cells(
        spark, unpack_exports(spark, data_dir), new_scratch_path(spark, "cells")
    )


CSV_INFERRED_READ_SQL = f"""WITH {_FIELDS_CTE},
cells AS (
    SELECT file_name, line_no, unnest(range(len(header)))::INT AS pos, unnest(header) AS column_name,
        unnest([if(f IN {_NULL_MARKERS_SQL}, NULL, f) FOR f IN fields]) AS x
    FROM lines
    WHERE is_record AND NOT (unclosed OR header_unclosed) AND len(fields) = len(header) AND fields <> header),
types AS (
    SELECT file_name, pos, CASE
        WHEN count(x) = 0 THEN 'empty'
        WHEN bool_and(x IS NULL OR (regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))
            THEN 'integer'
        WHEN bool_and(regexp_full_match(x, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_name, pos)
SELECT file_name, line_no, pos, column_name, inferred_type,
    if(inferred_type = 'integer', try_cast(x AS BIGINT), NULL) AS integer_value,
    if(inferred_type = 'double', try_cast(x AS DOUBLE), NULL) AS double_value,
    if(inferred_type = 'string', x, NULL) AS string_value
FROM cells JOIN types USING (file_name, pos)"""


def csv_first_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column and line counts per file in the first existing folder: 'current', 'primary' or 'fallback'."""
    export_dir = unpack_exports(spark, data_dir)
    folder_by_path = {
        archived_folder(export_dir, name): name
        for name in ("current", "primary", "fallback")
    }
    source = find_first_available(spark, list(folder_by_path))
    folder_col = lit(folder_by_path[source]).alias("folder")
    return file_shapes(read_lines(spark, source)).select(
        "file_name", folder_col, "n_columns", "n_lines"
    )


CSV_FIRST_AVAILABLE_SQL = f"""WITH {_FIELDS_CTE},
ranked AS (SELECT *, list_position(['current', 'primary', 'fallback'], folder) AS turn FROM lines)
SELECT file_name, folder, len(header)::INT AS n_columns, count(*) FILTER (is_record) AS n_lines
FROM ranked WHERE turn = (SELECT min(turn) FROM ranked) GROUP BY ALL"""


def csv_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 'primary' exports ('fallback' if unavailable), remove duplicates and outliers, and write the table."""
    export_dir = unpack_exports(spark, data_dir)
    sources = [archived_folder(export_dir, name) for name in ("primary", "fallback")]
    return exports_to_clean_table(
        spark, sources, new_scratch_path(spark, "clean-exports")
    )


CSV_TO_CLEAN_TABLE_SQL = f"""WITH {VALIDATED_LINES_CTE},
firsts AS (
    SELECT * FROM records
    WHERE folder = if(EXISTS (SELECT 1 FROM export_lines WHERE folder = 'primary'), 'primary', 'fallback')
    QUALIFY row_number() OVER (PARTITION BY {", ".join(f"{name} + 0" for name in FEATURES)}, label
                               ORDER BY file_name, line_no) = 1),
{OUTLIER_FILTER_CTE}
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_no, {FEATURE_LIST}, label
FROM cleaned"""


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions as CSV files without ID columns and return the rows read back from them."""
    return export_transactions(
        load_main_transactions(spark, data_dir), new_scratch_path(spark, "export")
    )


CSV_EXPORT_ROUND_TRIP_SQL = f"SELECT {NAN_TO_NULL_FEATURES_SQL}, label FROM card_txns"
