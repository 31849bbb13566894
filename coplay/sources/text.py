"""Readers, writers and schema-on-read scans for delivered text files.

Scans are permissive and never reject a line. Lines are split on every delimiter with no quote
handling, extra fields are ignored, and missing, empty, ``\\N`` or unparseable fields become null.
To quarantine invalid lines instead, see :mod:`coplay.sources.loader`.
"""

from __future__ import annotations

import re

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    replace,
    row_number,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from coplay.functions.parsing import sql_string_literal, strict_cast_sql
from coplay.sources import files, schemas

NULL_TEXT = "\\N"
_FILE_PARTITION_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _file_name() -> Column:
    """Extract the delivered file's name from each row's source path."""
    path = col("_metadata.file_path")
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # Partition directory names are escaped twice: as a partition value and as part of a URI.
    partition_value = percent_decode(
        percent_decode(substr(parent_dir, lit(len(_FILE_PARTITION_PREFIX) + 1)))
    )
    return when(
        parent_dir.startswith(_FILE_PARTITION_PREFIX), partition_value
    ).otherwise(percent_decode(substring_index(path, "/", -1)))


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read all lines under ``directory`` as ``file_name, raw_line``, using ``spark.read`` or ``spark.readStream``.

    A delivered file is either a plain file or a ``file_name=<name>`` partition directory, as written
    by :func:`write_delivery`. Filtering on ``file_name`` prunes the other files from the scan.
    """
    lines_df = reader.text(directory, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        _file_name().alias("file_name"), col("value").alias("raw_line")
    )


def list_delivery_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file_name`` of every file that :func:`read_lines` would read, without opening the files."""
    files_df = spark.read.load(directory, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(_file_name().alias("file_name")).distinct()


def escape_bom(line: Column, is_first: Column) -> Column:
    """Double a leading byte order mark (BOM) on the first line of a file, because readers strip one."""
    return when(
        is_first & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    ).otherwise(line)


def write_delivery(lines_df: DataFrame, directory: str) -> str:
    """Write archived ``(file_name, raw_line)`` rows as text files under ``directory`` and return its path.

    Each file becomes a partition directory, which avoids a shuffle and lets many tasks write a large file.
    """
    line = col("raw_line")
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    observation = Observation()

    def append_lines(df: DataFrame, text: Column) -> None:
        writer = df.select(text.alias("line"), "file_name").write.mode("append")
        writer.partitionBy("file_name").text(directory, lineSep="\n")

    append_lines(
        lines_df.observe(observation, count_if(has_bom).alias("marked")).filter(
            ~has_bom
        ),
        line,
    )
    # Write the rare lines that start with a BOM to separate part files, where the first line is known.
    if observation.get["marked"]:
        file_window = Window.partitionBy("file_name").orderBy("raw_line")
        append_lines(
            lines_df.filter(has_bom),
            escape_bom(line, row_number().over(file_window) == 1),
        )
    return directory


def _typed_lines_sql(relation: str, schema: StructType, sep: str) -> str:
    """Build a query that parses the ``value`` column of ``relation`` into the columns of ``schema``."""
    select_exprs = []
    for index, field in enumerate(schema):
        raw_expr = f"get(fields, {index})"
        nullable_expr = f"CASE WHEN {raw_expr} NOT IN ('', {sql_string_literal(NULL_TEXT)}) THEN {raw_expr} END"
        select_exprs.append(
            f"{strict_cast_sql(nullable_expr, field.dataType)} AS `{field.name}`"
        )
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (SELECT split(value, {sql_string_literal(re.escape(sep))}) AS fields
              FROM {relation} WHERE btrim(value, ' \\t') != '')"""


def scan_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str
) -> DataFrame:
    """Parse each non-blank line under ``path`` into a row of ``schema``."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return spark.sql(_typed_lines_sql("{lines}", schema, sep), lines=lines_df)


def read_interactions_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated ``user_id, item_id, play_count`` files."""
    return scan_delimited(spark, path, schemas.PLAYS, "\t")


def read_holdout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated ``user_id, item_id, play_count`` files from an external system."""
    return scan_delimited(spark, path, schemas.PLAYS, ",")


def read_rules_csv(
    spark: SparkSession, path: str, metric_type: str = "float"
) -> DataFrame:
    """Read comma-separated association rules from an external rule mining tool."""
    return scan_delimited(
        spark, path, schemas.rules_schema(DataType.fromDDL(metric_type)), ","
    )


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, sep: str
) -> DataFrame:
    """Register the files under ``path`` in the catalog as ``name``, unless it already exists.

    No data is copied: ``<name>_lines`` is an external text table over the files and ``name`` is a
    typed view on it, so SQL queries return exactly the same rows as :func:`scan_delimited`.
    """
    if not spark.catalog.tableExists(name):
        if not files.exists(spark, path):
            raise FileNotFoundError(
                f"{path} does not exist, so a table over it would be empty"
            )
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name}_lines (value STRING) USING text
            OPTIONS (lineSep '\\n', recursiveFileLookup 'true') LOCATION {sql_string_literal(files.qualify_path(spark, path))}"""
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS {_typed_lines_sql(f'{name}_lines', schema, sep)}"
        )
    spark.catalog.refreshTable(
        f"{name}_lines" if spark.catalog.tableExists(f"{name}_lines") else name
    )
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop the view and table created by :func:`register_external_table`, keeping the data files."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_lines")
