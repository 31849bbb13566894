"""Queries that run each reader and writer in isolation. Writer queries read back and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coplay.operators.plays import basket_projection
from coplay.operators.rules import ar_top_k
from coplay.operators.stats import item_user_counts
from coplay.queries import sql
from coplay.sources import exports, loader, schemas, text, warehouse
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import new_scratch_path
from coplay.sources.warehouse import SaveMode, Warehouse


def read_interactions_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw play files permissively, keeping malformed lines with nulls for invalid fields."""
    return text.read_interactions_tsv(spark, Dataset(spark, data_dir).play_files())


READ_INTERACTIONS_TSV_SQL = f"{sql.WITH_DELIVERIES} FROM scanned_plays"


def read_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported rule files."""
    return text.read_rules_csv(spark, Dataset(spark, data_dir).rule_files())


READ_RULES_CSV_SQL = f"{sql.WITH_DELIVERIES} FROM imported_rules"


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the imported rule files as an external table and return its contents."""
    table_name = Warehouse.fresh(spark).sql_name("rule_files")
    return text.register_external_table(
        spark, table_name, Dataset(spark, data_dir).rule_files(), schemas.RULES, ","
    )


REGISTER_EXTERNAL_TABLE_SQL = READ_RULES_CSV_SQL


def import_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the raw play files."""
    return loader.import_interactions(spark, Dataset(spark, data_dir).play_files())


IMPORT_INTERACTIONS_SQL = f"{sql.WITH_DELIVERIES} FROM delivered"


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the raw song catalog files."""
    return loader.import_catalog(spark, Dataset(spark, data_dir).catalog_files())


IMPORT_CATALOG_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT item_id, title, artist_name, release_date FROM checked_songs WHERE reason IS NULL"""


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the raw play files that fail validation."""
    return loader.import_rejects(
        spark, Dataset(spark, data_dir).play_files(), loader.PLAYS_FEED
    )


IMPORT_REJECTS_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT file_name, raw_line, reason FROM checked_plays WHERE reason IS NOT NULL"""


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the distinct user count per song as a new table."""
    return Warehouse.fresh(spark).save(
        "item_audience", item_user_counts(Dataset(spark, data_dir).plays), SaveMode.FAIL
    )


MATERIALIZE_TABLE_SQL = f"{sql.WITH_MODELS} SELECT item_id, item_users FROM items"


def insert_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid records of the plays feed into a table that enforces maximum id lengths."""
    store = Warehouse.fresh(spark)
    store.create(
        "plays",
        StructType.fromDDL("user_id VARCHAR(50), item_id VARCHAR(20), play_count INT"),
    )
    return store.insert(
        "plays",
        loader.accepted_rows(Dataset(spark, data_dir).play_lines, loader.PLAYS_FEED),
    )


INSERT_TYPED_TABLE_SQL = IMPORT_INTERACTIONS_SQL


def define_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the rule mining input as the ``basket_rows`` view."""
    return warehouse.define_view(
        basket_projection(Dataset(spark, data_dir).plays), "basket_rows"
    )


DEFINE_VIEW_SQL = "SELECT user_id, item_id FROM play_triplets"


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the song catalog, including its free-text columns, to CSV and read it back."""
    output_dir = new_scratch_path(spark, "export")
    exports.export_table_csv(Dataset(spark, data_dir).catalog, output_dir)
    return exports.read_exported_csv(spark, output_dir, schemas.CATALOG)


EXPORT_TABLE_CSV_SQL = "FROM song_catalog"


def export_query_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the AR top-k lists to a directory of unquoted delimited text and read them back."""
    output_dir = new_scratch_path(spark, "export")
    top_k_df = ar_top_k(read_rules_csv(spark, data_dir))
    exports.export_query_directory(top_k_df, output_dir)
    return text.scan_delimited(spark, output_dir, top_k_df.schema, ",")


EXPORT_QUERY_DIRECTORY_SQL = (
    f"{sql.WITH_DELIVERIES} {sql.ar_lists('FROM imported_rules')}"
)


def merge_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the raw play files into one file per core and read the lines back."""
    output_dir = new_scratch_path(spark, "merged")
    source_dir = Dataset(spark, data_dir).play_files()
    exports.merge_part_files(
        spark, source_dir, output_dir, spark.sparkContext.defaultParallelism
    )
    return text.read_lines(spark.read, output_dir).select("raw_line")


MERGE_PART_FILES_SQL = "SELECT raw_line FROM triplet_lines"
