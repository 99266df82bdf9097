"""Jobs that process the ``csv_uploads`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.readers import read_table
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import new_temp_path
from orderlake.uploads import headers, records


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the columns required by the golden tables."""
    return headers.validate_headers(read_table(spark, data_dir, "csv_uploads"))


def column_name_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw column name to its silver name, flagging collisions and reserved names."""
    return headers.map_column_names(read_table(spark, data_dir, "csv_uploads"))


def csv_bare_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads as sixteen positional string columns, without a header or type inference."""
    return records.read_by_position(read_table(spark, data_dir, "csv_uploads"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from all of its values to reveal schema drift."""
    return records.infer_column_types(read_table(spark, data_dir, "csv_uploads"))


def csv_header_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all uploads into one Parquet table, matching columns by name."""
    table = ParquetTable(spark, new_temp_path(spark, "branch-lines"))
    table.overwrite(records.read_by_name(read_table(spark, data_dir, "csv_uploads")))
    return table.read().drop("file_name")


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines, which would misalign or lose columns, to a quarantine table."""
    table = ParquetTable(spark, new_temp_path(spark, "quarantine"))
    table.overwrite(records.rejected_lines(read_table(spark, data_dir, "csv_uploads")))
    return table.read().drop("file_name")


def csv_broken_line_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rejected lines in permissive mode, keeping any fields that can be recovered."""
    return records.salvage_lines(read_table(spark, data_dir, "csv_uploads"))
