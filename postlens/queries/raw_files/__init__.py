"""Queries for reading, writing and auditing the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import audits, ranking
from postlens.operators.companies import list_companies
from postlens.plans import collect, repair
from postlens.queries.inputs import Inputs, create_run_layout
from postlens.sources import raw_csv
from postlens.sources.archive import restore_raw_files


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listed companies' raw files into a single typed DataFrame."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_raw_files(inputs["csv_records"], layout.raw)
    return collect.load_raw_posts(spark, layout, list_companies(inputs["companies"]))


def collapse_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listed companies' raw posts, keeping the row with the most views."""
    return ranking.deduplicate_by_id(read_raw_csv(spark, data_dir))


def repair_parent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts after repairing parent ids that restarts saved as floats."""
    inputs = Inputs(spark, data_dir)
    layout = create_run_layout(spark)
    restore_raw_files(inputs["csv_records"], layout.raw)
    return repair.repair_parent_ids(
        inputs["posts"], layout, list_companies(inputs["companies"])
    )


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored rows to raw files and return the CSV record for each row."""
    return collect.export_raw_posts(
        Inputs(spark, data_dir)["posts"], create_run_layout(spark)
    )


def reload_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored rows through raw files to show what the format preserves."""
    posts = Inputs(spark, data_dir)["posts"]
    raw_zone = raw_csv.RawZone(spark, create_run_layout(spark).raw)
    raw_zone.replace(posts)
    return raw_zone.read(list_companies(posts))


def flag_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored row with a flag indicating whether its post id is null."""
    return audits.flag_null_ids(Inputs(spark, data_dir)["posts"])


def audit_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose post id is missing or cannot be parsed."""
    return audits.find_null_id_rows(
        raw_csv.split_records(Inputs(spark, data_dir)["csv_records"])
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each raw file."""
    return audits.audit_raw_files(
        raw_csv.split_records(Inputs(spark, data_dir)["csv_records"])
    )
