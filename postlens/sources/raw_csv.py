"""Read and write raw zone CSV: ``*`` delimiter, doubled quotes, ``N/A`` for some missing values.

Reading has two steps. Records are first split into a *fields* DataFrame: the 15 post columns as
strings, plus ``path``, ``record_no``, ``record`` and the flags ``is_header``, ``malformed`` and
``multi_line``. Audits run on that DataFrame. ``decode_posts`` then parses the well-formed records
into typed columns.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    try_url_decode,
)

from postlens.functions import csv_fields
from postlens.functions.text import empty_to_null, fill_missing
from postlens.functions.times import format_timestamp, parse_timestamp
from postlens.schema import CREATED_AT, CSV_RECORDS_SCHEMA, MISSING_VALUE, POST_COLUMNS
from postlens.sources.filesystem import escape_name
from postlens.sources.folders import (
    PartitionedDirectory,
    decode_folder_label,
    folder_label,
    with_folder_labels,
)
from postlens.sources.records import read_records
from postlens.sources.tables import create_empty_df

_DIALECT_OPTIONS = {
    "sep": csv_fields.DELIMITER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "multiLine": "true",
    # Auto-detection uses a file's first line break as the separator, even one inside quotes.
    "lineSep": "\n",
    # The default is U+0000, which would cause that character to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "recursiveFileLookup": "true",
}

_ID_COLUMNS = ("user_id", "id", "in_reply_to")
_COUNTER_COLUMNS = (
    "reply_count",
    "retweet_count",
    "favorite_count",
    "view_count",
    "quote_count",
)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with headers in this dialect. Without ``schema``, inference costs an extra scan."""
    reader = spark.read.options(**_DIALECT_OPTIONS, **_READ_OPTIONS)
    return reader.csv(path, schema=schema, header=True, inferSchema=schema is None)


def csv_writer(df: DataFrame, header: bool = True) -> DataFrameWriter:
    """Return a CSV writer for this dialect. Posts must go through ``encode_posts`` first."""
    return df.write.format("csv").options(
        **_DIALECT_OPTIONS, header=header, emptyValue=""
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Split CSV records into fields. The input has ``record_no``, ``path`` and ``record``."""
    fields = col("fields")
    return records_df.withColumn(
        "fields", csv_fields.split_record(col("record"))
    ).select(
        "record_no",
        "path",
        "record",
        *(
            empty_to_null(get(fields, i)).alias(name)
            for i, name in enumerate(POST_COLUMNS)
        ),
        get(fields, 0).eqNullSafe(POST_COLUMNS[0]).alias("is_header"),
        (size(fields) != len(POST_COLUMNS)).alias("malformed"),
        csv_fields.has_line_break(col("record")).alias("multi_line"),
    )


def filter_well_formed(fields_df: DataFrame) -> DataFrame:
    """Return the non-header records that have exactly 15 fields."""
    return fields_df.where(~col("is_header") & ~col("malformed"))


def decode_posts(fields_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse well-formed records into typed post columns, preceded by the ``keep`` columns.

    Unparseable values become null. Ids are never cast to double, which would lose precision.
    """
    parsed_columns = {
        **{name: csv_fields.parse_id(name) for name in _ID_COLUMNS},
        **{name: csv_fields.parse_counter(name) for name in _COUNTER_COLUMNS},
        **{name: nullif(name, lit(MISSING_VALUE)) for name in ("lang", "location")},
        CREATED_AT: parse_timestamp(CREATED_AT),
        "hashtags": csv_fields.parse_hashtags("hashtags"),
    }
    return (
        filter_well_formed(fields_df)
        .withColumns(parsed_columns)
        .select(*keep, *POST_COLUMNS)
    )


def select_malformed_records(
    fields_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the path and text of the non-header records that ``decode_posts`` drops."""
    return fields_df.where(col("malformed") & ~col("is_header")).select(
        *keep, "path", "record"
    )


def encode_posts(posts_df: DataFrame) -> DataFrame:
    """Serialize the post columns to their raw CSV strings. Other columns pass through."""
    numeric_strings = {
        name: col(name).cast("string") for name in (*_ID_COLUMNS, *_COUNTER_COLUMNS)
    }
    return posts_df.withColumns(
        {
            **numeric_strings,
            **{
                name: fill_missing(empty_to_null(name)) for name in ("lang", "location")
            },
            "in_reply_to": fill_missing(numeric_strings["in_reply_to"]),
            CREATED_AT: format_timestamp(CREATED_AT),
            "hashtags": csv_fields.format_hashtags("hashtags"),
        }
    )


def simulate_csv_round_trip(posts_df: DataFrame) -> DataFrame:
    """Return ``company`` and the post columns as if written to raw CSV and read back."""
    fields_df = encode_posts(posts_df).select(
        "company", *(empty_to_null(name).alias(name) for name in POST_COLUMNS)
    )
    flags = {"is_header": lit(False), "malformed": lit(False)}
    return decode_posts(fields_df.withColumns(flags), keep=["company"])


def format_records(posts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format each post as its exact raw CSV ``record``, preceded by the ``keep`` columns."""
    record = csv_fields.join_record(col(name) for name in POST_COLUMNS)
    return encode_posts(posts_df).select(*keep, record.alias("record"))


class RawZone:
    """Raw CSV storage with one dataset per company: ``<name>/``, falling back to ``<name>.csv``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folders = PartitionedDirectory(spark, path)

    def fields(self, companies: Sequence[str]) -> DataFrame:
        """Read the datasets' fields and ``company`` in one scan. Missing datasets read as empty."""
        paths = list(
            self._datasets([folder_label(name) for name in companies]).values()
        )
        records_df = (
            read_records(self._spark, paths)
            if paths
            else create_empty_df(self._spark, CSV_RECORDS_SCHEMA)
        )
        return split_records(records_df).withColumn("company", self._company_of_path())

    def read(self, companies: Sequence[str]) -> DataFrame:
        """Read the datasets' well-formed records as ``company`` and the 15 typed post columns."""
        return decode_posts(self.fields(companies), keep=["company"])

    def replace(self, posts_df: DataFrame, companies: Sequence[str] = ()) -> None:
        """Overwrite the dataset of each company in ``posts_df`` or ``companies``.

        ``posts_df`` may be read from this zone: the old files stay until the new ones are complete.
        """
        with self._folders.replacing(
            [folder_label(name) for name in companies]
        ) as staging_path:
            _write_by_company(posts_df, staging_path)

    def append(self, posts_df: DataFrame, batch_name: str) -> None:
        """Append posts to each company's dataset in a subdirectory named ``batch_name``.

        Datasets that already have that subdirectory are skipped, so a failed batch can be retried.
        """
        fs = self._folders.files
        with fs.staging(self._path) as staging_path:
            _write_by_company(posts_df, staging_path)
            staged_dirs = {
                unquote(name.partition("=")[2]): name
                for name in fs.children(staging_path)
            }
            for label, dataset_path in self._as_folders(list(staged_dirs)).items():
                if not fs.exists(f"{dataset_path}/{batch_name}"):
                    fs.rename(
                        f"{staging_path}/{staged_dirs[label]}",
                        f"{dataset_path}/{batch_name}",
                    )

    def _datasets(self, labels: Sequence[str]) -> dict[str, str]:
        existing_paths = self._folders.current(
            [*labels, *(f"{label}.csv" for label in labels)]
        )
        dataset_paths = {
            label: existing_paths.get(label) or existing_paths.get(f"{label}.csv")
            for label in labels
        }
        return {label: path for label, path in dataset_paths.items() if path}

    def _as_folders(self, labels: Sequence[str]) -> dict[str, str]:
        """Ensure each dataset has a directory, seeding new ones from any single-file dataset."""
        missing_labels = list(set(labels) - set(self._folders.current(labels)))
        with self._folders.replacing([]) as staging_path:
            for label in missing_labels:
                self._folders.files.make_folder(f"{staging_path}/{escape_name(label)}")
            for label, file_path in self._datasets(missing_labels).items():
                records_df = (
                    read_records(self._spark, file_path)
                    .orderBy("record_no")
                    .select("record")
                )
                records_df.write.text(f"{staging_path}/{escape_name(label)}/0")
        return self._folders.current(labels)

    def _company_of_path(self) -> Column:
        """Extract the company from ``path``, a URI in which names escaped on disk are double-encoded."""

        def url_decode(name: Column) -> Column:
            return coalesce(try_url_decode(F.replace(name, lit("+"), lit("%2B"))), name)

        depth = len(
            [
                part
                for part in self._folders.files.qualified(self._path).split("/")
                if part
            ]
        )
        dataset_pattern = (
            rf"^(?:[^/]+/+){{{depth}}}(?:_outgoing/)?([^/]+(?=/)|[^/]+(?=\.csv\z))"
        )
        return decode_folder_label(
            url_decode(url_decode(regexp_extract("path", dataset_pattern, 1)))
        )


def _write_by_company(posts_df: DataFrame, path: str) -> None:
    encoded_df = with_folder_labels(
        encode_posts(posts_df.select("company", *POST_COLUMNS))
    )
    csv_writer(encoded_df).partitionBy("company").save(path)
