"""Per-company CSV exports, as part files or as one file for consumers that can't read those."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postlens.functions.csv_fields import DELIMITER
from postlens.sources.filesystem import FileSystem, escape_name
from postlens.sources.folders import (
    PartitionedDirectory,
    folder_label,
    with_folder_labels,
)
from postlens.sources.raw_csv import csv_writer


def export_company_parts(
    df: DataFrame, directory: str, companies: Sequence[str]
) -> None:
    """Overwrite ``<directory>/<company>`` for each company with part files written in parallel."""
    with PartitionedDirectory(df.sparkSession, directory).replacing(
        [*map(folder_label, companies)]
    ) as staging_dir:
        csv_writer(with_folder_labels(df, "folder")).partitionBy("folder").save(
            staging_dir
        )


def export_company_files(
    df: DataFrame, directory: str, companies: Sequence[str], suffix: str
) -> list[str]:
    """Write ``<directory>/<company><suffix>`` for each of ``companies`` and return the paths.

    Part files are written in parallel and then concatenated by the file system. Object stores do
    not support concatenation, so there each file is written by a single task. Each file atomically
    replaces any previous export. A company with no rows gets a header-only file.
    """
    fs = FileSystem(df.sparkSession, directory)
    supports_concat = fs.can_concatenate(directory)
    labeled_df = with_folder_labels(df, "file")
    if supports_concat:
        writer = csv_writer(labeled_df, header=False)
    else:
        writer = csv_writer(labeled_df.repartition("file")).option(
            "maxRecordsPerFile", 0
        )

    exported_paths = []
    with fs.staging(directory) as staging_dir:
        writer.partitionBy("file").save(staging_dir)
        for name in (
            escape_name(folder_label(company)) for company in dict.fromkeys(companies)
        ):
            partition_dir = f"{staging_dir}/file={name}"
            part_paths = [
                f"{partition_dir}/{part}" for part in fs.children(partition_dir)
            ]
            if supports_concat or not part_paths:
                part_paths.insert(0, f"{partition_dir}/header")
                fs.write_bytes(
                    part_paths[0], f"{DELIMITER.join(df.columns)}\n".encode()
                )
            merged_path = part_paths[0]
            if len(part_paths) > 1:
                merged_path = f"{partition_dir}/whole"
                fs.concatenate(part_paths, merged_path)
            exported_paths.append(f"{directory}/{name}{suffix}")
            fs.publish_file(merged_path, exported_paths[-1])
    return exported_paths
