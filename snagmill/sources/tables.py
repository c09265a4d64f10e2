"""Batch and streaming readers for a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.sources import csv_files
from snagmill.sources.files import FileSystem, escape_glob
from snagmill.sources.schemas import SCHEMAS

# Table NAME resolves to the file or directory NAME.parquet, NAME.csv or NAME.json, checked in that order.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": csv_files.READ_OPTIONS,
    "json": {"timeZone": "UTC"},
}


def _detect_format(fs: FileSystem, base_path: str) -> str:
    for file_format in FORMAT_OPTIONS:
        if fs.exists(f"{base_path}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{base_path} exists in none of the formats {', '.join(FORMAT_OPTIONS)}"
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    base_path = f"{source_dir}/{name}"
    file_format = _detect_format(FileSystem(spark, source_dir), base_path)
    reader = spark.read.schema(SCHEMAS[name]).options(**FORMAT_OPTIONS[file_format])
    return reader.load(f"{base_path}.{file_format}", file_format)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream, oldest file first.

    By default a micro-batch includes all available files, so their order doesn't matter.
    """
    fs = FileSystem(spark, source_dir)
    base_path = f"{source_dir}/{name}"
    file_format = _detect_format(fs, base_path)
    path = f"{base_path}.{file_format}"
    if not fs.is_folder(path):
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{escape_glob(base_path)}.{{{file_format}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **FORMAT_OPTIONS[file_format]
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path, file_format)


def read_image_files(spark: SparkSession, image_dir: str) -> DataFrame:
    """Read a directory of image files into the ``evidence_images`` schema.

    The label is the file's top-level subdirectory, or null for files directly in ``image_dir``. A
    numeric file name is used as the image ID; otherwise the ID is a hash of the relative path.
    """
    root_path = FileSystem(spark, image_dir).qualified(image_dir)
    images_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(image_dir)
    )
    relative_path = F.substr("path", F.lit(len(root_path) + 2))
    numeric_id = F.regexp_extract(relative_path, r"(?:^|/)(\d+)\.\w+$", 1).try_cast(
        "bigint"
    )
    return images_df.select(
        F.coalesce(numeric_id, F.xxhash64(relative_path)).alias("image_id"),
        F.when(
            relative_path.contains("/"), F.substring_index(relative_path, "/", 1)
        ).alias("label"),
        "content",
    )


def read_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read evidence images from ``evidence_images/`` if it exists, falling back to the source table."""
    image_dir = f"{source_dir}/evidence_images"
    if FileSystem(spark, source_dir).exists(image_dir):
        return read_image_files(spark, image_dir)
    return read_table(spark, source_dir, "evidence_images")
