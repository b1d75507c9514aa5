"""Scans of the raw input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitlake.sources.schemas import RAW_SCHEMAS


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files, as Spark writes it, or as a single file."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``<raw_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table))


class RawTables:
    """Lazy access to the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return read_raw(self.spark, self.raw_dir, table)

    def path(self, table: str) -> str:
        return raw_path(self.raw_dir, table)
