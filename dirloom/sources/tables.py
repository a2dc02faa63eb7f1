"""Readers for the crawl tables, always with their declared schemas.

Each table is one Parquet file or folder named after it inside a tables folder. Reading
with the declared schema (rather than inferring it) keeps column types stable across
snapshots and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dirloom import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str, schema) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds the table's files.

    A stream reads folders only: the table's own, or the tables folder if the table is one file.
    """
    path = table_path(tables_dir, name)
    files = read_table(spark, tables_dir, name, schema).inputFiles()
    if any(file.endswith(f"/{name}.parquet") for file in files):
        return tables_dir, f"{name}.parquet"
    return path, "*"


def crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS)


def fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetched_pages", schemas.FETCHED_PAGES)


def company_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "company_records", schemas.COMPANY_RECORDS)


def raw_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_contacts", schemas.RAW_CONTACTS)


def host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_rules", schemas.HOST_RULES)
