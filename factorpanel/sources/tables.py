"""Reading input tables and publishing results.

Inputs are Parquet, one table per ``<root>/<name>.parquet`` (a file or a folder of
files).  Results are published as temporary views or as stored tables in the
session's catalog, each version in a folder of its own, so that a rerun, even one
after a stop part way, replaces the table and spoils no earlier result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from factorpanel.session import stored_location
from factorpanel.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows and columns of a Parquet source, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` under ``root``, read with its declared schema when known."""
    return scan_parquet(spark, table_path(root, name), SCHEMAS.get(name))


def _split_name(name: str) -> tuple[str | None, str]:
    if "." in name:
        database, table = name.split(".", 1)
        return database, table
    return None, name


def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Expose ``df`` as a temporary view or a stored table and return what readers see.

    ``kind="view"`` registers a temporary view (computed when read).  ``kind="table"``
    writes Parquet to a new folder under ``<database>.db/<table>`` in the warehouse, and then
    lets the name in the catalog point to it (creating the database when needed).  Readers of
    the name see the earlier content or the new one, never a part.  What is returned reads the
    new folder itself, so it stays valid when the name is published again, for example by the
    same job over other inputs; earlier folders therefore stay until you remove them.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name.replace(".", "_"))
        return df
    if kind != "table":
        raise ValueError(f"unknown publish kind {kind!r}; use 'view' or 'table'")
    database, table = _split_name(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = f"{stored_location(spark, f'{database or "default"}.db', table)}/version-{uuid.uuid4().hex}"
    df.write.parquet(location)
    stored = spark.read.schema(df.schema).parquet(location)
    qualified = f"`{database}`.`{table}`" if database else f"`{table}`"
    if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == stored.schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{table}" if database else table, location, "parquet", stored.schema)
    return stored
