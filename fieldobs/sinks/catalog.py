"""Named tables of the session's catalog: appends, and replacements that never leave a table half written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to the table ``name`` by column name; the table is created if absent."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Let the table ``name`` hold exactly the rows of ``df``, which may be computed from the table itself.

    The rows are written to a new folder beside the table, and only then does the table point there. Until that moment, and
    if the write fails, readers find the earlier rows. The earlier folder stays for readers that have begun; deleting
    it is up to the table's owner.
    """
    spark = df.sparkSession
    database, _, table = name.rpartition(".")
    parent = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{parent.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    if spark.catalog.tableExists(name):
        held = [(f.name, f.dataType) for f in spark.table(name).schema]
        if held != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"the columns of {name} are not those of its new rows")
        df.write.parquet(folder)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        df.write.parquet(folder)
        spark.catalog.createTable(name, folder, "parquet", df.schema)


def work_database(spark: SparkSession) -> str:
    """The name of a new, empty database whose tables lie in the shared work folder."""
    name = f"fieldobs_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_path(spark, 'database')}'")
    return name
