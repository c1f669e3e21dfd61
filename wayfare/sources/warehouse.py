"""Write job outputs to tables in the session catalog."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(
    df: DataFrame, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a catalog table with ``df`` and read it back by name.

    The data is written to a new folder under the database location before the catalog is updated,
    so an interrupted write leaves the old table intact. The old files are never deleted.
    """
    spark = df.sparkSession
    database = table_name.rpartition(".")[0] or spark.catalog.currentDatabase()
    location = (
        f"{spark.catalog.getDatabase(database).locationUri}/write-{uuid.uuid4().hex}"
    )
    df.write.partitionBy(*partition_by).parquet(location)
    if spark.catalog.tableExists(table_name):
        # Dropping a managed table deletes its files, so point it at an unused location first.
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {at}",
            name=table_name,
            at=f"{location}-0",
        )
        spark.sql("DROP TABLE IDENTIFIER({name})", name=table_name)
    spark.catalog.createTable(table_name, location, "parquet", df.schema)
    if any(column.isPartition for column in spark.catalog.listColumns(table_name)):
        spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
