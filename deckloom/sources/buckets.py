"""Bucketed tables, which avoid a shuffle when grouping or joining on the bucket key.

Spark reads bucketing metadata only from its catalog. The table layout is therefore saved next to the data files and
registered by each session that reads the table, so no metastore is needed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from deckloom.sources.folders import qualify_path, read_text, write_text
from deckloom.sources.store import Store


def replace_bucketed(
    store: Store, name: str, df: DataFrame, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Overwrite the table with `df`, writing one sorted file per bucket, and return the written table."""

    def write(folder: str) -> None:
        table_name, location = _get_table_name_and_location(store, folder)
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(table_name, "parquet", path=location)
        ddl = f"({df.schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
        write_text(store.spark, f"{folder}/_layout.sql", ddl)

    store.publish(name, write)
    return read_bucketed(store, name)


def read_bucketed(store: Store, name: str) -> DataFrame:
    folder = store.folder(name)
    (table_name, location), ddl = _get_table_name_and_location(
        store, folder
    ), read_text(store.spark, f"{folder}/_layout.sql")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} {ddl} LOCATION '{escaped_location}'"
    )
    return store.spark.table(table_name)


def _get_table_name_and_location(store: Store, folder: str) -> tuple[str, str]:
    """Return the catalog table name and fully qualified location for a folder."""
    location = qualify_path(store.spark, folder)
    return f"deckloom_{hashlib.sha256(location.encode()).hexdigest()[:32]}", location
