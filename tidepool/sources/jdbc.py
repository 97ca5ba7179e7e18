"""Writing result tables to a database through Spark's JDBC writer.

Connection settings (url, user, password, driver) are always passed in by the caller.
`append_new` makes appends replay-safe: rows carry a deterministic id, the ids already in
the target are read back (only that column is fetched) and anti-joined away before the
append, so a replayed load or micro-batch adds nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame, url: str, table: str, mode: str = "append",
    column_types: str | None = None, **properties: str,
) -> None:
    """Write `df` to `table`; `column_types` sets the DDL types used when creating it."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.options(**properties).mode(mode).save()


def read_table(spark, url: str, table: str, **properties: str) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(
        **properties
    ).load()


def append_new(
    df: DataFrame, url: str, table: str, key: str, column_types: str | None = None,
    **properties: str,
) -> int:
    """Append the rows of `df` whose `key` is not yet in `table`; returns rows appended.

    The target's keys are read with a projection pushed to the database. When the table
    does not exist yet it is created by the first append.
    """
    spark = df.sparkSession
    try:
        present = read_table(spark, url, table, **properties).select(key)
        fresh = df.join(present, key, "left_anti")
    except Exception as exc:
        if "does not exist" not in str(exc).lower() and "not found" not in str(exc).lower():
            raise
        fresh = df
    fresh = fresh.persist()
    try:
        count = fresh.count()
        if count:
            write_table(fresh, url, table, "append", column_types, **properties)
        return count
    finally:
        fresh.unpersist()
