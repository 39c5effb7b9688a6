"""Warehouse tables: publishing gold and reading it back, with lake fallback.

A warehouse is either a JDBC database (``url`` given, e.g. PostgreSQL) or a
table of the Spark catalog (``url`` omitted).  JDBC reads can be split over
executors with ``partition_column`` bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Name of the published scoring table.
SCORING_TABLE = "fact_scoring_results"


def publish_table(df: DataFrame, table: str = SCORING_TABLE, url: str | None = None,
                  properties: dict | None = None, path: str | None = None,
                  column_types: str | None = None) -> None:
    """Replace a warehouse table with the rows of ``df``."""
    if url:
        writer = df.write.mode("overwrite")
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(url, table, properties=properties or {})
        return
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def table_place(spark: SparkSession, table: str) -> str | None:
    """Where the catalog says that a table's files lie; None without such a table."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def point_table(spark: SparkSession, table: str, path: str | None) -> None:
    """Make a catalog table stand for the Parquet files in ``path``; without a path, take it out of the catalog.

    Only the catalog changes, in one step; no file is written or deleted.
    """
    if not path:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    elif spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet")


def read_warehouse(spark: SparkSession, table: str = SCORING_TABLE, url: str | None = None,
                   properties: dict | None = None, query: str | None = None,
                   partition_column: str | None = None, lower: int | None = None,
                   upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Load a warehouse table, or the result of ``query`` on a JDBC source."""
    if url:
        reader = spark.read.format("jdbc").option("url", url)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if query:
            reader = reader.option("query", query)
        else:
            reader = reader.option("dbtable", table)
        if partition_column and lower is not None and upper is not None and partitions:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions))
        return reader.load()
    if query:
        return spark.sql(query)
    return spark.table(table)


def publish_gold(spark: SparkSession, gold_uri: str, table: str = SCORING_TABLE,
                 url: str | None = None, properties: dict | None = None,
                 path: str | None = None) -> DataFrame:
    """Publish the lake gold table; a missing gold table fails before any write."""
    gold = spark.read.parquet(gold_uri)
    gold.schema  # resolves the files now, so a missing table raises here
    publish_table(gold, table, url, properties, path)
    return read_warehouse(spark, table, url, properties)


def read_first_available(sources: Sequence[tuple[str, Callable[[], DataFrame]]],
                         required: Sequence[str] = ()) -> DataFrame:
    """The first source that can be read and has the ``required`` columns.

    Each source is a (name, reader) pair tried in order; when none works the
    error names every source with its failure.
    """
    failures = []
    for name, reader in sources:
        try:
            df = reader()
            missing = [c for c in required if c not in df.columns]
            if missing:
                raise ValueError(f"missing columns {missing}")
            # The schema reads even if data files are damaged, so the data are read once too.
            df.select(*(required or df.columns)).write.format("noop").mode("overwrite").save()
            return df
        except Exception as exc:
            failures.append(f"{name}: {type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
    raise RuntimeError("No source could be read: " + "; ".join(failures))
