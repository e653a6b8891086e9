"""Named tables: read a layer by name, overwrite or append to it, and the input tables of a run.

Tables are written as external tables in the session catalog. The data format is a parameter
(Parquet by default); a table format with atomic overwrite such as Delta can be passed where its
connector is installed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """Back-quote every part of a dotted table name (parts may start with digits)."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{where}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table by name, rows and schema unchanged."""
    return spark.table(quote_name(name))


def write_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` to the named table, creating its namespace when missing; return the stored table.

    ``mode='overwrite'`` replaces the earlier contents and schema; ``'append'`` adds rows. With
    ``path`` the table is external at that location (a shared folder on a cluster).
    """
    spark = df.sparkSession
    namespace, _, _ = name.rpartition(".")
    if namespace:
        location = f"{path.rsplit('/', 1)[0]}/{namespace.replace('.', '/')}.db" if path else None
        create_namespace(spark, namespace, location)
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    if mode == "overwrite":
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    if mode == "append" and path and not spark.catalog.tableExists(quote_name(name)):
        # saveAsTable would replace what an earlier session, whose catalog is gone, left in the folder.
        writer.save()
        spark.catalog.createTable(quote_name(name), path, fmt)
    else:
        writer.saveAsTable(quote_name(name))
    return read_table(spark, name)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one data folder (one Parquet file or folder per table)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def landing_events(self) -> DataFrame:
        return self.table("landing_events")

    @property
    def stage_runs(self) -> DataFrame:
        return self.table("stage_runs")

    @property
    def name_annotations(self) -> DataFrame:
        return self.table("name_annotations")


@dataclass(frozen=True)
class Layers:
    """Where one run keeps its Bronze, Silver and Gold tables and its run log.

    ``root`` is a folder below the shared work folder; ``namespace`` prefixes the table names.
    ``log_root``, when given, holds the run log, which outlives single runs.
    """

    root: str
    namespace: str = "retail"
    log_root: str | None = None

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def path(self, table: str) -> str:
        if table == "stage_runs" and self.log_root:
            return f"{self.log_root}/tables/{table}"
        return f"{self.root}/tables/{table}"

    @property
    def bronze(self) -> str:
        return self.name("bronze_sales")

    @property
    def silver(self) -> str:
        return self.name("silver_sales")

    @property
    def gold(self) -> str:
        return self.name("gold_rules")

    @property
    def run_log(self) -> str:
        return self.name("stage_runs")

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
        """Write one of this run's tables (``table`` is the short name) and return it as stored."""
        return write_table(df, self.name(table), path=self.path(table), fmt=fmt, mode=mode)
