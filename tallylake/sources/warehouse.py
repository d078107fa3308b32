"""Warehouse backends for reading dimension tables and publishing gold tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallylake.operators.layout import as_they_are
from tallylake.sources.tables import Counts, PublishedTable


class Warehouse(Protocol):
    """Interface for reading and replacing tables by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Raises if it cannot be read."""

    def replace(self, rows: DataFrame, table: str, date_column: str) -> Counts:
        """Replace a table with rows already clustered by ``date_column``, a storage-only column."""

    def published_at(self, table: str) -> str | None:
        """Return the path of the ``PublishedTable`` that ``replace`` writes, if there is one."""


class ParquetWarehouse:
    """A warehouse of Parquet datasets, whose table names are paths."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(table)

    def replace(self, rows: DataFrame, table: str, date_column: str) -> Counts:
        published_table = PublishedTable(
            rows.sparkSession, table, rows.schema, (date_column,)
        )
        return published_table.replace(rows, as_they_are)

    def published_at(self, table: str) -> str:
        return table


PARQUET = ParquetWarehouse()


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse backed by the Spark catalog.

    A replaced table is stored as Parquet under ``root`` and exposed as a view, which switches to
    a new version only once that version is fully written.
    """

    root: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(table)

    def replace(self, rows: DataFrame, table: str, date_column: str) -> Counts:
        spark = rows.sparkSession
        path = self.published_at(table)
        counts = PARQUET.replace(rows, path, date_column)
        version_path = (
            PublishedTable(spark, path, rows.schema).current().folder.qualified()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{version_path}`"
        )
        return counts

    def published_at(self, table: str) -> str:
        return f"{self.root}/{table}"


@dataclass(frozen=True)
class ConnectorWarehouse:
    """A warehouse backed by a Spark data source that takes the table name in ``table_option``.

    ``options``, such as a staging location, are passed to the connector. Whether a failed
    overwrite preserves the previous table depends on the connector.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "table"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).options(**self._options_for(table)).load()

    def replace(self, rows: DataFrame, table: str, date_column: str) -> Counts:
        observation = Observation()
        observed_df = rows.drop(date_column).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.save(
            format=self.format, mode="overwrite", **self._options_for(table)
        )
        return dict(observation.get)

    def published_at(self, table: str) -> None:
        return None

    def _options_for(self, table: str) -> dict[str, str]:
        return {**self.options, self.table_option: table}
