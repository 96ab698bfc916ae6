"""Spark catalog tables: the source warehouse for customers and the declared serving tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import TableSpec
from tillworks.sources.tables import align_columns


class CatalogTable:
    """A table identified by its catalog name, such as `warehouse.sales.customers`."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Drop and recreate the table from `df`, replacing both its data and its schema."""
        df.write.saveAsTable(self.name, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows by column name, creating the table if it does not exist."""
        if self.exists():
            self.insert(align_columns(df, self.read()))
        else:
            df.write.saveAsTable(self.name)

    def declare(self, spec: TableSpec, location: str) -> None:
        """Create an external Parquet table with the types, lengths and defaults in `spec`, if it does not exist."""
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.ddl()}) USING parquet LOCATION :folder"
        self.spark.sql(statement, {"folder": location})

    def insert(self, df: DataFrame, *, overwrite: bool = False) -> None:
        """Insert rows by column name, preserving the table's schema. With `overwrite`, replace the existing rows.

        Omitted columns take their defaults. The whole batch is rejected if it contains an undeclared column.
        """
        undeclared_cols = sorted(set(df.columns) - set(self.read().columns))
        if undeclared_cols:
            raise ValueError(
                f"{self.name} does not declare the columns {undeclared_cols}."
            )
        insert_mode = "OVERWRITE" if overwrite else "INTO"
        self.spark.sql(
            f"INSERT {insert_mode} {self.name} BY NAME SELECT * FROM {{rows}}", rows=df
        )
