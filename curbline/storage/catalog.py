"""Register and manage tables and views in the Spark catalog."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from curbline.functions.columns import quoted
from curbline.storage import files
from curbline.storage.lake import Lake
from curbline.storage.versions import VersionedTable


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _partition_clause(values: Mapping[str, str]) -> str:
    pairs = (
        f"{quoted(column)} = {_sql_literal(value)}" for column, value in values.items()
    )
    return f"PARTITION ({', '.join(pairs)})"


class Catalog:
    """A lake's catalog namespace, created if missing and rejected if another lake owns it.

    All tables are external, so dropping a table or a partition never deletes data files.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(lake.namespace)} LOCATION {_sql_literal(lake.root)}"
        )
        db_location = self.spark.catalog.getDatabase(quoted(lake.namespace)).locationUri
        if files.qualified(self.spark, unquote(db_location)) != lake.root:
            raise ValueError(
                f"the namespace {lake.namespace} belongs to {db_location}; choose another"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        return f"{quoted(self.lake.namespace)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def create(
        self, name: str, schema: StructType, path: str, *partition_by: str
    ) -> None:
        """Register the Parquet table at ``path``, unless the name is already registered."""
        files.make_folder(self.spark, path)
        partition_cols = ", ".join(map(quoted, partition_by))
        partition_ddl = f"PARTITIONED BY ({partition_cols})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_columns_ddl(schema)}) "
            f"USING parquet {partition_ddl} LOCATION {_sql_literal(path)}"
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the table and read it back.

        The catalog entry points to the previous version until the write succeeds.
        """
        return self.attach(name, VersionedTable(self.lake, name).write(df).schema)

    def restore(self, name: str, version: int | None = None) -> DataFrame:
        """Restore a retained version of a silver, staging or gold table (default: the previous)."""
        restored_df = VersionedTable(self.lake, name).restore(version)
        return self.attach(name, restored_df.schema) if self.has(name) else restored_df

    def attach(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Point the catalog entry at the table's current version and read it."""
        table = VersionedTable(self.lake, name)
        qualified_name = self.qualified(name)
        schema = schema or table.read().schema
        if not self.has(name):
            self.create(name, schema, table.folder())
        elif _columns_ddl(self.read(name).schema) == _columns_ddl(schema):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_literal(table.folder())}"
            )
        else:
            self.spark.sql(f"DROP TABLE {qualified_name}")
            self.create(name, schema, table.folder())
        return self.read(name)

    def publish_view(
        self, name: str, table_name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Create or replace a view over the given columns of a table and read it."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS "
            f"SELECT {', '.join(map(quoted, columns))} FROM {self.qualified(table_name)}"
        )
        return self.read(name)

    def add_columns(self, name: str, fields: Sequence[StructField]) -> None:
        """Add columns to a table. They are read as null from files that lack them."""
        if fields:
            column_defs = _columns_ddl(fields)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({column_defs})"
            )

    def add_partitions(
        self, name: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        """Register newly written partitions, each given as a column-to-value mapping."""
        if partition_specs := " ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition_specs}"
            )

    def drop_partitions(
        self, name: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        """Drop partitions from a table, if they exist."""
        if partition_specs := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {partition_specs}"
            )
