"""Sources queried directly by Spark, so filters, projections and limits are pushed down to the scan."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labelmill.folders import list_folder, path_exists
from labelmill.sources.base import analyze_query, as_subquery, unknown_table_error

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class ParquetSource:
    """Exposes each ``NAME.parquet`` file or subfolder as a table. ``only`` is an optional allowlist of table names.

    Nothing is registered in the session, so sources with the same table names don't conflict.
    """

    spark: SparkSession
    folder: str
    only: Collection[str] | None = None

    keeps_order = True

    def table_names(self) -> list[str]:
        names = (
            name.removesuffix(_SUFFIX)
            for name in list_folder(self.spark, self.folder)
            if name.endswith(_SUFFIX)
        )
        return sorted(filter(self._offers, names))

    def table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}{_SUFFIX}"
        if not (self._offers(name) and path_exists(self.spark, path)):
            raise unknown_table_error(self, name)
        return self.spark.read.parquet(path)

    def query(self, sql: str) -> DataFrame:
        statement = as_subquery(sql)
        # Opening a table triggers a file listing, so skip tables whose names don't appear in the query.
        referenced_names = [
            name
            for name in self.table_names()
            if re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE)
        ]
        tables = {
            f"table{index}": self.table(name)
            for index, name in enumerate(referenced_names)
        }
        if tables:
            ctes = ", ".join(
                f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
                for name, placeholder in zip(referenced_names, tables)
            )
            statement = f"WITH {ctes} " + statement.replace("{", "{{").replace(
                "}", "}}"
            )
        return analyze_query(self, lambda: self.spark.sql(statement, **tables))

    def _offers(self, name: str) -> bool:
        return self.only is None or name in self.only


@dataclass(frozen=True)
class CatalogSource:
    """Exposes the tables and views in the session catalog, such as metastore tables."""

    spark: SparkSession

    keeps_order = True

    def table_names(self) -> list[str]:
        return sorted(table.name for table in self.spark.catalog.listTables())

    def table(self, name: str) -> DataFrame:
        return analyze_query(self, lambda: self.spark.table(name))

    def query(self, sql: str) -> DataFrame:
        statement = as_subquery(sql)
        return analyze_query(self, lambda: self.spark.sql(statement))
