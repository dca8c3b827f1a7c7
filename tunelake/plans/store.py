"""Catalog tables kept at a lasting place, replaced in one step.

Every new content of a table is written to a folder of its own, ``<place>/<table>/<number>``, and the
catalog's table is then pointed at it.  A stop before that leaves the old content in use; whatever
reads the table sees one or the other, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelake.session import path_exists, remove_folder, subfolders


class TableStore:
    """Tables of one catalog database stored as Parquet under ``location``.

    A store opened where an earlier run left tables has them at once, also in a session whose
    catalog does not outlive it: the newest completely written content of each counts.

    Replaced contents that this object wrote are removed once a newer one has been replaced too,
    so that running reads can end.  Contents of earlier runs are left to the storage's own rules.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.db = database
        self.location = location.rstrip("/")
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        for table in subfolders(spark, self.location):
            complete = [n for n in self._contents(table) if path_exists(spark, f"{self.location}/{table}/{n}/_SUCCESS")]
            if complete and not self.exists(table):
                spark.catalog.createTable(self.name(table), path=f"{self.location}/{table}/{max(complete)}", source="parquet")

    def _contents(self, table: str) -> list[str]:
        return [n for n in subfolders(self.spark, f"{self.location}/{table}") if n.isdigit()]

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def is_empty(self, table: str) -> bool:
        """True when the table is absent or holds no row; reads at most one row."""
        return (not self.exists(table)) or self.spark.table(self.name(table)).isEmpty()

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> int:
        """Replace the table by ``df``, or append to it, and return the rows written.

        ``df`` may read the table itself.
        """
        before = 0
        if mode == "append" and self.exists(table):
            before = self.count(table)
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))
        else:
            folder = f"{self.location}/{table}/{int(max(self._contents(table), default='0')) + 1:08d}"
            df.write.parquet(folder)
            self._point(table, folder, df)
        return self.count(table) - before

    def _point(self, table: str, folder: str, df: DataFrame) -> None:
        """Make ``folder`` the table's content.  Only a change of columns needs the table declared anew."""
        fields = [(f.name, f.dataType) for f in df.schema.fields]
        if self.exists(table) and [(f.name, f.dataType) for f in self.read(table).schema.fields] == fields:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.catalog.createTable(self.name(table), path=folder, source="parquet")
        written = self._written.setdefault(table, [])
        written.append(folder)
        if len(written) > 2:
            remove_folder(self.spark, written.pop(0))

    def replace_from_self(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite a table from itself."""
        return self.write(transform(self.read(table)), table)

    def analyze(self, table: str) -> None:
        """Store table and per-column statistics in the catalog for the optimizer."""
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS")

    def count(self, table: str) -> int:
        """The table's rows, which Parquet notes in each file."""
        return self.read(table).count()
