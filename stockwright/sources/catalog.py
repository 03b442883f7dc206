"""Manage tables and views in a schema of the session catalog."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stockwright.session import make_unique_name, make_work_folder_path
from stockwright.sources import storage

log = logging.getLogger(__name__)


def quote_identifier(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_columns_ddl(df: DataFrame) -> str:
    """Return the column names and types of `df` as a DDL string."""
    return _format_column_list(df.dtypes)


def _format_column_list(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns
    )


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with an absolute URI.

    The catalog would resolve a relative path against its own folder.
    """
    return f"LOCATION {_quote_string_literal(unquote(storage.uri(spark, path)))}"


class Schema:
    """A catalog schema, created if it does not exist. Existing objects are preserved."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        location_clause = _build_location_clause(spark, location) if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} {location_clause}"
        )
        metadata = dict(
            spark.sql(f"DESCRIBE SCHEMA {quote_identifier(name)}").collect()
        )
        self.location = metadata["Location"]

    @classmethod
    def for_one_run(cls, spark: SparkSession, prefix: str) -> Schema:
        """Create a uniquely named schema in the cluster's shared folder."""
        return cls(
            spark, make_unique_name(prefix), make_work_folder_path(spark, prefix)
        )

    def qualified(self, name: str) -> str:
        """Return an object's qualified SQL name, encoding unsupported characters as `_<hex>_`."""
        sanitized_name = re.sub(
            r"[^A-Za-z0-9_]", lambda match: f"_{ord(match[0]):x}_", name
        )
        return (
            f"{quote_identifier(self.name)}.{quote_identifier(sanitized_name or '_')}"
        )

    def table(self, name: str) -> DataFrame:
        """Return a table or view in this schema as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def has_table(self, name: str) -> bool:
        """Return whether the table or view exists in this schema."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def describe(self, name: str) -> dict:
        """Return catalog metadata for a table or view, such as its `type`, or `{}` if not found."""
        if not self.has_table(name):
            return {}
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def replace_table(self, name: str, df: DataFrame, comment: str = "") -> DataFrame:
        """Overwrite a table's data and columns with `df` and return the table.

        The data is written to a new folder first, so a failed load leaves the existing table intact.
        """
        folder = storage.write_managed_folder(
            df, self.location, re.sub(r"[^a-z0-9]", "", name) or "table"
        )
        self.attach_table(name, folder, get_columns_ddl(df), comment)
        return self.table(name)

    def attach_table(
        self, name: str, location: str, columns_ddl: str, comment: str = ""
    ) -> None:
        """Register existing Parquet files as an external table.

        An existing external table is repointed in one statement if its columns and comment are
        unchanged. Raises `ValueError` for a managed table, since dropping it would delete its
        files, and for a view unless it has the same non-empty comment.
        """
        table = self.qualified(name)
        location_clause = _build_location_clause(self.spark, location)
        metadata = self.describe(name)
        same_comment = metadata.get("comment", "") == comment
        is_external = metadata.get("type") == "EXTERNAL"
        if metadata and not (
            is_external or metadata["type"] == "VIEW" and comment and same_comment
        ):
            raise ValueError(
                f"{table} is not an external table; drop it or use another schema"
            )

        existing_columns = [
            (c["name"], c["type"]["name"]) for c in metadata.get("columns", ())
        ]
        if (
            is_external
            and same_comment
            and _format_column_list(existing_columns) == columns_ddl
        ):
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            self._forget(name, metadata)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns_ddl}) USING parquet {location_clause} COMMENT {_quote_string_literal(comment)}"
            )
        if (
            is_external
            and _build_location_clause(self.spark, metadata["location"])
            != location_clause
        ):
            self._discard_files(name, metadata)

    def replace_view(self, name: str, query: str, comment: str = "") -> None:
        """Create or replace a view. An external table of that name is dropped but its files are kept."""
        if (metadata := self.describe(name)).get("type") == "EXTERNAL":
            self._forget(name, metadata)
        view = self.qualified(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_string_literal(comment)} AS {query}"
        )

    def retire(self, comment: str, keep: Iterable[str]) -> None:
        """Drop the views and external tables that have this comment, except those in `keep`."""
        retained_names = set(map(self.qualified, keep))
        for row in self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect():
            name = row.tableName
            metadata = (
                {} if self.qualified(name) in retained_names else self.describe(name)
            )
            if metadata.get("comment") == comment and metadata["type"] != "MANAGED":
                self._forget(name, metadata)
                self._discard_files(name, metadata)

    def _forget(self, name: str, metadata: dict) -> None:
        if metadata:
            object_type = "VIEW" if metadata["type"] == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")

    def _discard_files(self, name: str, metadata: dict) -> None:
        if "location" in metadata and not storage.delete_managed_folder(
            self.spark, metadata["location"]
        ):
            log.info("%s no longer uses %s", self.qualified(name), metadata["location"])

    def sql(self, query: str, **kwargs) -> DataFrame:
        """Run a query with this schema as the current database, as table functions require."""
        with self._as_current():
            return self.spark.sql(query, **kwargs)

    @contextmanager
    def _as_current(self) -> Iterator[None]:
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(quote_identifier(self.name))
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)
