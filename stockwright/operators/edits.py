"""Bulk `UPDATE ... SET ... WHERE id = ...`, implemented as a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_edits(df: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Return `df` with rows matched on `key` updated to the values in `edits`, including nulls.

    Edits with no matching row are ignored, and column types are preserved.
    """
    if unknown_cols := set(edits.columns) - set(df.columns):
        raise ValueError(f"the table has no columns called {sorted(unknown_cols)}")
    if not edits.groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"a {key} may have only one edit")

    column_types = {field.name: field.dataType for field in df.schema}
    typed_edit = F.struct(
        *(edits[name].cast(column_types[name]).alias(name) for name in edits.columns)
    )
    edit = F.col("_edit")
    new_values = {
        name: F.when(edit.isNull(), df[name]).otherwise(edit[name])
        for name in edits.columns
        if name != key
    }
    joined = df.join(
        edits.select(typed_edit.alias("_edit")), df[key] == edit[key], "left"
    )
    return joined.withColumns(new_values).drop("_edit")
