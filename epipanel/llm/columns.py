"""Column expressions shared across operators; all of them run in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def named(name: str) -> Column:
    """Return a quoted reference to a column whose name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that results are independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)
