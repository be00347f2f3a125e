"""Helpers for reading corpus tables and joining results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    unhex,
)

from padron.folders import Folder, Location
from padron.operators.joins import materialize_and_check_broadcast
from padron.sources.tables import escape_glob_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: Location, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``: ``documents``, ``benchmark``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(
        escape_glob_path(Folder.at(spark, data_dir) / f"{name}.parquet")
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text column, or empty bytes for null."""
    # Coalesce makes the column non-nullable, so Spark adds no null filter to joins, which would hash each text again.
    return coalesce(unhex(md5(text)), lit(b""))


def doc_key(*extra_cols: str) -> Column:
    """Hash the id, text and ``extra_cols`` into a join key that distinguishes documents with null or duplicate ids."""
    parts = [
        col("doc_id").cast("string"),
        *(md5(col(name).cast("string")) for name in extra_cols),
    ]
    return digest(
        concat_ws(":", *(coalesce(part, lit("")) for part in parts), text_or_empty())
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    how: str = "left",
    key: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join annotations whose ``key`` column is the :func:`doc_key` to documents, avoiding ambiguous column names.

    Set ``sparse`` when few documents are annotated. The annotations are then materialized and, if small enough,
    broadcast to avoid shuffling the document text.
    """
    join_key = temp_column_name()
    temp_names = {
        name: temp_column_name() for name in annotations_df.columns if name != "key"
    }
    docs = docs.withColumn(join_key, doc_key() if key is None else key)
    annotations_df = annotations_df.withColumnsRenamed({"key": join_key, **temp_names})
    annotations_df, can_broadcast = (
        materialize_and_check_broadcast(annotations_df)
        if sparse
        else (annotations_df, False)
    )
    joined = docs.join(
        broadcast(annotations_df) if can_broadcast else annotations_df, join_key, how
    )
    return joined.drop(join_key, *temp_names).withColumnsRenamed(
        {temp: name for name, temp in temp_names.items()}
    )


class RowIntermediates:
    """Intermediate columns that are evaluated once per row, however often later expressions reference them.

    Catalyst would otherwise inline an expression into every filter and lambda that references it, and an
    array would be recomputed for each of its elements.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._names: list[str] = []

    def let(self, expr: Column) -> Column:
        self._names.append(name := temp_column_name())
        self._rows = self._rows.withColumn(name, explode(array(expr)))
        return col(name)

    def finish(self, results: Mapping[str, Column]) -> DataFrame:
        """Add the result columns and drop the intermediate columns."""
        temp_names = {name: temp_column_name() for name in results}
        df = self._rows.withColumns(
            {temp_names[name]: expr for name, expr in results.items()}
        )
        return df.drop(*self._names, *temp_names).withColumnsRenamed(
            {temp: name for name, temp in temp_names.items()}
        )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    intermediates = RowIntermediates(docs)
    fields = intermediates.let(struct_col)
    return intermediates.finish(
        {
            name: fields[name]
            for name in docs.select(struct_col).schema[0].dataType.names
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
