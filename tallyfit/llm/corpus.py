"""Shared helpers for corpus operators: input columns, checkpointing and per-worker caching."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tallyfit.functions.names import named
from tallyfit.runtime import SizedFrame, materialise, ensure_parallelism
from tallyfit.session import overridden
from tallyfit.sources.tables import table_path

V = TypeVar("V")

WHITE_SPACE = " \t\n\x0b\x0c\r"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from a data directory."""
    return ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "pages")), "page_id"
    )


def clean_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def has_word(text: Column) -> Column:
    """Check whether a string contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def select_texts(
    docs: DataFrame, carry: Sequence[str] = (), **extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, packing ``carry`` into ``carried``."""
    columns = [
        col("doc_id").cast("long").alias("doc_id"),
        clean_text("text").alias("text"),
    ]
    columns += [column.alias(name) for name, column in extra_columns.items()]
    if carry:
        columns.append(struct(*map(named, carry)).alias("carried"))
    return docs.select(*columns)


def select_texts_with_id(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Like :func:`select_texts`, but drop rows with a null id, which have no corpus position."""
    return select_texts(docs, carry).where("doc_id IS NOT NULL")


def unpack_carried_columns(df: DataFrame) -> DataFrame:
    """Expand the ``carried`` struct after the other columns, which take precedence on collision."""
    if "carried" not in df.columns:
        return df
    result_cols = [name for name in df.columns if name != "carried"]
    carried_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *result_cols, *(col("carried")[name].alias(name) for name in carried_cols)
    )


def extend_schema(df: DataFrame, ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields from a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def checkpoint_with_cleanup(df: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint a DataFrame to shared storage and let Spark delete its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(df, **metrics)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., V], *args: object
) -> Callable[[], V]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The cached value is reused across that worker's tasks. ``args`` are broadcast, so they must be
    plain data whose size does not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"model": args})

    def get_or_create() -> V:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["model"])
        return cache["built"]

    return get_or_create
