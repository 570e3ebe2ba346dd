"""Shared plumbing of the corpus operators: added text columns and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretrack.llm.textarrays import text_slices
from faretrack.session import checkpoint_dir


def with_text_columns(docs: DataFrame, text_col: str, added: str,
                      compute: Callable[[pa.Array], list]) -> DataFrame:
    """``docs`` plus columns computed from each text, in one pass without a shuffle.

    ``added`` names the columns and their types (``"n_words long, ..."``); ``compute`` gets
    a slice of the texts as an Arrow array and returns one list or array per added column.
    An input column with the name of an added one is replaced.
    """
    added_schema = StructType.fromDDL(added)
    kept = docs.drop(*added_schema.names) if text_col not in added_schema.names else docs.drop(
        *[name for name in added_schema.names if name != text_col])
    out_schema = StructType([f for f in kept.schema if f.name not in added_schema.names] + added_schema.fields)
    added_types = to_arrow_schema(added_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            for start, end, _, _ in text_slices(texts, 1 << 22):
                part = batch.slice(start, end - start)
                kept_columns = [(name, column) for name, column in zip(part.schema.names, part.columns)
                                if name not in added_schema.names]
                values = compute(texts.slice(start, end - start))
                new_columns = [(field.name, value if isinstance(value, pa.Array) else pa.array(value, field.type))
                               for field, value in zip(added_types, values)]
                columns = dict(kept_columns + new_columns)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return kept.mapInArrow(run, out_schema)


def written(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write a table to the shared checkpoint folder, with these Parquet options, and read it back.

    Later steps start from the files, so neither a lost executor nor a second use runs
    the work before them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{name}-{uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# A key that more than one row in this many has is joined apart from the others.
FREQUENT_PARTS = 256


def join_shared_keys(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the columns of a table that has one row per key, however unevenly keys are used.

    ``uses`` names the table's column with the number of rows of each key; it is left out.
    A key that stands in more than one row of 256 would gather these rows in one task. There are fewer
    than 256 such keys, so they are sent to all tasks; the others meet their rows in a shuffle.
    """
    total = table.agg(F.coalesce(F.sum(uses), F.lit(0))).first()[0]
    values = [name for name in table.columns if name not in (key, uses)]
    table = table.select(F.col(key).alias("shared_key"), F.struct(*values).alias("shared"),
                         (F.col(uses) * FREQUENT_PARTS > total).alias("frequent"))
    frequent = table.where("frequent").select(F.col("shared_key").alias(key), F.col("shared").alias("sent"))
    marked = rows.join(F.broadcast(frequent), key, "left")
    # Rows that have their values already are spread evenly; they match nothing in the shuffle.
    spread = F.when(F.col("sent").isNotNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0).cast("long"))
    rest = table.where("not frequent").select(F.col("shared_key").alias(key), F.lit(0).cast("long").alias("spread"), "shared")
    joined = marked.withColumn("spread", spread).join(rest, [key, "spread"], "left")
    return joined.select(*rows.columns, *[F.coalesce(f"sent.{name}", f"shared.{name}").alias(name) for name in values])


def text_or_empty(column: str = "text"):
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
