"""Shared helpers for corpus operators: deduplicating by id and joining results back to the documents.

Operators that compare documents or report by `doc_id` handle edge cases consistently:

- Rows with a null `doc_id` cannot be referenced and are dropped.
- Rows are deduplicated by `doc_id`, keeping the one with the lexicographically greatest text.
- Null text is treated as an empty string. Texts are never truncated; a task processes very long ones one at a time.
- Other columns never affect the result, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
"""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from hazecast.functions.names import quoted

WHITESPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`. Checks for duplicates first to avoid shuffling an already unique table."""
    valid_df = docs.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_df
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    ranked_df = valid_df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked_df.filter("place = 1").select("row.*")


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, both non-null, with one row per document."""
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def run_boundaries(positions: Column) -> Column:
    """Return the sorted starts and exclusive ends of consecutive runs in an integer set: [3, 4, 7] -> [3, 5, 7, 8]."""
    shifted = transform(positions, lambda position: position + 1)
    return sort_array(
        concat(array_except(positions, shifted), array_except(shifted, positions))
    )


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace document columns using `annotations_df`, which has at most one row per `doc_id`.

    `columns` receives a document's annotation as a struct, or null if it has none. The shuffle hash join holds only
    the annotations in memory, one partition at a time, and streams the documents without sorting them.
    """
    struct_col = "note" + "_" * max(map(len, docs.columns))
    struct_df = annotations_df.select("doc_id", struct("*").alias(struct_col)).hint(
        "shuffle_hash"
    )
    joined_df = (
        deduplicate_by_id(docs)
        .join(struct_df, "doc_id", "left")
        .select(*map(quoted, docs.columns), struct_col)
    )
    return joined_df.withColumns(dict(columns(col(struct_col)))).drop(struct_col)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, preserving all columns."""
    filtered_df = deduplicate_by_id(docs).join(
        excluded_df.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return filtered_df.select(*map(quoted, docs.columns))
