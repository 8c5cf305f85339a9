"""Removing lines that many documents share, such as menus and footers, with built-in functions only.

Lines travel as 128-bit hashes. These are range-partitioned and sorted by document and position, so one pass over
each partition meets the first occurrence of a line before its repeats. What comes back is a compressed keep bitmap
per document; the text itself is only touched again when the bitmaps are applied.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    asc,
    btrim,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    pmod,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazecast.llm.corpus import (
    WHITESPACE,
    annotate,
    lower_ascii,
    run_boundaries,
    select_unique_texts,
)
from hazecast.llm.staging import stage, staged
from hazecast.runtime import get_shuffle_partitions

_HASH_COLUMNS = ("high", "low")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Every line's place and the hash of its key. Keys that are too short to be removed have a null hash."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    keys = lines.withColumn("key", btrim(lower_ascii(col("line")), lit(WHITESPACE)))
    halves = (
        when(length("key") >= min_chars, xxhash64(lit(half), "key")).alias(half)
        for half in _HASH_COLUMNS
    )
    return keys.select("doc_id", "line_no", *halves)


def _with_document_rank(
    lines: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    """Add `holder`: 1 for the lines of the first document that has their key, 2 for those of the next, and so on."""
    ordered = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, order, "line_no"
    )
    return ordered.withColumn(
        "holder", dense_rank().over(Window.partitionBy(*keys).orderBy(order))
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, order: Column
) -> DataFrame:
    """The places of the lines to drop.

    A key is first ranked in many lanes side by side. Behind the leading holders of a lane, all lines go for
    certain. Only the leaders, a few per lane however common the key, meet in one task for the decision.
    """
    lane = pmod(F.hash("doc_id"), lit(get_shuffle_partitions(lines.sparkSession)))
    in_lanes = _with_document_rank(
        lines.withColumn("lane", lane), [*_HASH_COLUMNS, "lane"], order
    )
    leading = col("holder") <= min_documents
    leaders = _with_document_rank(in_lanes.filter(leading), _HASH_COLUMNS, order)
    leaders = leaders.withColumn(
        "holders", F.max("holder").over(Window.partitionBy(*_HASH_COLUMNS))
    )
    beaten = leaders.filter((col("holder") > 1) & (col("holders") >= min_documents))
    return (
        in_lanes.filter(~leading)
        .select("doc_id", "line_no")
        .union(beaten.select("doc_id", "line_no"))
    )


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keeper: Literal["smallest", "largest"] = "largest",
) -> DataFrame:
    """Which lines stay: `doc_id`, `n_lines`, `n_dropped` and `bitmap` for every document.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case. A key of at least
    `min_chars` characters that `min_documents` or more documents hold stays only in the one with the `keeper` id,
    as often as it occurs there. The bitmap is run-length encoded: so many lines kept, so many dropped, and so on.

    A null or empty text is one empty line. For other odd rows, see `corpus`.
    """
    order = {"smallest": asc, "largest": desc}[keeper]("doc_id")
    with staged(_hash_lines(select_unique_texts(docs), min_chars)) as lines:
        dropped = _find_lines_to_drop(
            lines.filter(col("high").isNotNull()), min_documents, order
        )
        places = lines.select("doc_id", "line_no").unionByName(
            dropped.withColumnRenamed("line_no", "dropped"), allowMissingColumns=True
        )
        documents = places.groupBy("doc_id").agg(
            count("line_no").alias("n_lines"), collect_list("dropped").alias("dropped")
        )
        edges = run_boundaries(col("dropped"))
        ends = array_append(edges, col("n_lines").cast("int"))
        starts = array_prepend(edges, 0)
        return stage(
            documents.select(
                "doc_id",
                "n_lines",
                size("dropped").cast("long").alias("n_dropped"),
                zip_with(ends, starts, lambda end, start: end - start).alias("bitmap"),
            )
        )


def _filter_lines(text: Column, bitmap: Column) -> Column:
    keep = flatten(
        transform(bitmap, lambda run, index: array_repeat(index % 2 == 0, run))
    )
    lines = zip_with(keep, split(text, "\n"), lambda kept, line: when(kept, line))
    return when(size(bitmap) > 1, array_join(lines, "\n")).otherwise(text)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """The documents with only their kept lines as `text`, plus the columns `carry` of `bitmaps`.

    A document that loses all its lines stays, with an empty text. One that loses none, or has no bitmap, is unchanged.
    """
    return annotate(
        docs,
        bitmaps,
        lambda note: {"text": _filter_lines(col("text"), note["bitmap"])}
        | {name: note[name] for name in carry},
    )
