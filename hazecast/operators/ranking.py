"""Row numbering within arbitrarily large groups, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, shiftright, xxhash64

from hazecast.runtime import get_shuffle_partitions

BUCKETS_PER_PARTITION = 4
_HASH_BITS = 64


def with_random_rank(
    df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add `rank`, each row's zero-based position in a seeded random ordering of its group.

    `id_cols` must uniquely identify a row within its group, and `group_cols` must be non-null. Rows are ordered by a
    hash of `id_cols` and bucketed by its leading bits. Each bucket is numbered independently and then offset by the
    total size of the preceding buckets, so ranks depend on neither the bucket count nor the partitioning.
    Reads `df` twice.
    """
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    row_hash = xxhash64(lit(seed), *id_cols)
    bucketed = df.withColumn("_bucket", shiftright(row_hash, _HASH_BITS - bucket_bits))
    offset_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = bucketed.groupBy(*group_cols, "_bucket").agg(count("*").alias("_size"))
    offsets = offsets.select(
        *group_cols,
        "_bucket",
        (F.sum("_size").over(offset_window) - col("_size")).alias("_offset")
    )
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(
        row_hash, *id_cols
    )
    with_offsets = bucketed.join(offsets.hint("shuffle_hash"), [*group_cols, "_bucket"])
    return with_offsets.withColumn(
        "rank", col("_offset") + row_number().over(bucket_window) - 1
    ).drop("_bucket", "_offset")
