"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the auxiliary tables. All but the last
preserve the input schema. Edge cases are handled as described in `hazecast.llm.corpus`: rows with a null id are
dropped, rows are deduplicated by id, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hazecast.llm.cli import run_from_command_line
from hazecast.llm.corpus import deduplicate_by_id
from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.jobs import EOS_TOKEN_ID, read_table, load_word_encoder
from hazecast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from hazecast.llm.near_dedup import drop_near_duplicates
from hazecast.llm.packing import assign_sequences, tokenize_and_split
from hazecast.llm.staging import stage
from hazecast.llm.toxicity import drop_toxic, fit_toxicity_model


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `documents` and `labels` tables."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(deduplicate_by_id(docs), model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last, and update `n_chars`."""
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates that share 80 percent of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: its token ids, their checksum, and its position in a 2,048-token sequence."""
    return assign_sequences(
        tokenize_and_split(docs, load_word_encoder(spark), EOS_TOKEN_ID).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared storage and reading it back."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        df = stage(stage_fn(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    run_from_command_line(run)
