"""Jobs that run each corpus operator on a directory's `documents` or `embeddings` table, with output texts hashed."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
)

from hazecast.errors import MissingInputError
from hazecast.llm.corpus import text_or_empty, select_unique_texts
from hazecast.llm.decontamination import find_contamination
from hazecast.llm.fill_in_middle import fill_in_middle, restore_text
from hazecast.llm.fingerprints import fingerprint
from hazecast.llm.hard_negatives import mine_hard_negatives
from hazecast.llm.language_id import fit_language_model
from hazecast.llm.license_scan import scan_licenses
from hazecast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from hazecast.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from hazecast.llm.packing import assign_sequences, tokenize_and_split
from hazecast.llm.quality_rules import assess_quality
from hazecast.llm.substring_dedup import remove_repeated_words
from hazecast.llm.suffix_dedup import remove_repeated_bytes
from hazecast.llm.tokenization import WordEncoder
from hazecast.llm.toxicity import fit_toxicity_model
from hazecast.runtime import tune

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
ANCHOR_SPACING = 50

# Rows are whole documents, so Spark's default Arrow batch size would use far more memory than the kernels do.
SPARK_TUNING_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tune(spark, SPARK_TUNING_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordEncoder:
    """Load the production tokenizer from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return WordEncoder(spark, os.path.join(directory, TOKENIZER_FILE))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents. Return per-document line counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = apply_bitmaps(
        docs, build_keep_bitmaps(docs), carry=("n_lines", "n_dropped")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, with the best match and its containment score."""
    best_match = get("matches", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        best_match["license"].alias("best_license"),
        coalesce(best_match["containment"], lit(0.0)).alias("containment"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings. Return per-document removal counts and a hash of the remaining text."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return (
        select_unique_texts(docs)
        .withColumn("toxicity", model.assess(col("text")))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "toxicity.score",
            (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
            size("toxicity.passages").cast("long").alias("n_passages"),
        )
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences. Return per-document word counts and a hash of the remaining text."""
    deduped = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match ten-word windows in the `benchmark` table, and summarize matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that pairwise similarity can be estimated without the texts."""
    texts = select_unique_texts(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = fit_language_model(docs.filter(~is_held_out))
    return (
        select_unique_texts(docs)
        .withColumn("nearest", model.identify(col("text")))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            col("nearest.lang").alias("lang_pred"),
            "nearest.score",
            "nearest.rejected",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return each chunk's position and a checksum of its token ids."""
    chunks = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        load_word_encoder(spark, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return assign_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filters."""
    base_rules = lit(["too_short", "repeated_words"])
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("violations", base_rules).alias("base_failed"),
        *("kept", "repeat_chars", "longest_repeat"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM format and part lengths, with hashes of the transformed and restored texts."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_chars").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id in the `embeddings` table, mine the top five positives and three hard negatives for each."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % ANCHOR_SPACING == 0
    )


JOBS = (
    repeated_lines,
    near_duplicates,
    license_statements,
    repeated_bytes,
    toxicity_scores,
    repeated_words,
    benchmark_overlap,
    document_fingerprints,
    document_languages,
    packed_pieces,
    quality_verdicts,
    infilling_examples,
    hard_negatives,
)
