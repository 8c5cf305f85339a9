"""Detect licence statements anywhere in a text, using only built-in Spark functions.

Overlapping windows of a text get MinHash signatures, whose LSH bands are joined against a template index. Collisions
only mark blocks of the text as candidates for a template, so each candidate block is read once however many bands and
windows collide. A sliding window over its shingles then gives the exact containment of every span of the template's
length. The cost is therefore linear in both the text and the template.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazecast.llm.corpus import select_unique_texts
from hazecast.llm.license_templates import TEMPLATES
from hazecast.llm.staging import stage
from hazecast.runtime import create_small_df

# The templates' bands and shingles are broadcast, at about a hundred bytes per character.
MAX_TEMPLATE_CHARACTERS = 1_000_000


class WindowScale(NamedTuple):
    """The window `width` and `stride`, in shingles, for templates of at least `shortest` shingles."""

    shortest: int
    width: int
    stride: int


@dataclass(frozen=True)
class ScanConfig:
    """Match thresholds and LSH recall settings.

    A template matches a text span of the same length if the span contains all of its required shingles and at least
    the fraction `min_containment` of its distinct shingles, each `shingle_words` words long. A template uses the last
    of the `scales` that it is long enough for: narrow windows find short notices, and wide ones prevent common phrases
    from making long templates candidates.
    """

    shingle_words: int = 2
    min_containment: float = 0.8
    scales: tuple[WindowScale, ...] = (
        WindowScale(shortest=2, width=2, stride=1),
        WindowScale(shortest=64, width=8, stride=4),
    )
    rows_per_band: int = 3
    miss_rate: float = 1e-4

    def bands(self, scale: WindowScale) -> int:
        """Return the number of LSH bands needed to miss a match with substituted words at a rate of at most `miss_rate`.

        A match is missing few shingles, spread over the disjoint windows within it. Templates are indexed at every
        offset, so the window missing the fewest has a known minimum Jaccard similarity to some template window.
        """

        def jaccard_lower_bound(n_shingles: int) -> float:
            n_windows = (n_shingles - scale.stride + 1) // scale.width
            n_missing = (
                math.floor((1 - self.min_containment) * n_shingles + 1e-9) // n_windows
                if n_windows
                else scale.width
            )
            return (scale.width - n_missing) / (scale.width + n_missing)

        min_jaccard = min(
            map(
                jaccard_lower_bound,
                range(scale.shortest, scale.shortest + 10 * scale.width),
            )
        )
        if min_jaccard <= 0:
            raise ValueError(
                f"No number of bands makes {scale} sure to find a containment of {self.min_containment}."
            )
        return (
            1
            if min_jaccard == 1
            else math.ceil(
                math.log(self.miss_rate)
                / math.log1p(-(min_jaccard**self.rows_per_band))
            )
        )


def _words(text: Column | str) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle_at(words: Column, position: Column, config: ScanConfig) -> Column:
    return xxhash64(
        *(get(words, position + offset) for offset in range(config.shingle_words))
    )


def _shingles(words: Column, config: ScanConfig) -> Column:
    """Return the shingle hashes of `words` in order, or null if there are too few words for one shingle."""
    last_start = size(words) - config.shingle_words
    return transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda i: _shingle_at(words, i, config),
    )


def _lsh_buckets(
    df: DataFrame, config: ScanConfig, scale: WindowScale, stride: int
) -> DataFrame:
    """Return one row per window of `words` and LSH band, with the window's start `position` and the `bucket`."""
    words = col("words")
    position = col("position")
    last_start = size(words) - config.shingle_words - scale.width + 1
    windows = df.withColumn(
        "position",
        explode(when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))),
    )
    shingles = {
        f"shingle_{index}": _shingle_at(words, position + index, config)
        for index in range(scale.width)
    }
    bands = windows.withColumns(shingles).withColumn(
        "band", explode(lit(list(range(config.bands(scale)))))
    )
    seeds = [
        col("band") * config.rows_per_band + row for row in range(config.rows_per_band)
    ]
    minhashes = (
        least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in shingles))
        for seed in seeds
    )
    return bands.select(*df.columns, "position", xxhash64(*minhashes).alias("bucket"))


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], config: ScanConfig
) -> DataFrame:
    """Return one row per `template`: `license`, `words`, `length` in shingles, and `wanted` and `required` shingles.

    `wanted` holds all distinct shingles of the template, and `required` those of its phrases in braces.
    """
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in license_texts) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "These templates are too many or too long to broadcast; scan for them in several calls."
        )
    records = (
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(license_texts)
    )
    template_df = create_small_df(
        spark, records, "template int, license string, text string"
    ).withColumns(
        {
            "words": _words("text"),
            "phrases": transform(
                regexp_extract_all("text", lit(r"\{([^}]*)\}")), _words
            ),
        }
    )
    min_words = config.scales[0].shortest + config.shingle_words - 1
    if too_short := template_df.filter(size("words") < min_words).first():
        raise ValueError(
            f"The template '{too_short.text}' has fewer than {min_words} words."
        )
    required = flatten(
        array_compact(transform("phrases", lambda phrase: _shingles(phrase, config)))
    )
    return template_df.select(
        *("template", "license", "words"),
        (size("words") - config.shingle_words + 1).alias("length"),
        array_distinct(_shingles(col("words"), config)).alias("wanted"),
        array_distinct(required).alias("required"),
    )


def _find_candidate_blocks(
    texts: DataFrame, templates: DataFrame, config: ScanConfig
) -> DataFrame:
    """For each document with LSH collisions, return the `blocks` a match could overlap, deduplicated per template."""
    hits = []
    tokenized = texts.select("doc_id", _words("text").alias("words"))
    for scale, length_limit in zip(
        config.scales, [*(s.shortest for s in config.scales[1:]), math.inf]
    ):
        scale_templates = templates.filter(
            col("length").between(scale.shortest, length_limit - 1)
        )
        index = (
            _lsh_buckets(scale_templates, config, scale, stride=1)
            .select("bucket", "template", "length")
            .distinct()
        )
        collisions = _lsh_buckets(tokenized, config, scale, scale.stride).join(
            broadcast(index), "bucket"
        )
        hits.append(
            collisions.selectExpr(
                "doc_id", "template", "length", "int(position div length) as block"
            )
        )
    neighbours = expr("explode(sequence(greatest(block - 1, 0), block + 1))")
    candidates = reduce(DataFrame.union, hits).withColumn("block", neighbours)
    block = expr("struct(template, length, block * length as first)")
    return (
        candidates.distinct().groupBy("doc_id").agg(collect_list(block).alias("blocks"))
    )


def _find_matching_shingles(
    candidates: DataFrame, templates: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return each `shingle` of a candidate block that also occurs in its template, with its `position` in the text."""

    def with_words(block: Column) -> Column:
        return block.withField(
            "words",
            F.slice(
                "words", block["first"] + 1, block["length"] + config.shingle_words - 1
            ),
        )

    blocks = candidates.withColumn("words", _words("text")).select(
        "doc_id", inline(transform("blocks", with_words))
    )
    shingles = blocks.select(
        "*", posexplode(_shingles(col("words"), config)).alias("offset", "shingle")
    )
    flagged = transform(
        "wanted",
        lambda shingle: struct(
            shingle, array_contains("required", shingle).cast("int")
        ),
    )
    template_shingles = templates.select(
        "template", inline(flagged).alias("shingle", "is_required")
    )
    matched = shingles.join(broadcast(template_shingles), ["template", "shingle"])
    return matched.selectExpr(
        "doc_id",
        "template",
        "length",
        "shingle",
        "is_required",
        "first + offset as position",
    )


def _find_best_matches(
    matched_shingles: DataFrame, templates: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return the `match` with the highest containment per document and template, if it meets the threshold.

    Distinct shingles in a sliding window are counted with a running sum: an occurrence adds 1 when it becomes the first
    of its shingle in the window, and subtracts 1 when it leaves. The best window can be assumed to start at an
    occurrence, so the count is read just before each one leaves.
    """
    keys = ("doc_id", "template")
    prev_position = lag("position").over(
        Window.partitionBy(*keys, "shingle").orderBy("position")
    )
    entry_position = greatest(prev_position, col("position") - col("length")) + 1
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("start", desc("change"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matched_shingles.repartition(*keys)
        .withColumn("enters", entry_position)
        .selectExpr("*", "stack(2, enters, 1, position, -1) as (start, change)")
        .select(
            *(*keys, "start", "change"),
            F.sum("change").over(preceding).cast("int").alias("n_shingles"),
            F.sum(col("change") * col("is_required"))
            .over(preceding)
            .alias("n_required"),
            (F.max("position").over(preceding) + config.shingle_words).alias("end"),
        )
        .filter("change = -1")
    )
    sizes = templates.selectExpr(
        "template",
        "license",
        "size(wanted) as n_wanted",
        "size(required) as n_required",
    )
    scored = spans.join(broadcast(sizes), ["template", "n_required"]).withColumns(
        {
            "containment": expr("n_shingles / n_wanted"),
            "evidence": expr("n_shingles - (n_wanted - n_shingles)"),
        }
    )
    match = struct("evidence", "containment", "n_shingles", "license", "start", "end")
    best = max_by(match, struct("evidence", "end", -col("start")))
    return (
        scored.filter(col("containment") >= config.min_containment)
        .groupBy(*keys)
        .agg(best.alias("match"))
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a stronger one, then keep the best match per licence.

    Related licences share much of their wording, so one passage can match several of them.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["evidence"] > match["evidence"])

    ranked = sort_array(
        F.filter(
            matches,
            lambda match: ~exists(matches, lambda other: suppresses(other, match)),
        ),
        False,
    )
    return F.filter(
        ranked,
        lambda match, index: array_position(ranked["license"], match["license"])
        == index + 1,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per document: `doc_id`, the sorted names of its `licenses`, and their `matches`, best first.

    `templates` maps each licence to its template texts, with required phrases such as name and version in braces.
    Words are lowercased runs of letters and digits, so punctuation and line breaks are ignored.

    Each licence is reported with its best match: `containment`, the number of matched shingles `n_shingles`, the word
    offsets `start` and `end` (exclusive), and `evidence`, the matched minus the missing shingles. Where matches
    overlap, the one with more evidence is kept, so a template takes precedence over a shorter one that it contains.
    Ties go to the last match.

    A text that is null, empty or shorter than a window has no licences. See `corpus` for other edge cases.
    """
    texts = select_unique_texts(docs)
    template_df = _build_template_table(docs.sparkSession, templates, config)
    candidates = texts.join(
        stage(_find_candidate_blocks(texts, template_df, config)).hint("shuffle_hash"),
        "doc_id",
    )
    best = _find_best_matches(
        _find_matching_shingles(candidates, template_df, config), template_df, config
    ).drop("template")
    all_docs = best.unionByName(texts.select("doc_id"), allowMissingColumns=True)
    doc_matches = all_docs.groupBy("doc_id").agg(
        _suppress_overlapping_matches(collect_list("match")).alias("matches")
    )
    return doc_matches.select(
        "doc_id", sort_array("matches.license").alias("licenses"), "matches"
    )
