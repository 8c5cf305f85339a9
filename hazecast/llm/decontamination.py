"""Finding passages of benchmark items in training documents by winnowing (Schleimer et al., 2003).

Every window of words is represented by the least hash of its k-grams. Neighbouring windows mostly share it, so few
fingerprints are kept, yet equal windows always have the same one: no shared span of a window's length is missed.
Fingerprints of documents and items are joined. Each hit is extended to a whole window, which is then looked up among
the items' windows by its words. So a phrase that many documents and many items share never pairs them all. Only
built-in functions are used.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hazecast.llm.corpus import (
    lower_ascii,
    run_boundaries,
    text_or_empty,
    select_unique_texts,
    exclude_documents,
)
from hazecast.llm.staging import stage
from hazecast.operators.joins import summarize_for_join

# Everything in ASCII but digits and, once those are in lower case, letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The sieve has at most 2**21 rows of 64 bits, however large the benchmark is.
_BITMAP_FILTER_BITS = 21


class _WinnowingScheme(NamedTuple):
    """One fingerprint for every `grams` consecutive k-grams of `k` words."""

    k: int
    grams: int


def _words() -> Column:
    return array_remove(split(lower_ascii(text_or_empty()), _SEPARATORS), "").alias(
        "words"
    )


def _gram_hashes(k: int) -> Column:
    """The hash of the `k` words from each word on; at the end of a text, of those that are left."""
    return transform(
        "words",
        lambda word, at: xxhash64(word, *(get("words", at + n) for n in range(1, k))),
    )


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _select_fingerprint(hashes: list[Column]) -> dict[str, Column]:
    """The least of `hashes` as `fingerprint`, and as `shift` the index of the last one that equals it."""
    least = _least(hashes)
    shift = coalesce(
        *(
            when(value == least, index)
            for index, value in reversed(list(enumerate(hashes)))
        )
    )
    return {"fingerprint": least, "shift": shift}


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The `words` of each item's distinct windows. A shorter item is one window."""
    items = benchmark.select("item_id", _words()).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).withColumn(
        "words", F.slice("words", "start", window)
    )
    return windows.drop("start").distinct()


def _choose_schemes(windows: DataFrame, k: int) -> list[_WinnowingScheme]:
    """For each k-gram length in use, the sparsest winnowing that still guarantees the shortest window it serves."""
    length = size("words")
    classes = windows.groupBy(F.least(length, lit(k)).alias("k")).agg(
        F.min(length).alias("shortest")
    )
    return sorted(
        _WinnowingScheme(row.k, row.shortest - row.k + 1) for row in classes.collect()
    ) or [_WinnowingScheme(k, 1)]


def _item_fingerprints(windows: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """Each `fingerprint` with the few ways in which it lies in a window: `shift` words into one of `length`."""
    hashed = windows.withColumn("hashes", _gram_hashes(scheme.k))
    chosen = hashed.withColumns(
        _select_fingerprint([get("hashes", index) for index in range(scheme.grams)])
    )
    return chosen.select(
        "fingerprint", "shift", size("words").alias("length")
    ).distinct()


def _winnow(documents: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """A row for each `fingerprint` of `words` and its `position`. Every document has at least its `opening` row."""
    start = col("start")
    last = greatest(size("words") - (scheme.k + scheme.grams - 1), lit(0))
    windows = documents.withColumn("hashes", _gram_hashes(scheme.k))
    windows = windows.withColumn("start", explode(sequence(lit(0), last))).withColumn(
        "opening", start == 0
    )
    leaving, *staying, entering = (
        get("hashes", start + index) for index in range(-1, scheme.grams)
    )
    if staying:
        windows = windows.filter(
            col("opening") | (entering <= _least(staying)) | (leaving < _least(staying))
        )
    chosen = windows.withColumns(_select_fingerprint([*staying, entering]))
    return chosen.select(
        "doc_id",
        "words",
        "opening",
        "fingerprint",
        (start + col("shift")).alias("position"),
    )


def _prefilter_fingerprints(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Drop most fingerprints that no item has before they are shuffled, by a broadcast bitmap of a bounded size."""
    row = shiftright("fingerprint", 6).bitwiseAND(2**_BITMAP_FILTER_BITS - 1)
    bit = expr("shiftleft(1L, int(fingerprint & 63))")
    sieve = index.groupBy(row.alias("row")).agg(bit_or(bit).alias("bits"))
    sifted = fingerprints.withColumn("row", row).join(broadcast(sieve), "row", "left")
    sifted = sifted.withColumn("passed", col("bits").bitwiseAND(bit) != 0)
    return sifted.filter(col("passed") | col("opening"))


def _extend_hits(
    documents: DataFrame, windows: DataFrame, scheme: _WinnowingScheme, window: int
) -> DataFrame:
    """Rows of `doc_id` and `n_words`; for a hit, with the `start` and the `words` of the window that it extends to."""
    index = _item_fingerprints(windows, scheme)
    context_start = greatest(col("position") - scheme.grams + 1, lit(0))
    seeds = _prefilter_fingerprints(_winnow(documents, scheme), index).select(
        "doc_id",
        size("words").alias("n_words"),
        # A row that only reports its document's length is spread by id, as many documents open alike.
        when(col("passed"), col("fingerprint"))
        .otherwise(col("doc_id"))
        .alias("fingerprint"),
        "position",
        when(
            col("passed"),
            F.slice("words", context_start + 1, scheme.grams - 1 + window),
        ).alias("context"),
    )
    start = col("position") - col("shift")
    words = when(
        start >= 0, F.slice("context", start - context_start + 1, col("length"))
    )
    hits = seeds.join(index.hint("shuffle_hash"), "fingerprint", "left")
    return hits.select("doc_id", "n_words", start.alias("start"), words.alias("words"))


def _compute_hits_and_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """The extended hits of all documents, and the items' windows that they are to be looked up in, both computed."""
    k = min(gram_words, window)
    documents = select_unique_texts(docs).select("doc_id", _words())
    windows = stage(_item_windows(benchmark, window))
    by_scheme = (
        _extend_hits(
            documents,
            windows.filter(F.least(size("words"), lit(k)) == scheme.k),
            scheme,
            window,
        )
        for scheme in _choose_schemes(windows, k)
    )
    return stage(reduce(DataFrame.union, by_scheme)), windows


def _matched_items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document with occurrences of windows, the sorted `item_ids` that hold them.

    The windows of a passage that many items share have the same list of items. Only its digest travels with the hits,
    and a document gets each list once, so no row is made for a pair of a document and an item.
    """
    listed = summarize_for_join(
        windows, "words", item_ids=sort_array(collect_set("item_id"))
    )
    named = listed.withColumn("list_id", unhex(sha2(to_json("item_ids"), 256)))
    quoted = (
        hits.join(named.select("words", "list_id"), "words")
        .select("doc_id", "list_id")
        .distinct()
    )
    lists = quoted.join(
        named.select("list_id", "item_ids").distinct(), "list_id"
    ).groupBy("doc_id")
    return lists.agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids")
    )


def _coverage(occurrences: DataFrame) -> DataFrame:
    """Per document with occurrences of windows: the `n_hit` words that they cover, and the maximal `spans` of those."""
    covered = collect_list(sequence("start", col("start") + size("words") - 1))
    hit = occurrences.groupBy("doc_id").agg(
        array_distinct(flatten(covered)).alias("hit")
    )
    spans = transform(
        F.filter("edges", lambda _, at: at % 2 == 0),
        lambda start, at: struct(
            start.alias("start"), get("edges", 2 * at + 1).alias("end")
        ),
    )
    with_edges = hit.withColumn("edges", run_boundaries(col("hit")))
    return with_edges.select(
        "doc_id", size("hit").cast("long").alias("n_hit"), spans.alias("spans")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram_words: int = 5
) -> DataFrame:
    """Where documents quote the items of `benchmark`, a table of `item_id` and `text`.

    Words are runs of anything but ASCII punctuation, white space and control characters, with A to Z in lower case.
    A window is `window` consecutive words of an item, or all words of a shorter one. A document's word is hit if it
    lies in an occurrence of a window. Returns for every document `doc_id`, `n_words`, `n_hit`, the maximal hit `spans`
    with `start` and exclusive `end` in words, and the sorted `item_ids` whose windows occur. `gram_words` is the k of
    the k-grams and does not affect the result.

    A null text has no words, here or in an item. Items that share an id count once, and an item without one hits
    words but is not listed. For other odd rows, see `corpus`. Items of fewer than `gram_words` words cost one more
    scan of the documents for each such length.
    """
    hits, windows = _compute_hits_and_windows(docs, benchmark, window, gram_words)
    occurrences = hits.join(windows, "words", "left_semi")
    return (
        hits.groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"))
        .join(_coverage(occurrences), "doc_id", "left")
        .join(_matched_items(hits, windows), "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .fillna({"n_hit": 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram_words: int = 5
) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    hits, windows = _compute_hits_and_windows(docs, benchmark, window, gram_words)
    return exclude_documents(
        docs, hits.join(windows, "words", "left_semi").select("doc_id").distinct()
    )
