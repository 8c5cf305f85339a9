"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split at two code point offsets into prefix, middle and suffix, and the middle is moved to the end. Texts
stay UTF-8 encoded throughout: an index of their multibyte characters converts the split points to byte offsets. All
random values are derived from a hash of the seed and the document id, so output is deterministic across task retries
and reruns. The transformation needs no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from hazecast.llm.arrays import flat_bytes, counts_to_offsets
from hazecast.llm.batches import map_chunks
from hazecast.llm.corpus import select_unique_texts

PARTS = ("prefix", "middle", "suffix")
# Part order for each FIM format. The "plain" format leaves the text unchanged and is not listed.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

# Minimum lead byte of a two-, three- and four-byte UTF-8 character.
_LEAD_BYTES = (0xC0, 0xE0, 0xF0)
_RANDOM_HEX_DIGITS = 8


class CodePointIndex:
    """Converts between code point offsets and byte offsets in valid UTF-8.

    Stores the position of each multibyte character and the number of continuation bytes before it. The two offsets
    differ by a constant between consecutive multibyte characters, so ASCII text needs no entries.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= _LEAD_BYTES[0])
        self._excess = counts_to_offsets(
            np.searchsorted(_LEAD_BYTES, data[self._bytes], side="right")
        )
        self._points = self._bytes - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._bytes)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return char_offsets + self._excess[np.searchsorted(self._points, char_offsets)]

    def to_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets on character boundaries to code point offsets. Inverse of `to_bytes`."""
        return byte_offsets - self._excess[np.searchsorted(self._bytes, byte_offsets)]


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the documents are transformed, and `spm_percent` of those use the suffix-first format.

    `prefix`, `middle` and `suffix` are the sentinel tokens that precede each part. `seed` controls the random splits.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = list(self.sentinels.values())
        has_substring = any(a in b for a, b in permutations(tokens, 2))
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(tokens, tokens)
            for n in range(1, len(b))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "Sentinels that contain or overlap each other or themselves could not be found again."
            )

    @property
    def sentinels(self) -> dict[str, str]:
        return {part: getattr(self, part) for part in PARTS}


def _split_texts(batch: pa.RecordBatch) -> dict:
    """Split each text into prefix, middle and suffix at the offsets derived from its two random values."""
    data, offsets = flat_bytes(batch["text"])
    index = CodePointIndex(data)
    char_offsets = index.to_points(offsets)
    lengths = np.diff(char_offsets)
    splits = np.sort(
        [
            batch[column].to_numpy() % (lengths + 1)
            for column in ("one_cut", "other_cut")
        ],
        axis=0,
    )
    part_offsets = np.append(
        np.column_stack([offsets[:-1], *index.to_bytes(char_offsets[:-1] + splits)]),
        len(data),
    )
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_chars": lengths,
        "form": batch["form"],
        "prefix_chars": splits[0],
        "middle_chars": splits[1] - splits[0],
        **{
            name: parts.take(np.arange(i, len(parts), len(PARTS)))
            for i, name in enumerate(PARTS)
        },
    }


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM and return `doc_id`, `n_chars`, `form`, `prefix_chars`, `middle_chars` and the new `text` per document.

    Lengths are in code points, after invalid UTF-8 bytes are replaced with U+FFFD. Split points may coincide or fall at
    either end of the text, producing an empty part. Texts that are null, empty or contain a sentinel use the "plain"
    format, which has null part lengths. Very long texts get no special handling. See `corpus` for other edge cases.
    """
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    hex_chunks = (
        substring("digest", 1 + i * _RANDOM_HEX_DIGITS, _RANDOM_HEX_DIGITS)
        for i in range(4)
    )
    split_rand_a, split_rand_b, fim_rand, format_rand = (
        conv(chunk, 16, 10).cast("long") for chunk in hex_chunks
    )
    text = col("text")
    form = col("form")
    sentinels = config.sentinels
    is_plain = reduce(
        or_,
        map(text.contains, sentinels.values()),
        (text == "") | (fim_rand % 100 >= config.percent),
    )
    prepared_df = (
        select_unique_texts(docs)
        .select("doc_id", make_valid_utf8("text").alias("text"), digest.alias("digest"))
        .select(
            "doc_id",
            "text",
            split_rand_a.alias("one_cut"),
            split_rand_b.alias("other_cut"),
            when(is_plain, "plain")
            .when(format_rand % 100 < config.spm_percent, "spm")
            .otherwise("psm")
            .alias("form"),
        )
    )
    base_schema = (
        "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long"
    )
    parts_df = map_chunks(
        prepared_df,
        _split_texts,
        f"{base_schema}, prefix string, middle string, suffix string",
        "text",
    )

    fim_text = when(form == "plain", concat(*PARTS))
    for name, order in FIM_FORMATS.items():
        fim_text = fim_text.when(
            form == name,
            concat(*(concat(lit(sentinels[part]), part) for part in order)),
        )
    part_lengths = (
        when(form != "plain", col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return parts_df.select(
        "doc_id", "n_chars", "form", *part_lengths, fim_text.alias("text")
    )


def restore_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `text` and `form` columns produced by `fill_in_middle`."""
    restored = when(form == "plain", text)
    for name, order in FIM_FORMATS.items():
        tokens = [config.sentinels[part] for part in order]
        tails = [substring_index(text, token, -1) for token in tokens]
        parts = [
            *(
                substring_index(tail, next_token, 1)
                for tail, next_token in zip(tails, tokens[1:])
            ),
            tails[-1],
        ]
        restored = restored.when(
            form == name, concat(*(parts[order.index(part)] for part in PARTS))
        )
    return restored
