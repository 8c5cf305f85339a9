from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import packing_plan
from hazecast.llm.packing import (
    TOKEN_DTYPE,
    assemble_sequences,
    assign_sequences,
    tokenize_and_split,
)
from hazecast.llm.tokenization import TextEncoder, WordEncoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import collect_sorted_rows

SPECIAL_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\u00a0\u0301aAİΣß1.,!'",
    "'s",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\U0001f600",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(SPECIAL_FRAGMENTS) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def word_encoder(spark, tokenizer_dir):
    return WordEncoder(spark, f"{tokenizer_dir}/word_bpe_49k.json")


def count_pieces(patterns):
    counts = Counter()
    for pattern in patterns:
        for length in pattern.lengths:
            counts[length] += pattern.repeats
    return counts


def test_integer_partitions_sum_to_window_size():
    assert list(packing_plan.integer_partitions(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("shape", [(30, 8), (8, 30), (20, 20)])
def test_nnls_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=shape)
    target = rng.normal(size=shape[0])
    solution = packing_plan.non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-7
    np.testing.assert_allclose(gradient * solution, 0, atol=1e-7)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 9) | st.integers(1, 10**12)),
    st.sampled_from([7, 16, 256]),
)
def test_plan_preserves_length_histogram(histogram, cells):
    patterns = packing_plan.plan_sequences(histogram, 50, cells=cells)
    assert count_pieces(patterns) == histogram
    assert all(
        sum(pattern.lengths) == 50 - pattern.free <= 50 and pattern.repeats > 0
        for pattern in patterns
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_small_plan_is_within_one_sequence_of_optimal(lengths):
    def count_sequences(ordered_lengths: tuple[int, ...]) -> int:
        count, remaining = 0, 0
        for length in ordered_lengths:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 20 - length)
            )
        return count

    optimal = min(map(count_sequences, permutations(lengths)))
    assert (
        optimal
        <= sum(
            pattern.repeats
            for pattern in packing_plan.plan_sequences(Counter(lengths), 20)
        )
        <= optimal + 1
    )


def test_nnls_finds_perfect_packing_where_greedy_fails():
    patterns = packing_plan.plan_sequences(
        {51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100, depth=4
    )
    assert sorted(patterns) == [(0, (27, 27, 23, 23), 3000), (0, (51, 26, 23), 6000)]


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    for per_word_ids, full_text_ids in zip(
        word_encoder.encode(pa.array(texts)),
        TextEncoder.encode(word_encoder, pa.array(texts)),
    ):
        np.testing.assert_array_equal(per_word_ids, full_text_ids)


def test_word_encoder_rejects_whitespace_sensitive_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="depend on white space"):
        WordEncoder(spark, f"{tokenizer_dir}/byte_bpe_50k.json")


@pytest.mark.parametrize(
    ("kind", "file"),
    [(WordEncoder, "word_bpe_49k.json"), (TextEncoder, "byte_bpe_50k.json")],
)
def test_edge_case_rows_round_trip_through_packing(
    spark, odd_docs, tokenizer_dir, kind, file
):
    pieces = tokenize_and_split(
        odd_docs, kind(spark, f"{tokenizer_dir}/{file}"), end_id=1, window=300
    )
    unpacked = defaultdict(dict)
    for sequence in assemble_sequences(
        assign_sequences(pieces, window=300), pad_id=9, window=300
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            unpacked[piece.doc_id][piece.start] = ids[offset : offset + piece.length]
            offset += piece.length
        assert ids[offset:] == [9] * (300 - offset) * (offset.bit_count() > 1)

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{file}")
    assert {
        doc_id: [token_id for start in sorted(parts) for token_id in parts[start]]
        for doc_id, parts in unpacked.items()
    } == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_assembly_skips_padding_for_power_of_two_length_and_handles_empty_input(spark):
    assigned_df = spark.range(3, 6).selectExpr(
        *(
            "id as sequence_id",
            "0L as offset",
            "id as length",
            "id as doc_id",
            "0L as start",
        ),
        f"binary(repeat('x', int(id) * {TOKEN_DTYPE.itemsize})) as ids",
    )
    lengths = {
        row.sequence_id: len(row.ids) // TOKEN_DTYPE.itemsize
        for row in assemble_sequences(assigned_df).collect()
    }
    assert lengths == {3: 2048, 4: 4, 5: 2048}
    assert assemble_sequences(assigned_df.limit(0)).isEmpty()


def test_assignment_of_equal_length_pieces_is_independent_of_partitioning(
    spark, word_encoder
):
    pieces = tokenize_and_split(
        documents(
            spark, {doc_id: make_random_text(doc_id % 3, 20) for doc_id in range(500)}
        ),
        word_encoder,
        end_id=1,
    )
    single_partition, multi_partition = (
        collect_sorted_rows(
            assign_sequences(pieces.repartition(n)), "sequence_id", "offset", "doc_id"
        )
        for n in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len({assignment[:2] for assignment in single_partition}) == 500
    )
