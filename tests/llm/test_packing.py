"""Tests that sequence packing matches a reference best-fit implementation and preserves every token."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.errors import JobError
from lanecast.llm.packing import best_fit_decreasing, pack_sequences, packed_sequences
from lanecast.session import create_small_dataframe
from tests.llm.support import to_sorted_tuples, write_corpus

COSTS = {10: 13, 20: 22, 40: 48}


def make_lengths_df(spark, rows):
    records = (
        {"doc_id": doc_id, "n_tokens": size, "shard": "x", "total": "y"}
        for doc_id, size in rows
    )
    return create_small_dataframe(
        spark, records, "doc_id bigint, n_tokens int, shard string, total string"
    )


def test_selects_cheapest_sequence_length_then_shrinks_to_fit():
    assert best_fit_decreasing([25, 18, 15, 2], COSTS) == [
        (0, 40, 0),
        (1, 20, 0),
        (0, 40, 25),
        (1, 20, 18),
    ]
    assert best_fit_decreasing([11, 11, 11], COSTS) == [
        (0, 40, 0),
        (0, 40, 11),
        (0, 40, 22),
    ]
    assert best_fit_decreasing([11, 11, 9, 9], COSTS) == [
        (0, 20, 0),
        (1, 20, 0),
        (0, 20, 11),
        (1, 20, 11),
    ]
    # The second sequence starts at capacity 20 to hold both small pieces, but the last piece fits the first sequence better.
    assert best_fit_decreasing([33, 8, 7], COSTS) == [
        (0, 40, 0),
        (1, 10, 0),
        (0, 40, 33),
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    sizes=st.lists(st.integers(1, 40), max_size=30).map(
        lambda sizes: sorted(sizes, reverse=True)
    )
)
def test_assigns_each_piece_to_best_fitting_sequence(sizes):
    capacities, loads, placements = [], [], []

    def cost_per_token(length, remaining_sizes):
        gap = length % remaining_sizes[0]
        fill_ratio = sum(size for size in remaining_sizes if size <= gap) / max(
            sum(capacities) - sum(loads) + gap, 1
        )
        return COSTS[length] / min(
            length - gap + gap * min(fill_ratio, 1), sum(remaining_sizes)
        )

    for index, size in enumerate(sizes):
        free_space = [
            (length - load, sequence_id)
            for sequence_id, (length, load) in enumerate(zip(capacities, loads))
        ]
        _, sequence_id = min(
            (candidate for candidate in free_space if candidate[0] >= size),
            default=(None, len(loads)),
        )
        if sequence_id == len(loads):
            capacities.append(
                min(
                    (cost_per_token(length, sizes[index:]), length)
                    for length in COSTS
                    if length >= size
                )[1]
            )
            loads.append(0)
        placements.append((sequence_id, loads[sequence_id]))
        loads[sequence_id] += size
    final_capacities = [
        min(length for length in COSTS if length >= load) for load in loads
    ]
    assert best_fit_decreasing(sizes, COSTS) == [
        (sequence_id, final_capacities[sequence_id], offset)
        for sequence_id, offset in placements
    ]


def test_packs_every_token_exactly_once_with_high_utilisation(spark, many_partitions):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 24)) for doc_id in range(600)]
    rows += [
        (600, None),
        (601, 0),
        (602, -3),
        (603, 40),
        (604, 4001),
        (None, 9),
        (5, 33),
    ] + [(7, 11)] * 300
    pieces = pack_sequences(
        make_lengths_df(spark, rows), COSTS, shard_pieces=100
    ).collect()

    packed_tokens = Counter(
        (piece.doc_id, piece.token_start + i)
        for piece in pieces
        for i in range(piece.n_tokens)
    )
    assert packed_tokens == Counter(
        (doc_id, i) for doc_id, size in rows for i in range(size or 0)
    )
    assert {piece.doc_id for piece in pieces if piece.token_start} == {604}
    assert sorted(piece.doc_id for piece in pieces if piece.sequence_id is None) == [
        600,
        601,
        602,
    ]

    offsets_by_sequence = defaultdict(list)
    for piece in pieces:
        if piece.n_tokens:
            offsets_by_sequence[piece.sequence_id, piece.capacity] += range(
                piece.offset, piece.offset + piece.n_tokens
            )
    assert len(offsets_by_sequence) == len(
        {sequence_id for sequence_id, _ in offsets_by_sequence}
    )
    for (_, capacity), offsets in offsets_by_sequence.items():
        assert sorted(offsets) == list(range(len(offsets)))
        assert capacity == min(length for length in COSTS if length >= len(offsets))
    assert packed_tokens.total() > 0.88 * sum(
        capacity for _, capacity in offsets_by_sequence
    )
    assert len({piece.sequence_id % 11 for piece in pieces if piece.doc_id == 7}) == 11


def test_packing_is_independent_of_partitioning(spark):
    lengths_df = make_lengths_df(
        spark, [(doc_id, doc_id % 7 + 3) for doc_id in range(200)]
    )
    coalesced_rows, repartitioned_rows = (
        pack_sequences(df, COSTS, 50).collect()
        for df in (lengths_df.coalesce(1), lengths_df.repartition(5))
    )
    assert to_sorted_tuples(coalesced_rows) == to_sorted_tuples(repartitioned_rows)


def test_packs_documents_by_token_count(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "the road"), (2, None), (3, "the long road")]
    )
    expected = [(1, 0, 2, 0, 512, 3), (2, 0, 0, None, None, None), (3, 0, 3, 0, 512, 0)]
    assert to_sorted_tuples(packed_sequences(spark, data_dir).collect()) == expected


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark):
    assert pack_sequences(make_lengths_df(spark, [])).collect() == []
    with pytest.raises(JobError, match="sequence length"):
        pack_sequences(make_lengths_df(spark, []), {})
