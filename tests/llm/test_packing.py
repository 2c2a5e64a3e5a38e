import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_packing,
    pack_documents,
    pack_pieces,
)
from funnelmart.llm.queries import TOKENIZER
from funnelmart.llm.tokens import tokenize_into_pieces
from tests.comparing import rows
from tests.llm.corpora import distinct, make_documents_df, with_edge_case_rows
from tests.samples import make_df


def _tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *"  \n\n\t\r\x1c\x85  　é×ấ😀.!'<1",
        "it",
        "'s",
        "'ll",
        "Word",
        "<|endoftext|>",
        "\x00",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(1500)
    ]
    records = with_edge_case_rows(
        [*texts, *(" a" * count for count in (63, 64, 127, 128))]
    )
    pieces_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(_tokenizer_path(name))
    for doc_id, *piece in rows(
        tokenize_into_pieces(
            make_documents_df(spark, records), _tokenizer_path(name), max_tokens=64
        )
    ):
        pieces_by_doc[doc_id].append(tuple(piece))
    assert pieces_by_doc.keys() == distinct(records).keys()
    for doc_id, content in distinct(records).items():
        token_ids = np.array(
            [*tokenizer.encode(content or "", add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        spans = [(max(end - 64, 0), end) for end in end_offsets]
        assert pieces_by_doc[doc_id] == [
            (n, start, stop - start, token_ids[start:stop].tobytes())
            for n, (start, stop) in enumerate(spans)
        ], repr(content)


def test_sequences_are_contiguous_and_nearly_full_across_shards(spark):
    lengths = [random.Random(n).randint(1, 100) for n in range(3000)]
    pieces_df = make_df(
        spark,
        doc_id=range(3000),
        piece=[0] * 3000,
        length=lengths,
        offset=["stale"] * 3000,
    )
    pieces_df = pieces_df.withColumn("piece", pieces_df.piece.cast("int"))
    packed_rows = rows(
        pack_pieces(pieces_df, 100, shard_pieces=1000),
        "sequence_id",
        "offset",
        "length",
        "doc_id",
    )
    sequence_lengths = {}
    for sequence_id, offset, length, _ in packed_rows:
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert sorted(row[3] for row in packed_rows) == list(range(3000))
    assert max(sequence_lengths.values()) <= 100 and sum(lengths) > 0.97 * 100 * len(
        sequence_lengths
    )
    with pytest.raises(ValueError, match="between 1 and 50"):
        pack_pieces(pieces_df, 50)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [(n, " word" * n or None) for n in range(30)]),
        _tokenizer_path(),
        max_tokens=16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert (
        pack_documents(make_documents_df(spark, []), _tokenizer_path()).collect() == []
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 50
    bins = best_fit_decreasing(lengths, 10)
    assert len(bins) == 117 and len(improve_packing(bins, lengths, 10)) == 100


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_adds_bins(lengths):
    bins = improve_packing([[item] for item in range(len(lengths))], lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert all(0 < load <= 30 for load in loads) and (
        len(loads) < 2 or loads[0] + loads[1] > 30
    )


def _min_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin's load) for each item subset."""
    dp = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        prev_states = (
            (*dp[mask ^ 1 << item], size)
            for item, size in enumerate(lengths)
            if mask >> item & 1
        )
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return dp[-1][0]


def test_small_packings_are_usually_optimal_and_use_at_most_one_extra_bin():
    excess_bins, best_fit_excess_bins = [], []
    for seed in range(300):
        lengths = random.Random(seed).choices(range(20, 50), k=11)
        bins = best_fit_decreasing(lengths, 100)
        optimal_count = _min_bin_count(lengths, 100)
        best_fit_excess_bins.append(len(bins) - optimal_count)
        excess_bins.append(len(improve_packing(bins, lengths, 100)) - optimal_count)
    assert (
        set(excess_bins) <= {0, 1}
        and sum(excess_bins) <= 15
        and 3 * sum(excess_bins) < sum(best_fit_excess_bins)
    )
