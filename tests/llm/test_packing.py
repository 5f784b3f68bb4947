import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchform.llm import packing, queries
from matchform.llm.token_ids import TextEncoder, tokenizer_file
from tests.llm.support import (
    documents,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\x1c\x85\xa0 　'sà1.🙂", "  ", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def make_pieces(sizes) -> list[packing.Piece]:
    return [packing.Piece(i, size, 0, np.arange(size)) for i, size in enumerate(sizes)]


def count_window_tokens(windows) -> list[int]:
    return [sum(len(piece.ids) for piece in window) for window in windows]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimises_sum_of_squares(sizes):
    windows = packing.OpenWindows(12)
    levels = Counter()
    for piece in make_pieces(sizes):
        outcomes = {}
        for level in sorted({0, *levels}, reverse=True):
            if (filled := level + len(piece.ids)) <= 12:
                outcomes[level] = (
                    levels - Counter([level]) + Counter([filled] * (filled < 12))
                )
        best_level = min(
            outcomes, key=lambda level: sum(n**2 for n in outcomes[level].values())
        )
        assert windows.best_level(len(piece.ids)) == best_level
        assert bool(windows.place(piece)) == (best_level + len(piece.ids) == 12)
        levels = outcomes[best_level]


def test_packing_is_dense_and_top_up_fills_all_but_last_window():
    sizes = np.random.default_rng(1).integers(1, 61, 5_000).tolist()
    windows = list(packing.pack_stream(make_pieces(sizes), 100, top_up=False))
    assert sum(map(len, windows)) == len(sizes) and sum(sizes) > 0.99 * 100 * len(
        windows
    )
    n_full, remainder = divmod(sum(sizes), 100)
    assert count_window_tokens(packing.pack_stream(make_pieces(sizes), 100)) == [
        100
    ] * n_full + [remainder]


def test_flushes_window_when_max_open_is_reached():
    stream = iter(make_pieces([60] * 1_000))
    assert count_window_tokens(
        [next(packing.pack_stream(stream, 100, max_open=10))]
    ) == [100]
    assert len(list(stream)) == 990


def test_packing_preserves_tokens_of_edge_case_rows(spark, vocabulary):
    long_text = generate_text(1, 60_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "twice é"),
        (2, "twice é"),
        (None, "no id"),
        (3, long_text),
    ]
    df = with_conflicting_columns(
        table(spark, [(*row, None) for row in rows]), "ids", "offset"
    )
    packed = packing.pack_documents(df, vocabulary, end_id=1, capacity=64).collect()
    actual = Counter(
        (row.doc_id, row.start + pos, token)
        for row in packed
        for pos, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    tokenizer = Tokenizer.from_file(str(vocabulary))
    assert actual == Counter(
        (doc_id, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate([*tokenizer.encode(text or "").ids, 1])
    )
    assert packing.pack_documents(df.limit(0), vocabulary, end_id=1).collect() == []


def test_sequences_are_assembled_in_order_and_padded(spark, vocabulary):
    df = documents(spark, ["a b", "c"]).coalesce(1)
    packed_df = packing.pack_documents(df, vocabulary, end_id=1, capacity=8)
    (sequence,) = packing.assemble_sequences(packed_df, pad_id=9, capacity=8).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 275, 1, 66, 1, 9, 9, 9]
    assert (sequence.n_tokens, sequence.piece_offsets) == (5, [0, 3])


def test_query_packs_each_token_once_with_little_padding(spark, sample, vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    rows = stored(sample, "documents")
    ids = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in rows
    }
    actual = queries.packed_pieces(spark, sample).collect()
    doc_offsets = defaultdict(int)
    seq_lens = defaultdict(int)
    for row in sorted(actual):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        doc_offsets[row.doc_id] += row.length
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == seq_lens[row.sequence_id]
        seq_lens[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(seq_lens.values()) == 2048 and sum(
        seq_lens.values()
    ) > 0.99 * 2048 * len(seq_lens)
