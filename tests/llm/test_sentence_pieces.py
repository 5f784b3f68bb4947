import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchform.llm import queries, sentence_pieces
from matchform.llm.piece_lattice import SCORE_UNIT, PieceModel
from matchform.llm.token_ids import tokenizer_file
from tests.llm.support import documents, generate_text, stored, with_conflicting_columns


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(queries.PIECE_MODEL))


def collect_n_best(spark, texts, model, n) -> list[list]:
    encoded_df = documents(spark, texts).select(
        sentence_pieces.encode(F.col("text"), model, n)
    )
    n_best_df = encoded_df.toDF("encoding").select(
        sentence_pieces.expand_segmentations(F.col("encoding"))
    )
    return [row[0] for row in n_best_df.collect()]


def write_unigram_model(
    path, scores: dict[str, float], byte_fallback: bool = True
) -> None:
    """Write a unigram model with synthetic scores in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    byte_pieces = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *byte_pieces,
        *(encode_piece(*item, 1) for item in scores.items()),
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    path.write_bytes(b"".join([*pieces, trainer_spec, normalizer_spec]))


def test_n_best_segmentations_match_brute_force(spark, model):
    vocab = {model.surfaces[i].as_py(): i for i in model.id_at_node if i >= 0}

    def enumerate_scores(suffix: bytes) -> np.ndarray:
        prefixes = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in vocab
        )
        scores = [
            model.scores[vocab[p]] + enumerate_scores(suffix[len(p) :])
            for p in prefixes
        ]
        return np.concatenate(scores) if suffix else np.zeros(1)

    texts = ["a", "the the the", "unrelated", "so  far off", "é a b c d e f"]
    for text, n_best in zip(texts, collect_n_best(spark, texts, model, 6)):
        expected = np.sort(enumerate_scores(f" {text}".encode()))[::-1][:6] * SCORE_UNIT
        assert [seg.score for seg in n_best] == expected.tolist()
        assert all(
            seg.score == model.scores[seg.ids].sum() * SCORE_UNIT for seg in n_best
        )
        assert len({tuple(seg.ids) for seg in n_best}) == len(n_best)


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    pieces = sorted(
        {*"▁abc", "▁a", "▁ab", "▁▁", "ab", "bc", "ca", "abc", "cab", "bb", "c▁a"}
    )
    scores = dict(zip(pieces, np.random.default_rng(1).uniform(-9, -2, len(pieces))))
    write_unigram_model(path := tmp_path / "unigram.model", scores)
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["abcab", "abc abb", "ca  bc", "abéc"]
    for text, n_best in zip(
        texts, collect_n_best(spark, texts, PieceModel.load(path), 4)
    ):
        assert [seg.ids for seg in n_best] == processor.nbest_encode_as_ids(text, 4)


def test_rejects_model_without_byte_fallback(tmp_path):
    write_unigram_model(
        path := tmp_path / "lossy.model", {"a": -1.5}, byte_fallback=False
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(path)


def test_segmentations_of_edge_case_texts_round_trip(spark, model):
    texts = [
        None,
        "",
        " ",
        "  a\t\n b ",
        "▁<s>\0",
        "日本語🙂𐍈",
        "x" * 20_000,
        *[generate_text(1, 200_000)] * 2,
    ]
    df = with_conflicting_columns(documents(spark, texts), "ids")
    encoded_df = df.withColumn(
        "encoding", sentence_pieces.encode(F.col("text"), model, 3)
    )
    exploded_df = encoded_df.select(
        "text", F.inline(sentence_pieces.expand_segmentations(F.col("encoding")))
    )
    actual = exploded_df.withColumn(
        "decoded", sentence_pieces.decode(F.col("ids"), model)
    ).toArrow()
    assert actual["decoded"].to_pylist() == actual["text"].fill_null("").to_pylist()
    assert (
        actual.select(["score", "ids"])[:2].to_pylist() == [{"score": 0, "ids": []}] * 2
    )
    assert actual["ids"][-3:] == actual["ids"][-6:-3]
    assert encoded_df.limit(0).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    ids = [(None,), ([1, 272, None, 99_999, -1, 2],), ([int(model.byte_ids[0xC3])],)]
    df = spark.createDataFrame(ids, "ids array<int>")
    actual = df.select(sentence_pieces.decode(F.col("ids"), model)).collect()
    assert actual == [("",), ("the",), ("�",)]


def test_query_output_round_trips_through_sentencepiece(spark, sample):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_MODEL))
    )
    texts = {row["doc_id"]: row["text"] for row in stored(sample, "documents")}
    actual = queries.best_segmentations(spark, sample).collect()
    assert {row.doc_id: processor.decode(row.ids) for row in actual} == texts
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in actual)
