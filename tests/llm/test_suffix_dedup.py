import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchform.llm import arrays, queries, suffix_dedup
from matchform.llm.suffix_sort import SortedStrings
from tests.llm.support import (
    documents,
    generate_text,
    brute_force_repeated_spans,
    stored,
    table,
    with_conflicting_columns,
)


def collect_repeated_spans(df, *args) -> list[list[tuple]]:
    rows = suffix_dedup.find_repeats(df, *args).select("doc_id", "repeats").collect()
    return [row.repeats for row in sorted(rows)]


def text_outside(data: bytes, spans: list[tuple]) -> str:
    bounds = [0, *(offset for span in spans for offset in span), len(data)]
    return "".join(
        data[a:b].decode(errors="ignore") for a, b in zip(bounds[::2], bounds[1::2])
    )


def generate_overlapping_texts(seed: int, length: int) -> list[str]:
    """Generate texts with overlapping and adjacent repeats of about `length` characters."""
    rng = random.Random(seed)
    source = (
        "".join(rng.choices("ab\0é", k=60 * length)) + "xyz" * length + "q" * 2 * length
    )

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 4))) for _ in range(40)
    ]


@given(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=20).map(bytes), max_size=40)
)
def test_multikey_quicksort_sorts_and_computes_lcp_array(strings):
    strings = [b"a", *strings]
    data, offsets = arrays.flatten_bytes(pa.array(strings))
    actual = SortedStrings.of(data, offsets[:-1], np.diff(offsets))
    expected = sorted(strings)
    assert [strings[i] for i in np.argsort(actual.rank)] == expected
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert actual.common.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(20, 40), (57, 10**6), (400, 1_000)]
)
def test_spans_match_brute_force_within_and_across_buckets(spark, length, bucket_bytes):
    texts = generate_overlapping_texts(length, length)
    expected = brute_force_repeated_spans(texts, length)
    assert sum(map(bool, expected)) > 10
    assert (
        collect_repeated_spans(documents(spark, texts), length, bucket_bytes)
        == expected
    )


def test_spans_match_brute_force_for_multiple_min_lengths(spark, many_partitions):
    rows = [
        *enumerate(generate_overlapping_texts(1, 57)),
        *[(40, generate_text(1, 30))] * 2,
        (41, None),
    ]
    min_lengths = {"long": 100, "short": 20, "middle": 57}
    df = table(spark, [(*row, None) for row in rows])
    actual = sorted(suffix_dedup.find_repeats_by_length(df, min_lengths, 500).collect())
    for name, min_length in min_lengths.items():
        expected = brute_force_repeated_spans([text for _, text in rows], min_length)
        assert [row[name] for row in actual] == expected


def test_matches_respect_min_length_and_document_boundaries(spark):
    at_min = generate_text(1, 99)[:400]
    below_min = generate_text(2, 99)[:399]
    split_text = generate_text(3, 200)[:600]
    texts = [f"A{at_min}B", f"CC{at_min}D", f"E{below_min}F", f"G{below_min}H"]
    texts += [split_text[:300], split_text[300:], split_text, "z" * 400, "y" * 401]
    actual = collect_repeated_spans(documents(spark, texts).coalesce(1))
    assert actual == [[(1, 401)], [(2, 402)], [], [], [], [], [], [], [(0, 401)]]


def test_finds_high_frequency_passage_across_buckets(spark, many_partitions):
    passages = [generate_text(0, 99)[:410], generate_text(1, 99)[:390], ""]
    texts = [
        generate_text(n, 40) + passages[n % 3] + generate_text(-n, 40, "vwxyz")
        for n in range(2, 150)
    ]
    assert collect_repeated_spans(
        documents(spark, texts), 400, 3_000
    ) == brute_force_repeated_spans(texts, 400)


def test_finds_repeats_at_end_of_long_texts(spark):
    long_text = generate_text(1, 400_000)
    passage = generate_text(2, 100, "vwxyz")
    actual = collect_repeated_spans(
        documents(spark, [f"{passage}.{long_text}!{passage}", "na " * 200_000])
    )
    end = 2 * len(passage) + len(long_text) + 2
    assert actual == [[(0, len(passage)), (end - len(passage), end)], [(0, 600_000)]]


def test_handles_edge_case_rows(spark):
    repeated = generate_text(1, 100)
    unique = generate_text(2, 100)
    rows = [
        (0, None),
        (1, ""),
        (2, repeated),
        (2, repeated),
        (2, unique),
        (None, f"<{repeated}>"),
    ]
    base_df = table(spark, [(*row, None) for row in rows])
    df = with_conflicting_columns(base_df, "repeats", "spans", "doc_key")
    repeats_df = suffix_dedup.find_repeats(df)
    assert repeats_df.columns == df.columns
    actual = repeats_df.select(
        "doc_id", suffix_dedup.remove_text_spans(F.col("text"), F.col("repeats"))
    )
    expected = [(0, None), (1, ""), (2, ""), (2, ""), (2, unique), (None, "<>")]
    assert sorted(map(tuple, actual.collect()), key=repr) == expected
    assert suffix_dedup.find_repeats(df.limit(0)).collect() == []


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    passage = generate_text(1, 100)
    repeats_df = suffix_dedup.find_repeats(
        documents(spark, [f"a¤{passage}éb", f"cä{passage}èd"])
    )
    cols = (F.col("text"), F.col("repeats"))
    actual = repeats_df.select(
        suffix_dedup.remove_text_spans(*cols), suffix_dedup.remove_byte_spans(*cols)
    ).collect()
    assert sorted(actual) == [("ab", b"a\xc2\xa9b"), ("cd", b"c\xc3\xa8d")]


def test_query_matches_brute_force(spark, sample):
    data_dir = os.path.join(os.path.dirname(sample), "sf0.001")
    rows, expected = stored(data_dir, "documents"), []
    texts = [row["text"] for row in rows]
    for row, spans, candidates in zip(
        rows, *(brute_force_repeated_spans(texts, n) for n in (400, 101))
    ):
        remaining = bytearray(raw := row["text"].encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        byte_fields = (
            len(raw) - len(remaining),
            len(spans),
            digest,
            text_outside(raw, spans),
        )
        passages = [
            (a, b) for a, b in candidates if b - a >= 400 or len(raw[a:b].split()) > 50
        ]
        passage_fields = sum(b - a for a, b in passages), text_outside(raw, passages)
        expected.append((row["doc_id"], len(raw), *byte_fields, *passage_fields))
    assert sorted(queries.repeated_bytes(spark, data_dir).collect()) == sorted(expected)


def test_query_returns_text_with_repeats_removed(spark, tmp_path):
    passage = generate_text(1, 99)[:400]
    below_min = generate_text(2, 99)[:399]
    texts = [f"A{passage}B", passage, f"E{below_min}F", f"G{below_min}H", None]
    texts += [f"a¤{passage}éb", f"cä{passage}èd"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    df = queries.repeated_bytes(spark, str(tmp_path))
    assert df.columns[:6] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert df.columns[6:] == ["n_passage_bytes", "text_without_passages"]
    rows = sorted(df.collect())
    assert [row.text for row in rows] == ["AB", "", texts[2], texts[3], "", "ab", "cd"]
    assert [row.n_bytes for row in rows] == [402, 400, 401, 401, 0, 406, 406]
    assert [row.n_removed for row in rows] == [400, 400, 0, 0, 0, 402, 402]
    assert rows[5].kept_sha256 == hashlib.sha256(b"a\xc2\xa9b").hexdigest()


def test_query_finds_passages_over_50_words_regardless_of_byte_length(spark, tmp_path):
    words_51 = generate_text(1, 51)
    words_50 = generate_text(2, 50)
    long_word = generate_text(3, 99).replace(" ", "")[:400]
    single_letter_words = " ".join(random.Random(4).choices("vwxyz", k=51))
    passages = [words_51, single_letter_words, words_50, long_word]
    texts = [f"{n}{passage}{n}" for n, passage in enumerate(passages * 2)]
    documents(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.repeated_bytes(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [0, 0, 0, 400] * 2 + [0]
    assert [row.n_passage_bytes for row in rows] == [len(words_51), 101, 0, 400] * 2 + [
        0
    ]
    expected = ["00", "11", texts[2], "33", "44", "55", texts[6], "77", ""]
    assert [row.text_without_passages for row in rows] == expected
