"""Test data builders and single-machine reference implementations for the corpus operators.

All texts in these tests are synthetic.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMNS = (
    "bytes count first grade key label lead length others partition place position record row "
    "score shard size start text_hash words"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None], lang="en") -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)])


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang) tuples."""
    records = [
        (doc_id, text, lang, "web", len(text or "")) for doc_id, text, lang in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], F.lit("other"))
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return spark.createDataFrame(
        records, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(
    matrix: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return each query's top k as (query_id, rank, vec_id, score). IDs are matrix row indices."""
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        results += [
            (query_id, rank, i, scores[i].item())
            for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return results


def brute_force_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    doc_offsets = [range(len(data) - length + 1) for data in encoded]
    ngram_counts = Counter(
        data[i : i + length]
        for data, offsets in zip(encoded, doc_offsets)
        for i in offsets
    )
    spans = []
    for data, offsets in zip(encoded, doc_offsets):
        mask = np.zeros(len(data), bool)
        for i in offsets:
            mask[i : i + length] |= ngram_counts[data[i : i + length]] > 1
        runs = (
            list(run)
            for is_repeated, run in groupby(range(len(data)), mask.__getitem__)
            if is_repeated
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_clusters(
    texts: list[str | None], width: int = 5, threshold_pct: int = 75
) -> list:
    shingle_sets = [shingle_set(text, width) for text in texts]
    labels = np.arange(len(shingle_sets))
    for edge in brute_force_similar_pairs(shingle_sets, threshold_pct):
        min_label, max_label = sorted(labels[list(edge)])
        labels[labels == max_label] = min_label
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), labels.tolist()))
