"""Score toxicity severity with ordinal regression on bag-of-words features.

The features are `log(1 + count)` for each vocabulary word, the log of the number of marker words
(which lets rare insults share a weight with common ones), and the text length. Spark selects the
vocabulary from the labelled examples with a likelihood-ratio test, so the training matrix has at
most `max_examples` rows and `max_terms + 2` columns, regardless of corpus size.
Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from matchform.llm.sampling import bounded_sample
from matchform.llm.words import word_hashes
from matchform.sources.scratch import materialize, scratch_scope

# Chi-squared critical value at the 1% significance level with one degree of freedom.
MIN_G_STATISTIC = 6.63

# A marker is a word found in at least this many examples, nearly all of them flagged.
MIN_MARKER_EXAMPLES = 4
MIN_MARKER_PRECISION = 0.9

# A flagged text starts at grade 1 and gains a grade for each marker count threshold it reaches.
MARKERS_FOR_NEXT_GRADE = (4, 9)

_TYPICAL_WORDS = 250
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

Grading = Callable[[SparseRows, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SeverityModel:
    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    is_marker: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of `severity` (expected grade), `grade` (median grade) and `p_toxic`
        (probability of a grade above 0). All three are 0 if the text is null or has no words.
        """
        return_type = "severity double, grade int, p_toxic double"
        return arrays.map_texts(F.make_valid_utf8(text), self._score, return_type)

    def _score(self, texts: pa.Array) -> pa.Array:
        words, offsets = _hash_words(texts)
        n_words = np.diff(offsets)
        features = _build_features(
            _term_counts(words, n_words, self.terms), self.is_marker, n_words
        )
        probs = grade_probabilities(features.times(self.weights), self.thresholds)
        median = self.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
        results = (
            probs @ self.grades,
            median.astype(np.int32),
            probs @ (self.grades > 0),
        )
        return pa.StructArray.from_arrays(
            [result * (n_words > 0) for result in results],
            ["severity", "grade", "p_toxic"],
        )


def grade_by_markers(counts: SparseRows, flags: np.ndarray) -> np.ndarray:
    """Derive grades 0 to 3 from binary toxicity labels.

    Unflagged examples get grade 0. Flagged examples are graded by their number of marker words.
    """
    n_markers = counts.times(_find_markers(counts, flags))
    return (flags > 0) * (1 + np.digitize(n_markers, MARKERS_FOR_NEXT_GRADE))


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    grading: Grading | None = None,
    max_examples: int = 20_000,
    max_terms: int = 1_024,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit a model on the texts of at most `max_examples` rows of `labels`, sampled by `doc_id`.

    `label_col` holds integer grades, where 0 is non-toxic. If it holds only binary flags, `grading`
    can refine them. Null labels, labels without a document and null texts are ignored. Texts are
    deduplicated, keeping the highest grade. With no examples, the model always predicts grade 0.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("grade")
    ).dropna()
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    words = arrays.map_texts(F.make_valid_utf8("text"), _word_lists, "array<long>")
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            documents.select("doc_id", "text")
            .dropna()
            .join(sampled_labels, "doc_id")
            .groupBy("text")
            .agg(F.max("grade").alias("grade"))
            .select(F.xxhash64("text").alias("order"), "grade", words.alias("words"))
        )
        terms = _select_informative_terms(examples, max_terms)
        counts, n_words, grades = _collect_counts(examples, terms)
    is_marker = _find_markers(counts, grades)
    if not len(grades):
        return SeverityModel(
            np.zeros(1, int), np.zeros(0), terms, is_marker, np.zeros(2)
        )
    levels, ranks = np.unique(
        grading(counts, grades) if grading else grades, return_inverse=True
    )
    weights, thresholds = fit_ordinal(
        _build_features(counts, is_marker, n_words), ranks, penalty
    )
    return SeverityModel(levels, thresholds, terms, is_marker, weights)


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score `text` and add or replace the `severity`, `grade` and `p_toxic` columns."""
    prediction = model.predict(F.col("text"))
    return documents.withColumns(
        {n: prediction[n] for n in ("severity", "grade", "p_toxic")}
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words, and each text's offsets into them."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    hashes, offsets = word_hashes(normalized, _IS_WORD_BYTE)
    return hashes.view(np.int64), offsets


def _word_lists(texts: pa.Array) -> pa.Array:
    return arrays.to_list_array(*_hash_words(texts))


def _term_counts(
    words: np.ndarray, n_words: np.ndarray, terms: np.ndarray
) -> SparseRows:
    columns = np.asarray(pc.index_in(words, pa.array(terms)).fill_null(-1))
    flat_indices = (arrays.parent_indices(n_words) * len(terms) + columns)[columns >= 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseRows(
        (len(n_words), len(terms)), *np.divmod(flat_indices, len(terms)), counts
    )


def _find_markers(counts: SparseRows, grades: np.ndarray) -> np.ndarray:
    presence = counts._replace(values=np.ones(len(counts.values)))
    n_docs, n_toxic = (
        presence.transposed_times(v) for v in (np.ones(len(grades)), grades > 0)
    )
    return (n_docs >= MIN_MARKER_EXAMPLES) & (n_toxic >= MIN_MARKER_PRECISION * n_docs)


def _build_features(
    counts: SparseRows, is_marker: np.ndarray, n_words: np.ndarray
) -> SparseRows:
    """Build log-scaled features from the term counts, marker count and text length.

    A single marker may be benign, so it contributes only through its own term weight.
    """
    n_rows, n_terms = counts.shape
    totals = [np.maximum(counts.times(is_marker), 1), (1 + n_words) / _TYPICAL_WORDS]
    return SparseRows(
        (n_rows, n_terms + len(totals)),
        np.concatenate([counts.rows, np.tile(np.arange(n_rows), len(totals))]),
        np.concatenate(
            [counts.columns, np.repeat(n_terms + np.arange(len(totals)), n_rows)]
        ),
        np.log(np.concatenate([1 + counts.values, *totals])),
    )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the words whose presence best predicts toxicity, using the G-test."""
    count_aggs = [
        F.count_if(F.col("grade") > 0).alias("toxic"),
        F.count("*").alias("all"),
    ]
    n_toxic, n_total = examples.agg(*count_aggs).first()

    def log_likelihood(toxic: Column, total: Column) -> Column:
        parts = (
            F.when(n > 0, n * F.log(F.try_divide(n, total)))
            for n in (toxic, total - toxic)
        )
        return sum(F.coalesce(part, F.lit(0.0)) for part in parts)

    g_statistic = 2 * (
        log_likelihood(F.col("toxic"), F.col("all"))
        + log_likelihood(n_toxic - F.col("toxic"), n_total - F.col("all"))
        - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    top_terms = (
        examples.select("grade", F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
        .filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _collect_counts(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect each example's term counts, word count and grade to the driver."""

    @F.arrow_udf("columns array<long>, counts array<long>")
    def count_terms(word_lists: pa.Array) -> pa.Array:
        words, offsets = arrays.flatten_lists(word_lists)
        matrix = _term_counts(words, np.diff(offsets), terms)
        row_offsets = np.searchsorted(matrix.rows, np.arange(len(offsets)))
        lists = [
            arrays.to_list_array(values, row_offsets)
            for values in (matrix.columns, matrix.values)
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "counts"])

    with_counts = examples.withColumns(
        {"found": count_terms("words"), "n_words": F.size("words")}
    )
    table = (
        with_counts.select("order", "grade", "n_words", "found.*")
        .toArrow()
        .sort_by("order")
    )
    columns, offsets = arrays.flatten_lists(table["columns"])
    rows = arrays.parent_indices(np.diff(offsets))
    values = arrays.flatten_lists(table["counts"])[0]
    counts = SparseRows((len(table), len(terms)), rows, columns, values)
    return counts, np.asarray(table["n_words"]), np.asarray(table["grade"])
