"""Language identification by kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths
from 1 to `MAX_GRAM` (a blended spectrum presence kernel), normalised so that self-similarity is 1.
With the Nystrom approximation, the model only needs kernels against a few landmark texts:

    (Knm' Knm + ridge * Kmm) coefficients = Knm' Y

Y one-hot encodes the language, giving a one-vs-rest fit. Tasks sum the two matrix products over the
examples. Because the kernel is an inner product of binary features, the landmarks and their
coefficients reduce to one primal weight per language and landmark n-gram.

A text is represented as the set of its 64-bit n-gram hashes, and only those in the landmark
vocabulary carry weight. Fixed-size feature hashing would saturate on long or varied texts and
match every language.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.sampling import oversampling_rate, hash_uniform
from matchform.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

MAX_GRAM = 4

LETTER = r"\p{L}"
_HASH_FACTOR = np.uint64(0xD1342543DE82EF95)
_CHARACTERS_PER_STEP = 1 << 18
_TEXTS_PER_PRODUCT = 32
_EXAMPLES_PER_TASK = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with `weights` indexed by language and sorted `vocabulary` position."""

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely `lang` of the whole text and its `score` in [0, 1].

        The score is the top language's fraction of the positive regression outputs. Ties go to the
        language that sorts first. Returns `und` with score 0 if the text is null or has no letters,
        or if the model had no training examples.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return_type = "lang string, score double"
        return arrays.map_texts(
            F.make_valid_utf8(text), self._score, return_type, _TEXTS_PER_PRODUCT
        )

    def outputs(self, grams: np.ndarray) -> np.ndarray:
        """Return each language's regression output for a `gram_set`, scaled by sqrt(set size)."""
        indices = _vocabulary_indices(self.vocabulary, grams)
        return self.weights.take(indices, axis=1).sum(axis=1, dtype=np.float64)

    def _score(self, texts: pa.Array) -> pa.Array:
        # A text's normalisation factor is the same for all languages, so it cancels in the score.
        outputs = np.stack([self.outputs(grams) for grams in _gram_sets(texts)])
        positive = np.maximum(outputs, 0) + np.finfo(np.float32).tiny
        has_letter = np.asarray(
            pc.match_substring_regex(texts, LETTER).fill_null(False)
        )
        predicted = np.where(has_letter, outputs.argmax(axis=1), len(self.languages))
        score = np.where(has_letter, positive.max(axis=1) / positive.sum(axis=1), 0.0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(predicted), score], ["lang", "score"]
        )


class Landmarks:
    """An inverted index from each n-gram to the landmark texts that contain it."""

    def __init__(self, gram_sets: Sequence[np.ndarray]):
        all_grams = np.concatenate(gram_sets)
        self.sizes = np.array([len(grams) for grams in gram_sets])
        self.vocabulary, counts = np.unique(all_grams, return_counts=True)
        self._offsets = arrays.lengths_to_offsets(counts)
        landmark_ids = arrays.parent_indices(self.sizes).astype(
            np.min_scalar_type(len(gram_sets))
        )
        self._holders = landmark_ids[np.argsort(all_grams, kind="stable")]

    def __len__(self) -> int:
        return len(self.sizes)

    def kernel(self, gram_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return the normalised kernel, with a row per input set and a column per landmark."""
        return np.stack(
            [
                self._shared(grams) / np.sqrt(len(grams) * self.sizes)
                for grams in gram_sets
            ]
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Sum the normalised landmark coefficients into one weight per language and n-gram."""
        weights = np.empty((coefficients.shape[1], len(self.vocabulary)), np.float32)
        for row, scaled in zip(weights, coefficients.T / np.sqrt(self.sizes)):
            row[:] = np.add.reduceat(scaled[self._holders], self._offsets[:-1])
        return weights

    def _shared(self, grams: np.ndarray) -> np.ndarray:
        indices = _vocabulary_indices(self.vocabulary, grams)
        starts = self._offsets[indices]
        ends = self._offsets[indices + 1]
        return np.bincount(
            self._holders[arrays.concat_ranges(starts, ends - starts)],
            minlength=len(self),
        )


def fit_languages(
    documents: DataFrame,
    max_examples: int = 8_000,
    n_landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `max_examples` documents.

    Every language gets an equal quota of examples and landmarks, sampled by a hash of `doc_id`.
    Rows with a null language or no letters are skipped, and duplicate rows count separately. Only
    the landmark n-grams and one square matrix per task are collected to the driver.
    """
    labelled = documents.select(
        "doc_id", "lang", F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(n_landmarks + 1).collect()
    )
    if len(lang_counts) > min(n_landmarks, max_examples):
        raise ValueError("Every language needs at least one example and one landmark")
    with scratch_scope(documents.sparkSession):
        examples = materialize(_balanced_sample(labelled, lang_counts, max_examples))
        landmark_examples = examples.filter(
            F.col("place") * len(lang_counts) <= n_landmarks
        )
        grams = arrays.map_texts(
            F.col("text"), _serialize_gram_sets, "binary", _TEXTS_PER_PRODUCT
        )
        landmark_rows = sorted(landmark_examples.select("lang", grams).collect())
        languages = tuple(dict.fromkeys(language for language, _ in landmark_rows))
        if not languages:
            return LanguageModel(
                (), np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)
            )
        gram_sets = [
            np.frombuffer(serialized, np.uint64) for _, serialized in landmark_rows
        ]
        landmarks = Landmarks(gram_sets)
        n_tasks = -(-max_examples // _EXAMPLES_PER_TASK)
        gram_matrix, rhs = _normal_equations(
            examples.repartition(n_tasks), landmarks, languages
        )

    # Duplicate landmarks make the system singular; the jitter splits their coefficient evenly.
    lhs = (
        gram_matrix
        + ridge * landmarks.kernel(gram_sets)
        + 1e-8 * np.eye(len(landmarks))
    )
    weights = landmarks.fold(np.linalg.solve(lhs, rhs))
    return LanguageModel(languages, landmarks.vocabulary, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns, predicted from `text` alone."""
    prediction = model.predict(F.col("text"))
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def gram_set(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lowercased, space-padded text."""
    padded, parts = f" {text.lower()} ", []
    # Chunking keeps temporary arrays small. Chunks overlap so no n-gram is lost at a boundary.
    for start in range(0, len(padded), _CHARACTERS_PER_STEP):
        chunk = padded[start : start + _CHARACTERS_PER_STEP + MAX_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes_by_length = [np.ones(len(code_points) + 1, np.uint64)]
        for offset in range(MAX_GRAM):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] + code_points[offset:]) * _HASH_FACTOR
            )
        parts.append(_sorted_union(hashes_by_length[1:]))
    return parts[0] if len(parts) == 1 else _sorted_union(parts)


def _sorted_union(parts: Sequence[np.ndarray]) -> np.ndarray:
    grams = np.concatenate(parts)
    grams.sort()
    return grams[arrays.is_run_start(grams)]


def _gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(gram_set, texts.fill_null("").to_pylist())


def _serialize_gram_sets(texts: pa.Array) -> pa.Array:
    return pa.array([grams.tobytes() for grams in _gram_sets(texts)])


def _vocabulary_indices(vocabulary: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Return the indices of `grams` in the sorted `vocabulary`, skipping out-of-vocabulary ones."""
    indices = np.searchsorted(vocabulary, grams)
    return indices[vocabulary.take(indices, mode="clip") == grams]


def _balanced_sample(
    labelled: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to an equal quota of examples per language, with a 1-based rank in `place`."""
    quota = max_examples // max(len(lang_counts), 1)
    rates = F.map_from_arrays(
        F.lit(list(lang_counts)).cast("array<string>"),
        F.lit(
            [oversampling_rate(quota, n_docs) for n_docs in lang_counts.values()]
        ).cast("array<double>"),
    )
    sample_key = hash_uniform("doc_id")
    sampled = labelled.filter(
        (sample_key < rates[F.col("lang")]) & F.col("text").rlike(LETTER)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return sampled.select("lang", "text", rank.alias("place")).filter(
        F.col("place") <= quota
    )


def _normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute `Knm' Knm` and `Knm' Y` from per-partition partial sums."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in arrays.slice_texts(
                batch["text"], max_rows=_TEXTS_PER_PRODUCT
            ):
                kernels = landmarks.kernel(_gram_sets(batch["text"][row_slice]))
                one_hot = np.equal.outer(
                    np.asarray(batch["lang"][row_slice]), languages
                )
                total += kernels.T @ np.hstack([kernels, one_hot])
        yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_products, "sums binary").collect()
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
    return np.hsplit(total, [len(landmarks)])
