import base64
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from matchform.llm import language_id, queries
from tests.llm.support import (
    documents,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "aeiklmnstu", "bb": "abdeghnorsz", "cc": "авдеклмност"}
EXAMPLES = [
    (3 * seed + offset, generate_text(seed, 30, letters), lang)
    for seed in range(20)
    for offset, (lang, letters) in enumerate(ALPHABETS.items())
]


def kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    ngram_sets = [language_id.gram_set(text) for text in landmarks]
    return language_id.Landmarks(ngram_sets).kernel(map(language_id.gram_set, texts))


def brute_force_kernel(texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    sets = list(map(extract_ngrams, texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]
    )


def collect_predictions(df, model) -> list[tuple]:
    return (
        language_id.identify_languages(df, model).select("lang_pred", "score").collect()
    )


def test_kernel_counts_each_shared_ngram_once():
    texts = ["Banana", "bandana bandana", "é", ""]
    assert kernel(texts, texts) == pytest.approx(brute_force_kernel(texts))


def test_kernel_is_exact_for_large_ngram_sets():
    ideographs = "".join(map(chr, range(0x4E00, 0x5E00)))
    long_text = generate_text(1, 45_000, ideographs)
    texts = [
        long_text,
        long_text[200_000:],
        generate_text(2, 5_000, ideographs),
        "\0a\0\0🙂",
        "a",
    ]
    np.testing.assert_allclose(
        kernel(texts, texts), brute_force_kernel(texts), rtol=1e-12
    )


@pytest.mark.parametrize("kind", ["varied", "encoded block"])
def test_long_noisy_texts_are_classified_correctly_and_pass_language_filter(
    spark, kind
):
    # The foreign names and the attachment are synthetic test data.
    names = generate_text(7, 60_000, "αβγδεζηθικλμνξοπρστυφχψω0123456789")
    attachment = base64.b64encode(random.Random(7).randbytes(150_000)).decode()
    n_words, noise = (600_000, names) if kind == "varied" else (80_000, attachment)
    long_docs = [
        (100 + i, f"{generate_text(i, n_words, letters)} {noise}", None)
        for i, letters in enumerate(ALPHABETS.values())
    ]
    df = table(spark, EXAMPLES + long_docs)
    predictions = collect_predictions(
        df.filter("lang IS NULL"), language_id.fit_languages(df)
    )
    assert [lang for lang, _ in predictions] == list(ALPHABETS)
    assert corpus_pipeline.keep_known_languages(spark, df, "").count() == len(
        EXAMPLES + long_docs
    )


def test_matches_full_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    model = language_id.fit_languages(table(spark, EXAMPLES), ridge=0.3)
    unseen = [generate_text(99, 5, letters) for letters in ALPHABETS.values()]
    train = [text for _, text, _ in EXAMPLES]
    targets = np.equal.outer([lang for _, _, lang in EXAMPLES], model.languages)
    dual_coef = np.linalg.solve(
        kernel(train, train) + 0.3 * np.eye(len(train)), targets
    )
    ngram_sets = map(language_id.gram_set, unseen)
    outputs = np.stack(
        [model.outputs(ngrams) / np.sqrt(len(ngrams)) for ngrams in ngram_sets]
    )
    assert outputs == pytest.approx(kernel(unseen, train) @ dual_coef, abs=1e-5)


def test_handles_class_imbalance_with_few_landmarks(spark):
    majority = [
        (100 + seed, generate_text(seed, 30, ALPHABETS["aa"]), "aa")
        for seed in range(500)
    ]
    train_df = table(spark, EXAMPLES + majority)
    model = language_id.fit_languages(train_df, max_examples=45, n_landmarks=9)
    test_df = documents(
        spark, [generate_text(999, 30, letters) for letters in ALPHABETS.values()]
    )
    assert [lang for lang, _ in collect_predictions(test_df, model)] == list(ALPHABETS)
    refitted = language_id.fit_languages(
        train_df.repartition(7), max_examples=45, n_landmarks=9
    )
    np.testing.assert_allclose(refitted.weights, model.weights, atol=1e-6)
    with pytest.raises(ValueError, match="landmark"):
        language_id.fit_languages(train_df, n_landmarks=2)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (70, None, "xx"),
        (71, "123", "yy"),
        (None, "abc", None),
        *EXAMPLES[:2],
    ]
    model = language_id.fit_languages(
        with_conflicting_columns(table(spark, EXAMPLES + edge_cases))
    )
    assert model.languages == tuple(ALPHABETS)

    digit_prefixed = "1 " * 1_000_000 + generate_text(5, 50, ALPHABETS["cc"])
    texts = [None, "", "12 + ½ 🙂", digit_prefixed, digit_prefixed]
    df = with_conflicting_columns(documents(spark, texts, lang=None), "lang_pred")
    actual = collect_predictions(df, model)
    assert actual[:3] == [("und", 0.0)] * 3
    assert (
        actual[3] == actual[4]
        and actual[3].lang_pred == "cc"
        and 0.5 < actual[3].score <= 1
    )
    assert collect_predictions(df.limit(0), model) == []
    assert (
        collect_predictions(df, language_id.fit_languages(df.limit(0)))
        == [("und", 0.0)] * 5
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    rows = stored(sample, "documents")
    holdout = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked = [
        (r["doc_id"], r["text"], "xx" if r["doc_id"] in holdout else r["lang"])
        for r in rows
    ]
    table(spark, masked).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in actual if row.held_out} == set(holdout)
    assert (
        np.mean(
            [row.lang_pred == holdout[row.doc_id] for row in actual if row.held_out]
        )
        >= 0.97
    )
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
