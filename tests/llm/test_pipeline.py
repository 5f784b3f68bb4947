from collections import Counter

import pytest

import corpus_pipeline
from matchform.sources.scratch import materialize
from tests.llm.support import documents, generate_text, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Truncate words to keep the 60-word passage under 400 bytes. The insults are synthetic.
PASSAGE = " ".join(word[:4] for word in generate_text(900, 60).split())
QUOTE = generate_text(901, 40)
INSULTS = " blorf snark blorf"


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)}
    clean |= {n: f"{generate_text(n, 150)} {QUOTE}" for n in (60, 61)} | {
        62: generate_text(62, 200_000)
    }
    toxic = {n: generate_text(n, 150) + INSULTS for n in range(100, 130)}
    without_letters = {200: None, 201: "", 202: "12 34"}
    duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    prefixes = {n: f"{generate_text(n, 100)}{n}" for n in (400, 401)}
    with_passage = {n: prefix + PASSAGE for n, prefix in prefixes.items()} | {
        402: PASSAGE
    }
    texts = clean | toxic | without_letters | duplicates | with_passage
    labels = [(n, 1, int(n in toxic)) for n in (*range(40), *range(100, 120))]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rows = [(n, text, "en" if n % 7 else None) for n, text in texts.items()]
    df = with_conflicting_columns(
        table(spark, [*rows, rows[5]]), "repeats", "component_id"
    )
    input_dtypes = df.dtypes
    duplicate_row = (5, clean[5])
    expected_by_stage = [
        [*(clean | toxic | duplicates | with_passage).items(), duplicate_row],
        [*(clean | duplicates | with_passage).items(), duplicate_row],
        (clean | with_passage).items(),
        (clean | prefixes).items(),
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        df = materialize(stage(spark, df, str(tmp_path)))
        actual = df.select("doc_id", "text", "n_chars").collect()
        assert sorted(actual) == [(n, text, len(text)) for n, text in sorted(expected)]
        assert df.dtypes == input_dtypes
    packed_df = corpus_pipeline.pack_sequences(spark, df, str(tmp_path))
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(
        clean | prefixes
    )


def test_removes_repeated_passages_over_50_words_regardless_of_word_length(spark):
    words_51, words_50 = (
        " ".join(generate_text(n, n).replace(" ", "")[:n]) for n in (51, 50)
    )
    texts = [f"<{words_51}>", f"({words_51})", f"<{words_50}>", f"({words_50})"]
    actual = corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "")
    assert [row.text for row in sorted(actual.collect())] == ["<>", "()", *texts[2:]]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3]),
        ("toxicity", [None, 1, 2, 3, 3]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("repeated_passages", [None, 1, 2]),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows(spark, tmp_path, name, kept):
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, "no id"), (1, None), (2, ""), (3, PASSAGE), (3, PASSAGE)]
    df = table(spark, [(*row, None) for row in rows])
    actual = dict(corpus_pipeline.STAGES)[name](spark, df, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
