"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
but the last preserve the input columns, including extra ones, and empty input yields empty output.
Any stage may run first in a session, so each one configures small batches itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import jaccard_join, language_id, packing, suffix_dedup, toxicity
from matchform.llm.memory import use_small_batches
from matchform.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from matchform.llm.token_ids import tokenizer_file
from matchform.sources.scratch import materialize_and_clean_up, materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score.

    `lang` is only used to train the model. If it is entirely null, every document containing a
    letter is kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(language_id.LETTER))
    return docs.filter(model.predict(F.col("text"))["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model fit on the `labels` table.

    Null and empty texts are kept. If no document is labeled, all rows are kept.
    """
    use_small_batches(spark)
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_severity(docs, labels, "toxic", toxicity.grade_by_markers)
    return docs.filter(model.predict(F.col("text"))["grade"] == 0)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one; otherwise the next stage would treat their entire text as a
    repeated passage. Rows with no words or a null id are not clustered and are always kept.
    """
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and update `n_chars`.

    A document is dropped if the removal leaves only whitespace. Documents without repeated
    passages are unchanged.
    """
    use_small_batches(spark)
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    repeats_df = suffix_dedup.find_repeats(nested_df, suffix_dedup.MIN_PASSAGE_BYTES)
    passages_df = repeats_df.withColumn(
        "repeats", suffix_dedup.filter_passages(F.col("text"), F.col("repeats"))
    )
    has_repeats = F.size("repeats") > 0
    cleaned_df = passages_df.withColumn(
        "text", suffix_dedup.remove_text_spans(F.col("text"), F.col("repeats"))
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(has_repeats, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    return cleaned_df.filter(~has_repeats | F.col("text").rlike(r"\S")).select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids."""
    use_small_batches(spark)
    return packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output to shared storage."""
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, apply_stages)
