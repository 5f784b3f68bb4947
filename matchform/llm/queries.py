"""Queries that apply each corpus operator to a full table. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (
    html_extraction,
    jaccard_join,
    language_id,
    nearest_neighbours,
    packing,
    sentence_pieces,
    sharding,
    suffix_dedup,
    threshold_search,
    toxicity,
)
from matchform.llm.piece_lattice import PieceModel
from matchform.llm.token_ids import tokenizer_file
from matchform.llm.vector_search import is_finite
from matchform.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
N_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_block_classifier(pages)
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.select("page_id", "url", "text", "n_chars")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    documents = read_table(spark, data_dir, "documents")
    encoding = sentence_pieces.encode(F.col("text"), model).alias("encoding")
    n_pieces = F.size("encoding.ids").cast("long").alias("n_pieces")
    return documents.select("doc_id", encoding).select("doc_id", n_pieces, "encoding.*")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to steps of 1/256 and find the exact top 5 inner products for every 50th."""
    quantised = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return threshold_search.exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language_id.fit_languages(documents.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 equally weighted shards, and add their shard after scaling to 17."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(metadata, "doc_id", [1] * N_SHARDS)
    new_shard = sharding.shard_for_key(F.col("doc_id"), [1] * (N_SHARDS + 1))
    return sharded.withColumn("grown_shard", new_shard)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 50th vector using the HNSW index."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = materialize(nearest_neighbours.build_index(vectors))
    return nearest_neighbours.search_index(
        index, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 3) and flag it if it is likely toxic."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity(documents, labels, "toxic", toxicity.grade_by_markers)
    return toxicity.score_severity(documents, model).select(
        "doc_id", (F.col("grade") > 0).alias("toxic"), "p_toxic", "grade", "severity"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes from each document.

    `n_bytes` is the size before removal. The counts and the digest are byte-exact, while `text`
    also drops any character split by a span boundary. Null text is treated as empty.

    Repeated passages of over 50 words are often shorter than 400 bytes. The last two columns give
    the bytes removed and the remaining text when those passages are removed as well.
    """
    min_lengths = {"repeats": 400, "short": suffix_dedup.MIN_PASSAGE_BYTES}
    with_repeats = suffix_dedup.find_repeats_by_length(
        read_table(spark, data_dir, "documents"), min_lengths
    )
    with_passages = with_repeats.withColumn(
        "passages", suffix_dedup.filter_passages(F.col("text"), F.col("short"))
    )
    return with_passages.select(
        "doc_id",
        F.octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_bytes("repeats").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(
            suffix_dedup.remove_byte_spans(F.col("text"), F.col("repeats")), 256
        ).alias("kept_sha256"),
        suffix_dedup.remove_text_spans(_text_or_empty(), F.col("repeats")).alias(
            "text"
        ),
        _total_span_bytes("passages").alias("n_passage_bytes"),
        suffix_dedup.remove_text_spans(_text_or_empty(), F.col("passages")).alias(
            "text_without_passages"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        documents, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _total_span_bytes(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
