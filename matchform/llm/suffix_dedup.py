"""Find all long repeated byte strings in a corpus using a sparse suffix array.

1. Sample suffixes at anchors, which fall at the same offset in identical strings (`suffix_runs`).
2. Count prefix hashes to prune suffixes whose prefix is unique and therefore cannot match. Only
   candidate segments are sorted, and no matches are lost.
3. Range-partition the remaining suffixes into evenly sized buckets using sampled boundaries.
   Identical suffixes are split too, so a passage shared by a third of all documents causes no skew.
4. Sort each bucket with multikey quicksort and derive matches from the longest common prefixes.
5. Compare strings that match a bucket's first or last suffix across bucket boundaries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.memory import with_memory_release
from matchform.llm.suffix_runs import (
    CORES_SCHEMA,
    MATCHES_SCHEMA,
    TEXT_KEYS,
    RUNS_SCHEMA,
    Windows,
)
from matchform.session import configured, get_parallelism
from matchform.sources.scratch import materialize_and_clean_up, materialize

SUPPORTED_LENGTHS = range(20, 100_001)

# A passage is a span of more than 50 words or at least 400 bytes. To find all passages, search
# for the shortest possible one: single-byte words with single-byte separators.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400
MIN_PASSAGE_BYTES = 2 * PASSAGE_WORDS + 1

# Target bytes of text per suffix bucket. A task needs about twenty times this much memory.
BUCKET_BYTES = 4 << 20

# Keep the sample small because suffixes are long keys. Spark samples three times this many per
# bucket, which is enough to balance the buckets.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}

_REPLACEMENT_CHARACTER = "�"


def find_repeats(
    documents: DataFrame, min_length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add a `repeats` column with the spans of `text` covered by `min_length`-byte substrings that
    also occur elsewhere, in the same or another document. Substrings never cross documents.

    Spans are maximal and sorted, with a `start` and an exclusive `end` in UTF-8 bytes. Every
    occurrence is marked, including overlapping ones and those in duplicate rows. Null, empty and
    short texts have no spans. Rows with a null `doc_id` are processed normally. All rows and
    columns are preserved, except that an existing `repeats` column is replaced.
    """
    return find_repeats_by_length(documents, {"repeats": min_length}, bucket_bytes)


def find_repeats_by_length(
    documents: DataFrame,
    min_lengths: Mapping[str, int],
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Like `find_repeats`, but add a column of spans for each name and length in `min_lengths`.

    Longer repeats lie within spans of shorter ones, so each later search sorts only those spans.
    """
    if any(length not in SUPPORTED_LENGTHS for length in min_lengths.values()):
        raise ValueError(f"min_length must lie in {SUPPORTED_LENGTHS}")
    key_cols = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
    ]
    texts = documents.select(*key_cols, F.col("text").cast("binary").alias("bytes"))
    rows = documents.select(*key_cols, F.struct("*").alias("row"))
    spans = None
    for name in sorted(min_lengths, key=min_lengths.get):
        spans = _repeated_spans(
            texts, Windows(min_lengths[name]), bucket_bytes, within=spans
        )
        row = F.col("row").withField(name, F.coalesce("spans", F.array()))
        rows = rows.join(spans, list(TEXT_KEYS), "left").select(
            *TEXT_KEYS, row.alias("row")
        )
    return rows.select("row.*")


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside the spans, or empty bytes if `text` is null."""
    return F.array_join(
        _parts_outside_spans(F.coalesce(text, F.lit("")), spans), ""
    ).cast("binary")


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from `text`, including partially covered characters. Nulls are preserved."""

    def trim_partial_chars(part: Column) -> Column:
        repaired = F.btrim(F.make_valid_utf8(part), F.lit(_REPLACEMENT_CHARACTER))
        return F.when(F.is_valid_utf8(part), part).otherwise(repaired)

    remaining = F.array_join(
        F.transform(_parts_outside_spans(text, spans), trim_partial_chars), ""
    )
    return F.when(F.size(spans) > 0, remaining).otherwise(text)


def filter_spans(
    text: Column, spans: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans whose text satisfies `predicate`."""

    def apply_filter(data: Column) -> Column:
        return F.filter(
            spans,
            lambda span: predicate(F.make_valid_utf8(_span_substring(data, span))),
        )

    return _with_bytes(text, apply_filter)


def filter_passages(text: Column, spans: Column) -> Column:
    """Return the spans from a `MIN_PASSAGE_BYTES` search that are long enough to be passages.

    Adjacent or overlapping repeats form one span, so their words and bytes are counted together.
    """

    def is_passage(span_text: Column) -> Column:
        n_words = F.regexp_count(span_text, F.lit(r"\S+"))
        return (F.octet_length(span_text) >= PASSAGE_BYTES) | (n_words > PASSAGE_WORDS)

    return filter_spans(text, spans, is_passage)


def _repeated_spans(
    texts: DataFrame, windows: Windows, bucket_bytes: int, within: DataFrame | None
) -> DataFrame:
    """Return the repeated `spans` of each text, omitting texts without repeats.

    `within` optionally restricts the search to spans found with a shorter window.
    """

    def search() -> DataFrame:
        long_texts = texts.filter(F.length("bytes") >= windows.length)
        if within is None:
            segments = materialize(_candidate_segments(long_texts, windows))
        else:
            segments = materialize(_segments_from_spans(long_texts, within, windows))
        with configured(texts.sparkSession, _RANGE_SAMPLING_CONF):
            return _merge_spans(
                materialize(_bucket_matches(segments, windows, bucket_bytes))
            )

    return materialize_and_clean_up(texts.sparkSession, search)


def _segments_from_spans(
    texts: DataFrame, spans: DataFrame, windows: Windows
) -> DataFrame:
    """Return the `bytes` and `start` of each span that is at least one window long."""
    n_bytes = F.col("end") - F.col("start")
    return (
        texts.join(spans, list(TEXT_KEYS))
        .select(*TEXT_KEYS, "bytes", F.inline("spans"))
        .filter(n_bytes >= windows.length)
        .select(
            *TEXT_KEYS,
            "start",
            F.substring("bytes", F.col("start") + 1, n_bytes).alias("bytes"),
        )
    )


def _candidate_segments(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the `bytes` and `start` of the segments left after pruning runs that cannot match.

    Unique core hashes are found by aggregation rather than a join, so frequent ones cause no skew.
    """
    location_aggs = [F.min(name).alias(name) for name in (*TEXT_KEYS, "first", "last")]
    run_span = F.struct(F.col("first").alias("start"), (F.col("last") + 1).alias("end"))
    unique_runs = (
        texts.mapInArrow(with_memory_release(windows.cores), CORES_SCHEMA)
        .groupBy("core")
        .agg(F.count("*").alias("n_runs"), *location_aggs)
        .filter(F.col("n_runs") == 1)
        .groupBy(*TEXT_KEYS)
        .agg(F.sort_array(F.collect_list(run_span)).alias("lone"))
    )
    n_windows = F.length("bytes") - windows.length + 1
    n_bytes = F.col("end") - F.col("start") + windows.length - 1
    return (
        texts.join(materialize(unique_runs), list(TEXT_KEYS), "left")
        .select(
            *TEXT_KEYS,
            "bytes",
            F.inline(_gaps(F.coalesce("lone", F.array()), n_windows)),
        )
        .select(
            *TEXT_KEYS,
            "start",
            F.substring("bytes", F.col("start") + 1, n_bytes).alias("bytes"),
        )
    )


def _bucket_matches(
    segments: DataFrame, windows: Windows, bucket_bytes: int
) -> DataFrame:
    n_bytes = segments.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_buckets = max(n_bytes // bucket_bytes + 1, get_parallelism(segments.sparkSession))
    suffix = F.substr("bytes", F.col("lead") + 1)
    return (
        segments.mapInArrow(windows.runs, RUNS_SCHEMA)
        .repartitionByRange(n_buckets, suffix, F.xxhash64(F.col("places")[0]))
        .mapInArrow(with_memory_release(windows.matches), MATCHES_SCHEMA)
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's matches into maximal `spans`.

    A boundary window (`open_window`) counts as a match if more than one bucket emitted it.
    """
    is_boundary = F.col("open_window").isNotNull()
    shared_windows = (
        matches.filter(is_boundary)
        .groupBy("open_window")
        .count()
        .filter(F.col("count") > 1)
    )
    cross_bucket_matches = matches.join(
        materialize(shared_windows), "open_window", "left_semi"
    )
    spans = matches.filter(~is_boundary).unionByName(cross_bucket_matches)

    window_spec = Window.partitionBy(*TEXT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("follows_gap").over(window_spec))
        .groupBy(*TEXT_KEYS, "number")
        .agg(merged.alias("span"))
        .groupBy(*TEXT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _gaps(spans: Column, size: Column) -> Column:
    """Return the intervals of `[0, size)` not covered by the sorted, disjoint `spans`."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], size.cast("long"))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _parts_outside_spans(text: Column, spans: Column) -> Column:
    def extract_parts(data: Column) -> Column:
        return F.transform(
            _gaps(spans, F.length(data)), lambda gap: _span_substring(data, gap)
        )

    return _with_bytes(text, extract_parts)


def _span_substring(data: Column, span: Column) -> Column:
    return F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
        "string"
    )


def _with_bytes(text: Column, func: Callable[[Column], Column]) -> Column:
    """Cast `text` to binary once and apply `func`, as a cast in a lambda copies on every call."""
    return F.transform(F.array(text.cast("binary")), func)[0]
