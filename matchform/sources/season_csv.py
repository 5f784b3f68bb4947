"""Parser for season files of results and prices: Latin-1 CSV with columns resolved by name.

Spark's CSV reader maps the columns of all files to one header by position, but these files differ
in layout. The required columns are instead resolved from each file's own header, in a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.forecasts import PRICES
from matchform.functions.values import parse_day_first, parse_price

# Source header name -> output column name.
REQUIRED_COLUMNS = {
    "Date": "date_text",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTR": "result",
    "B365H": "b365h",
    "B365D": "b365d",
    "B365A": "b365a",
}
FILE_COLUMNS = ("file_id", "league", "season", "fetched_at")
ENCODING = "ISO-8859-1"

# Matches a comma and the following field, which is either fully quoted or ends at the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per data line, plus an `is_header` row so every file is represented.

    Each row carries its file's `missing_columns`; a file with missing columns yields only its
    header row. Lines where all required columns are empty are skipped.
    """
    required = F.lit(list(REQUIRED_COLUMNS))
    column_indices = F.transform(
        required, lambda name: F.array_position("header", name).cast("int") - 1
    )
    lines_df = (
        files_df.withColumn(
            "lines", F.split(F.decode("file_bytes", ENCODING), r"\r?\n")
        )
        .withColumn("header", F.transform(_split_fields(F.get("lines", 0)), _unquote))
        .withColumn(
            "missing_columns", F.array_join(F.array_except(required, "header"), ",")
        )
        .withColumn("places", column_indices)
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumns(
            {"is_header": F.col("line_no") == 0, "fields": _split_fields(F.col("line"))}
        )
    )
    is_data = ~F.col("is_header") & (F.col("missing_columns") == "")
    values = F.when(
        is_data, F.transform("places", lambda i: _unquote(F.get("fields", i)))
    )
    # Use a generator so each line is split once. Spark would inline a plain column into the filter.
    parsed_df = lines_df.withColumn("values", F.explode(F.array(values)))
    value_columns = (
        F.get("values", i).alias(name)
        for i, name in enumerate(REQUIRED_COLUMNS.values())
    )
    return parsed_df.select(
        *FILE_COLUMNS, "missing_columns", "is_header", *value_columns
    ).filter(F.col("is_header") | F.coalesce(*REQUIRED_COLUMNS.values()).isNotNull())


def select_text_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the required columns of every data line as untrimmed strings."""
    return parsed_df.filter(~F.col("is_header")).select(
        "file_id", "league", "season", *REQUIRED_COLUMNS.values()
    )


def select_typed_lines(parsed_df: DataFrame) -> DataFrame:
    """Select data lines with parsed dates and prices. Team names and results are not validated."""
    return select_text_lines(parsed_df).select(
        "file_id",
        "league",
        "season",
        parse_day_first(F.col("date_text")).alias("match_date"),
        "home_team",
        "away_team",
        "result",
        *(parse_price(F.col(price)).alias(price) for price in PRICES),
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and a rejection `reason` (null if valid)."""
    is_data = ~F.col("is_header")
    counts_df = parsed_df.groupBy(*FILE_COLUMNS, "missing_columns").agg(
        F.count_if(is_data).alias("n_lines"),
        F.count_if(is_data & parse_day_first(F.col("date_text")).isNull()).alias(
            "n_bad_dates"
        ),
    )
    reason = F.when(
        F.col("missing_columns") != "",
        F.format_string("missing columns: %s", "missing_columns"),
    ).when(
        F.col("n_bad_dates") > 0, F.format_string("unreadable dates: %d", "n_bad_dates")
    )
    return counts_df.withColumn("reason", reason)


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
