"""Parsing and validation of station CSV exports, which have one record of nine source columns per line."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from lanecast.functions.text import NULL_MARKERS, text_or_null
from lanecast.operators.ordering import with_rank
from lanecast.session import staged
from lanecast.sources.tables import FEED_LINES, NUMERIC_COLUMNS, SOURCE_COLUMNS, to_ddl

# Field values that are parsed as null.
NULL_FIELD_VALUES = (*NULL_MARKERS, "NaN")

REJECTION_REASONS = ("field_count", "bad_time", "bad_number")

ACCEPTED_COLUMNS = {
    "line_id": "bigint",
    "station_id": "bigint",
    **SOURCE_COLUMNS,
    "received_at": "timestamp_ntz",
}
REJECTED_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "station_id": "bigint",
    "reason": "string",
    "raw_line": "string",
}

# Required format for each type. Spark's casts alone would also accept "12f", "Infinity" or a date without a time.
_TYPE_PATTERNS = {
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Fields are first read as strings, so only a wrong field count marks a record as corrupt.
_RAW_FIELDS_SCHEMA = to_ddl(dict.fromkeys([*SOURCE_COLUMNS, "_miscounted"], "string"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}

# Spark's CSV parser fails the job on a line with over 20,480 fields, so lines with this many commas are split by regex.
_COMMA_COUNT_THRESHOLD = 20_000
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_AFTER_COMMA_PATTERN = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'


def _split_fields(line: Column) -> Column:
    """Split a CSV line into a struct matching ``_RAW_FIELDS_SCHEMA``."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    def to_struct(fields: Column) -> Column:
        named_fields = (
            get(fields, index).alias(name) for index, name in enumerate(SOURCE_COLUMNS)
        )
        return struct(
            *named_fields,
            when(size(fields) != len(SOURCE_COLUMNS), line).alias("_miscounted"),
        )

    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA_PATTERN)),
        unquote,
    )
    has_too_many_commas = (octet_length(line) >= _COMMA_COUNT_THRESHOLD) & (
        size(split(line, ",")) > _COMMA_COUNT_THRESHOLD
    )
    regex_record = transform(array(fields), to_struct)[0]
    return when(has_too_many_commas, regex_record).otherwise(
        from_csv(line, _RAW_FIELDS_SCHEMA, _CSV_OPTIONS)
    )


def _is_parseable(name: str) -> Column:
    """Check that a field matches its type's format and is within that type's range."""
    field = col(name)
    data_type = SOURCE_COLUMNS[name]
    is_in_range = (
        F.abs(field.try_cast(data_type)) < math.inf
        if data_type == "double"
        else field.try_cast(data_type).isNotNull()
    )
    return field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z") & is_in_range


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed source columns and a ``verdict``: skipped, accepted or one of the ``REJECTION_REASONS``.

    Blank lines and headers are skipped anywhere in a file. String fields keep their case and whitespace.
    """
    line = col("raw_line")
    fields = {
        name: text_or_null(col(name), NULL_FIELD_VALUES) for name in SOURCE_COLUMNS
    }
    parse_status = (
        when(
            line.isNull() | (trim(line) == "") | (col("date_time") == "date_time"),
            "skipped",
        )
        .when(col("_miscounted").isNotNull(), "field_count")
        .when(~_is_parseable("date_time"), "bad_time")
    )
    for name in NUMERIC_COLUMNS:
        parse_status = parse_status.when(
            ~_is_parseable(name) & ~col(name).isin(*NULL_FIELD_VALUES), "bad_number"
        )

    # Inlining a one-element array stops the optimizer from repeating the split in every downstream filter.
    raw_fields_df = lines_df.select("*", inline(array(_split_fields(line))))
    typed_columns = (
        fields[name].try_cast(data_type).alias(name)
        for name, data_type in SOURCE_COLUMNS.items()
    )
    return raw_fields_df.select(
        *lines_df.columns,
        parse_status.otherwise("accepted").alias("verdict"),
        *typed_columns,
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return parsed_df.filter(col("verdict") == "accepted").select(*ACCEPTED_COLUMNS)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source location and rejection reason."""
    return (
        parsed_df.filter(col("verdict").isin(*REJECTION_REASONS))
        .withColumnRenamed("verdict", "reason")
        .select(*REJECTED_COLUMNS)
    )


def to_readings(accepted_df: DataFrame) -> DataFrame:
    """Convert accepted rows to the readings schema, using delivery order (``line_id``) as ``ingest_seq``."""
    return accepted_df.withColumnRenamed("line_id", "ingest_seq")


def read_csv_folder(
    spark: SparkSession, csv_dir: str, station_id: int = 0
) -> DataFrame:
    """Read the lines of all CSV files in a directory into the feed table schema.

    The station comes from ``station_id=<number>`` partition directories if present, and otherwise from the
    ``station_id`` argument. Each file's modification time is used as ``received_at``.
    """
    text_df = spark.read.text(csv_dir)
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        (
            col("station_id")
            if "station_id" in text_df.columns
            else lit(station_id).alias("station_id")
        ),
        col("value").alias("raw_line"),
    )
    ranked_df = with_rank(
        lines_df, [], ["received_at", "file_name", "block", "place"], "line_id"
    )
    file_offsets_df = staged(
        ranked_df.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
    )
    return FEED_LINES.conform(
        ranked_df.join(file_offsets_df, "file_name").withColumn(
            "line_no", col("line_id") - col("first_id") + 1
        )
    )
