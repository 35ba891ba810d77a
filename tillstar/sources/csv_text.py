"""Delivered CSV files into typed sales lines: whole folders, or texts held in a table.

Spark's CSV parser splits the fields in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.text import null_if_missing
from tillstar.schemas import STAGING_COLUMNS
from tillstar.sources.landing import sales_files

# A field may be quoted (commas, line breaks and doubled quotes are then part of it) only
# if it begins with the quote. A record ends at a line break outside such a field.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# A plain decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Doubled quotes stand for one; line breaks inside quotes stay as they are.
CSV_OPTIONS = {"multiLine": "true", "escape": '"', "lineSep": "\n"}


def split_records(content: Column) -> Column:
    """Array of the non-empty records of a CSV text (header included)."""
    return F.filter(F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0), lambda r: r != "")


def split_fields(record: Column, n: int = 2 * len(STAGING_COLUMNS)) -> Column:
    """Array of the first ``n`` fields of one record; empty and missing ones are NULL."""
    schema = ", ".join(f"c{i} string" for i in range(n))
    fields = F.from_csv(record, schema, CSV_OPTIONS)
    return F.array(*[fields.getField(f"c{i}") for i in range(n)])


def exact_number(text: Column, dtype: T.DataType) -> Column:
    """The number in ``text`` when it is plain and fits ``dtype`` exactly, else NULL."""
    scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
    decimals = F.rtrim(F.regexp_extract(text, "[.]([0-9]*)", 1), F.lit("0"))
    number = text.try_cast(T.DecimalType(38, scale)).try_cast(dtype)
    return F.when(text.rlike(NUMBER_PATTERN) & (F.length(decimals) <= scale), number)


def typed(value: Column, dtype: T.DataType) -> Column:
    """A field's text as a staging value."""
    return null_if_missing(value) if isinstance(dtype, T.StringType) else exact_number(value, dtype)


def parse_csv_texts(texts: DataFrame) -> DataFrame:
    """One typed staging row per data record, fields placed by header name."""
    records = texts.select("file_name", split_records(F.col("content")).alias("_records"))
    lines = records.select("file_name", split_fields(F.col("_records")[0]).alias("_header"),
                           F.posexplode("_records").alias("_pos", "_record")).where("_pos > 0")
    fields = lines.select("file_name", "_header", split_fields(F.col("_record")).alias("_fields"))
    return fields.select("file_name", *[
        typed(F.try_element_at("_fields", F.nullif(F.array_position("_header", F.lit(name)), F.lit(0)).cast("int")),
              dtype).alias(name) for name, dtype in STAGING_COLUMNS])


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(lines, listing) of a folder of delivered CSV files.

    ``lines`` has source_file and the staging columns of every sales file, ``listing`` has
    file_name, size_bytes and modified_at of every file. Both are what ``staged_lines`` and
    ``refresh`` take. Each file's own header places its columns, and its lines may end in LF
    or CRLF. One task reads a file as a whole, so a single file must stay under 2 GB;
    deliveries are split at about a thousand lines.
    """
    # file names come URL-encoded, but for the plus sign
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    listing = spark.read.format("binaryFile").load(folder).select(
        name, F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv").select(name, F.col("value").alias("content"))
    return parse_csv_texts(sales_files(texts)).withColumnRenamed("file_name", "source_file"), listing
