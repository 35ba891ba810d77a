"""Delivered sales lines into the typed staging table, and checks on the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_sale_date
from tillstar.functions.text import null_if_missing
from tillstar.operators.keys import dense_key, sent_if_small
from tillstar.schemas import (
    FILE_ID_STRIDE, MISSING_VALUE_TOKENS, STAGING_COLUMNS, STAGING_NAMES, STAGING_TEXT_COLUMNS,
)
from tillstar.session import ensure_checkpoint_dir

#: At most so many repeated (source_file, id) pairs are sent to every task.
MOST_SENT_KEYS = 1_000_000


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Missing-value tokens in text columns become NULL; other columns keep their type."""
    cols = []
    for name, dtype in STAGING_COLUMNS:
        c = F.col(name)
        if name in STAGING_TEXT_COLUMNS:
            c = null_if_missing(c)
        cols.append(c.cast(dtype).alias(name))
    extra = [c for c in lines.columns if c not in {n for n, _ in STAGING_COLUMNS}]
    return lines.select(*[F.col(c) for c in extra], *cols)


def distinct_lines(records: DataFrame) -> DataFrame:
    """A line repeated within its file (same source_file and id) counted once."""
    return records.dropDuplicates(["source_file", "id"])


def distinct_wide_lines(lines: DataFrame, read: DataFrame) -> DataFrame:
    """``distinct_lines`` of a table with many columns, few of whose lines are repeated.

    The keys alone tell which lines are repeated, and only these are shuffled with all their
    columns. With very many of them, all lines are. ``read`` has the rows of ``lines`` too and
    is read once, so that it can be observed.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    repeated = repeated_lines(lines).select(F.col("source_file").alias("_file"), F.col("id").alias("_id")).checkpoint()
    n = repeated.count()
    if n == 0:
        return read
    if n > MOST_SENT_KEYS:
        return distinct_lines(read)

    def matched(rows: DataFrame, how: str) -> DataFrame:
        same = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("id").eqNullSafe(F.col("_id"))
        return rows.join(F.broadcast(repeated), same, how)

    return matched(read, "left_anti").unionByName(distinct_lines(matched(lines, "left_semi")))


def staged_lines(records: DataFrame, files: DataFrame, stride: int = FILE_ID_STRIDE,
                 by_value: bool = False, rows_read: Observation | None = None) -> DataFrame:
    """Typed staging rows from delivered lines, each with the file and line it came from.

    ``files`` holds (file_name, file_index) of the sales files. Lines of other files
    are dropped, repeated lines count once, ``id`` becomes ``id + stride *
    file_index`` so ids of different files do not meet (unless a file holds more
    than ``stride`` lines), and missing-value tokens in text columns become NULL.
    Lines of a file are repeats if they share their id or, ``by_value``, all values.
    The staging columns are followed by ``source_file`` and ``line_id``. ``rows_read`` observes
    the number of delivered lines as ``rows_read``.
    """
    indexed = files.select(F.col("file_name").alias("source_file"), "file_index")
    observed = records.observe(rows_read, F.count(F.lit(1)).alias("rows_read")) if rows_read else records
    lines, read = (df.join(indexed, "source_file") for df in (records, observed))
    kept = read.dropDuplicates(["source_file", *STAGING_NAMES]) if by_value else distinct_wide_lines(lines, read)
    return normalise_lines(_numbered(kept, stride)).select(*STAGING_NAMES, "source_file", "line_id")


def _numbered(lines: DataFrame, stride: int) -> DataFrame:
    """``id`` as it is among all files; ``line_id`` keeps the one within the file."""
    return lines.withColumn("line_id", F.col("id").cast("int")).withColumn(
        "id", (F.col("id") + F.lit(stride) * F.col("file_index")).cast("int"))


def ingest_sales(records: DataFrame, files: DataFrame,
                 stride: int = FILE_ID_STRIDE) -> DataFrame:
    """``staged_lines`` as the 50 staging columns alone."""
    return staged_lines(records, files, stride).select(*STAGING_NAMES)


def clashing_ids(records: DataFrame, files: DataFrame, stride: int = FILE_ID_STRIDE) -> DataFrame:
    """(source_file, line_id, old_id, new_id) of sales whose id a file of lower index has too.

    Only the ids and files of the delivered lines are read, so that this can be known before
    the lines are staged. New ids follow the highest one, in order of old id and file.
    """
    lines = records.select("source_file", "id").join(
        files.select(F.col("file_name").alias("source_file"), "file_index"), "source_file")
    indexed = _numbered(lines, stride).withColumnRenamed("id", "old_id")
    shared = indexed.groupBy("old_id").agg(
        F.min("file_index").alias("keeps"), F.max("file_index").alias("last")).where("last > keeps")
    moved = indexed.join(shared.select("old_id", "keeps"), "old_id").where("file_index > keeps").distinct()
    top = indexed.agg(F.max("old_id").alias("top"))
    return dense_key(moved, ["old_id", "file_index"], "place").crossJoin(F.broadcast(top)).select(
        "source_file", "line_id", "old_id", (F.col("top") + F.col("place")).cast("int").alias("new_id"))


def with_own_ids(lines: DataFrame, renumbered: DataFrame) -> DataFrame:
    """``staged_lines`` with the new ids of ``clashing_ids``, as stored; nothing else changes."""
    new = sent_if_small(renumbered.select("source_file", "line_id", "new_id"))
    return lines.join(new, ["source_file", "line_id"], "left").withColumn(
        "id", F.coalesce("new_id", "id")).select(lines.columns)


def parse_sale_dates(staging: DataFrame) -> DataFrame:
    """id, sale_date (text as given) and sale_date_parsed for every staging row."""
    return staging.select("id", "sale_date",
                          parse_sale_date(F.col("sale_date")).alias("sale_date_parsed"))


def repeated_lines(records: DataFrame) -> DataFrame:
    """(source_file, id) pairs occurring more than once, with their number of copies."""
    return (
        records.groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def utc_date(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_arriving_sales(records: DataFrame, landing: DataFrame, min_days: int = 30) -> DataFrame:
    """Lines of sales files dated more than ``min_days`` before their file arrived."""
    from tillstar.sources.landing import sales_files

    arrivals = sales_files(landing).select(
        F.col("file_name").alias("source_file"), utc_date(F.col("modified_at")).alias("arrived"))
    lines = distinct_lines(
        records.select("source_file", "id", "sale_date").join(arrivals, "source_file"))
    dated = lines.select(
        "source_file", "id",
        parse_sale_date(null_if_missing(F.col("sale_date"))).alias("sale_date_parsed"),
        "arrived",
    )
    late = F.datediff(F.col("arrived"), F.col("sale_date_parsed"))
    return (
        dated.where(late > min_days)
        .select("source_file", "id", "sale_date_parsed", "arrived", late.cast("int").alias("days_late"))
    )


# ---- reference SQL (DuckDB dialect) over the input tables --------------------------

def _sql_text_value(name: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)
    return f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END AS {name}"


def _sql_staging_columns() -> str:
    cols = []
    for name, _ in STAGING_COLUMNS:
        if name == "id":
            cols.append(f"CAST(id + {FILE_ID_STRIDE} * file_index AS INTEGER) AS id")
        elif name in STAGING_TEXT_COLUMNS:
            cols.append(_sql_text_value(name))
        else:
            cols.append(name)
    return ",\n    ".join(cols)


def _sql_parse_date(head: str) -> str:
    """DuckDB expression reading a date from ``head`` (text already cut at the first space)."""
    return f"""CASE
      WHEN regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
        try_cast(regexp_extract({head}, '/([0-9]{{4}})$', 1) || '-'
                 || lpad(regexp_extract({head}, '^([0-9]{{1,2}})/', 1), 2, '0') || '-'
                 || lpad(regexp_extract({head}, '/([0-9]{{1,2}})/', 1), 2, '0') AS DATE)
      WHEN regexp_full_match({head}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}(T.*)?)?)?') THEN
        try_cast(substr({head}, 1, 4) || '-'
                 || lpad(coalesce(nullif(regexp_extract({head}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')
                 || '-'
                 || lpad(coalesce(nullif(regexp_extract({head}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0')
                 AS DATE)
    END"""


SALES_FILES_CTE = """sales_files AS (
  SELECT file_name,
         CAST(row_number() OVER (ORDER BY file_name) - 1 AS INTEGER) AS file_index
  FROM landing_files
  WHERE regexp_full_match(file_name, '(?s)(MOCK_DATA|mock_data).*\\.csv')
)"""

# Sales files with their index, the typed staging rows, and every staging row with
# its parsed sale date (the common start of the warehouse queries).
STAGING_CTES = f"""
WITH {SALES_FILES_CTE},
file_lines AS (
  SELECT r.*, f.file_index,
         row_number() OVER (PARTITION BY r.source_file, r.id) AS copy_no
  FROM sale_records r JOIN sales_files f ON r.source_file = f.file_name
),
staging AS (
  SELECT
    {_sql_staging_columns()}
  FROM file_lines WHERE copy_no = 1
),
date_heads AS (
  SELECT *, split_part(trim(sale_date), ' ', 1) AS date_head FROM staging
),
staged AS (
  SELECT * EXCLUDE (date_head), {_sql_parse_date("date_head")} AS sale_date_parsed
  FROM date_heads
)"""

# The same rows with the file that each came from.
STAGED_LINES_CTES = STAGING_CTES + f""",
lines_by_file AS (
  SELECT source_file, {_sql_staging_columns()} FROM file_lines WHERE copy_no = 1
),
staged_lines AS (
  SELECT *, {_sql_parse_date("split_part(trim(sale_date), ' ', 1)")} AS sale_date_parsed FROM lines_by_file
)"""

COLLECT_SOURCE_FILES_SQL = STAGING_CTES + "\nSELECT file_name, file_index FROM sales_files"
INGEST_SALES_FILES_SQL = STAGING_CTES + "\nSELECT * FROM staging"
RENUMBERED_SALES_SQL = STAGING_CTES + f""",
numbered AS (
  SELECT source_file, id AS line_id, CAST(id + {FILE_ID_STRIDE} * file_index AS INTEGER) AS old_id, file_index,
         min(file_index) OVER (PARTITION BY id + {FILE_ID_STRIDE} * file_index) AS keeps
  FROM file_lines WHERE copy_no = 1
)
SELECT source_file, line_id, old_id,
       CAST((SELECT max(old_id) FROM numbered) + row_number() OVER (ORDER BY old_id, file_index) AS INTEGER) AS new_id
FROM numbered WHERE file_index > keeps
"""
PARSE_SALE_DATE_SQL = STAGING_CTES + "\nSELECT id, sale_date, sale_date_parsed FROM staged"

STAGING_REPEATED_LINES_SQL = """
SELECT source_file, id, count(*) AS copies
FROM sale_records GROUP BY source_file, id HAVING count(*) > 1
"""

LATE_ARRIVING_SALES_SQL = f"""
WITH {SALES_FILES_CTE},
lines AS (
  SELECT DISTINCT r.source_file, r.id, split_part(trim(r.sale_date), ' ', 1) AS date_head,
         CAST(timezone('UTC', f.modified_at) AS DATE) AS arrived
  FROM sale_records r
  JOIN sales_files s ON s.file_name = r.source_file
  JOIN landing_files f ON f.file_name = r.source_file
),
dated AS (
  SELECT source_file, id, {_sql_parse_date("date_head")} AS sale_date_parsed, arrived FROM lines
)
SELECT source_file, id, sale_date_parsed, arrived,
       CAST(date_diff('day', sale_date_parsed, arrived) AS INTEGER) AS days_late
FROM dated WHERE date_diff('day', sale_date_parsed, arrived) > 30
"""
