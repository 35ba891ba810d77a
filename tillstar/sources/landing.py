"""The landing folder: which files are sales deliveries, their order, and checks
of each delivery against its note."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import dense_key
from tillstar.schemas import SALES_FILE_PATTERN
from tillstar.session import ensure_checkpoint_dir


class NoSalesFilesError(RuntimeError):
    """The landing folder holds no sales file."""


def sales_files(landing: DataFrame) -> DataFrame:
    """Rows of the listing whose whole name is MOCK_DATA*.csv or mock_data*.csv."""
    return landing.where(F.col("file_name").rlike(SALES_FILE_PATTERN))


def collect_source_files(landing: DataFrame) -> DataFrame:
    """Sales files with ``file_index``: 0-based position in code-point name order.

    Raises ``NoSalesFilesError`` when there is none (``isEmpty`` stops at the first
    matching row, so the gate does not scan the whole listing).
    """
    files = sales_files(landing).select("file_name")
    if files.isEmpty():
        raise NoSalesFilesError("no sales file (MOCK_DATA*.csv / mock_data*.csv) in the landing folder")
    keyed = dense_key(files, ["file_name"], "_pos")
    return keyed.select("file_name", (F.col("_pos") - 1).cast("int").alias("file_index"))


def count_csv_records(csv_texts: DataFrame) -> DataFrame:
    """Data records per CSV text (header and empty records excluded): file_name, records."""
    from tillstar.sources.csv_text import split_records

    return csv_texts.select(
        "file_name",
        F.greatest(F.size(split_records(F.col("content"))) - 1, F.lit(0)).cast("long").alias("records"),
    )


def validate_file_deliveries(landing: DataFrame, records: DataFrame,
                             csv_texts: DataFrame) -> DataFrame:
    """Each sales file against its delivery note.

    actual_rows = its lines in ``records`` (repeats counted) plus its data records in
    ``csv_texts``; status 'empty' / 'missing_note' / 'mismatch' / 'ok' in that order.
    """
    files = sales_files(landing).select("file_name", "declared_rows")
    line_counts = records.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"))
    text_counts = count_csv_records(csv_texts)
    actual = (
        F.coalesce(F.col("lines"), F.lit(0)) + F.coalesce(F.col("records"), F.lit(0))
    ).cast("long")
    out = (
        files.join(line_counts, "file_name", "left")
        .join(text_counts, "file_name", "left")
        .select("file_name", F.col("declared_rows").cast("int").alias("declared_rows"),
                actual.alias("actual_rows"))
    )
    status = (
        F.when(F.col("actual_rows") == 0, "empty")
        .when(F.col("declared_rows").isNull(), "missing_note")
        .when(F.col("declared_rows") != F.col("actual_rows"), "mismatch")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def detect_copied_files(landing: DataFrame, records: DataFrame,
                        data_columns: list[str]) -> DataFrame:
    """Sales files whose set of distinct lines equals that of a file with a smaller name.

    A file's line set is fingerprinted by an order-free combination of 64-bit line
    hashes (their sum and their xor, with the number of distinct ones), so that only hashes are
    shuffled. Each file is paired only with the smallest-named file of equal fingerprint, so k
    copies give k pairs, never all pairs. The pair is then confirmed exactly: both files must have
    the same distinct lines (id and all data columns, NULL equal to NULL), counted by a
    join on the full line. Only lines of paired files take part in it.
    """
    names = sales_files(landing).select(F.col("file_name").alias("source_file"))
    lines = records.join(names, "source_file", "left_semi").select("source_file", *data_columns)
    h = F.col("_hash")
    prints = lines.select("source_file", F.xxhash64(*data_columns).alias("_hash")).distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("hsum"),
        F.bit_xor(h).alias("hxor"),
    )
    smallest = prints.groupBy("n", "hsum", "hxor").agg(F.min("source_file").alias("copy_of"))
    ensure_checkpoint_dir(records.sparkSession)
    cand = (
        prints.join(smallest, ["n", "hsum", "hxor"])
        .where(F.col("source_file") > F.col("copy_of"))
        .select(F.col("source_file").alias("file_name"), "copy_of")
        .checkpoint()
    )
    paired = cand.select(F.explode(F.array("file_name", "copy_of")).alias("source_file")).distinct()
    lines = lines.join(F.broadcast(paired), "source_file", "left_semi").distinct()
    sizes = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    cand = cand.join(sizes.withColumnRenamed("source_file", "file_name"), "file_name").join(
        sizes.withColumnRenamed("source_file", "copy_of"), ["copy_of", "n"])
    # exact confirmation: every distinct line of the file also occurs in its candidate
    left = cand.join(lines.withColumnRenamed("source_file", "file_name"), "file_name")
    right = lines.withColumnRenamed("source_file", "copy_of")
    matched = (
        left.alias("l").join(
            right.alias("r"),
            [F.col("l.copy_of") == F.col("r.copy_of")]
            + [F.col("l." + c).eqNullSafe(F.col("r." + c)) for c in data_columns],
        )
        .groupBy(F.col("l.file_name").alias("file_name"), F.col("l.copy_of").alias("copy_of"),
                 F.col("l.n").alias("n"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") == F.col("n"))
    )
    return matched.select("file_name", "copy_of")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

VALIDATE_FILE_DELIVERIES_SQL = """
WITH files AS (
  SELECT file_name, declared_rows FROM landing_files
  WHERE regexp_full_match(file_name, '(?s)(MOCK_DATA|mock_data).*\\.csv')
),
line_counts AS (SELECT source_file AS file_name, count(*) AS lines FROM sale_records GROUP BY source_file),
text_counts AS (
  SELECT file_name,
         greatest(len(regexp_extract_all(content, '(?:"(?:[^"]|"")*"|[^"\\r\\n])+')) - 1, 0) AS records
  FROM csv_texts
),
counted AS (
  SELECT f.file_name, CAST(f.declared_rows AS INTEGER) AS declared_rows,
         CAST(coalesce(l.lines, 0) + coalesce(t.records, 0) AS BIGINT) AS actual_rows
  FROM files f LEFT JOIN line_counts l USING (file_name) LEFT JOIN text_counts t USING (file_name)
)
SELECT file_name, declared_rows, actual_rows,
       CASE WHEN actual_rows = 0 THEN 'empty'
            WHEN declared_rows IS NULL THEN 'missing_note'
            WHEN declared_rows <> actual_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM counted
"""
