"""Landing vendor CSV files into typed daily bars.

A vendor file holds three header lines (``Price,Close,High,Low,Open,Volume``,
``Ticker,<T>,...``, ``Date,,,,,``) followed by ``date,close,high,low,open,volume``
lines. The landed form is one row per text line: (file_name, line_no, line).

The checks are plain column expressions: a per-file header verdict (one small
aggregation, one row per file) joined back to the data lines, then typed casts
with ``try_cast`` so that a bad field quarantines its line instead of failing
the job. Files are independent; no step gathers a whole file into one place
except the per-file dedupe of repeated dates, which is an aggregation on
(file, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First header line of a vendor bar file, exactly.
VENDOR_HEADER = "Price,Close,High,Low,Open,Volume"
# Start of the third header line.
DATE_HEADER_PREFIX = "Date"
HEADER_LINES = 3
FIELD_NAMES = ["date", "close", "high", "low", "open", "volume"]


def _clean_line(line: Column) -> Column:
    # One leading byte-order mark and any trailing carriage returns go.
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r+$", "")


def is_csv_name(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def ticker_from_path(file_name: Column) -> Column:
    """File name without folder and ``.csv``, upper-cased."""
    return F.upper(F.regexp_extract(file_name, r"([^/]*)\.csv$", 1))


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line of every .csv file with its cleaned text and parsed fields."""
    csv = lines.where(is_csv_name(F.col("file_name")))
    text = _clean_line(F.col("line"))
    fields = F.split(text, ",", -1)
    # Short lines (a vendor error page, an empty last line) have fewer fields.
    f = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(FIELD_NAMES))]
    date_text = F.substring(f[0], 1, 10)

    def num(c: Column, to: str) -> Column:
        return F.when(c == "", F.lit(None).cast(to)).otherwise(c.try_cast(to))

    def bad_num(c: Column, to: str) -> Column:
        return (c != "") & c.try_cast(to).isNull()

    return csv.select(
        "file_name", "line_no",
        text.alias("text"),
        F.size(fields).alias("n_fields"),
        F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date").alias("date"),
        date_text.rlike(r"^\d{4}-\d{2}-\d{2}$").alias("date_shape_ok"),
        *[num(f[i], "double").alias(FIELD_NAMES[i]) for i in range(1, 5)],
        num(f[5], "bigint").alias("volume"),
        (bad_num(f[1], "double") | bad_num(f[2], "double") | bad_num(f[3], "double")
         | bad_num(f[4], "double") | bad_num(f[5], "bigint")).alias("bad_number"),
    )


def _file_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per .csv file: whether its header passes."""
    first_ok = F.max(F.when(F.col("line_no") == 1, F.col("text") == VENDOR_HEADER))
    third_ok = F.max(F.when(F.col("line_no") == 3, F.col("text").startswith(DATE_HEADER_PREFIX)))
    return (parsed.groupBy("file_name")
            .agg(first_ok.alias("first_ok"), third_ok.alias("third_ok"))
            .select("file_name", (F.coalesce(F.col("first_ok"), F.lit(False))
                                  & F.coalesce(F.col("third_ok"), F.lit(False))).alias("header_ok")))


def classify_raw_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty .csv line with a status: 'header', 'good' or a quarantine reason.

    Reasons: 'bad_header' (every non-empty line of a file whose header
    fails), 'field_count', 'bad_date', 'bad_number'.
    """
    parsed = _parsed_lines(lines)
    verdicts = _file_verdicts(parsed)
    joined = parsed.join(verdicts, "file_name").where(F.col("text") != "")
    status = (F.when(~F.col("header_ok"), F.lit("bad_header"))
              .when(F.col("line_no") <= HEADER_LINES, F.lit("header"))
              .when(F.col("n_fields") != len(FIELD_NAMES), F.lit("field_count"))
              .when(~F.col("date_shape_ok") | F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("bad_number"), F.lit("bad_number"))
              .otherwise(F.lit("good")))
    return joined.withColumn("status", status).withColumn(
        "ticker", ticker_from_path(F.col("file_name")))


def land_raw_bar_files(lines: DataFrame) -> DataFrame:
    """Typed bars from landed vendor files: one row per (ticker, date).

    Only good lines of files with a valid header count; when a file repeats
    a date the line with the lowest line number wins.
    """
    return bars_of(classify_raw_lines(lines))


def bars_of(classified: DataFrame) -> DataFrame:
    """The bars among lines that :func:`classify_raw_lines` has parsed."""
    good = classified.where(F.col("status") == "good")
    first = F.min(F.struct("file_name", "line_no", "close", "high", "low", "open", "volume"))
    per_date = good.groupBy("ticker", "date").agg(first.alias("w"))
    return per_date.select("ticker", "date", *[F.col(f"w.{c}").alias(c) for c in
                                               ["close", "high", "low", "open", "volume"]])


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Lines that did not become bars: file name, line number, reason, text."""
    return (classified.where(~F.col("status").isin("good", "header"))
            .select("file_name", "line_no", F.col("status").alias("reason"), F.col("text").alias("line")))


def raw_file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: csv or not, ticker, header verdict and line counts."""
    csv = is_csv_name(F.col("file_name"))
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    cl = classify_raw_lines(lines)
    counts = cl.groupBy("file_name").agg(
        F.count_if(F.col("status") == "good").alias("good_lines"),
        F.count_if(~F.col("status").isin("good", "header")).alias("quarantined"),
    )
    verdicts = _file_verdicts(_parsed_lines(lines))
    out = (per_file.join(verdicts, "file_name", "left")
           .join(counts, "file_name", "left"))
    return out.select(
        "file_name",
        csv.alias("is_csv"),
        F.when(csv, ticker_from_path(F.col("file_name"))).alias("ticker"),
        F.when(csv, F.col("header_ok")).alias("header_ok"),
        "lines",
        F.coalesce(F.col("good_lines"), F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
    )
