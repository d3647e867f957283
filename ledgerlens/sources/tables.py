"""Readers for the input tables, each with its declared schema.

Tables are Parquet by default; a feed delivered as Latin-1 CSV with a header is read
by ``read_line_items_csv``. Readers only project and clean
(NaN to NULL); they never filter, so Catalyst can push the caller's filters and
column choices into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import nan_to_null
from ledgerlens.sources import schemas

STATEMENT_FIELDS = ["record_no", "company", "period", "report", "sortid", "amount"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def raw_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with every column, amount NaN turned into NULL."""
    df = read_table(spark, data_dir, "line_items", schemas.LINE_ITEMS)
    return df.withColumn("amount", nan_to_null("amount"))


def read_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five statement fields and the feed's record number; one row per input row."""
    return raw_line_items(spark, data_dir).select(*STATEMENT_FIELDS)


# CSV files carry every value unchanged: outer blanks, quotes, and microseconds.
CSV_FORMAT = {"header": "true", "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
EMPTY_TEXT = "\u0001"  # what the reader turns a quoted empty field into, to tell it from null
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 files with a header line each; NULL is an empty field, empty text a quoted one."""
    df.write.mode("overwrite").options(**CSV_FORMAT, encoding="UTF-8", timestampFormat=CSV_TIMESTAMP).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header: columns are found by name, whatever their order, and cast to ``schema``.

    Columns that ``schema`` doesn't name are left out; named ones the file lacks are NULL, as
    are values that don't fit their type. Without a schema all columns are read as doubles where
    every value is a number, else as text. Quoted text may hold line breaks.
    """
    reader = spark.read.options(**CSV_FORMAT, encoding=encoding, multiLine="true")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    found = reader.option("emptyValue", EMPTY_TEXT).csv(path)
    there = set(found.columns)

    def cell(f: T.StructField) -> Column:
        if f.name not in there:
            return F.lit(None).cast(f.dataType)
        value = found[sqlt.ident(f.name)]
        return F.when(value == EMPTY_TEXT, F.lit("")).otherwise(value) if isinstance(f.dataType, T.StringType) else value.try_cast(f.dataType)

    cells = [cell(f) for f in schema.fields]
    return found.select(*[c.alias(f.name) for c, f in zip(cells, schema.fields)])


def read_line_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """One delivery of the feed as a Latin-1 CSV file with a header.

    A file without record numbers is numbered in line order.
    """
    df = read_csv(spark, path, schemas.LINE_ITEMS, "ISO-8859-1")
    return (df.withColumn("amount", nan_to_null("amount"))
            .withColumn("record_no", F.coalesce("record_no", F.monotonically_increasing_id())).select(*STATEMENT_FIELDS))


# Text a Latin-1 file of lines can't carry: line breaks and all other characters.
NOT_DELIVERABLE = r"[\r\n]|[^\x00-\xFF]"


def write_delivery(records: DataFrame, columns: list[str], path: str, quarantine: str) -> None:
    """Write records as Latin-1 CSV files with a header each, in record order by file name and line.

    Records whose text would not survive go to ``quarantine`` as Parquet instead, with all their columns.
    """
    text = [f.name for f in records.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    spoilt = F.lit(False)
    for c in text:
        spoilt = spoilt | F.coalesce(F.col(c).rlike(NOT_DELIVERABLE), F.lit(False))
    records.where(spoilt).write.parquet(quarantine)
    (records.where(~spoilt).repartitionByRange("record_no").sortWithinPartitions("record_no").select(*columns)
     .write.options(**CSV_FORMAT, encoding="ISO-8859-1", timestampFormat=CSV_TIMESTAMP).csv(path))


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Statement fields from folders of Latin-1 CSV files; ``record_no`` is the place of the line.

    Each folder has its own header, read by column name; other columns are left out. Places sort by folder as given, then
    file name, then line, however Spark splits or orders the files. Empty fields are null.
    """
    wanted = [f for f in schemas.LINE_ITEMS.fields if f.name in STATEMENT_FIELDS and f.name != "record_no"]
    parts = []
    for number, path in enumerate(paths):
        found = spark.read.options(**CSV_FORMAT, encoding="ISO-8859-1").csv(path)
        place = F.struct(F.lit(number).alias("delivery"), F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
        cells = [F.col(sqlt.ident(f.name)).try_cast(f.dataType) if f.name in found.columns else F.lit(None).cast(f.dataType) for f in wanted]
        parts.append(found.select(place.alias("record_no"), *[c.alias(f.name) for c, f in zip(cells, wanted)]))
    return reduce(DataFrame.unionByName, parts).withColumn("amount", nan_to_null("amount")).select(*STATEMENT_FIELDS)


def _clean_doubles(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double column; infinities are kept."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An uploaded wide feature table, every column in table order, NaN as NULL."""
    return _clean_doubles(read_table(spark, data_dir, "feature_uploads", schemas.FEATURE_UPLOADS))


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Any wide feature table uploaded as CSV with a header, columns as the file names them."""
    return _clean_doubles(read_csv(spark, path, schema))


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests exactly as sent: NaN and infinities are kept."""
    return read_table(spark, data_dir, "scoring_requests", schemas.SCORING_REQUESTS)


def read_metric_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic metric sheets; NaN becomes NULL."""
    return _clean_doubles(read_table(spark, data_dir, "metric_sheets", schemas.METRIC_SHEETS))
