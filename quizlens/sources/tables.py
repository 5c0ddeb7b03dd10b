"""Table readers.

Parquet is the storage format of the library.  CSV readers exist for logs
exported with camel-case headers (``userID``, ``assessmentItemID``,
``testId``, ``answerCode``, ``Timestamp``, ``KnowledgeTag``).  CSV columns are bound by name, never by
position, because exported files do not promise a column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.session import table_path

LOG_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("answer", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("tag", T.IntegerType()),
])

FEATURE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("answer", T.IntegerType()),
    T.StructField("tag", T.IntegerType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("time_class", T.IntegerType()),
    T.StructField("user_lvl", T.DoubleType()),
    T.StructField("test_lvl_cat", T.IntegerType()),
    T.StructField("wday", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("retry", T.IntegerType()),
])

# Raw attempt feed: every field but the record id and arrival time is text.
FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("test_code", T.StringType()),
    T.StructField("answer_code", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("tag_code", T.StringType()),
])

# Camel-case CSV header names, mapped to our column names.
CSV_LOG_COLUMNS = {
    "userID": "user_id",
    "assessmentItemID": "item_id",
    "testId": "test_id",
    "answerCode": "answer",
    "Timestamp": "ts",
    "KnowledgeTag": "tag",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def _number_in_order(rows: DataFrame) -> DataFrame:
    """Add ``row_id`` in the order of a table's files and of the rows in them.

    Scan tasks take file blocks in any order, but read each one in sequence.
    So a row's number is the rows of all earlier blocks plus its place in its
    own; only one line per block is put in order.
    """
    block = ["_path", "_start"]
    placed = rows.select("*", F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*block).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = blocks.select(*block, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(offsets, block).withColumn("row_id", F.col("_at") + F.col("_shift"))


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read an interaction log exported as CSV with a header.

    Every field is read as text and cast by column name: ``user_id`` BIGINT,
    ``answer`` and ``tag`` INT, ``ts`` TIMESTAMP_NTZ.  A ``row_id`` column is
    kept when the file has one; otherwise rows are numbered from 0 in input
    order: by file path, then by place in the file.
    """
    raw = spark.read.option("header", True).csv(path)
    renamed = raw
    for src, dst in CSV_LOG_COLUMNS.items():
        if src in raw.columns:
            renamed = renamed.withColumnRenamed(src, dst)
    if "row_id" not in renamed.columns:
        renamed = _number_in_order(renamed)
    return renamed.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("string").alias("item_id"),
        F.col("test_id").cast("string").alias("test_id"),
        F.col("answer").cast("int").alias("answer"),
        F.to_timestamp_ntz(F.col("ts")).alias("ts"),
        F.col("tag").cast("int").alias("tag"),
    )


def read_feature_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an engineered-feature table exported as CSV with a header.

    With ``schema`` (for example :data:`FEATURE_SCHEMA`), columns are cast by
    name and no inference pass runs; without it, Spark infers the types,
    which costs a second scan of the file.
    """
    if schema is None:
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    raw = spark.read.option("header", True).csv(path)
    return raw.select([
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in schema.fields if field.name in raw.columns
    ])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as header CSV (timestamps as ``yyyy-MM-dd HH:mm:ss``).

    Leading and trailing spaces are kept, so malformed ids survive the trip.
    The folder must not exist yet.
    """
    (df.write.mode("errorifexists").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
