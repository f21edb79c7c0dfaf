"""Raw feed schemas and readers.

The six feeds bind by column position to declared schemas: every column is text
except three integer columns. Nothing is trimmed, deduplicated or validated at
this stage; that is the cleaned layer's job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    """A raw feed: its name, columns in file order with declared widths, the
    integer columns, and the dedup key used by the cleaned layer."""

    name: str
    columns: tuple[tuple[str, int | None], ...]
    key: str
    date_columns: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        fields = []
        for name, width in self.columns:
            if width is None:
                fields.append(StructField(name, IntegerType(), True))
            else:
                fields.append(StructField(name, StringType(), True, {"width": width}))
        return StructType(fields)


# Declared raw columns in file order; a width is the raw text width, None marks
# an integer column.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed(
            "registration",
            (
                ("dli_number", 20), ("full_name", 100), ("gender", 10), ("date_of_birth", 20),
                ("aadhaar_number", 20), ("email", 100), ("mobile_number", 20),
                ("alternate_mobile_number", 20), ("city", 100), ("state", 100), ("pincode", 10),
                ("father_name", 100), ("mother_name", 100), ("college", 150), ("course", 100),
                ("college_roll_number", 30),
            ),
            key="dli_number",
            date_columns=("date_of_birth",),
        ),
        Feed(
            "ncc_unit",
            (
                ("dli_number", 20), ("unit", 100), ("group_name", 100), ("directorate", 100),
                ("squadron", 30), ("cadet_year", None), ("joining_date", 20),
                ("enrollment_status", 30),
            ),
            key="dli_number",
            date_columns=("joining_date",),
        ),
        Feed(
            "attendance",
            (
                ("attendance_id", 20), ("dli_number", 20), ("parade_date", 20),
                ("attendance_status", 20), ("late_status", 10), ("excused_leave", 10),
            ),
            key="attendance_id",
            date_columns=("parade_date",),
        ),
        Feed(
            "rank_details",
            (("rank_id", 20), ("dli_number", 20), ("rank_name", 50), ("assigned_date", 20)),
            key="rank_id",
            date_columns=("assigned_date",),
        ),
        Feed(
            "camp_details",
            (
                ("camp_id", 20), ("dli_number", 20), ("camp_type", 100), ("camp_location", 100),
                ("camp_year", None),
            ),
            key="camp_id",
        ),
        Feed(
            "certificate_results",
            (
                ("certificate_id", 20), ("dli_number", 20), ("certificate_type", 20),
                ("grade", 10), ("passing_year", None),
            ),
            key="certificate_id",
        ),
    )
}

FEED_ORDER = ("registration", "ncc_unit", "attendance", "rank_details", "camp_details", "certificate_results")


def conform_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Bind ``df``'s columns by position to the feed's declared columns and
    types. Integer columns that do not hold a whole number become NULL."""
    if len(df.columns) != len(feed.columns):
        raise ValueError(
            f"{feed.name}: expected {len(feed.columns)} columns, found {len(df.columns)}"
        )
    cols = []
    for src, (name, width) in zip(df.columns, feed.columns):
        c = F.col(f"`{src}`")
        if width is None:
            cols.append(c.try_cast("int").alias(name))
        else:
            cols.append(c.cast("string").alias(name))
    return df.select(*cols)


def csv_ingest(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a comma-separated feed with one header line, optional double
    quotes (a doubled quote is a literal quote) and CRLF or LF line ends.

    Fields bind by position. Every field is first read as text so that a
    non-numeric value in an integer column becomes NULL instead of failing the
    row. A line's carriage return is stripped by the reader and never ends up
    in the last field. An empty unquoted field, and one that holds ``\\N``, is NULL.
    """
    text_schema = StructType([StructField(n, StringType(), True) for n in feed.names])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return conform_schema(raw, feed)


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed from ``source_dir`` (``<name>.parquet`` or
    ``<name>.csv``, each a file or a folder) and bind it to its declared schema."""
    feed = FEEDS[name]
    if fmt == "parquet":
        return conform_schema(spark.read.parquet(f"{source_dir}/{name}.parquet"), feed)
    if fmt == "csv":
        return csv_ingest(spark, f"{source_dir}/{name}.csv", feed)
    raise ValueError(f"unsupported feed format {fmt!r}")


def read_feeds(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw feeds, keyed by feed name."""
    return {name: read_feed(spark, source_dir, name, fmt) for name in FEED_ORDER}
