"""CSV sinks. Every file has a header, LF line endings and empty fields for nulls.

``user_id`` is the first column, and each user's rows are contiguous within one file. With ``per_user``, each
user is instead written to a separate file in a ``user_id=<n>`` partition, which suits small populations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalspark import schemas
from vitalspark.functions.numbers import format_fixed_point
from vitalspark.functions.sql import identifier
from vitalspark.sinks.buckets import BucketedTable
from vitalspark.sinks.table import Table

DECIMALS = 6
CSV_OPTIONS = {"header": "true", "lineSep": "\n", "escape": '"'}


def daily_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    per_user: bool,
    buckets: int | None,
) -> BucketedTable:
    """Return a CSV table sorted by user and date, bucketed so that a subset of users can be overwritten."""
    return BucketedTable(
        spark,
        path,
        buckets=buckets,
        sort_by=("user_id", "date"),
        **_csv_table_options(columns, per_user),
    )


def csv_table(
    spark: SparkSession, path: str, columns: Sequence[str], per_user: bool
) -> Table:
    """Return a CSV table that is overwritten in full. Rows must already be partitioned and sorted by user."""
    return Table(spark, path, **_csv_table_options(columns, per_user))


def _csv_table_options(columns: Sequence[str], per_user: bool) -> dict:
    """Build the options for a CSV table. All columns except ``user_id`` are read back as strings."""
    schema = schemas.struct(
        **{
            name: schemas.BIGINT if name == "user_id" else schemas.STRING
            for name in columns
        }
    )
    return dict(
        schema=schema,
        file_format="csv",
        options=CSV_OPTIONS,
        partition_by=["user_id"] if per_user else [],
    )


def format_numbers(df: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Format double columns with a fixed number of decimals, so that equal values serialize identically."""
    dtypes = {identifier(name): dtype for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            (
                f"{format_fixed_point(name, decimals)} AS {name}"
                if dtype == "double"
                else name
            )
            for name, dtype in dtypes.items()
        )
    )


def read_published_lines(table: Table) -> DataFrame:
    """Read the data lines of a published daily CSV, split off ``user_id``, and number each user's lines by date."""
    lines = table.spark.read.text(table.folders(), recursiveFileLookup=True)
    lines = lines.filter("NOT startswith(value, 'user_id,')")
    return (
        lines.selectExpr("split(value, ',', 2) AS parts")
        .selectExpr("bigint(parts[0]) AS user_id", "parts[1] AS line")
        .selectExpr("*", "date(substring_index(line, ',', 1)) AS date")
        .selectExpr(
            "user_id",
            "date",
            "row_number() OVER (PARTITION BY user_id ORDER BY date) AS line_no",
            "line",
        )
    )
