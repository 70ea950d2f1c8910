"""Readers for folders of plain files, such as raw JSON snapshots or daily CSV files from individual installations.

A folder contains either a single user's files or one ``user_id=<n>`` subfolder per user.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalspark import filesystem
from vitalspark.session import configure
from vitalspark.sinks.landing import LandingZone


def read_files(
    spark: SparkSession, path: str, pattern: str, user_id: int = 1
) -> DataFrame:
    """Return one row per file matching ``pattern``, with ``user_id``, ``file_name``, ``landed_at`` and ``body``.

    ``user_id`` is the default for files outside a ``user_id=<n>`` folder. Raises an error if the path does not exist.
    """
    filesystem.require_path(spark, path, f"{pattern} input")
    reader = (
        configure(spark)
        .read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
    )
    raw_df = reader.load(path)
    contents_df = raw_df.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS landed_at", "content"
    )
    # The scan skips zero-byte files, but an empty snapshot is corrupt and must be reported.
    listing_df = filesystem.get_input_files(raw_df)
    path_expr = r"regexp_replace(uri, r'\A\w+:/+', '/')"
    empty_files_df = listing_df.selectExpr(f"{path_expr} AS uri").subtract(
        contents_df.selectExpr(path_expr)
    )
    user_id_expr = r"try_cast(regexp_extract(uri, r'.*/user_id=(-?\d+)/') AS BIGINT)"
    return contents_df.unionByName(empty_files_df, allowMissingColumns=True).selectExpr(
        f"coalesce({user_id_expr}, {int(user_id)}L) AS user_id",
        "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS file_name",
        "landed_at",
        r"regexp_replace(make_valid_utf8(string(content)), r'\A\x{FEFF}', '') AS body",
    )


def read_snapshots(
    spark: SparkSession, path: str, user_id: int = 1, *, for_latest: bool = False
) -> DataFrame:
    """Read the entries of a landing zone, or the files of a raw folder of JSON arrays.

    ``explode_snapshots`` and the jobs accept either form. Set ``for_latest`` if only each user's latest snapshots
    are needed, so that a landing zone can skip reading the others.
    """
    landing_zone = LandingZone(configure(spark), path)
    if not landing_zone.exists():
        return read_files(spark, path, "*.json", user_id)
    return landing_zone.latest_entries() if for_latest else landing_zone.entries()
