"""The landing zone: raw snapshots stored as UTF-8 JSON Lines, partitioned by endpoint.

One file per snapshot would create billions of small files, and one line per snapshot would put a very large
snapshot in a single row. Each line therefore holds one record, tagged with its snapshot's file name::

    {"user_id":7,"file_name":"sleep_2025-06-01T08-05-09Z_000000.json","landed_at":"...","pos":0,"record":{...}}

An empty snapshot is stored as a line with a null record. Batches that could not be fetched are written
separately, under ``failed``, so that builds never mistake them for a user's latest snapshot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from vitalspark import schemas
from vitalspark.functions.json_text import parse_json
from vitalspark.functions.numbers import finite_or_null
from vitalspark.functions.sql import to_columns, identifier, listed, string_literal
from vitalspark.functions.times import file_stamp, iso_text
from vitalspark.operators.normalize import union_batches
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.snapshots import COLLECTION_KEY, ENTRY_KEY
from vitalspark.schemas import BIGINT, JSON_FIELD_NAMES, STRING
from vitalspark.session import stage
from vitalspark.sinks.buckets import KeyedTable
from vitalspark.sinks.table import Table, parse_partition_value

_LINE_SCHEMA = schemas.struct(value=STRING, endpoint=STRING)
_LATEST_SNAPSHOT_SCHEMA = schemas.struct(
    user_id=BIGINT, endpoint=STRING, file_name=STRING, landed_in=ArrayType(STRING)
)
_RECORD_LOCATION_DDL = "user_id BIGINT, file_name STRING, pos BIGINT"

# Extract the record as a substring, because parsing the JSON would lose numeric precision.
_RECORD_START = """instr(value, ',"record":') + length(',"record":')"""
_RECORD_TEXT = f"substring(left(value, length(value) - 1), {_RECORD_START})"


def snapshot_name_expr(endpoint: str, landed_at: str, *suffixes: str) -> str:
    """Return SQL for a file name that sorts by time. ``suffixes`` disambiguate snapshots from the same second."""
    return f"concat_ws('_', {endpoint}, {file_stamp(landed_at)}, {listed(suffixes)}) || '.json'"


class LandingZone:
    """Reads and writes the raw snapshots stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, _LINE_SCHEMA, file_format="text", partition_by=["endpoint"]
        )
        self.failed = Table(spark, f"{path}/failed", file_format="json")
        self._newest = KeyedTable(
            spark, f"{path}/newest", _LATEST_SNAPSHOT_SCHEMA, COLLECTION_KEY
        )

    def exists(self) -> bool:
        """Return whether the snapshot table has been written to."""
        return self.table.exists()

    def land(self, entries: DataFrame, label: str | None = None) -> None:
        """Append snapshot entries."""
        header = f"to_json(struct(user_id, file_name, {iso_text('landed_at')} AS landed_at, pos))"
        line = f"""concat(trim(TRAILING '}}' FROM {header}), ',"record":', coalesce(record_json, 'null'), '}}')"""
        self.table.append(entries.selectExpr(f"{line} AS value", "endpoint"), label)

    def land_failed(self, batches: DataFrame, label: str | None = None) -> None:
        """Append failed batches, each as one JSON line that includes its error."""
        columns = (
            "user_id",
            "endpoint",
            "file_name",
            "requested_at AS landed_at",
            "error",
            "records",
        )
        self.failed.append(batches.selectExpr(*columns), label)

    def land_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Append the record table rows that have not landed yet, as one snapshot per user and fetch.

        A record's ``pos`` is its landing sequence number (``seq``), so a snapshot can be read back in order.
        """
        entries = union_batches(
            _table_to_entries(table, endpoint) for endpoint, table in tables.items()
        )
        if self.exists():
            entries = entries.join(
                self._parsed(_RECORD_LOCATION_DDL), list(ENTRY_KEY), "anti"
            )
        self.land(entries)

    def latest_entries(self) -> DataFrame:
        """Return the entries of the latest snapshot, by file name, for each user and endpoint.

        A small index table tracks these file names and the commits that contain them. The index is first updated
        with the commits made since the last call, and then only commits containing a latest snapshot are read.
        """
        folders = {
            parse_partition_value(folder, "commit"): folder
            for folder in self.table.folders()
        }
        last_indexed_commit = parse_partition_value(
            self._newest.version().last, "write"
        )
        if unindexed_folders := [
            folder for commit, folder in folders.items() if commit > last_indexed_commit
        ]:
            self._note_newest(unindexed_folders, label=max(folders))
        latest_snapshots = self._newest.read()
        commits = latest_snapshots.selectExpr("explode(landed_in)").distinct()
        folders_to_read = [
            folders[commit] for (commit,) in commits.collect() if commit in folders
        ]
        return self.entries(folders_to_read).join(
            latest_snapshots, ["user_id", "file_name"], "semi"
        )

    def _note_newest(self, folders: Sequence[str], label: str) -> None:
        lines = self._parsed("user_id BIGINT, file_name STRING", folders)
        incoming = stage(
            lines.select(*COLLECTION_KEY, "file_name", "commit").distinct(),
            "snapshot-names",
        )
        indexed = self._newest.read(
            matching=incoming.select(*COLLECTION_KEY).distinct()
        )
        # A snapshot may span multiple commits.
        file_commits = incoming.union(
            indexed.selectExpr(*COLLECTION_KEY, "file_name", "explode(landed_in)")
        )
        snapshots = file_commits.groupBy(*COLLECTION_KEY, "file_name").agg(
            *to_columns("collect_set(commit) AS landed_in")
        )
        self._newest.upsert(
            top_per_key(snapshots, COLLECTION_KEY, ["file_name"]), label
        )

    def entries(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read snapshot entries from the given table folders, or from the whole table by default."""
        return self._parsed(
            f"{_RECORD_LOCATION_DDL}, landed_at STRING", folders
        ).selectExpr(
            *ENTRY_KEY,
            "endpoint",
            "timestamp(landed_at) AS landed_at",
            "string(NULL) AS problem",
            f"nullif({_RECORD_TEXT}, 'null') AS record_json",
        )

    def manifest(self) -> DataFrame:
        """Return one row per snapshot with its record count, scored count and maximum ``updated_at`` string."""
        record_ddl = "record STRUCT<updated_at: STRING, score: STRUCT<strain: DOUBLE>>"
        count_exprs = ("count(record) AS records", "count(record.score) AS scored")
        return (
            self._parsed(
                f"user_id BIGINT, file_name STRING, landed_at STRING, {record_ddl}"
            )
            .groupBy(
                *to_columns(
                    "timestamp(landed_at) AS snapshot_at",
                    "user_id",
                    "endpoint",
                    "file_name",
                )
            )
            .agg(
                *to_columns(*count_exprs, "max(record.updated_at) AS max_updated_text")
            )
            .selectExpr(
                "endpoint",
                "user_id",
                "snapshot_at",
                f"{file_stamp('snapshot_at')} AS stamp",
                "records",
                "scored",
                "max_updated_text",
            )
        )

    def _parsed(
        self, schema_ddl: str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        lines = self.table.load(self.table.folders() if folders is None else folders)
        return lines.selectExpr(
            "*", f"inline(array({parse_json('value', schema_ddl)}))"
        )


def _table_to_entries(table: DataFrame, endpoint: str) -> DataFrame:
    record_schema = StructType(
        [field for field in table.schema if field.name not in schemas.LANDING.names]
    )
    file_name_expr = snapshot_name_expr(
        f"'{endpoint}'", "snapshot_at", "date_format(snapshot_at, 'SSSSSS')"
    )
    return table.selectExpr(
        "user_id",
        f"{file_name_expr} AS file_name",
        f"'{endpoint}' AS endpoint",
        "snapshot_at AS landed_at",
        "seq AS pos",
        f"to_json({_json_struct_expr(record_schema)}, map('ignoreNullFields', 'false')) AS record_json",
    )


def _json_struct_expr(schema: StructType, prefix: str = "") -> str:
    """Return SQL for a struct that uses the JSON field names. NaN and infinity are invalid JSON and become null."""

    def value_expr(column: str, dtype: DataType) -> str:
        if isinstance(dtype, StructType):
            return (
                f"IF({column} IS NULL, NULL, {_json_struct_expr(dtype, f'{column}.')})"
            )
        return finite_or_null(column) if dtype == schemas.DOUBLE else column

    pairs = (
        (
            string_literal(JSON_FIELD_NAMES.get(field.name, field.name)),
            value_expr(prefix + identifier(field.name), field.dataType),
        )
        for field in schema
    )
    return f"named_struct({listed(map(listed, pairs))})"
