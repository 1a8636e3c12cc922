"""Parquet tables with one row per key, where an upsert writes only the changed rows.

Files are sorted by key and use small pages, so the Parquet page index can prune both range scans and
point lookups. Lookup cost therefore scales with the size of the lookup rather than the size of the table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import StructType

from tallymill.filesystem import Location
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.reuse import cached
from tallymill.session import default_settings
from tallymill.sinks.versions import Version, VersionedDirectory, WriteFn

MOST_LIVE_VERSIONS = 8
# Tables of at least this size are filtered to the incoming keys before the join.
LARGE_TABLE_BYTES = 8 * 2**20
# Use point lookups for up to this many values of the leading key column, and a range scan for more.
MOST_POINT_LOOKUPS = 2000
_PAGE_ROWS = 500
# Spark pushes IN lists up to this size down to Parquet as equality predicates. Longer lists prune only by min/max.
_VALUES_PER_LIST = 200
_LOOKUP_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": _VALUES_PER_LIST}


@dataclass(frozen=True)
class TableSpec:
    """The DDL schema and non-null primary key columns of a keyed table."""

    schema: str
    keys: tuple[str, ...]

    def at(self, spark: SparkSession, path: str, initial: str = "") -> "KeyedTable":
        """Open the table at ``path``. If it does not exist, seed it from the table at ``initial``, if given."""
        table = KeyedTable(spark, path, self)
        if initial and not table.exists():
            table.replace(self.read(spark, initial))
        return table

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read plain Parquet or a keyed table from ``path``, so that one job's output can be another's input."""
        if VersionedDirectory(spark, path).live():
            return KeyedTable(spark, path, self).read()
        return spark.read.schema(self.schema).parquet(path)


class KeyedTable:
    """A merge-on-read table: a base snapshot plus deltas, with last-write-wins semantics per key.

    A missing table reads as empty, and the first write creates it. A write with the same ``label``
    as the previous one is skipped as a retry, which makes micro-batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        if any(name.endswith(".parquet") for name in Location(spark, path).names()):
            raise ValueError(
                f"{path} is a plain Parquet table; copy it into a new keyed table as its initial rows"
            )
        self._spark = spark
        self._folder = VersionedDirectory(spark, path)
        self._schema = StructType.fromDDL(layout.schema)
        self._change_schema = StructType.fromDDL(
            f"{layout.schema}, _version bigint, _deleted boolean"
        )
        self.keys = list(layout.keys)
        self.columns = self._schema.fieldNames()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folder.live())

    def create_if_missing(self) -> None:
        if not self.exists():
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current rows. The base snapshot is not shuffled as long as the deltas are small."""
        live_versions = self._folder.live()
        df = self._scan(live_versions[:1])
        if len(live_versions) > 1:
            delta_df = self._scan(live_versions[1:])
            df = df.join(delta_df, self.keys, "left_anti").unionByName(
                self._newest(delta_df)
            )
        return self._present(df)

    @contextmanager
    def matched(self, source_df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``source_df`` (one row per key) with the matching table row, or null, in the struct ``stored``."""
        with self.rows_for(source_df, self.keys) as target_df:
            yield source_df.join(
                target_df.selectExpr(*self.keys, "struct(*) AS stored"),
                self.keys,
                "left",
            )

    @contextmanager
    def rows_for(
        self, source_df: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield a superset of the rows that match ``source_df`` on ``keys``, a prefix of the primary key.

        Small tables are returned in full. For large tables, only pages that may contain matches are read.
        """
        live_versions = self._folder.live()
        if sum(self._sizes(live_versions)) < LARGE_TABLE_BYTES:
            yield self._present(self._newest(self._scan(live_versions)))
            return
        with cached(source_df), default_settings(
            source_df.sparkSession, _LOOKUP_SETTINGS
        ):
            pruned_df = self._scan(live_versions).filter(
                self._first_key_filter(source_df)
            )
            yield self._present(
                self._newest(
                    pruned_df.join(source_df.select(*keys), list(keys), "left_semi")
                )
            )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        live_versions = self._folder.live()
        if _is_retry(live_versions, label):
            return self._rows_of(live_versions[-1])
        snapshot_df = df.selectExpr(*self.columns).to(self._schema)
        return self._rows_of(
            self._folder.add(self._sorted_write(snapshot_df), since=0, label=label)
        )

    def upsert(
        self, df: DataFrame, label: str = "", delete_where: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows.

        Keys whose rows match ``delete_where`` are deleted instead.
        """
        live_versions = self._folder.live()
        if _is_retry(live_versions, label):
            return self._rows_of(live_versions[-1])
        flagged_df = df.withColumn(
            "_deleted", lit(False) if delete_where is None else delete_where
        )
        if not live_versions:
            return self.replace(self._present(flagged_df), label)
        if len(live_versions) >= MOST_LIVE_VERSIONS:
            self._compact(live_versions)
        delta_df = flagged_df.selectExpr(
            *self.columns, f"{live_versions[-1].number} AS _version", "_deleted"
        ).to(self._change_schema)
        return self._rows_of(
            self._folder.add(self._sorted_write(delta_df), since=None, label=label)
        )

    def _compact(self, versions: list[Version]) -> None:
        """Compact the latest versions into one, skipping older versions larger than all later ones combined.

        A large base snapshot is therefore rewritten only once its deltas reach the same size. It is then
        range-partitioned by key, so that a lookup finds each key in a single file.
        """
        sizes = self._sizes(versions)
        start = next(
            (i for i in range(len(versions) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(versions) - 2,
        )
        merged_df = self._newest(self._scan(versions[start:]))
        if sum(sizes[start:]) >= LARGE_TABLE_BYTES:
            merged_df = merged_df.repartitionByRange(*self.keys)
        self._folder.add(
            self._sorted_write(merged_df if start else self._present(merged_df)),
            since=versions[start].since,
        )

    def _sorted_write(self, df: DataFrame) -> WriteFn:
        return (
            df.sortWithinPartitions(*self.keys)
            .write.option("parquet.page.row.count.limit", _PAGE_ROWS)
            .parquet
        )

    def _first_key_filter(self, source_df: DataFrame) -> str:
        """Build a pushdown predicate on the leading key column. Values are hex-encoded to avoid SQL escaping."""
        key = self.keys[0]
        key_type = self._schema[key].dataType.simpleString()

        def collect_literals(keys_df: DataFrame) -> list[str]:
            limited_df = keys_df.orderBy(key).limit(MOST_POINT_LOOKUPS + 1)
            # Use epoch microseconds, since timestamp strings are ambiguous in the hour repeated when DST ends.
            if key_type == "timestamp":
                return [
                    f"timestamp_micros({row[0]})"
                    for row in limited_df.select(unix_micros(key)).collect()
                ]
            hex_df = limited_df.selectExpr(f"hex(string({key}))")
            return [
                f"CAST(string(X'{row[0]}') AS {key_type})" for row in hex_df.collect()
            ]

        literals = collect_literals(source_df.select(key).distinct())
        if len(literals) > MOST_POINT_LOOKUPS:
            min_key, max_key = collect_literals(
                source_df.selectExpr(f"explode(array(min({key}), max({key}))) AS {key}")
            )
            return f"{key} >= {min_key} AND {key} <= {max_key}"
        in_lists = [
            literals[start : start + _VALUES_PER_LIST]
            for start in range(0, len(literals), _VALUES_PER_LIST)
        ]
        return (
            " OR ".join(f"{key} IN ({', '.join(values)})" for values in in_lists)
            or "false"
        )

    def _sizes(self, versions: list[Version]) -> list[int]:
        return [self._folder.size_of(version) for version in versions]

    def _scan(self, versions: list[Version]) -> DataFrame:
        """Read the unmerged rows of ``versions``. ``_version`` and ``_deleted`` are null for base snapshot rows."""
        if not versions:
            return self._spark.range(0).to(self._change_schema).limit(0)
        # The page index prunes better than dictionary filtering, which decodes the dictionary for every lookup value.
        reader = self._spark.read.schema(self._change_schema).option(
            "parquet.filter.dictionary.enabled", False
        )
        return reader.parquet(*map(self._folder.path_of, versions))

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, ["_version"])

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("_deleted IS NOT TRUE").selectExpr(*self.columns)

    def _rows_of(self, version: Version) -> DataFrame:
        return self._present(self._scan([version]))


def _is_retry(live_versions: list[Version], label: str) -> bool:
    return bool(label and live_versions) and live_versions[-1].label == label
