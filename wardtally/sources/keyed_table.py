"""A versioned Parquet table with one row per key and crash-safe upserts."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally.operators.frames import create_local_df
from wardtally.operators.ranking import max_row_per_key
from wardtally.sources.filesystem import Location, escape_glob


class KeyedTable:
    """A versioned, copy-on-write table, since plain Parquet cannot be safely updated in place.

    An update rewrites only the affected partitions. A small manifest, committed last, maps each
    partition to the version that stores it; until then readers see the previous snapshot.
    Concurrent writers are not supported.

    ``partition`` is an integer expression derived from the key. Updates that touch fewer
    partitions are cheaper. It can be omitted for small tables.

    The first version and the last two stay readable. A writer deletes its own directories once
    none of these references them; :meth:`superseded_folders` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._partition = (F.lit(0) if partition is None else partition).alias("part")
        manifests = [
            name.partition(".") for name in Location(spark, f"{path}/manifests").names()
        ]
        self._last_seen = max(
            (int(stem) for stem, _, ext in manifests if ext == "json"), default=0
        )
        self._own_versions: set[int] = set()

    def version(self) -> int:
        """Return the latest committed version number, starting at 1, or 0 if there is none."""
        while self._manifest(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def read(
        self, version: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to the given partitions."""
        part_versions = self._holders(self.version() if version is None else version)
        paths = [
            escape_glob(self._folder(data_version, part))
            for part, data_version in part_versions.items()
            if parts is None or part in parts
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def seed(self, df: DataFrame) -> None:
        """Write the initial version if none exists. ``df`` must have one row per key."""
        if not self.version():
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Commit a new version that overwrites the whole table with ``df``."""
        self.replace_partitions(self._holders(self.version()), df)

    def upsert(self, updates: DataFrame, newest_by: Sequence[str] = ()) -> None:
        """Insert new keys and update existing ones. This operation is idempotent.

        With ``newest_by``, keep the row that ranks highest on those columns, existing or incoming.
        Otherwise, ``updates`` must have one row per key, which replaces the existing row.
        """
        updates = updates.select(*self._schema.names)
        if not self.version():
            self.seed(
                max_row_per_key(updates, self._keys, newest_by)
                if newest_by
                else updates
            )
            return
        updates.persist()
        try:
            parts = self.partitions_of(updates)
            if parts:
                existing = self.read(parts=parts).withColumn("_is_new", F.lit(False))
                combined = existing.unionByName(
                    updates.withColumn("_is_new", F.lit(True))
                )
                merged = max_row_per_key(combined, self._keys, [*newest_by, "_is_new"])
                self.replace_partitions(parts, merged)
        finally:
            updates.unpersist()

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row.part for row in df.select(self._partition).distinct().collect()}

    def replace_partitions(self, parts: Collection[int], df: DataFrame) -> None:
        """Commit a new version that overwrites the given partitions with ``df``."""
        version = self.version() + 1
        version_path = f"{self._path}/version={version}"
        output_df = df.select(*self._schema.names, self._partition)
        # Rebalance to limit small files while still splitting large partitions across tasks.
        writer = output_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(version_path, mode="overwrite", partitionBy="part")

        part_versions = {
            p: v for p, v in self._holders(version - 1).items() if p not in parts
        }
        part_versions.update(dict.fromkeys(self._written(version), version))
        self._manifest(version).publish_text(json.dumps(part_versions, sort_keys=True))
        self._own_versions.add(version)
        self._retire(version - 2)

    def superseded_folders(self) -> list[str]:
        """List directories referenced only by older versions, for a retention policy to delete."""
        latest_version = self.version()
        part_versions = self._holders(latest_version)
        return [
            self._folder(version, part)
            for version in range(1, latest_version)
            for part in self._written(version)
            if part_versions.get(part) != version
        ]

    def _retire(self, version: int) -> None:
        if version <= 1:
            return
        next_part_versions = self._holders(version + 1)
        for part, data_version in self._holders(version).items():
            if (
                data_version > 1
                and data_version in self._own_versions
                and next_part_versions.get(part) != data_version
            ):
                Location(
                    self._spark, self._folder(data_version, part)
                ).remove_own_folder()

    def _holders(self, version: int) -> dict[int, int]:
        """Map each partition in ``version`` to the version whose directory stores its data."""
        manifest = json.loads(self._manifest(version).read_text()) if version else {}
        return {int(part): data_version for part, data_version in manifest.items()}

    def _written(self, version: int) -> list[int]:
        names = Location(self._spark, f"{self._path}/version={version}").names()
        return [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]

    def _manifest(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/manifests/{version:010d}.json")

    def _folder(self, version: int, part: int) -> str:
        return f"{self._path}/version={version}/part={part}"


def id_range_partition(id_col: Column | str, range_bits: int = 22) -> Column:
    """Partition by ID range (about 4 million IDs by default) to keep new IDs out of older ranges.

    IDs wider than 42 bits are not sequential, so they are bucketed into about 1,000 coarse ranges.
    """
    bucket = F.shiftright(F.coalesce(id_col, F.lit(0)), range_bits)
    coarse_bucket = F.shiftright(bucket, 54 - range_bits) + (1 << 32)
    return F.when(F.abs(bucket) < 1 << (42 - range_bits), bucket).otherwise(
        coarse_bucket
    )
