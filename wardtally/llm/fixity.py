"""Fixity audits of WARC collection replicas using Merkle trees.

Each record has a hex address: the hash of its file name followed by its offset. A tree node covers
all records whose addresses have its own address as a prefix, and hashes its children in order. All
replica trees therefore share the same structure, and a node can be looked up in any of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardtally import settings
from wardtally.llm.warc import list_archives, read_records
from wardtally.operators.frames import create_local_df
from wardtally.operators.joins import Lookup
from wardtally.sources.filesystem import Location, escape_glob
from wardtally.workspace import scratch_folder, stage

# Address prefix length per level: root, 4,096 file buckets, files, 16 MiB ranges, 64 KiB ranges
# and records.
_LEVELS = (0, 3, 32, 38, 40, 44)
_RECORDS_PER_BATCH = 4096
_REPLICA_NAMES_FILE = "replicas.json"

_RECORDS_SCHEMA = pa.schema(
    [
        ("replica", pa.string()),
        ("file", pa.string()),
        ("split", pa.int64()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_id", pa.string()),
        ("intact", pa.bool_()),
        ("digest", pa.string()),
    ]
)


@dataclass(frozen=True)
class ReplicaTrees:
    """Merkle trees for the named replicas, stored as one node table per level, roots first."""

    names: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> DataFrame:
        """Return the ``digest``, ``records`` and ``length`` of each non-empty ``replica``."""
        return self.levels[0].drop("address")

    def beside(self, other: ReplicaTrees) -> ReplicaTrees:
        """Combine these trees with separately built trees of other replicas into one audit."""
        if duplicate_names := set(self.names) & set(other.names):
            raise ValueError(
                f"Both audits have replicas named {sorted(duplicate_names)}"
            )
        levels = [
            left.unionByName(right) for left, right in zip(self.levels, other.levels)
        ]
        return ReplicaTrees([*self.names, *other.names], levels)

    def save(self, path: str) -> None:
        """Write the trees to a new directory. :func:`load_trees` rejects an incomplete write."""
        for prefix_len, nodes in zip(_LEVELS, self.levels):
            nodes.write.parquet(f"{path}/level-{prefix_len}")
        names_file = Location(
            self.levels[0].sparkSession, f"{path}/{_REPLICA_NAMES_FILE}"
        )
        names_file.publish_text(json.dumps(list(self.names)))

    def unreadable(self) -> DataFrame:
        """Return records that fail integrity checks, even if all replicas share the corruption."""
        corrupt = self.levels[-1].where("NOT intact")
        return corrupt.select("replica", "file", "offset", "length", "record_id")

    def suspects(self) -> DataFrame:
        """Traverse the trees top-down and return the records at addresses where replicas differ."""
        nodes = self.levels[0]
        for prefix_len, children in zip(_LEVELS, [*self.levels[1:], self.levels[-1]]):
            differs = (F.min("digest") != F.max("digest")) | (
                F.count("*") != len(self.names)
            )
            compared = nodes.groupBy(F.col("address").alias("parent")).agg(
                differs.alias("differs")
            )
            mismatches = Lookup(compared.where("differs").select("parent"), ["parent"])
            if mismatches.is_empty:
                return self.levels[-1].limit(0)
            candidates = children.withColumn(
                "parent", F.substring("address", 1, prefix_len)
            )
            nodes = mismatches.join_to(
                candidates, "left_semi", may_be_skewed=False
            ).drop("parent")
        return nodes

    def findings(self) -> DataFrame:
        """Return audit findings per record and replica. Identical replicas produce no rows.

        Each row has the ``replica``, ``file``, ``offset``, ``length`` and ``record_id``, the
        ``good_replica`` to restore from (if any), and a ``finding``:

        * ``corrupt``: the bytes cannot be parsed as a record, or fail the record's checksum.
        * ``altered``: the record is intact, but more replicas have a different intact version.
        * ``disputed``: the record is tied with another intact version, so neither can be trusted.
        * ``missing``: the replica lacks the record; offset and length refer to the good replica.
        * ``extra``: the record is absent from a majority of replicas.
        * ``moved``: the bytes match but the offset differs, e.g. after earlier bytes were lost.
        """
        versions = _collect_record_versions(self.suspects())
        rows = versions.withColumn("replica", F.explode(F.lit(list(self.names))))
        replica_versions = F.expr("filter(versions, v -> v.replica = replica)")
        rows = rows.withColumn("own", F.explode_outer(replica_versions))
        finding = F.expr(f"""CASE WHEN NOT own.intact THEN 'corrupt'
                WHEN 2 * holders < {len(self.names)} THEN if(own IS NULL, NULL, 'extra')
                WHEN own IS NULL THEN if(best.intact, 'missing', NULL)
                WHEN is_tied AND own.votes = best.votes THEN 'disputed'
                WHEN own.digest != best.digest THEN 'altered'
                WHEN own.offset != best.offset THEN 'moved' END""")
        flagged = rows.withColumn("finding", finding).where("finding IS NOT NULL")
        can_restore = "best.intact AND NOT is_tied AND finding != 'extra'"
        return flagged.selectExpr(
            "replica",
            "file",
            "coalesce(own.offset, best.offset) AS offset",
            "coalesce(own.length, best.length) AS length",
            "record_id",
            "finding",
            f"if({can_restore}, best.replica, NULL) AS good_replica",
        )


def build_trees(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int | None = None
) -> ReplicaTrees:
    """Build a Merkle tree from the ``.warc`` and ``.warc.gz`` files under each replica directory.

    Files are read in splits of ``split_bytes`` (default: Spark's split size), so large files are
    processed in parallel. Every byte is read once, and only digests are shuffled. An archive nested
    in a record's payload is treated as part of that record, regardless of split boundaries.

    Records of any length are hashed in constant memory. A record without an ID is identified by its
    offset, and each duplicate record gets its own leaf. An empty file is treated as absent, an
    empty directory is missing every record, and a nonexistent directory is an error. Other files
    are ignored.
    """
    if not replicas:
        raise ValueError("An audit needs replicas")
    staging_dir = scratch_folder(spark)
    splits = _plan_file_splits(
        spark, replicas, split_bytes or settings.max_split_bytes(spark)
    )
    address = F.concat(
        F.substring(F.sha2("file", 256), 1, 32), F.format_string("%012x", "offset")
    )
    records = splits.mapInArrow(_hash_records, from_arrow_schema(_RECORDS_SCHEMA))
    staged = stage(
        records.withColumns({"address": address, "records": F.lit(1)}), staging_dir
    )
    levels = [_drop_nested_records(staged)]

    sorted_children = F.sort_array(F.collect_list(F.concat("address", "digest")))
    for prefix_len in reversed(_LEVELS[:-1]):
        parents = levels[0].groupBy(
            "replica", F.substring("address", 1, prefix_len).alias("address")
        )
        sums = (F.sum(name).alias(name) for name in ("records", "length"))
        digest = F.sha2(F.array_join(sorted_children, ""), 256).alias("digest")
        levels.insert(0, stage(parents.agg(digest, *sums), staging_dir))
    return ReplicaTrees(list(replicas), levels)


def load_trees(spark: SparkSession, path: str) -> ReplicaTrees:
    """Load saved trees, which can be audited without access to the replicas' files."""
    names = json.loads(Location(spark, f"{path}/{_REPLICA_NAMES_FILE}").read_text())
    levels = [
        spark.read.parquet(escape_glob(f"{path}/level-{prefix_len}"))
        for prefix_len in _LEVELS
    ]
    return ReplicaTrees(names, levels)


def _drop_nested_records(records: DataFrame) -> DataFrame:
    """Drop records parsed from inside the payload of a record that starts in an earlier split."""
    split_keys = ["replica", "file", "split"]
    file_window = Window.partitionBy("replica", "file").orderBy("split")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = F.max(F.expr("max(offset + length)")).over(preceding).alias("covered")
    splits = records.groupBy(*split_keys).agg(
        F.min("offset").alias("first"), covered_end
    )
    overlaps = Lookup(splits.where("first < covered").drop("first"), split_keys)
    if not overlaps.is_empty:
        records = overlaps.join_to(records, may_be_skewed=False).where(
            "offset >= coalesce(covered, 0)"
        )
    return records.drop("split", "covered")


def _plan_file_splits(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int
) -> DataFrame:
    """Split all files into byte ranges, partitioned so each task reads about ``split_bytes``."""
    folders = {
        name: Location(spark, folder).qualified() for name, folder in replicas.items()
    }
    files = [
        (name, file, f"{folder}/{file}", size)
        for name, folder in folders.items()
        for file, size in list_archives(folder).items()
        if size
    ]
    listing = create_local_df(
        spark, files, "replica string, file string, uri string, size bigint"
    )
    splits = listing.withColumn(
        "start", F.expr(f"explode(sequence(0, size - 1, {split_bytes}))")
    )
    splits = splits.withColumn("end", F.least("size", F.col("start") + split_bytes))
    num_partitions = max(
        settings.cores(spark), sum(size for *_, size in files) // split_bytes
    )
    return splits.repartition(num_partitions)


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (split["replica"], split["file"], split["start"], *record)
        for batch in batches
        for split in batch.to_pylist()
        for record in read_records(split["uri"], split["start"], split["end"])
    )
    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _RECORDS_SCHEMA)


def _collect_record_versions(mismatches: DataFrame) -> DataFrame:
    """Return one row per file and record, with its replica ``versions`` and the ``best`` one."""
    intact_id = F.when(F.col("intact"), F.col("record_id"))
    # A corrupt record inherits the ID of another replica's intact record at the same address.
    inferred_id = F.max(intact_id).over(Window.partitionBy("address"))
    keyed = mismatches.withColumn(
        "record_id", F.coalesce(intact_id, inferred_id, "record_id")
    )
    keyed = keyed.withColumn("key", F.coalesce("record_id", "address")).repartition(
        "file", "key"
    )

    digest_window = Window.partitionBy("file", "key", "digest")
    ranked = keyed.withColumns(
        {
            "votes": F.size(F.collect_set("replica").over(digest_window)),
            "in_place": F.count("*").over(
                digest_window.orderBy("offset").rangeBetween(0, 0)
            ),
        }
    )
    version = F.struct(
        "intact", "votes", "in_place", "offset", "replica", "length", "digest"
    )
    tie_predicate = "v -> v.intact AND v.votes = best.votes AND v.digest != best.digest"
    return (
        ranked.groupBy("file", "key", "record_id")
        .agg(F.sort_array(F.collect_set(version), asc=False).alias("versions"))
        .selectExpr(
            "*",
            "versions[0] AS best",
            "size(array_distinct(versions.replica)) AS holders",
        )
        .withColumn("is_tied", F.expr(f"exists(versions, {tie_predicate})"))
    )
