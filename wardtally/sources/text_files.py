"""Read delivered text files as ``(file_name, line, is_header)`` rows, with optional ``line_no``.

Spark's CSV reader drops empty lines and does not expose the raw text. Validation needs both.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.functions.text import remove_prefix, remove_suffix
from wardtally.operators.frames import rebind_to_session, create_local_df, union_all
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.session import clone_session
from wardtally.sources.filesystem import Entry, Location, escape_glob
from wardtally.sources.schemas import LINES_SCHEMA
from wardtally.workspace import scratch_folder

log = logging.getLogger(__name__)

MIN_SPLIT_BYTES = 4 << 20
BYTE_ORDER_MARK = "\ufeff"

_SPLIT_KEY = ["path", "start"]
_SCAN_SCHEMA = "file_name string, path string, start bigint, place bigint, line string"
# Spark's readers skip files with these prefixes, so such files are read from renamed copies.
_HIDDEN_PREFIXES = ("_", ".")
_COPY_PREFIX = "copy-of-"

Result = TypeVar("Result")


@dataclass(frozen=True)
class TextFiles:
    """Delivered files in a directory. Files that are filtered out are never opened.

    A delivery may also be a directory of part files, each with a header, as produced by distributed
    writers. Large files are read in parallel splits, and small files are packed into shared tasks.
    A carriage return before a line feed is stripped unless ``keep_returns`` is set.
    """

    spark: SparkSession
    folder: str
    files: Sequence[Entry]
    keep_returns: bool = False

    def file_names(self) -> DataFrame:
        """Return one row per file, including empty files."""
        return create_local_df(
            self.spark, [(file.name,) for file in self.files], "file_name string"
        )

    def lines(self) -> DataFrame:
        """Read all lines in a single pass."""
        lines_df = self._scan(self.files, self._split_bytes())
        return lines_df.selectExpr(
            "file_name", "line", "start = 0 AND place = 1 AS is_header"
        )

    def numbered_lines(self) -> DataFrame:
        """Read all lines with their ``line_no``.

        Numbering continues across part files, and only the first part's header is kept.

        To avoid sorting lines, multi-split files get an extra pass that counts the lines per split.
        A line's number is its position in its split plus the line counts of the preceding splits.
        """
        split_bytes = self._split_bytes()
        lines_df = self._scan(self.files, split_bytes)
        if split_files := [
            file for file in self.files if file.is_folder or file.size > split_bytes
        ]:
            offsets = Lookup(
                _compute_split_offsets(self._scan(split_files, split_bytes)), _SPLIT_KEY
            )
            lines_df = (
                offsets.join_to(lines_df, may_be_skewed=False)
                .where("place > nvl(extra_headers, 0)")
                .withColumn(
                    "place", F.expr("place + nvl(lines_before - extra_headers, 0)")
                )
            )
        return mark_headers(
            lines_df.selectExpr("file_name", "place AS line_no", "line")
        )

    def where(self, condition: Column) -> TextFiles:
        """Return the files whose ``file_name`` satisfies ``condition``."""
        return self._only(self.file_names().where(condition))

    def without(self, excluded_df: DataFrame) -> TextFiles:
        """Return the files whose ``file_name`` is not in ``excluded_df``."""
        return self._only(self.file_names().join(excluded_df, "file_name", "left_anti"))

    def _only(self, file_names_df: DataFrame) -> TextFiles:
        names = {row.file_name for row in file_names_df.collect()}
        return replace(self, files=[file for file in self.files if file.name in names])

    def _split_bytes(self) -> int:
        """Choose a split size that spreads the input across all cores."""
        bytes_per_core = sum(file.size for file in self.files) // settings.cores(
            self.spark
        )
        return min(
            max(bytes_per_core, MIN_SPLIT_BYTES), settings.max_split_bytes(self.spark)
        )

    def _scan(self, files: Sequence[Entry], split_bytes: int) -> DataFrame:
        """Read each line with its split (``path``, ``start``) and 1-based position (``place``)."""
        groups: dict[tuple[bool, bool], list[str]] = {}
        for file in files:
            is_small = file.size <= min(split_bytes, MIN_SPLIT_BYTES)
            groups.setdefault((_is_hidden(file.name), is_small), []).append(file.name)

        scans = [create_local_df(self.spark, [], _SCAN_SCHEMA)]
        for (is_hidden, is_small), names in groups.items():
            folder = self._visible_copies if is_hidden else self.folder
            paths = [
                escape_glob(f"{folder}/{_to_visible_name(name)}") for name in names
            ]
            lines_df = (
                self._whole(paths) if is_small else self._in_splits(paths, split_bytes)
            )
            scans.append(
                lines_df.withColumn("file_name", self._name_in(folder, is_hidden))
            )
        line = (
            F.col("line") if self.keep_returns else remove_suffix(F.col("line"), "\r")
        )
        return union_all(scans).withColumn("line", line)

    def _whole(self, paths: list[str]) -> DataFrame:
        files_df = self.spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        text = remove_suffix(remove_prefix(F.col("value"), BYTE_ORDER_MARK), "\n")
        # split() would replace invalid UTF-8, which must stay detectable, so split it as Latin-1.
        latin1 = F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n")
        raw_lines = F.transform(
            latin1, lambda line: F.encode(line, "ISO-8859-1").cast("string")
        )
        lines = F.when(F.is_valid_utf8("value"), F.split(text, "\n")).otherwise(
            raw_lines
        )
        return (
            files_df.where("value != ''")
            .select(F.col("_metadata.file_path").alias("path"), F.posexplode(lines))
            .selectExpr("path", "0L AS start", "pos + 1L AS place", "col AS line")
        )

    def _in_splits(self, paths: list[str], split_bytes: int) -> DataFrame:
        # Setting the file open cost to the split size limits each partition to one split. The low
        # 33 bits of the row ID (the row index within a partition) then give the position in it.
        size_keys = [
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        ]
        read_session = clone_session(
            self.spark, dict.fromkeys(size_keys, str(split_bytes))
        )
        read_session.conf.unset("spark.sql.files.maxPartitionNum")
        scan_df = read_session.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        _require_one_split_per_partition(scan_df)
        lines_df = scan_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            f"monotonically_increasing_id() % {1 << 33} + 1 AS place",
            "value AS line",
        )
        return rebind_to_session(self.spark, lines_df)

    @cached_property
    def _visible_copies(self) -> str:
        staging_dir = scratch_folder(self.spark)
        for name in (file.name for file in self.files if _is_hidden(file.name)):
            original = Location(self.spark, f"{self.folder}/{name}")
            original.copy_to(
                Location(self.spark, f"{staging_dir}/{_to_visible_name(name)}")
            )
        return staging_dir

    def _name_in(self, folder: str, is_copy: bool) -> Column:
        """Extract the name relative to ``folder`` from ``path``, which Spark reports as a URL."""
        depth = Location(self.spark, folder).qualified().rstrip("/").count("/") + 1
        name = F.substr(
            "path", F.octet_length(F.substring_index("path", "/", depth)) + 2
        )
        if any(file.is_folder for file in self.files):
            name = F.substring_index(name, "/", 1)
        decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        name = F.when(name.contains("%"), decoded).otherwise(name)
        return (
            F.regexp_replace(name, f"(^|/){_COPY_PREFIX}(?=[_.])", "$1")
            if is_copy
            else name
        )


@dataclass(frozen=True)
class ArchivedFiles:
    """Deliveries archived as a table with one row per line. Same API as :class:`TextFiles`."""

    rows: DataFrame

    def file_names(self) -> DataFrame:
        return self.rows.select("file_name").distinct()

    def lines(self) -> DataFrame:
        return self.numbered_lines().drop("line_no")

    def numbered_lines(self) -> DataFrame:
        return mark_headers(self.rows)

    def where(self, condition: Column) -> ArchivedFiles:
        return ArchivedFiles(self.rows.where(condition))

    def without(self, excluded_df: DataFrame) -> ArchivedFiles:
        return ArchivedFiles(
            lookup_join(self.rows, excluded_df, ["file_name"], "left_anti")
        )


@dataclass(frozen=True)
class MixedFiles:
    """The union of deliveries in a directory and deliveries in an archive."""

    parts: Sequence[TextFiles | ArchivedFiles]

    def file_names(self) -> DataFrame:
        return union_all(source.file_names() for source in self.parts)

    def lines(self) -> DataFrame:
        return union_all(source.lines() for source in self.parts)

    def numbered_lines(self) -> DataFrame:
        return union_all(source.numbered_lines() for source in self.parts)

    def where(self, condition: Column) -> MixedFiles:
        return MixedFiles([source.where(condition) for source in self.parts])

    def without(self, excluded_df: DataFrame) -> MixedFiles:
        return MixedFiles([source.without(excluded_df) for source in self.parts])


Deliveries = TextFiles | ArchivedFiles | MixedFiles


def find_deliveries(
    spark: SparkSession, data_dir: str, name: str, pattern: str = ".*"
) -> Deliveries:
    """Find the delivered files for the named source.

    Returns the files in ``<name>.parquet``, an archive with one row per line, plus any files in
    ``<name>/`` that are not archived yet. If neither path exists, falls back to the files directly
    in ``data_dir`` whose names match ``pattern``.
    """
    archive, folder = (
        Location(spark, f"{data_dir}/{name}{suffix}") for suffix in (".parquet", "")
    )
    text_files = (
        TextFiles(spark, folder.path, folder.entries()) if folder.exists() else None
    )
    if archive.exists():
        archive_df = spark.read.schema(LINES_SCHEMA).parquet(escape_glob(archive.path))
        archived_files = ArchivedFiles(
            archive_df.select("file_name", "line_no", "line")
        )
        if text_files is None:
            return archived_files
        return MixedFiles(
            [text_files.without(archived_files.file_names()), archived_files]
        )
    if text_files is not None:
        return text_files
    matching_files = Location(spark, data_dir).entries(pattern)
    if not matching_files:
        raise FileNotFoundError(
            f"{data_dir} holds no {name} and no file named like {pattern}"
        )
    return TextFiles(spark, data_dir, matching_files)


def run_skipping_corrupt_files(
    files: Deliveries, action: Callable[[Deliveries], Result]
) -> tuple[Result, list[str]]:
    """Run an action on the files, retrying without each file that cannot be read.

    Returns the result and the names of the skipped files. Unlike Spark's ``ignoreCorruptFiles``,
    this never treats a partially read file as complete.
    """
    corrupt_files = []
    while True:
        try:
            return action(files), corrupt_files
        except (Py4JJavaError, PySparkException) as error:
            name = _find_file_from_error(str(error), files)
            if name is None:
                raise
            log.warning("Going on without %s, which cannot be read", name)
            corrupt_files.append(name)
            files = files.where(F.col("file_name") != name)


def _find_file_from_error(message: str, files: Deliveries) -> str | None:
    match = re.search(r"FAILED_READ_FILE.*? reading file (\S+)\.", message)
    if match is None:
        return None
    path = F.lit(re.sub(f"/{_COPY_PREFIX}(?=[_.])", "/", unquote(match[1])) + "/")
    candidates_df = files.file_names().where(
        path.contains(F.format_string("/%s/", "file_name"))
    )
    return candidates_df.agg(F.max("file_name")).first()[0]


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add an ``is_header`` column that is true where ``line_no`` is 1."""
    return lines_df.withColumn("is_header", F.col("line_no") == 1)


def _is_hidden(name: str) -> bool:
    return _to_visible_name(name) != name


def _to_visible_name(name: str) -> str:
    parts = name.split("/")
    return "/".join(
        _COPY_PREFIX * part.startswith(_HIDDEN_PREFIXES) + part for part in parts
    )


def _require_one_split_per_partition(scan_df: DataFrame) -> None:
    """Raise if a partition contains more than one split.

    Spark packs the smallest splits last, so only the last two partitions need checking.
    """
    partitions = scan_df._jdf.queryExecution().toRdd().partitions()
    last_indices = range(max(len(partitions) - 2, 0), len(partitions))
    if any(len(partitions[index].files()) > 1 for index in last_indices):
        raise RuntimeError(
            "Spark put several splits into one partition; lines would be misnumbered"
        )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Return one row per split, with the number of preceding lines in the same delivery."""
    window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    has_duplicate_header = (F.col("start") == 0) & (F.row_number().over(window) > 1)
    n_lines = F.col("count") - F.col("extra_headers")
    return (
        lines_df.groupBy("file_name", *_SPLIT_KEY)
        .count()
        .withColumn("extra_headers", has_duplicate_header.cast("int"))
        .select(
            *_SPLIT_KEY,
            "extra_headers",
            (F.sum(n_lines).over(window) - n_lines).alias("lines_before"),
        )
    )
