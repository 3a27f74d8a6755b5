"""Storage for validation results: a table of valid records and a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally.operators import validation
from wardtally.sources.filesystem import Location
from wardtally.sources.tables import read_parquet

DELIVERY, REPLAY = 1, 2


class RoutedLines:
    """Validated lines, partitioned by ``outcome`` (``valid`` or ``refused``) and ``attempt``.

    A single write populates both outputs, so each line is parsed once. Every line is in exactly one
    output, even after a replay. Only rejected lines retain their raw text.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = (
            StructType(list(schema)).add("outcome", "string").add("attempt", "integer")
        )

    @classmethod
    def write(cls, validated_df: DataFrame, path: str) -> RoutedLines:
        """Write a delivery's validated lines, overwriting all output from previous runs."""
        _replace(
            _add_partition_columns(validated_df, DELIVERY), path, "outcome", "attempt"
        )
        return cls(validated_df.sparkSession, path, validated_df.schema)

    def exists(self) -> bool:
        """Return whether a delivery has been fully written."""
        return Location(self._spark, f"{self._path}/_SUCCESS").exists()

    def first_refusals(self) -> DataFrame:
        """Return the original dead letters, from a snapshot that replays do not modify."""
        path = f"{self._path}/_first_refusals/lines"
        rejected_df = self.refused()
        if not Location(self._spark, f"{path}/_SUCCESS").exists():
            _replace(rejected_df, path)
        return read_parquet(self._spark, path, rejected_df.schema)

    def write_replay(self, validated_df: DataFrame) -> None:
        """Write the revalidated :meth:`first_refusals`, overwriting any previous replay."""
        replay_df = _add_partition_columns(validated_df, REPLAY).drop("outcome")
        recovered_df = replay_df.where("error IS NULL").drop("attempt")
        _replace(recovered_df, f"{self._path}/outcome=valid/attempt={REPLAY}")
        _replace(
            replay_df.where("error IS NOT NULL"),
            f"{self._path}/outcome=refused",
            "attempt",
        )

    def judged(self, attempt: int = DELIVERY) -> DataFrame:
        """Return the lines from both outputs that were last validated in the given attempt."""
        return self._read(f"attempt = {attempt}")

    def valid(self) -> DataFrame:
        """Return the valid records, including those recovered by a replay."""
        return validation.valid(self._read("outcome = 'valid'"))

    def refused(self) -> DataFrame:
        """Return the lines that are still rejected, with their latest rejection reason."""
        return validation.refused(self._read("outcome = 'refused'"))

    def _read(self, condition: str) -> DataFrame:
        stored_df = read_parquet(self._spark, self._path, self._schema)
        return stored_df.where(condition).drop("outcome", "attempt")


def _add_partition_columns(validated_df: DataFrame, attempt: int) -> DataFrame:
    return validated_df.withColumns(
        {
            "line": F.expr("if(error IS NULL, NULL, line)"),
            "outcome": F.expr("if(error IS NULL, 'valid', 'refused')"),
            "attempt": F.lit(attempt),
        }
    )


def _replace(df: DataFrame, path: str, *partition_by: str) -> None:
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
