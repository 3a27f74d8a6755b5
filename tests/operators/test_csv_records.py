"""CSV record assembly finds the same record boundaries as a sequential reader."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    to_line_rows,
    get_physical_plan,
    session_settings,
)
from wardtally import settings
from wardtally.functions.csv_cells import csv_fields
from wardtally.operators import csv_records as records_module
from wardtally.operators.csv_records import assemble_csv_records
from wardtally.sources.schemas import LINES_SCHEMA


def test_quotes_open_only_at_field_start_and_line_number_gaps_are_ignored(spark):
    lines = {
        1: 'a"b,c',
        2: "",
        3: 'x,"one',
        9: "",
        10**12: 'two"",",y',
        10**13: '"never',
        10**14: "",
    }
    assert_rows_equal(
        assemble_csv_records(
            create_df(spark, [("f", *line) for line in lines.items()], LINES_SCHEMA)
        ),
        [
            ("f", 1, 1, 'a"b,c', False),
            ("f", 3, 10**12, 'x,"one\n\ntwo"",",y', False),
            ("f", 10**13, 10**14, '"never\n', True),
        ],
    )


@pytest.mark.usefixtures("at_any_size")
def test_records_spanning_blocks_match_sequential_reader(spark, monkeypatch):
    monkeypatch.setattr(records_module, "BLOCK_LINES", 3)
    rng = random.Random(2)
    files = {
        str(n): ["".join(rng.choices('aa,,"', k=rng.randrange(5))) for _ in range(40)]
        for n in range(60)
    }
    expected = []
    for name, lines in files.items():
        reader = csv.reader("\n".join(lines).replace("\n", "\n\0").split("\0"))
        first_line = 1
        for fields in reader:
            expected += [(name, first_line, reader.line_num, fields)] if fields else []
            first_line = reader.line_num + 1

    records = assemble_csv_records(create_df(spark, to_line_rows(files), LINES_SCHEMA))
    assert_rows_equal(
        records.select(*records.columns[:3], csv_fields(F.col("record"))), expected
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("block_lines", [20, records_module.BLOCK_LINES])
def test_resolves_first_line_for_records_of_any_length(spark, monkeypatch, block_lines):
    monkeypatch.setattr(records_module, "BLOCK_LINES", block_lines)
    lengths = [
        4094,
        2,
        4095,
        9000,
        *random.Random(3).choices([1, 1, 2, 3, 7, 8, 9, 17, 40], k=600),
    ]
    lines, expected = [], []
    for length in lengths:
        record = ['a,"b', *["c"] * (length - 2), 'd",e'] if length > 1 else ["c"]
        expected.append(
            ("f", len(lines) + 1, len(lines) + length, "\n".join(record), False)
        )
        lines += record
    assert_rows_equal(
        assemble_csv_records(
            create_df(spark, to_line_rows({"f": lines}), LINES_SCHEMA)
        ),
        expected,
    )


def test_single_line_records_are_not_shuffled_with_multiline_records(spark):
    lines = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "'f' AS file_name",
        "id + 1 AS line_no",
        """element_at(array('a,"b', 'c', 'd",e', 'whole'), int(id % 4) + 1) AS line""",
    )
    conf = {
        settings.BROADCAST_BYTES: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        actual = (
            assemble_csv_records(lines)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sum(row.record == 'a,"b\nc\nd",e' for row in actual) == 10_000
    partition_by_line = {
        row.first_line: row.task for row in actual if row.record == "whole"
    }
    assert partition_by_line == {n + 1: n // 10_000 for n in range(3, 40_000, 4)}


def test_shuffle_join_is_not_recomputed_downstream(spark, as_if_large):
    records = assemble_csv_records(
        create_df(spark, to_line_rows({"f": ["a", '"b', 'c"']}), LINES_SCHEMA)
    )
    assert "Join" not in get_physical_plan(records)
    assert_rows_equal(records, [("f", 1, 1, "a", False), ("f", 2, 3, '"b\nc"', False)])
