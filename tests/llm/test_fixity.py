"""The fixity audit detects each type of corruption in deliberately corrupted synthetic archives."""

import base64
import gzip
import hashlib
import itertools
import random

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows
from wardtally.llm.fixity import build_trees, load_trees
from wardtally.llm.warc import read_records


def record(record_number, block=None, zipped=False, with_id=True):
    block = random.Random(record_number).randbytes(900) if block is None else block
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\n"
        + (b"WARC-Record-ID: <urn:test:%d>\r\n" % record_number if with_id else b"")
        + b"WARC-Block-Digest: sha1:%s\r\n"
        % base64.b32encode(hashlib.sha1(block).digest())
        + b"Content-Length: %d\r\n\r\n" % len(block)
    )
    record_bytes = header + block + b"\r\n\r\n"
    return gzip.compress(record_bytes, mtime=0) if zipped else record_bytes


def flipped(data, offset=-100):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset:][1:]


def get_record_offsets(records):
    return [0, *itertools.accumulate(map(len, records))]


def write_replicas(base_dir, **replicas):
    for name, files in replicas.items():
        (base_dir / name).mkdir()
        for file, records in files.items():
            (base_dir / name / file).parent.mkdir(exist_ok=True)
            (base_dir / name / file).write_bytes(b"".join(records))
    return {name: str(base_dir / name) for name in replicas}


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
@pytest.mark.parametrize("split", [333, 5000, 10**9])
def test_corrupt_archive_yields_same_records_for_any_split_size(tmp_path, name, split):
    zipped = name.endswith(".gz")
    records = [record(n, zipped=zipped) for n in range(12)]
    records[1] = record(1, b"", zipped)
    records[3] = flipped(records[3])
    records[5] = bytes(len(records[5]))
    records[7] = record(7, random.Random(0).randbytes(100_000), zipped, with_id=False)
    records[11] = records[11][:500]
    (tmp_path / name).write_bytes(b"".join(records))

    *offsets, size = get_record_offsets(records)
    ranges = [(start, min(start + split, size)) for start in range(0, size, split)]
    parsed = [
        rec for bounds in ranges for rec in read_records(str(tmp_path / name), *bounds)
    ]
    assert [rec.offset for rec in parsed] == offsets
    assert [rec.digest for rec in parsed] == [
        hashlib.sha256(raw).hexdigest() for raw in records
    ]
    assert [n for n, rec in enumerate(parsed) if not rec.intact] == [3, 5, 11]
    assert (parsed[2].record_id, parsed[7].record_id) == ("<urn:test:2>", None)


def test_nested_archive_larger_than_buffer_is_read_as_one_record(tmp_path):
    outer = record(1, record(2) * 5000)
    (tmp_path / "a.warc").write_bytes(outer)
    (parsed,) = read_records(str(tmp_path / "a.warc"), 0, len(outer))
    assert parsed == (
        0,
        len(outer),
        "<urn:test:1>",
        True,
        hashlib.sha256(outer).hexdigest(),
    )


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_nested_archive_adds_no_leaves_for_any_split_size(spark, tmp_path, name):
    zipped = name.endswith(".gz")
    payloads = (random.Random(n).randbytes(20_000) for n in range(10, 16))
    inner = b"".join(record(10 + n, block, zipped) for n, block in enumerate(payloads))
    records = [
        record(1, zipped=zipped),
        record(2, inner, zipped),
        record(3, zipped=zipped),
    ]
    replicas = write_replicas(tmp_path, one={name: records})
    unsplit_roots, split_roots = (
        collect_sorted_rows(build_trees(spark, replicas, size).roots())
        for size in (10**9, 9000)
    )
    assert split_roots == unsplit_roots
    assert unsplit_roots[0][2:] == (3, get_record_offsets(records)[-1])


def test_identical_replicas_have_equal_roots_and_no_findings(spark, tmp_path):
    files = {
        "_a b%20.warc": [record(1), record(1), record(2)],
        "deep/c.warc.gz": [record(3, zipped=True)],
    }
    replicas = write_replicas(
        tmp_path, one=files, two={**files, "empty.warc": [], "notes.txt": [b"x"]}
    )
    trees = build_trees(spark, replicas, split_bytes=700)
    (_, root, record_count, _), (_, other_root, _, _) = collect_sorted_rows(
        trees.roots()
    )
    assert root == other_root and record_count == 4
    assert_rows_equal(trees.findings(), [])


def test_traverses_only_mismatched_subtrees(spark, tmp_path):
    intact = [record(n) for n in range(400)]
    corrupted = [*intact[:250], flipped(intact[250]), *intact[251:]]
    replicas = write_replicas(
        tmp_path,
        one={"a.warc": intact, "b.warc": intact},
        two={"a.warc": corrupted, "b.warc": intact},
    )
    trees = build_trees(spark, replicas, split_bytes=100_000)
    offset = get_record_offsets(intact)[250]
    assert_rows_equal(
        trees.suspects().select("replica", "offset"), [("one", offset), ("two", offset)]
    )
    assert_rows_equal(
        trees.findings(),
        [
            (
                "two",
                "a.warc",
                offset,
                len(intact[250]),
                "<urn:test:250>",
                "corrupt",
                "one",
            )
        ],
    )


def test_reports_each_finding_type(spark, tmp_path):
    first = record(1)
    second = record(2)
    third = record(3)
    intact = {
        name: [first, second]
        for name in ("zeroed", "cut", "forged", "lost", "shifted", "added")
    }
    corrupted = {
        "zeroed": [first, bytes(len(second))],
        "cut": [first, second[:300]],
        "forged": [first, record(2, b"another text")],
        "shifted": [second],
        "added": [first, second, third],
    }
    contents = {}
    for replica, files in {"a": intact, "b": intact, "c": corrupted}.items():
        contents[replica] = {f"{name}.warc": records for name, records in files.items()}
        contents[replica]["split.warc"] = [record(4, replica.encode())]
    findings = build_trees(spark, write_replicas(tmp_path, **contents)).findings()
    assert_rows_equal(
        findings.select(
            "replica", "file", "offset", "record_id", "finding", "good_replica"
        ),
        [
            ("c", "zeroed.warc", len(first), "<urn:test:2>", "corrupt", "b"),
            ("c", "cut.warc", len(first), "<urn:test:2>", "corrupt", "b"),
            ("c", "forged.warc", len(first), "<urn:test:2>", "altered", "b"),
            ("c", "lost.warc", 0, "<urn:test:1>", "missing", "b"),
            ("c", "lost.warc", len(first), "<urn:test:2>", "missing", "b"),
            ("c", "shifted.warc", 0, "<urn:test:1>", "missing", "b"),
            ("c", "shifted.warc", 0, "<urn:test:2>", "moved", "b"),
            ("c", "added.warc", len(first + second), "<urn:test:3>", "extra", None),
            *[
                (replica, "split.warc", 0, "<urn:test:4>", "disputed", None)
                for replica in "abc"
            ],
        ],
    )


def test_saved_trees_detect_later_replica_changes(spark, tmp_path, at_any_size):
    records = [record(n) for n in range(3)]
    replica_dir = write_replicas(tmp_path, only={"a.warc": records})["only"]
    build_trees(spark, {"then": replica_dir}, split_bytes=700).save(f"{tmp_path}/trees")
    (tmp_path / "only" / "a.warc").write_bytes(records[0] + flipped(records[1]))

    baseline = load_trees(spark, f"{tmp_path}/trees")
    findings = build_trees(spark, {"now": replica_dir}).beside(baseline).findings()
    assert_rows_equal(
        findings.select("replica", "record_id", "finding"),
        [("now", "<urn:test:1>", "corrupt"), ("now", "<urn:test:2>", "missing")],
    )
    with pytest.raises(ValueError, match="then"):
        baseline.beside(baseline)


def test_corruption_shared_by_all_replicas_is_reported_as_unreadable(spark, tmp_path):
    files = {"a.warc": [record(1), flipped(record(2))]}
    trees = build_trees(spark, write_replicas(tmp_path, one=files, two=files))
    assert_rows_equal(trees.findings(), [])
    assert_rows_equal(
        trees.unreadable().select("replica", "record_id"),
        [("one", "<urn:test:2>"), ("two", "<urn:test:2>")],
    )


def test_empty_replicas_have_no_findings_and_missing_replica_raises(spark, tmp_path):
    replicas = write_replicas(tmp_path, one={}, two={})
    assert_rows_equal(build_trees(spark, replicas).findings(), [])
    with pytest.raises(FileNotFoundError):
        build_trees(spark, {**replicas, "three": str(tmp_path / "three")})
