"""Document fingerprinting and edit detection with Merkle trees.

The root hashes a text's sections, each section its paragraphs, and each paragraph its sentences, so
edits can be located even in text without line breaks. Every character belongs to one sentence.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardtally.llm.batches import split_batches
from wardtally.llm.corpus import select_id_and_text

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
# A section ends at a blank line or, on average, after this many paragraphs. Boundaries are
# content-defined (by paragraph digest), so an insertion does not shift later boundaries.
_PARAGRAPHS_PER_SECTION = 8
_CHUNK_BYTES = 1 << 20
_MAX_CACHED_CHARS = 1 << 20


class MerkleNode(NamedTuple):
    """A text span with its SHA-256 digest, length in code points and ordered child nodes."""

    digest: bytes
    length: int
    parts: Sequence[MerkleNode] | None


class Edit(NamedTuple):
    """A replacement of code points ``[start, end)`` with ``[new_start, new_end)``."""

    start: int
    end: int
    new_start: int
    new_end: int


def _node_type(child_type: pa.DataType) -> pa.DataType:
    return pa.struct(
        {"digest": pa.binary(), "length": pa.int64(), "parts": pa.list_(child_type)}
    )


_TREE_TYPE = _node_type(_node_type(_node_type(_node_type(pa.bool_()))))
_EDIT_TYPE = pa.struct(dict.fromkeys(Edit._fields, pa.int64()))
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "edits": pa.list_(_EDIT_TYPE),
    }
)
_FINGERPRINTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "fingerprint": pa.string(), "tree": _TREE_TYPE}
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (the root digest in hex) and full ``tree``.

    Fingerprints match if and only if the texts do. A stored tree can be used instead of its text in
    :func:`compare_versions`. No shuffle is required.

    Null text is treated as empty, and long texts are hashed in full. Null or duplicate IDs get no
    special handling. Empty input produces no rows, and other columns are ignored.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = MerkleTreeBuilder()
        for chunk in split_batches(batches, _CHUNK_BYTES):
            trees = [builder.tree(text) for text in chunk["text"].to_pylist()]
            root_digests = [tree.digest.hex() for tree in trees]
            yield pa.record_batch(
                [chunk["doc_id"], root_digests, trees], _FINGERPRINTS_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint, from_arrow_schema(_FINGERPRINTS_SCHEMA)
    )


def compare_versions(
    df: DataFrame, original_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Compare each row's ``version_cols`` with its ``original_col``. Each holds a text or a tree.

    The original is replaced by its fingerprint. Each version is replaced by a struct of its own
    ``fingerprint``, the ``edits`` that transform the original into it, and its ``likeness``: the
    fraction of characters in both texts that are unchanged. Only differing subtrees are traversed.

    Null is treated as empty text, and two empty texts have a ``likeness`` of 1. Long texts are
    compared in full. A moved span is reported as a deletion and an insertion, and repeated spans
    are matched in order. Returns one row per input row, with all other columns passed through
    regardless of their names.
    """
    # Use positional column names inside the task so that any input column name is supported.
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    original_col, *version_cols = (
        f"_{df.columns.index(name)}" for name in (original_col, *version_cols)
    )
    result_schema = pa.schema(
        {original_col: pa.string(), **dict.fromkeys(version_cols, _COMPARISON_TYPE)}
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = MerkleTreeBuilder()
        for batch in batches:
            results = {name: [] for name in result_schema.names}
            for values in zip(*(batch[name] for name in result_schema.names)):
                old, *versions = (builder.tree(value.as_py()) for value in values)
                results[original_col].append(old.digest.hex())
                for name, new in zip(version_cols, versions):
                    edits = locate_edits(old, new)
                    results[name].append(
                        (new.digest.hex(), _compute_similarity(old, new, edits), edits)
                    )
            columns = {
                field.name: pa.array(results[field.name], field.type)
                for field in result_schema
            }
            yield pa.record_batch(
                {n: columns.get(n, batch[n]) for n in batch.column_names}
            )

    new_fields = {field.name: field for field in from_arrow_schema(result_schema)}
    schema = StructType([new_fields.get(field.name, field) for field in renamed.schema])
    return renamed.mapInArrow(compare, schema).toDF(*df.columns)


class MerkleTreeBuilder:
    """Builds Merkle trees, caching recent paragraphs because versions of a text share most."""

    def __init__(self) -> None:
        self._paragraphs: dict[str, MerkleNode] = {}
        self._chars = 0

    def tree(self, source: str | dict | None) -> MerkleNode:
        """Build a tree from text, or deserialise a stored tree."""
        if isinstance(source, dict):
            children = source["parts"] and [
                self.tree(child) for child in source["parts"]
            ]
            return MerkleNode(source["digest"], source["length"], children)
        if self._chars > _MAX_CACHED_CHARS:
            self._paragraphs, self._chars = {}, 0
        sections, paragraphs = [], []
        for text in _PARAGRAPH.findall(source or ""):
            paragraphs.append(self._paragraphs.get(text) or self._paragraph(text))
            if (
                text.endswith("\n\n")
                or paragraphs[-1].digest[0] % _PARAGRAPHS_PER_SECTION == 0
            ):
                sections.append(_build_branch(paragraphs))
                paragraphs = []
        return _build_branch(
            [*sections, _build_branch(paragraphs)] if paragraphs else sections
        )

    def _paragraph(self, text: str) -> MerkleNode:
        sentences = [
            MerkleNode(
                hashlib.sha256(b"\0" + sentence.encode()).digest(), len(sentence), None
            )
            for sentence in _SENTENCE.findall(text)
        ]
        self._chars += len(text)
        return self._paragraphs.setdefault(text, _build_branch(sentences))


def _build_branch(children: list[MerkleNode]) -> MerkleNode:
    """Build a branch node. A distinct prefix byte prevents hash collisions with leaf nodes."""
    digest = hashlib.sha256(
        b"\1" + b"".join([child.digest for child in children])
    ).digest()
    return MerkleNode(digest, sum([child.length for child in children]), children)


def locate_edits(old: MerkleNode, new: MerkleNode) -> list[Edit]:
    """Return the ordered, sentence-level edits that transform ``old`` into ``new``."""
    return list(_diff_nodes([old], [new], 0, 0))


def _diff_nodes(
    old: Sequence[MerkleNode], new: Sequence[MerkleNode], start: int, new_start: int
) -> Iterator[Edit]:
    """Align matching nodes at one level and recurse only into the unmatched nodes between them."""
    old_cursor, new_cursor = 0, 0
    for old_index, new_index in [
        *_align_matching_nodes(old, new),
        (len(old), len(new)),
    ]:
        removed, added = old[old_cursor:old_index], new[new_cursor:new_index]
        end = start + sum(node.length for node in removed)
        new_end = new_start + sum(node.length for node in added)
        if removed and added and removed[0].parts and added[0].parts:
            children = (
                [child for node in nodes for child in node.parts]
                for nodes in (removed, added)
            )
            yield from _diff_nodes(*children, start, new_start)
        elif removed or added:
            yield Edit(start, end, new_start, new_end)
        match_length = old[old_index].length if old_index < len(old) else 0
        old_cursor = old_index + 1
        new_cursor = new_index + 1
        start = end + match_length
        new_start = new_end + match_length


def _align_matching_nodes(
    old: Sequence[MerkleNode], new: Sequence[MerkleNode]
) -> list[tuple[int, int]]:
    """Match nodes by digest and return the longest increasing subsequence of index pairs."""
    new_indices = defaultdict(deque)
    for index, node in enumerate(new):
        new_indices[node.digest].append(index)
    # chains[k] is the chain of k + 1 pairs with the smallest tail, as (last pair, previous chain).
    tails, chains = [], []
    for index, node in enumerate(old):
        if new_indices.get(node.digest):
            new_index = new_indices[node.digest].popleft()
            k = bisect.bisect_left(tails, new_index)
            tails[k : k + 1] = [new_index]
            chains[k : k + 1] = [((index, new_index), chains[k - 1] if k else None)]
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return pairs[::-1]


def _compute_similarity(
    old: MerkleNode, new: MerkleNode, edits: Sequence[Edit]
) -> float:
    edited_chars = sum(
        edit.end - edit.start + edit.new_end - edit.new_start for edit in edits
    )
    return 1 - edited_chars / max(old.length + new.length, 1)
