"""License notice detection with prioritised signature rules, using only DataFrame functions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.corpus import select_id_and_text, replicate_rows, row_hash
from wardtally.operators.frames import alias_columns, with_column_no_pushdown

_DOCUMENT_KEY = ("doc_id", "row_hash")
# Sentinel rule index. Every document gets one row with this index in addition to its matches.
_NO_RULE = -1


class Rule(NamedTuple):
    """A regex over tokenised text, evaluated only if the text contains one of the ``keywords``.

    An unlabelled rule only suppresses other matches. A base rule's label is always reported.
    """

    label: str | None
    priority: int
    keywords: Sequence[str]
    pattern: str
    is_base: bool = False


BASE_RULES = (
    Rule("mit", 2, ["license"], "mit license", is_base=True),
    Rule("apache", 2, ["apache"], "apache license", is_base=True),
    Rule("gpl", 2, ["license"], "general public license", is_base=True),
)


def read_rules(
    path: Path = Path(__file__).with_name("license_rules.txt"),
) -> list[Rule]:
    """Parse a rules file. See the bundled ``license_rules.txt`` for the format."""
    macros, rules = {}, []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("<"):
            name, expansion = line.split(" = ", 1)
            macros[name] = expansion
        elif line and not line.startswith("#"):
            label, priority, keywords, pattern = line.split(maxsplit=3)
            pattern = re.sub("<[a-z]+>", lambda match: macros[match[0]], pattern)
            label = None if label == "-" else label
            rules.append(Rule(label, int(priority), keywords.split(","), pattern))
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licenses in each ``text`` using the base rules plus the given or bundled rules.

    Text is lowercased and tokenised on non-alphanumeric ASCII characters. Keywords are found with
    one set lookup per word, and only their rules are evaluated. A match is suppressed if it
    overlaps a higher-priority match or is contained in one of equal priority. For identical spans,
    the earlier rule breaks the tie. Only match positions are shuffled.

    Returns one row per input row: ``doc_id``, ``n_words``, the base rule match count ``n_base``,
    those matches' ``first_word`` and ``last_word`` (zero-based start positions, or null) and
    ``base_labels``, all ``labels``, a ``score`` and the unsuppressed ``detections`` with their word
    spans. Labels are deduplicated, sorted and comma-separated. The score is the highest detection
    priority divided by the highest priority of any labelled rule, or 0 if there are no detections.

    Null or empty text has zero words and empty labels, and long texts are scanned in full. Rows
    with null or duplicate IDs each get a result. Empty input produces no rows, and other columns
    are ignored.
    """
    rules = [*BASE_RULES, *(read_rules() if rules is None else rules)]
    matches = _resolve_overlaps(
        _find_matches(docs, rules), sorted({rule.priority for rule in rules})
    )

    is_base = F.col("is_base")
    is_detection = F.expr("stands AND label IS NOT NULL")
    top_priority = F.max(F.when(is_detection, F.col("priority")))
    detection = F.struct("start", "end", "label", "priority")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    aggregations = alias_columns(
        n_words=F.max("n_words"),
        n_base=F.count_if(is_base),
        first_word=F.min(F.when(is_base, F.col("start"))),
        last_word=F.max(F.when(is_base, F.col("start"))),
        base_labels=collect_labels(is_base),
        labels=collect_labels(is_base | is_detection),
        score=F.coalesce(top_priority, F.lit(0))
        / max(rule.priority for rule in rules if rule.label),
        detections=F.sort_array(F.collect_list(F.when(is_detection, detection))),
    )
    scanned = matches.groupBy(*_DOCUMENT_KEY, "repeats").agg(*aggregations)
    return replicate_rows(scanned, F.col("repeats")).drop("row_hash", "repeats")


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return matches as word spans ``[start, end)``, with duplicate rows counted in ``repeats``."""
    # The Kelvin sign is the only non-ASCII character that lowercases to a single ASCII letter.
    lowered = F.lower(
        F.replace("text", F.lit("\N{KELVIN SIGN}"), F.lit("\N{DEGREE SIGN}"))
    )
    words = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    rows = with_column_no_pushdown(
        select_id_and_text(docs).select("*", row_hash()), "words", words
    )
    rows = with_column_no_pushdown(
        rows, "gated", _get_candidate_rules(F.col("words"), rules)
    )
    # Prefix every word with a space so that the space count equals the word count.
    line = F.expr(
        "if(size(gated) > 0, concat(' ', array_join(words, ' '), ' '), NULL) AS line"
    )
    rows = rows.select(
        *_DOCUMENT_KEY, F.size("words").cast("bigint").alias("n_words"), "gated", line
    )

    candidates = rows.withColumn("rule", F.explode(F.array_append("gated", _NO_RULE)))
    patterns = _build_literal(
        [f" (?:{rule.pattern})(?= )" for rule in rules], "array<string>"
    )
    candidates = candidates.withColumn("pattern", F.get(patterns, "rule"))
    candidates = with_column_no_pushdown(
        candidates, "found", F.expr("regexp_extract_all(line, pattern, 0)")
    )
    relative_spans = F.expr("""transform(
            slice(arrays_zip(split(line, pattern), found), 1, size(found)),
            (pair, place) -> struct(place, regexp_count(pair['0'], ' ') AS skipped,
                                    regexp_count(pair.found, ' ') AS length))""")
    matches = candidates.where(f"size(found) > 0 OR rule = {_NO_RULE}")
    matches = matches.select(
        *_DOCUMENT_KEY, "n_words", "rule", F.inline_outer(relative_spans)
    )

    deduplicated = matches.groupBy(*matches.columns).agg(F.count("*").alias("repeats"))
    match_window = Window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("place")
    end = F.sum(F.expr("skipped + length")).over(match_window)
    rule_schema = "struct<label string, priority int, is_base boolean>"
    rule_info = F.get(
        _build_literal([rule._asdict() for rule in rules], f"array<{rule_schema}>"),
        "rule",
    )
    spans = deduplicated.repartition(*_DOCUMENT_KEY).withColumns(
        {"end": end, "of": rule_info}
    )
    return spans.selectExpr(
        *_DOCUMENT_KEY,
        "repeats",
        "n_words",
        "rule",
        "end - length AS start",
        "end",
        "of.*",
    )


def _get_candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    rule_indices = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_indices[keyword].append(index)
    keyword_map = _build_literal(rule_indices, "map<string, array<int>>")
    matched = F.array_intersect(words, F.map_keys(keyword_map))
    return F.array_distinct(
        F.flatten(F.transform(matched, lambda keyword: keyword_map[keyword]))
    )


def _resolve_overlaps(matches: DataFrame, priorities: Sequence[int]) -> DataFrame:
    """Flag unsuppressed matches in ``stands``. Two window passes avoid pairwise comparisons."""
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    # Sort each match after all the matches that contain it.
    sort_keys = [start, -end, -priority, F.col("rule")]
    preceding, following = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )
    suppressed = F.lit(False)
    for level in priorities:
        contained = F.max(F.when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = (
            F.max(F.when(priority > level, end)).over(preceding) > start
        )
        overlaps_following = (
            F.min(F.when(priority > level, start)).over(following) < end
        )
        suppressed |= (priority == level) & (
            contained | overlaps_preceding | overlaps_following
        )
    return matches.withColumn("stands", ~suppressed.eqNullSafe(True))


def _build_literal(value: object, data_type: str) -> Column:
    """Build a complex literal as a single expression that Spark constant-folds before execution."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
