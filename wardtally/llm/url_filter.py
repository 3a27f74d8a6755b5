"""Match URLs against blocklists and allowlists using only built-in DataFrame functions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.corpus import replicate_rows
from wardtally.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(host, path, verdict)`` rules. Read long lists from files."""
    rule_col = F.explode(
        F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    )
    rules_df = spark.range(0, 1, 1, 1).select(rule_col.alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Assign each page the verdict of the best rule matching its ``url``, or ``default`` if none.

    A rule has a ``host``, a ``path`` and a ``verdict`` ("allow" or "block"). It matches URLs on that
    host or any subdomain whose path starts with the rule's path. The longest rule takes precedence;
    ties are broken by the longer host, then by preferring "block".

    Each URL is expanded into candidate host suffixes and path prefixes, which are joined to the
    rules on the first ``prefix_bytes`` (1 to 7) bytes of their SHA-256 digest. Matches are then
    verified against the full digest, so the work per URL does not grow with the number of rules.
    The rules are broadcast only if they pass a size check; otherwise hot join keys are salted.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matched ``rule`` (or null)
    and ``verdict``. The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end
    of the URL. It includes any port or user name, and its ASCII letters are lowercased. The path
    runs from there to ``?``, ``#`` or the end.

    A null URL, or one without ``://``, has an empty host and path and gets the default. Expansion of
    very long URLs is bounded by the rule lengths. Null and duplicate ids get no special handling.
    Rules without a host are ignored, a null rule path is treated as empty, and an unknown verdict
    raises an error. Empty ``pages`` produces no rows, empty ``rules`` gives every page the default,
    and other columns are ignored.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be 'allow' or 'block', and a prefix 1 to 7 bytes long"
        )
    rule_lookup = Lookup(_hash_rules(rules, prefix_bytes), ["prefix"])

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    # Evaluate duplicate rows once. If the rules are broadcast, the later groupBy reuses this shuffle.
    distinct_df = parsed_df.groupBy(*parsed_df.columns).agg(
        F.count("*").alias("repeats")
    )
    candidates = distinct_df.withColumn(
        "expression", F.explode_outer(_url_lookup_expressions(rule_lookup.rows))
    )
    candidates = candidates.withColumn("digest", _digest(F.col("expression")))
    candidates = candidates.withColumn(
        "prefix", _hash_prefix(F.col("digest"), prefix_bytes)
    )

    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_match_df = (
        rule_lookup.join_to(candidates)
        .groupBy(*distinct_df.columns)
        .agg(F.max(match_precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return replicate_rows(best_match_df, F.col("repeats")).select(
        *parsed_df.columns, "best.rule", verdict
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat_ws(" ", F.lit("A URL rule has the unknown verdict"), verdict)
    )
    rules = rules.where("host != ''").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    rule = F.concat("host", "path")
    digest = _digest(F.struct("host", "path"))
    precedence = F.struct(F.length(rule), F.length("host"), rule.alias("rule"), verdict)
    return rules.distinct().select(
        _hash_prefix(digest, prefix_bytes).alias("prefix"),
        digest.alias("rule_digest"),
        precedence.alias("precedence"),
        F.size(F.split("host", "[.]")).alias("host_labels"),
        F.length("path").alias("path_length"),
        F.col("path").endswith("/").alias("is_folder"),
    )


def _url_lookup_expressions(hashed_rules: DataFrame) -> Column:
    """Build a URL's candidate ``(host, path)`` keys by truncating it to each distinct rule shape."""
    # The number of shapes is bounded by the longest rule, regardless of the number of rules.
    shapes = hashed_rules.select("host_labels", "path_length", "is_folder")
    shapes_json = shapes.agg(F.to_json(F.collect_set(F.struct("*")))).first()[0]
    shapes = F.from_json(F.lit(shapes_json), f"array<{shapes.schema.simpleString()}>")

    def can_match(shape: Column) -> Column:
        ends_with_slash = F.substring("path", shape.path_length, 1) == "/"
        return (shape.path_length <= F.length("path")) & (
            ends_with_slash | ~shape.is_folder
        )

    def truncate_url(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.host_labels
        )
        return F.struct(
            suffix.alias("host"), F.left("path", shape.path_length).alias("path")
        )

    return F.transform(F.filter(shapes, can_match), truncate_url)


def _digest(expression: Column) -> Column:
    """Hash the host and path, delimited by ``#`` because neither part of a URL can contain it."""
    return F.unhex(F.sha2(F.concat(expression.host, F.lit("#"), expression.path), 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, prefix_bytes)), 16, 10).cast("bigint")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
