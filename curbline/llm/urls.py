"""URL filtering with allow and block rules, indexed as a memory-mapped array of digests.

A rule is a host followed by a path prefix, such as ``example.org/es/``. It matches URLs on that
host or any subdomain whose path starts with the prefix. Spark generates the few candidate rules
for each URL, and their 64-bit xxhash digests are looked up by binary search. Every hit is checked
against the stored rule text, so hash collisions never affect a verdict. All workers on a node
share one copy of the index through the page cache. A rule set too large to distribute to every
node stays in a table and is joined to the same candidates instead.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    flatten,
    left,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from curbline.llm.arrays import run_offsets, expand_spans
from curbline.llm.words import null_to_empty
from curbline.operators.frames import select_without_inlining
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage import files
from curbline.storage.workspace import Workspace, materialize

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 256 * 1024 * 1024

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 24


@dataclass(frozen=True)
class RuleIndex:
    """Materialized rules with their distinct host label counts and path lengths.

    ``file_name`` is the index file distributed to executors, or None if the rules are too large.
    """

    rules: DataFrame
    file_name: str | None
    label_counts: list[int]
    path_lengths: list[int]

    @classmethod
    def build(cls, rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> "RuleIndex":
        """Index ``rules(host, path, verdict)``, writing an index file if they fit in ``max_bytes``.

        Rules with no host or no verdict are ignored, and a rule with no path matches every path.
        Any verdict other than ``allow`` blocks, and blocking takes precedence on conflict.
        """
        host = _ascii_lower(col("host"))
        path = null_to_empty("path")
        path = when((path == "") | path.startswith("/"), path).otherwise(
            concat(lit("/"), path)
        )
        normalized_rules = (
            rules.filter((host != "") & col("verdict").isNotNull())
            .groupBy(host.alias("host"), path.alias("path"))
            .agg(bool_or(col("verdict") != ALLOW).alias("blocks"))
            .withColumn("rule", concat("host", "path"))
        )
        materialized_rules = materialize(normalized_rules)
        index_bytes, label_counts, path_lengths = materialized_rules.agg(
            F.sum(octet_length("rule") + _BYTES_PER_RULE),
            collect_set(size(split("host", r"\."))),
            collect_set(F.length("path")),
        ).first()
        table = materialized_rules.select("rule", "blocks")
        file_name = (
            _distribute_rule_index(table) if (index_bytes or 0) <= max_bytes else None
        )
        return cls(
            table, file_name, sorted(label_counts, reverse=True), sorted(path_lengths)
        )

    def candidates(self, host: Column, path: Column) -> Column:
        """Build a candidate rule per indexed label count and path length, longest host first."""
        lengths = lit(self.path_lengths).cast("array<int>")

        def build_domain_candidates(label_count: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -label_count)
            return transform(lengths, lambda length: concat(domain, left(path, length)))

        return flatten(
            transform(
                lit(self.label_counts).cast("array<int>"), build_domain_candidates
            )
        )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    The longest matching rule applies, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` gets an
    empty host and path. There is no URL length limit. Duplicate rows are preserved, and empty
    input returns no rows. Other columns, including nulls, pass through unless an added column has
    the same name.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    keys = index.candidates(col("host"), col("path"))
    if index.file_name:
        with_rule = _match_rules_by_index(parsed, keys, index.file_name)
    else:
        with_rule = _match_rules_by_join(parsed, keys, index.rules)
    is_blocked = col("rule.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return with_rule.withColumns({"rule": col("rule.rule"), "verdict": verdict})


def find_longest_match(
    rules: pa.Table, candidates: pa.ListArray, digests: pa.ListArray
) -> pa.StructArray:
    """Return each row's longest candidate found in ``rules``, which must be sorted by digest."""
    rule_digests = rules["digest"].to_numpy()
    candidate_digests = digests.flatten().to_numpy()
    starts = np.searchsorted(rule_digests, candidate_digests, "left")
    counts = np.searchsorted(rule_digests, candidate_digests, "right") - starts
    candidate_idx = np.repeat(np.arange(len(candidate_digests)), counts)
    rule_idx = expand_spans(starts, counts)

    texts = candidates.flatten().take(candidate_idx)
    exact_matches = np.flatnonzero(
        pc.equal(rules["rule"].take(rule_idx), texts).to_numpy()
    )
    row_idx = pc.list_parent_indices(candidates).to_numpy()[
        candidate_idx[exact_matches]
    ]
    sort_order = np.lexsort((-pc.utf8_length(texts).to_numpy()[exact_matches], row_idx))
    longest_matches = sort_order[run_offsets(row_idx[sort_order])[:-1]]

    best_rule_idx = np.full(len(candidates), -1)
    best_rule_idx[row_idx[longest_matches]] = rule_idx[exact_matches[longest_matches]]
    matched_rules = rules.select(["rule", "blocks"]).take(
        pa.array(best_rule_idx, mask=best_rule_idx < 0)
    )
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matched_rules],
        matched_rules.column_names,
    )


def _distribute_rule_index(rules: DataFrame) -> str:
    """Distribute the rules to executors as an Arrow file sorted by digest, and return its name."""
    hashed_rules = rules.select(xxhash64("rule").alias("digest"), "rule", "blocks")
    table = hashed_rules.toArrow().sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    workspace = Workspace(rules.sparkSession)
    name = f"{workspace.name}.arrow"
    files.write_bytes(
        workspace.spark, workspace.path(name), sink.getvalue().to_pybytes()
    )
    workspace.spark.sparkContext.addFile(workspace.path(name))
    return name


def _match_rules_by_index(pages: DataFrame, keys: Column, file_name: str) -> DataFrame:
    """Add the longest match among each row's ``keys`` as the ``rule`` struct, without a shuffle."""

    @arrow_udf("struct<rule: string, blocks: boolean>")
    def match_rule(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rules = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).read_all()
        for candidates, digests in batches:
            yield find_longest_match(rules, candidates, digests)

    digests = transform(keys, lambda key: xxhash64(key))
    with_candidates = pages.withColumn(
        "rule", struct(keys.alias("keys"), digests.alias("digests"))
    )
    return select_without_inlining(with_candidates, "*").withColumn(
        "rule", match_rule("rule.keys", "rule.digests")
    )


def _match_rules_by_join(pages: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    """Match rules like :func:`_match_rules_by_index`, but with joins.

    Each distinct address is looked up once, and skewed join keys are salted.
    """
    address = concat("host", "path").alias("address")
    distinct_addresses = materialize(pages.select("host", "path").distinct())
    candidates = distinct_addresses.select(
        address, posexplode(keys).alias("turn", "rule")
    )
    matches = lookup(
        candidates, LookupTable(rules, "rule", is_small=False), how="inner"
    )
    longest_match = max_by(
        struct("rule", "blocks"), struct(F.length("rule"), -col("turn"))
    )
    rule_lookup = LookupTable.measured(
        matches.groupBy("address").agg(longest_match.alias("rule")), "address"
    )
    keyed_pages = pages.drop("rule").select(struct("*").alias("page"), address)
    return lookup(keyed_pages, rule_lookup).select("page.*", "rule")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
