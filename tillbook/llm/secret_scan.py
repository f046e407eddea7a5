"""Scanning every version of every text for credentials, once, with built-in functions only.

A text's address is its SHA-256, its *blob*. A ledger records which rule versions each blob has been
scanned with and what they found. A scan covers only the pairs of blob and rule version that the
ledger lacks, and then joins the findings back to every path that holds the blob. So copies,
unchanged versions and unchanged rules cost no matching. The ledger holds positions, never secrets.

A null text counts as empty. Every input row, repeated or with a null path, gets one result row.
Findings of different rules may overlap; those that start together come in the order of the rules.
An empty table gives an empty result. Columns other than the path and the text play no part.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.functions.cells import quoted
from tillbook.llm.expressions import let, extract_matches, null_to_empty
from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup
from tillbook.sources.store import TableStore


@dataclass(frozen=True)
class Rule:
    """A finding is a match of ``pattern`` whose ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A number that changes with any edit of the rule, which thus brings on a new scan."""
        definition = f"{self.kind}\n{self.pattern}\n{self.group}\n{self.min_length}"
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )


# Assignments to telling names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[\w-]{35}"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_versions(
    versions: DataFrame,
    ledger: TableStore,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Bring the ledger up to date, in one commit, and report the findings of every version.

    Args:
        versions: A ``text``, and the ``path`` columns that say where and when it was seen.

    Returns:
        Per row: ``path``, a struct of those columns; ``blob``; and ``findings``, each a ``kind``
        with its ``start`` and exclusive ``end`` in code points from 0, sorted by start.
    """
    addressed = versions.select(
        struct(*map(quoted, path)).alias("path"),
        unhex(sha2(null_to_empty("text"), 256)).alias("blob"),
        null_to_empty("text").alias("text"),
    )
    paths = materialize(addressed.drop("text"))
    unseen, n_unseen = materialize_counted(_find_unscanned_blobs(paths, ledger, rules))
    if n_unseen or not ledger.names:
        # Fetching each blob from one of its paths keeps a much-copied text from being a hot key.
        blobs = addressed.withColumn("holder", xxhash64("path")).join(
            unseen, ["blob", "holder"]
        )
        ledger.append("findings", _scan_blobs(blobs, rules))
        ledger.append("scans", unseen.select("blob", "rule_versions"))
        ledger.commit()
    return lookup(paths, _findings_by_blob(ledger, rules), "blob", "left").select(
        "path",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _find_unscanned_blobs(
    paths: DataFrame, ledger: TableStore, rules: Sequence[Rule]
) -> DataFrame:
    """Each ``blob`` that lacks some ``rule_versions``, and one ``holder`` of it."""
    blobs = paths.groupBy("blob").agg(F.min(xxhash64("path")).alias("holder"))
    if not ledger.names:
        return blobs.withColumn("rule_versions", _rule_versions(rules))
    done = flatten(collect_list("rule_versions")).alias("done")
    lacking = array_except(_rule_versions(rules), coalesce("done", array()))
    return (
        blobs.join(ledger.read("scans").groupBy("blob").agg(done), "blob", "left")
        .select("blob", "holder", lacking.alias("rule_versions"))
        .filter("size(rule_versions) > 0")
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A match ends at the summed lengths of all matches and gaps up to it."""
    scans = [
        struct(
            lit(rule.version).alias("rule_version"), _match_spans(rule).alias("steps")
        )
        for rule in rules
    ]
    so_far = Window.partitionBy("blob", "rule_version").orderBy("position")
    return (
        blobs.select("blob", inline(array(*scans)))
        .filter(isnotnull("steps"))
        .distinct()
        .select("blob", "rule_version", posexplode("steps").alias("position", "step"))
        .withColumn("end", F.sum(expr("step.gap + step.length")).over(so_far))
        .filter("step.counts")
        .select("blob", "rule_version", expr("end - step.length").alias("start"), "end")
    )


def _match_spans(rule: Rule) -> Column:
    """For each match: the ``gap`` before it, its ``length`` and whether it ``counts``."""

    def step(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(value) >= rule.min_length).alias("counts"),
        )

    def steps(found: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(found))
        return when(size(found) > 0, zip_with(found, gaps, step))

    is_due = array_contains("rule_versions", rule.version)
    return when(is_due, let(extract_matches("text", rule.pattern), steps))


def _findings_by_blob(ledger: TableStore, rules: Sequence[Rule]) -> DataFrame:
    kinds = lit([rule.kind for rule in rules])
    in_order = sort_array(collect_list(struct("start", "rule", "end")))
    named = transform(
        in_order,
        lambda finding: struct(
            kinds[finding["rule"]].alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        ledger.read("findings")
        .withColumn(
            "rule", array_position(_rule_versions(rules), col("rule_version")) - 1
        )
        .filter("rule >= 0")
        .groupBy("blob")
        .agg(named.alias("findings"))
    )
