"""Incrementally scan all file versions for secrets, skipping content that was already scanned.

Each text is a blob identified by its SHA-256 digest. A ledger records which rule versions have run
on each blob, along with their findings. A scan processes only the (blob, rule version) pairs missing
from the ledger: all rules for new content, and new or modified rules for existing content. Findings
are then joined back to the input rows on the digest. Only built-in expressions and joins are used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.listings import create_listing_df
from cutbook.llm.corpus import text_or_empty
from cutbook.llm.spans import find_matches
from cutbook.operators.joins import lookup_join
from cutbook.scratch import write_through
from cutbook.sources.files import Location

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
# Broadcasting this many blob digests takes about 30 MB.
MAX_BROADCAST_BLOBS = 200_000

_COMMIT_MARKER = ".finished"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports matches whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: str = ""

    @property
    def version(self) -> str:
        """A version hashed from the rule definition, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        """Return this rule's findings, each spanning the full regex match."""

        def is_long_enough(match: Column) -> Column:
            value = match["value"]
            secret = (
                F.regexp_extract(value, self.pattern, self.group)
                if self.group
                else value
            )
            return F.length(secret) >= self.min_length

        def to_finding(match: Column) -> Column:
            span_cols = (match[name].alias(name) for name in ("start", "end"))
            return F.struct(F.lit(self.version).alias("rule"), *span_cols)

        matches = find_matches(text, self.pattern, self.needs)
        return F.transform(F.filter(matches, is_long_enough), to_finding)


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}+"),
)
# The published formats of some widely used credentials.
RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,16}PRIVATE KEY[A-Z ]{0,8}-----",
        needs="-----BEGIN",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}+", needs="_"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}+", needs="xox"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=".eyJ"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@", needs="://"),
)


class BlobLedger:
    """An append-only store of scan results. It holds digests and offsets, never the scanned text.

    Each scan writes its own folder, which becomes visible once its commit marker exists. An
    interrupted scan leaves the ledger unchanged, and concurrent scans at worst duplicate some work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def read(self) -> DataFrame:
        """Return one row per blob and committed scan, with the rule versions run and their findings."""
        markers = [
            name for name in self.folder.names() if name.endswith(_COMMIT_MARKER)
        ]
        paths = [
            (self.folder / name.removesuffix(_COMMIT_MARKER)).literal
            for name in markers
        ]
        if not paths:
            return create_listing_df(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def append(self, scan_df: DataFrame) -> None:
        """Atomically append the results of a scan."""
        scan_id = f"scan-{uuid.uuid4().hex}"
        scan_df.write.parquet((self.folder / scan_id).path)
        (self.folder / f"{scan_id}{_COMMIT_MARKER}").create_text("")


def scan_secrets(
    versions_df: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add `blob` and `spans` to every row of `versions_df`.

    Only `text` is read. Other columns, such as path and commit, pass through, and duplicate rows
    are preserved. Null text is treated as the empty blob and has no spans. Spans are sorted by
    start offset and then by rule order.
    """
    update_ledger(versions_df, ledger, rules)
    keyed_df = versions_df.drop("blob", "spans").select(
        _blob_digest(), F.struct("*").alias("row")
    )
    return lookup_join(keyed_df, _spans_by_blob(ledger.read(), rules), ["blob"]).select(
        "row.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def update_ledger(
    versions_df: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan (blob, rule version) pairs missing from the ledger; return the number of blobs scanned.

    Pending blobs are identified from digests alone. When there are few, their digests are broadcast
    to filter out previously scanned text before the shuffle.
    """
    texts_df = versions_df.select(_blob_digest(), text_or_empty().alias("text"))
    scanned_df = (
        ledger.read()
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    rule_versions = F.lit([rule.version for rule in rules])
    pending_df = texts_df.select("blob").distinct().join(scanned_df, "blob", "left")
    pending_rules = F.array_except(rule_versions, F.coalesce("seen", F.array())).alias(
        "rules"
    )
    pending_df = write_through(
        pending_df.select("blob", pending_rules).where(F.size("rules") > 0)
    )
    n_pending = pending_df.count()
    if n_pending <= MAX_BROADCAST_BLOBS:
        texts_df = texts_df.join(F.broadcast(pending_df.select("blob")), "blob")
    if n_pending:
        # Deduplication runs map-side before the shuffle, so a heavily duplicated blob causes no skew.
        blobs_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
        ledger.append(
            blobs_df.select("blob", "rules", _find_secrets(rules).alias("findings"))
        )
    return n_pending


def _blob_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _find_secrets(rules: Sequence[SecretRule]) -> Column:
    findings_per_rule = [
        F.when(F.array_contains("rules", rule.version), rule.find(F.col("text")))
        for rule in rules
    ]
    return F.flatten(F.array_compact(F.array(*findings_per_rule)))


def _spans_by_blob(scans_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate the current rules' findings into spans per blob, omitting blobs with none."""
    rule_rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    findings_df = (
        scans_df.select("blob", F.inline("findings"))
        .withColumn("rank", rule_rank)
        .where("rank > 0")
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return findings_df.groupBy("blob").agg(spans.alias("spans"))
