"""Secret scanning with an incremental ledger of content-addressed blobs.

A version history contains the same text under many paths and versions. Each text is keyed by its
SHA-256, and the ledger records which rule versions have scanned it and what they found. A run
scans only the (blob, rule version) pairs missing from the ledger, and joins the findings back to
every path. The ledger stores offsets, never the secrets. All processing runs in the JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesselflow.llm.frames import lookup, raw_text, text
from vesselflow.storage.folders import Folder
from vesselflow.storage.working import write_and_reload

LEDGER_SCHEMA = """
    blob_id binary,
    rule_versions array<string>,
    findings array<struct<
        rule_version string, start long, end long, byte_start long, byte_end long, match_start long
    >>
"""

# Increment whenever a field is added to the findings schema, since existing entries lack it.
LEDGER_FORMAT = 2

# No rule matches this text, so rescanning a redacted document yields no findings.
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    Matches are leftmost and do not overlap. The group must end the match; context after the
    secret belongs in a lookahead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Version id derived from the rule and the ledger format; changing either forces a full rescan."""
        definition = repr((*astuple(self), LEDGER_FORMAT))
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

# Published key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))++-----END {_KEY_LABEL}",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("github_pat", r"github_pat_\w{82,}"),
    Rule("gitlab_token", r"glpat-[\w-]{20,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Scan history and findings, stored as an append-only Parquet table at ``path``.

    One row holds both a blob's findings and the rule versions that produced them, so an
    interrupted run never leaves a blob marked as scanned without its findings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path).create()

    def entries(self) -> DataFrame:
        """Read the ledger, which has one row per blob for each run that scanned it."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder.path)

    def scan(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Find secrets in each row's ``text``; ``keys`` identify the row, e.g. path and commit.

        Returns the keys, ``blob_id`` and ``findings``: each secret's ``kind`` and its half-open span
        in code points and bytes, sorted by start and then by the order of ``rules``. ``match_start`` is
        the code point offset of the full match, e.g. the variable name in an assignment. Every input
        row is returned, including duplicates and rows with null keys. Null text is treated as empty.
        """
        blobs = docs.select(
            F.struct(*keys).alias("place"), _blob_id_column(), text().alias("text")
        )
        blobs = blobs.withColumn("copy", F.xxhash64("place"))
        locations = write_and_reload(blobs.drop("text"))
        input_blobs = locations.groupBy("blob_id").agg(F.min("copy").alias("copy"))
        pending_blobs = write_and_reload(self._unseen(input_blobs, rules))
        if not pending_blobs.isEmpty():
            entries = _scan_blobs(blobs.join(pending_blobs, ["blob_id", "copy"]), rules)
            entries.write.parquet(self.folder.path, mode="append", compression="zstd")

        findings = self._findings(input_blobs, rules)
        empty_findings = F.array().cast(findings.schema["findings"].dataType)
        return lookup(
            locations, findings, "blob_id", spread_by="copy", how="left"
        ).select(
            "place.*",
            "blob_id",
            F.coalesce("findings", empty_findings).alias("findings"),
        )

    def _unseen(self, input_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs that need scanning, with their pending rule versions and the copy to scan.

        The ledger is filtered to ``input_blobs`` first, so a small run avoids shuffling its history.
        """
        existing_entries = self.entries().join(input_blobs, "blob_id", "left_semi")
        scanned = existing_entries.groupBy("blob_id").agg(
            F.flatten(F.collect_list("rule_versions")).alias("seen")
        )
        required_versions = F.lit([rule.version for rule in rules]).cast(
            "array<string>"
        )
        pending_versions = F.coalesce(
            F.array_except(required_versions, "seen"), required_versions
        )
        return (
            input_blobs.join(scanned, "blob_id", "left")
            .select("blob_id", "copy", pending_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

    def _findings(self, input_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the current rules' findings for ``input_blobs``, omitting blobs with none."""
        rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        )
        kind = F.get(
            F.lit([rule.kind for rule in rules]), F.col("rank").cast("int") - 1
        ).alias("kind")
        finding = F.struct(
            "start", "rank", kind, "end", "byte_start", "byte_end", "match_start"
        )
        return (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .withColumn("rank", rank)
            .filter(F.col("rank") > 0)
            .join(input_blobs, "blob_id", "left_semi")
            .groupBy("blob_id")
            .agg(F.sort_array(F.collect_set(finding)).alias("findings"))
            .withColumn(
                "findings", F.transform("findings", lambda x: x.dropFields("rank"))
            )
        )


def redact(
    docs: DataFrame, ledger: SecretLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return all rows of ``docs`` with each secret in ``text`` replaced by ``PLACEHOLDER``.

    Overlapping or adjacent secrets share one placeholder, and invalid UTF-8 bytes in a redacted
    text become U+FFFD. Other texts, including nulls, are unchanged.
    """
    leaks = ledger.scan(docs, rules=rules).filter(F.size("findings") > 0)
    leaks = leaks.select(
        F.struct("doc_id", "blob_id").alias("copy"), "findings"
    ).distinct()
    keyed_docs = docs.select(
        F.struct("doc_id", _blob_id_column()).alias("copy"), F.struct("*").alias("row")
    )
    original = F.col("row.text")
    findings = F.col("findings")
    masked = F.when(findings.isNull(), original).otherwise(
        _mask_findings(F.make_valid_utf8(original), findings)
    )
    joined = keyed_docs.join(write_and_reload(leaks), "copy", "left")
    return joined.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _blob_id_column() -> Column:
    return F.unhex(F.sha2(raw_text(), 256)).alias("blob_id")


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into ledger rows. Spark SQL has no match offsets, so use running sums of lengths.

    Duplicate rows with the same keys repeat a blob; partial aggregation keeps one copy per task.
    """
    matches = (
        pending_blobs.select(
            "blob_id",
            "rule_versions",
            F.concat(*map(_match_lengths, rules)).alias("matches"),
        )
        .groupBy("blob_id")
        .agg(*(F.any_value(name).alias(name) for name in ("rule_versions", "matches")))
        .select("blob_id", "rule_versions", F.inline_outer("matches"))
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("ordinal")
    with_offsets = matches.withColumns(
        {
            "end": F.sum("advance").over(running_window),
            "byte_end": F.sum("byte_advance").over(running_window),
        }
    )
    finding = F.struct(
        "rule_version",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("byte_end") - F.col("byte_length")).alias("byte_start"),
        "byte_end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    findings = F.collect_list(F.when(F.col("is_secret"), finding))
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        findings.alias("findings")
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of a pending rule's matches and the distances between consecutive match ends."""
    should_scan = F.array_contains("rule_versions", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    strides = F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    match_arrays = [strides.alias("stride"), secrets.alias("secret")]
    if rule.group:
        match_arrays.append(
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole")
        )

    def measure_match(match: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            ordinal.alias("ordinal"),
            F.length(match["stride"]).alias("advance"),
            F.octet_length(match["stride"]).alias("byte_advance"),
            F.length(match["secret"]).alias("length"),
            F.octet_length(match["secret"]).alias("byte_length"),
            F.length(match["whole" if rule.group else "secret"]).alias("match_length"),
            (F.length(match["secret"]) >= rule.min_length).alias("is_secret"),
        )

    matches = F.transform(F.arrays_zip(*match_arrays), measure_match)
    return F.when(should_scan, matches).otherwise(F.array())


def _mask_findings(original: Column, findings: Column) -> Column:
    """Mask findings by joining the gaps between them with placeholders.

    With starts and ends sorted separately, a gap runs from one end to the next start if that is
    later. Slicing bytes instead of characters keeps the runtime linear for texts with many secrets.
    """
    ends = F.sort_array(findings["byte_end"]).cast("array<int>")
    starts = F.sort_array(findings["byte_start"]).cast("array<int>")

    def extract_gaps(text_bytes: Column) -> Column:
        gap_starts = F.array_prepend(ends, 0)
        gap_ends = F.array_append(starts, F.length(text_bytes))
        gaps = F.filter(
            F.arrays_zip(gap_starts.alias("left"), gap_ends.alias("right")),
            lambda gap, i: (gap["left"] < gap["right"])
            | (i == 0)
            | (i == F.size(findings)),
        )
        return F.transform(
            gaps,
            lambda gap: F.substring(
                text_bytes, gap["left"] + 1, gap["right"] - gap["left"]
            ),
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than once per gap.
    segments = F.transform(F.array(original.cast("binary")), extract_gaps)[0]
    return F.array_join(segments.cast("array<string>"), PLACEHOLDER)
