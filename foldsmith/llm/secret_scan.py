"""Detect credentials in documents and classify them by corpus-wide prevalence, using only Spark SQL.

Regexes alone cannot distinguish a leaked key from a tutorial example. Prevalence can: examples are
copied by many owners, while a real credential belongs to one. Candidates are therefore hashed, and
distinct repositories and owners are counted per hash. Secrets are never stored or shuffled in
plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from foldsmith.llm import frames
from foldsmith.operators.grouping import LookupTable, aggregate, join_lookup


class Rule(NamedTuple):
    """A detection rule based on the leftmost non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret, which must have at least ``min_length`` characters. If ``always``
    is set, matches are reported regardless of verdict; otherwise only live ones are. Texts that do not contain
    the literal ``hint`` are skipped. An ``ambiguous`` rule also matches harmless values such as checksums,
    so its matches are redacted only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""
    always: bool = False
    ambiguous: bool = False


# Credential formats. Rule order breaks ties between spans with the same start offset.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        always=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA", always=True),
    Rule("hex", r"[0-9a-f]{16,}", always=True, ambiguous=True),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"\b(?:gh[pousr]|github_pat)_[A-Za-z0-9_]{30,}", hint="_"),
    Rule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}", hint="glpat-"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"),
    Rule(
        "bearer", r"\b[Bb]earer\x20+([A-Za-z0-9._~+/=-]{20,})", group=1, hint="earer "
    ),
    Rule(
        "url_password", r"(?<=://)[^\s:/@]++:([^\s:/@]{8,}+)(?=@)", group=1, hint="://"
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,}+)-----END [A-Z ]{0,12}PRIVATE KEY-----",
        group=1,
        hint="PRIVATE KEY-----",
    ),
)

# Common placeholder values for credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{6}|0{8}|12345678"
MIN_DISTINCT_CHARACTERS = 7


@dataclass(frozen=True)
class ScanSettings:
    """Detection rules and classification thresholds for a secret scan.

    A secret is classified as an example if it has at least ``example_owners`` owners, or has multiple owners
    and appears in at least ``example_repositories`` repositories.

    ``owner`` and ``repository`` are column names. Null counts as a single distinct owner or repository.
    """

    rules: Sequence[Rule] = RULES
    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 50

    def origin(self) -> list[Column]:
        return [
            col(self.owner).cast("string").alias("owner"),
            col(self.repository).cast("string").alias("repo"),
        ]


@dataclass(frozen=True)
class SecretScan:
    """The result of a secret scan.

    ``secrets`` has one row per distinct ``secret`` hash with ``n_repositories``, ``n_owners`` and a ``verdict``:
    ``example`` if it is widely copied, else ``live`` if it looks random and is not a placeholder, else ``inert``.

    ``rows`` has ``doc_key`` and ``spans`` for every input row, including duplicates. Each span has ``start``
    and ``end`` (exclusive) offsets in code points, the rule's ``kind`` and the secret's ``verdict``.
    """

    docs: DataFrame
    settings: ScanSettings
    secrets: DataFrame
    rows: DataFrame

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and its ``spans``, sorted by start offset and rule. Empty or null texts have no spans."""
        return self.rows.select("doc_key.doc_id", "spans")

    def redacted(self, mask: str = "[SECRET]") -> DataFrame:
        """Return all documents, replacing each group of overlapping spans with ``mask`` if any needs redaction."""
        is_ambiguous = lit([rule.ambiguous for rule in self.settings.rules])[
            col("rule_no")
        ]
        window = "PARTITION BY doc_key ORDER BY start, rule_no"
        prev_end_expr = f"coalesce(max(end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS resume"
        spans = (
            self.rows.filter("size(spans) > 0")
            .distinct()
            .selectExpr("doc_key", "inline(spans)")
            .withColumn("matters", ~is_ambiguous | (col("verdict") == "live"))
            .selectExpr("*", prev_end_expr)
            .selectExpr(
                "* EXCEPT (resume)",
                f"count_if(start >= resume) OVER ({window}) AS run_no",
            )
            .selectExpr(
                "*",
                "bool_or(matters) OVER (PARTITION BY doc_key, run_no) AS run_matters",
            )
        )
        gaps = aggregate(
            spans.filter("run_matters").selectExpr("*", prev_end_expr),
            ["doc_key"],
            "sort_array(collect_list(IF(start >= resume, struct(resume, start), NULL))) AS gaps",
            "max(end) AS tail",
        )
        text = make_valid_utf8("doc.text")

        def extract_gap_text(chars: Column) -> Column:
            return transform(
                "gaps",
                lambda gap: frames.concat_slice(chars, gap["resume"], gap["start"]),
            )

        segments = array_append(
            frames.let(split(text, ""), extract_gap_text), substr(text, col("tail") + 1)
        )
        keyed_docs = frames.nest_documents(
            self.docs, frames.doc_key(*self.settings.origin())
        )
        redacted_text = when(col("gaps").isNotNull(), array_join(segments, mask))
        return frames.unnest_documents(
            join_lookup(keyed_docs, gaps, ["doc_key"], how="left"), redacted_text
        )


def scan_secrets(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> SecretScan:
    """Find candidate secrets in a single pass over the texts and classify them by corpus-wide prevalence."""
    hits = concat(
        *(_find_matches(rule, rule_no) for rule_no, rule in enumerate(settings.rules))
    )
    texts = docs.select(
        frames.doc_key(*settings.origin()), *settings.origin(), frames.text()
    )
    rows = frames.assign_unique_ids(
        texts.select("doc_key", "owner", "repo", hits.alias("hits")), "row_no"
    )

    end_expr = "int(sum(gap + length) OVER (PARTITION BY row_no, rule_no ORDER BY match_no)) AS end"
    matches = rows.selectExpr("row_no", "owner", "repo", "inline(hits)")
    secrets = LookupTable.store(
        _classify_secrets(matches.filter("secret IS NOT NULL"), settings)
    )
    matches_with_offsets = (
        matches.drop("owner", "repo")
        .selectExpr("*", end_expr)
        .filter("secret IS NOT NULL")
    )
    reported_matches = secrets.join(
        matches_with_offsets, ["secret"], ["row_no"]
    ).filter("always OR verdict = 'live'")

    span_expr = "struct(end - length AS start, rule_no, end, kind, verdict)"
    spans = aggregate(
        reported_matches, ["row_no"], f"sort_array(collect_list({span_expr})) AS spans"
    )
    joined = join_lookup(
        rows.select("row_no", "doc_key"), spans, ["row_no"], how="left"
    )
    return SecretScan(
        docs,
        settings,
        secrets.frame,
        joined.selectExpr("doc_key", "coalesce(spans, array()) AS spans"),
    )


def _find_matches(rule: Rule, rule_no: int) -> Column:
    """Find a rule's matches in ``text``. A running sum of each preceding ``gap`` and ``length`` gives end offsets."""
    text, pattern = col("text"), lit(rule.pattern)
    raw_matches = arrays_zip(
        split(text, rule.pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_match_struct(match: Column, match_no: Column) -> Column:
        value = match["value"]
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.kind).alias("kind"),
            lit(rule.always).alias("always"),
            match_no.alias("match_no"),
            length(match["before"]).alias("gap"),
            length(match["whole"]).alias("length"),
            when(length(value) >= rule.min_length, unhex(sha2(value, 256))).alias(
                "secret"
            ),
            _looks_like_real_secret(value).alias("looks_live"),
        )

    matches = transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    return when(text.contains(rule.hint) & text.rlike(rule.pattern), matches).otherwise(
        array()
    )


def _looks_like_real_secret(value: Column) -> Column:
    """Check for enough distinct characters, at least two of lowercase/uppercase/digits, and no placeholder text."""
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    n_classes = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        (n_classes >= 2) & ~value.rlike(PLACEHOLDER_PATTERN) & has_enough_distinct_chars
    )


def _classify_secrets(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Assign each secret a verdict. Each stage aggregates before its shuffle to avoid skew from common secrets."""
    by_repository = candidates.select(
        "secret", "looks_live", "owner", "repo"
    ).distinct()
    by_owner = aggregate(
        by_repository, ["secret", "looks_live", "owner"], "count(*) AS n"
    )
    prevalence = aggregate(
        by_owner,
        ["secret", "looks_live"],
        "sum(n) AS n_repositories",
        "count(*) AS n_owners",
    )
    verdict_expr = f"""CASE WHEN n_owners >= {settings.example_owners} THEN 'example'
                       WHEN n_owners > 1 AND n_repositories >= {settings.example_repositories} THEN 'example'
                       WHEN looks_live THEN 'live' ELSE 'inert' END AS verdict"""
    return prevalence.selectExpr("secret", "n_repositories", "n_owners", verdict_expr)
