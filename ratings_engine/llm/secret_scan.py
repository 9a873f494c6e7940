"""Incremental secret scans over content-addressed text versions.

Every version of a file is known by the SHA-256 of its text, its blob.  A
ledger holds the spans found per blob and rule version, so a scan touches only
blobs that no earlier scan with the same rules has seen, each of them once
however many paths carry it.  Findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.llm.tables import whole_text

LEDGER_SCHEMA = ("blob string, rules_version string, "
                 "spans array<struct<start: long, rule: int, end: long, kind: string>>")


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and non-overlapping, whose ``group`` has ``min_chars`` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Rules whose findings are also reported one by one.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_chars=6),
    # A run of these characters is one match, so its length can be asked for in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("service_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
)
RULES = BASE_RULES + EXTRA_RULES
RULES_VERSION = "1"


def blob_id(text: str) -> Column:
    """Content address of a text (null: that of the empty text)."""
    return F.sha2(whole_text(text), 256)


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """Start and end (code points, end exclusive) of every match, in order.

    Splitting at the pattern gives the gaps between the matches, so positions
    are running sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    if rule.group:
        sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    else:
        sizes = F.transform(found, F.char_length)
    steps = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"),
                         F.transform(found, F.char_length).alias("length"), sizes.alias("size"))
    empty = F.array().cast("array<struct<start: long, rule: int, end: long, kind: string>>")

    def add(state, step):
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"),
                        F.when(step["size"] >= rule.min_chars, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), add,
                         lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(empty)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame, text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows for the blobs of ``versions`` that ``ledger`` lacks under this rule version.

    One row per distinct text, with an empty list where nothing is found, so
    that clean blobs are not scanned again either.  Null texts count as empty.
    """
    seen = ledger.where(F.col("rules_version") == rules_version).select("blob")
    texts = (versions.select(blob_id(text_col).alias("blob"), whole_text(text_col).alias("text"))
             .join(seen, "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text")))
    spans = F.array_sort(F.concat(*[rule_spans(F.col("text"), rule, i) for i, rule in enumerate(rules)]))
    return texts.select("blob", F.lit(rules_version).alias("rules_version"), spans.alias("spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, keep: list[str], text_col: str = "text",
                     rules_version: str = RULES_VERSION) -> DataFrame:
    """``keep`` columns of every version plus the ``spans`` of its blob, sorted by start, then rule.

    Repeated rows and rows with null keys stay as they are.  Blobs that were
    not scanned yet have null spans.
    """
    known = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    scanned = versions.select(F.struct(*keep).alias("kept"), blob_id(text_col).alias("blob"))
    return scanned.join(known, "blob", "left").select("kept.*", "spans")


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
