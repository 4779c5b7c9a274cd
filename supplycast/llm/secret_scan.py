"""Detect credentials and separate live ones from copied examples by their prevalence. Uses Spark SQL only.

Regex rules find candidates, which are then classified using corpus-wide counts: a value found in many
repositories across several owners comes from documentation or a template, while one specific to a single
owner may well be live. Values are hashed on extraction, so no plaintext secret is shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycast.llm.frames import (
    row_key,
    salted_join,
    unique_column_name,
    sanitize_text,
    with_findings,
)
from supplycast.sources.storage import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Rule:
    """A detection rule: leftmost matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters.

    The group must end the match. Matches of a ``certain`` rule are always reported; others only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    certain: bool = True


_TOKEN = "[A-Za-z0-9+_-]"

RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    # A long string mixing digits, uppercase and lowercase letters, as most API tokens do.
    Rule(
        "opaque",
        f"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_TOKEN}*[0-9])(?={_TOKEN}*[A-Z])(?={_TOKEN}*[a-z]){_TOKEN}+",
        certain=False,
    ),
)

# Common placeholders for real credentials.
_PLACEHOLDER_WORDS = "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|xxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 5


def _find_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return each match's value, full length (``extent``) and end offset from the previous match's end (``advance``)."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column, match_index: Column) -> Column:
        match_length = F.length(part["whole"])
        position_fields = (
            match_index.alias("number"),
            (F.length(part["before"]) + match_length).alias("advance"),
            match_length.alias("extent"),
        )
        return F.struct(
            F.lit(rule_index).alias("rank"), *position_fields, part["value"]
        )

    return F.when(
        text.rlike(rule.pattern), F.transform(parts, to_match_struct)
    ).otherwise(F.array())


def _candidates(
    docs: DataFrame, doc_id: str, text: str, repository: str, owner: str
) -> DataFrame:
    """Return one row per match and (owner, repository), with its code point offsets and the hash of its value."""
    owner_and_repository = F.struct(
        F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository")
    )
    rows = docs.select(
        row_key(doc_id, text).alias("key"),
        owner_and_repository.alias("holder"),
        sanitize_text(text).alias("text"),
    )
    match_array = F.concat(
        *(
            _find_matches(F.col("text"), rule, rule_index)
            for rule_index, rule in enumerate(RULES)
        )
    )
    value = F.col("value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    matches = (
        rows.select("key", "holder", F.inline_outer(match_array))
        .filter(value.isNotNull())
        .withColumns({"length": F.length(value), "digest": F.unhex(F.sha2(value, 256))})
        .withColumn(
            "looks_live", has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_WORDS)
        )
        .drop("value")
    )
    cumulative_window = Window.partitionBy("key", "holder", "rank").orderBy("number")
    matches_with_offsets = (
        matches.repartition("key")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
    )
    meets_min_length = (
        F.col("length") >= F.lit([rule.min_length for rule in RULES])[F.col("rank")]
    )
    return matches_with_offsets.filter(meets_min_length).selectExpr(
        "key",
        "holder",
        "rank",
        "end - length AS start",
        "end",
        "end - extent AS match_start",
        "digest",
        "looks_live",
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, aggregating in stages to avoid skew on common values."""
    occurrences = candidates.select(
        "digest", "holder.owner", "holder.repository"
    ).distinct()
    counts_by_owner = occurrences.groupBy("digest", "owner").count()
    return counts_by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def with_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    example_repositories: int = 5,
    example_owners: int = 3,
    output: str = "secrets",
) -> DataFrame:
    """Add the column ``output`` with each text's findings, sorted by start offset and then by ``RULES`` order.

    A finding holds its ``kind``, ``start`` and exclusive ``end`` in code points, the ``n_repositories`` and
    ``n_owners`` of its value across ``docs``, and a ``verdict``. The verdict is ``example`` if the value occurs in
    at least ``example_repositories`` repositories and ``example_owners`` owners; otherwise it is ``placeholder``
    for an apparent dummy value and ``live`` for the rest. ``clear_from`` is the maximum end of all earlier findings.
    ``start`` is the offset of the value, and ``match_start`` that of the full match, which includes the variable
    name in an assignment. By default each document is treated as a repository owned by its source.

    A null or empty text has no findings. All null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows are counted once and each receive the findings. Other columns
    are preserved, and an existing ``output`` column is replaced. Texts are never truncated, and
    empty input gives empty output.
    """
    candidates = materialize(_candidates(docs, doc_id, text, repository, owner))
    is_example = (F.col("n_repositories") >= example_repositories) & (
        F.col("n_owners") >= example_owners
    )
    classified = salted_join(
        candidates.drop("holder"),
        _count_repositories_and_owners(candidates),
        "digest",
        "key",
    ).withColumns(
        {
            "verdict": F.when(is_example, EXAMPLE)
            .when(F.col("looks_live"), LIVE)
            .otherwise(PLACEHOLDER),
            "kind": F.lit([rule.kind for rule in RULES])[F.col("rank")],
            "certain": F.lit([rule.certain for rule in RULES])[F.col("rank")],
        }
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reported = (
        classified.filter(F.col("certain") | (F.col("verdict") == LIVE))
        .repartition("key")
        .distinct()
        .withColumn(
            "clear_from", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .filter("certain OR end > clear_from")
    )
    finding = F.struct(
        "kind",
        "start",
        "end",
        "n_repositories",
        "n_owners",
        "verdict",
        "clear_from",
        "match_start",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", finding.alias("finding")))
    )["finding"]
    findings = materialize(
        reported.groupBy("key").agg(sorted_findings.alias("findings"))
    )
    return with_findings(docs, row_key(doc_id, text), findings, output)


def redact_text(
    text: str = "text", secrets: str = "secrets", marker: str = "<SECRET>"
) -> Column:
    """Replace every finding in the text with ``marker``, merging overlapping findings. Null stays null."""
    findings = F.col(secrets)

    # UTF-32 is fixed-width, so an offset is found without scanning the text. Prepend the byte order mark
    # that the decoder expects, so that it does not strip one that belongs to the text.
    def redact_utf32(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), byte_slice), "UTF-32")

        leading_findings = F.filter(
            findings, lambda finding: finding["start"] >= finding["clear_from"]
        )
        clean_segments = F.transform(
            leading_findings,
            lambda finding: decode_slice(finding["clear_from"], finding["start"]),
        )
        tail = decode_slice(F.array_max(findings["end"]), F.length(encoded) / 4)
        return F.array_join(F.array_append(clean_segments, tail), marker)

    redacted = F.transform(
        F.array(F.encode(sanitize_text(text), "UTF-32")), redact_utf32
    )[0]
    return F.when(F.size(findings) > 0, redacted).otherwise(F.col(text))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    **scan_options: str | int,
) -> DataFrame:
    """Redact all findings of :func:`with_secrets`, called with ``scan_options``, keeping the same rows and columns.

    If ``length`` is given, that column is set to the new character count of each redacted text.
    """
    findings_col = unique_column_name(docs, "secrets")
    redacted = with_secrets(
        docs, text=text, output=findings_col, **scan_options
    ).withColumn(text, redact_text(text, findings_col))
    if length:
        redacted = redacted.withColumn(
            length,
            F.when(F.size(findings_col) > 0, F.length(text)).otherwise(F.col(length)),
        )
    return redacted.drop(findings_col)
