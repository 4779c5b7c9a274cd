"""Licence detection by digest of the canonical text, using only Spark SQL.

Copies of a licence differ in case, layout, punctuation, copyright lines and spelling. Once these are
normalised, as in the SPDX matching guidelines, identical licences have the same SHA-256 digest and
detection becomes a hash join. The candidates are the full document and every span of complete lines
with the same first word and word count as a known text. Only exact matches count: a modified condition
changes the digest, and an additional restriction outside a licence makes its terms unknown.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.llm.frames import row_key, salted_join, sanitize_text, with_findings
from supplycast.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    RESTRICTED,
    TERMS,
    iter_known_digests,
    iter_known_licenses,
)
from supplycast.sources.storage import materialize

# Spelling variant -> canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "programme ": "program ",
    "recognis": "recogniz",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

# Keyword stems unaffected by spelling normalisation. Almost every licence text contains at least one.
CUES = ("licen", "right", "permission", "released", "distribut", "warrant")

# Broadcast the catalogue if it has at most this many digests (about 20 MB).
MAX_BROADCAST_DIGESTS = 200_000

# Matches usage restrictions in canonical text.
RESTRICTION = (
    r"\b(?:(?:not|never|only) be (?:used|sold|copied|modified|(?:re)?distributed)"
    r"|(?:may|must|shall) (?:not|only) (?:use|sell|copy|modify|(?:re)?distribute)"
    r"|noncommercial|(?:no|not for) commercial|(?:purposes|use) only|(?:is|are) (?:prohibited|forbidden|not permitted)"
    r"|commons clause|not evil)\b"
)

# Number of hash buckets used to index the word counts of known texts by their first word.
_OPENINGS = 1024

_MARGIN = r"[^\p{L}\p{N}\n]"
# A notice extends to the end of its line, or to the next clause on that line that mentions licence terms.
_COPYRIGHT_NOTICE = (
    rf"(?md)^{_MARGIN}*?(?:copyright *(?:\(c\)|©|[\[<{{]?(?:\d{{4}}|year|yyyy))|©|\(c\) *\d{{4}})"
    r".*?(?:$|[.,;] (?=[^.,;\n]*(?:licen|rights|permission|released|distribut)))"
)
_LIST_MARKER = rf"(?md)^{_MARGIN}*+(?:\d{{1,2}}[.)]|[a-z]\))[ \t]"


def _canonicalize_lines(text: Column) -> Column:
    """Return canonical words separated by single spaces, keeping line breaks as a prefix of each line's first word."""
    stripped = F.regexp_replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_NOTICE, ""), _LIST_MARKER, ""
    )
    padded = F.concat(
        F.lit("\n"), F.replace(stripped, F.lit("&"), F.lit(" and ")), F.lit("\n")
    )
    words = F.regexp_replace(
        F.replace(padded, F.lit("\n"), F.lit(" \n")), f"{_MARGIN}+", " "
    )
    words = F.replace(words, F.lit("\n "), F.lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        if " " in variant.strip():
            words = F.regexp_replace(
                words, variant.replace(" ", r" (\n*)"), f"$1{canonical}"
            )
        else:
            words = F.replace(words, F.lit(variant), F.lit(canonical))
    return F.ltrim(words)


def _strip_line_breaks(words: Column) -> Column:
    return F.trim(F.replace(words, F.lit("\n")))


def canonicalize_text(text: str | Column) -> Column:
    """Lowercase the text, normalise its spelling, and remove copyright notices, list markers and punctuation."""
    return _strip_line_breaks(_canonicalize_lines(sanitize_text(text)))


def _has_license_keyword(lowercase_text: Column) -> Column:
    return F.exists(
        F.array(lowercase_text),
        lambda text: reduce(or_, (text.contains(keyword) for keyword in CUES)),
    )


def build_digest_catalog(texts: DataFrame) -> DataFrame:
    """Build a digest catalogue from rows of ``license``, ``terms`` and ``text``, dropping texts with no words."""
    canonical_texts = texts.select(
        "license",
        "terms",
        F.explode(F.array(canonicalize_text("text"))).alias("wording"),
    )
    return canonical_texts.filter("wording != ''").select(
        "license",
        "terms",
        F.substring_index("wording", " ", 1).alias("opening"),
        F.size(F.split("wording", " ")).alias("n_words"),
        F.sha2("wording", 256).alias("digest"),
        _has_license_keyword(F.col("wording")).alias("has_cue"),
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **types: str
) -> DataFrame:
    rows_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalogue of built-in licences, with the same schema as :func:`build_digest_catalog`."""
    common_fields = {"license": "string", "terms": "string"}
    long_texts = _create_literal_df(
        spark,
        iter_known_digests(),
        **common_fields,
        opening="string",
        n_words="int",
        digest="string",
    )
    short_texts = build_digest_catalog(
        _create_literal_df(spark, iter_known_licenses(), **common_fields, text="string")
    )
    return short_texts.union(long_texts.withColumn("has_cue", F.lit(True)))


def _hash_candidate_spans(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Hash each span of complete lines whose first-word bucket and word count match a known text."""
    buckets = known.groupBy(F.pmod(F.hash("opening"), F.lit(_OPENINGS))).agg(
        F.collect_set("n_words")
    )
    lengths_by_bucket = dict(buckets.collect())
    lengths_expr = f"from_json('{[lengths_by_bucket.get(bucket, []) for bucket in range(_OPENINGS)]}', 'array<array<int>>')"

    canonical_texts = texts.select(
        "key", F.explode(F.array(_canonicalize_lines(F.col("text")))).alias("lined")
    )
    n_restrictions = F.regexp_count(
        _strip_line_breaks(F.col("lined")), F.lit(RESTRICTION)
    ).alias("all_restrictions")
    tokenized = canonical_texts.select(
        "key", "lined", F.split("lined", " ").alias("words"), n_restrictions
    ).selectExpr(
        "*",
        r"array_compact(transform(words, (word, at) -> if(startswith(word, '\n'), at, NULL))) AS start",
        r"array_compact(transform(split(lined, '\n'), (line, number) -> if(line != '', number, NULL))) AS first_line",
    )
    # Use a single expression to avoid copying a long text once per line.
    spans_expr = rf"""flatten(transform(arrays_zip(start, first_line), line -> transform(
        filter({lengths_expr}[pmod(hash(replace(words[line.start], '\n')), {_OPENINGS})],
               n -> startswith(get(words, line.start + n), '\n')),
        n -> struct(line.first_line, n = size(words) - 1 AS whole,
                    array_join(slice(words, line.start + 1, n), ' ') AS run))))"""
    span_text = _strip_line_breaks(F.col("run"))
    return tokenized.selectExpr(
        "key", "all_restrictions", f"inline({spans_expr})"
    ).select(
        "key",
        "first_line",
        (
            F.col("first_line")
            + F.regexp_count(F.ltrim("run", F.lit("\n")), F.lit("\n"))
        ).alias("last_line"),
        "whole",
        F.sha2(span_text, 256).alias("digest"),
        F.regexp_count(span_text, F.lit(RESTRICTION)).alias("restrictions"),
        "all_restrictions",
    )


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Return the first match of each licence per document, discarding matches nested in a longer one as quotations."""
    position_window = Window.partitionBy("key").orderBy(
        "first_line", F.desc("last_line")
    )
    ranked = matches.distinct().withColumn(
        "place", F.dense_rank().over(position_window)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    outermost = ranked.withColumn(
        "reach", F.max("last_line").over(preceding_window)
    ).filter("last_line > coalesce(reach, 0)")

    span_expr = "struct(first_line, last_line, whole, digest)"
    by_span = outermost.groupBy(
        "key", "all_restrictions", "restrictions", F.expr(f"{span_expr} AS found")
    )
    span_licenses = by_span.agg(
        F.expr("collect_list(struct(license, terms)) AS names")
    ).selectExpr("*", "posexplode(names)")
    first_matches = span_licenses.groupBy("key", "all_restrictions", "col").agg(
        F.min("found").alias("found"),
        F.expr("sum(if(pos = 0, restrictions, 0)) AS explained"),
    )
    doc_licenses = first_matches.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(col.*, found.*))) AS entries"),
        F.expr("max(all_restrictions) > sum(explained) AS amended"),
    )
    grants = F.filter("entries", lambda entry: entry["license"] != ALL_RIGHTS_RESERVED)

    def restrict_if_amended(entry: Column) -> Column:
        is_less_restrictive = entry["terms"].isin(*TERMS[: TERMS.index(RESTRICTED)])
        return F.when(
            F.col("amended") & is_less_restrictive,
            entry.withField("terms", F.lit(RESTRICTED)),
        ).otherwise(entry)

    entries = F.when(
        F.size(grants) > 0, F.transform(grants, restrict_if_amended)
    ).otherwise(F.col("entries"))
    return doc_licenses.select("key", entries.alias("findings"))


def with_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with one entry per licence that matches the full text or a span of its lines.

    ``catalog`` contains either a raw ``text`` column or the output of :func:`build_digest_catalog`, and defaults to
    :func:`load_builtin_catalog`. Each entry has the catalogue's ``license`` and ``terms``, the 1-based ``first_line``
    and ``last_line`` of the first match, whether that match covers the ``whole`` text, and its ``digest``. Entries
    are sorted by licence; if several licences have the same canonical text, all are listed.

    "All rights reserved" is listed only if no other licence matches. If the text has a restriction outside all
    matched licences, their terms are raised to at least ``restricted`` to flag the document for manual review.

    Null and empty texts match nothing, and long texts are scanned in full. Duplicate rows get the same entries,
    and empty input yields empty output. Other columns are preserved; an existing ``licenses`` column is replaced.
    """
    catalog = load_builtin_catalog(docs.sparkSession) if catalog is None else catalog
    known = materialize(
        (
            build_digest_catalog(catalog) if "text" in catalog.columns else catalog
        ).distinct()
    )
    n_digests, all_have_keywords = known.agg(
        F.count("*"), F.bool_and("has_cue")
    ).first()

    texts = docs.select(
        row_key(doc_id, text).alias("key"), sanitize_text(text).alias("text")
    )
    # If every catalogue text contains a keyword, so must any matching document, so this prefilter drops no matches.
    spans = _hash_candidate_spans(
        (
            texts.filter(_has_license_keyword(F.lower("text")))
            if all_have_keywords
            else texts
        ),
        known,
    )
    if n_digests <= MAX_BROADCAST_DIGESTS:
        matches = spans.join(F.broadcast(known), "digest")
    else:
        matches = salted_join(materialize(spans), known, "digest", "key")
    return with_findings(
        docs, row_key(doc_id, text), materialize(_resolve_matches(matches)), "licenses"
    )


def strictest_terms(licenses: str = "licenses") -> Column:
    """Return the most restrictive ``TERMS`` category among a document's licences, or null if none applies."""
    return F.try_element_at(
        F.array_intersect(F.lit(list(TERMS)), F.col(licenses)["terms"]), F.lit(-1)
    )
