"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment markers,
list numbers, copyright lines and some spelling variants. Everything else must match exactly, so a license with
one changed word, or a sentence that merely mentions a license, is not a match.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.documents import KEY_COLUMNS, select_keyed_texts, join_results_by_key
from gamesift.llm.known_licenses import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    known_digests,
    known_licenses,
)
from gamesift.operators.frames import broadcast_if_small, with_column_evaluated_once

# Spelling variants and their canonical forms, written without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Words that follow 'copyright' in license prose and must not be mistaken for a copyright holder's name.
AFTER_COPYRIGHT_IN_PROSE = (
    "and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licen[cs]es?|notices?|on|owner(?:s|ship)?|"
    "permissions?|resulting|statements?|the library|the software|treaty"
)
# Minimum number of letters and digits for a text to count as a full license or standard header rather than a notice.
FULL_TEXT_LENGTH = 140
PREFIX_LENGTH = 24
# These patterns expect lowercased text.
_LEADING_MARKS = r"[^\p{L}\p{N}\n©(]*+"
_HOLDER = rf"[ \t:]++(?!(?:{AFTER_COPYRIGHT_IN_PROSE})\b|the[ \t]*+$)\p{{L}}"
_COPYRIGHT_LINE = (
    rf"(?:copyright(?:[ \t:]*+(?:\(c\)|[©\d<\[{{])|{_HOLDER})|©|\(c\)[ \t]*+\d{{4}}).*"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]++\p{L})"
IGNORED_LINE_STARTS = rf"(?md)^{_LEADING_MARKS}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
IGNORED_CHARACTERS = r"[^\p{L}\p{N}\n]+"


def scan_licenses(
    docs: DataFrame, extra_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's entire text, header, paragraphs and lines against the known license digests.

    Columns: `doc_id`; the text's canonical `digest`; `license_id`, if the entire text is a license or a notice;
    the sorted ids of all matched `licenses`; and their most restrictive `category`, or 'unknown' if none match.
    A match on the entire text overrides partial matches. A text that shares a prefix with a license is also truncated
    to that license's length and looked up. 'All rights reserved' is ignored when a full license or header matches.
    A null or empty text has the digest of the empty string and no license.

    `extra_licenses` adds rows with the `known_licenses` schema, such as the SPDX license list. Rows with no id or no
    letters and digits are ignored, and a category outside `CATEGORIES` is treated as the most restrictive.
    """
    texts = select_keyed_texts(docs)
    canonicalized = with_column_evaluated_once(
        texts, "lines", _canonicalize_lines(F.col("text").cast("string"))
    )
    all_licenses = _combine_licenses(known_licenses(docs.sparkSession), extra_licenses)
    with_lengths = canonicalized.withColumn(
        "opening", _canonical_prefix(F.col("lines"))
    ).join(_collect_lengths_by_prefix(all_licenses), "opening", "left")
    passages = with_lengths.select(
        *KEY_COLUMNS,
        F.posexplode(_extract_passages(F.col("lines"), F.col("lengths"))).alias(
            "place", "passage"
        ),
    )
    digests = passages.select(
        *KEY_COLUMNS,
        (F.col("place") == 0).alias("entire"),
        _hash_passage(F.col("passage")).alias("digest"),
    )
    joined = digests.join(_build_catalog(all_licenses), "digest", "left")
    relevant_passages = joined.where(F.col("entire") | F.col("license_id").isNotNull())

    def entire_text_value(column_name: str) -> Column:
        return F.when(F.col("entire"), F.col(column_name))

    license_id = F.min(entire_text_value("license_id"))
    entire_text_licenses = F.collect_set(entire_text_value("license_id"))
    is_license_grant = F.col("license_id") != ALL_RIGHTS_RESERVED[0]

    def aggregate_passages(
        agg_func: Callable[[Column], Column], column_name: str
    ) -> Column:
        return F.when(
            F.bool_or("is_full"), agg_func(F.when(is_license_grant, F.col(column_name)))
        ).otherwise(agg_func(F.col(column_name)))

    licenses = F.when(
        license_id.isNull(), aggregate_passages(F.collect_set, "license_id")
    ).otherwise(entire_text_licenses)
    strictness = F.coalesce(
        F.max(entire_text_value("strictness")),
        aggregate_passages(F.max, "strictness"),
        F.lit(0),
    )
    results = relevant_passages.groupBy(*KEY_COLUMNS).agg(
        F.max(entire_text_value("digest")).alias("digest"),
        license_id.alias("license_id"),
        F.sort_array(licenses).alias("licenses"),
        F.get(F.lit(["unknown", *CATEGORIES]), strictness).alias("category"),
    )
    return join_results_by_key(texts.select(*KEY_COLUMNS), results).drop("fingerprint")


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text's canonical form."""
    return _hash_passage(_canonicalize_lines(text))


def _combine_licenses(
    licenses: DataFrame, extra_licenses: DataFrame | None
) -> DataFrame:
    """Union the license tables and add each text's canonical `lines`, canonical `length` and `is_full` flag."""
    if extra_licenses is not None:
        licenses = licenses.union(extra_licenses.select(licenses.columns))
    canonicalized = with_column_evaluated_once(
        licenses, "lines", _canonicalize_lines(F.col("text"))
    )
    canonicalized = with_column_evaluated_once(
        canonicalized, "length", F.length(_canonicalize_passage(F.col("lines")))
    )
    return canonicalized.withColumn("is_full", F.col("length") >= FULL_TEXT_LENGTH)


def _collect_lengths_by_prefix(licenses: DataFrame) -> DataFrame:
    by_prefix = licenses.where("is_full").groupBy(
        _canonical_prefix(F.col("lines")).alias("opening")
    )
    return broadcast_if_small(by_prefix.agg(F.collect_set("length").alias("lengths")))


def _build_catalog(licenses: DataFrame) -> DataFrame:
    strictness = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    digests = licenses.select(
        "license_id",
        "category",
        _hash_passage(F.col("lines")).alias("digest"),
        "is_full",
    )
    catalog = digests.union(
        known_digests(licenses.sparkSession).withColumn("is_full", F.lit(True))
    ).select(
        "is_full",
        "digest",
        "license_id",
        F.coalesce(strictness.cast("int"), F.lit(len(CATEGORIES))).alias("strictness"),
    )
    is_valid = F.col("license_id").isNotNull() & (
        F.col("digest") != F.sha2(F.lit(""), 256)
    )
    return broadcast_if_small(catalog.where(is_valid).distinct())


def _canonicalize_lines(text: Column) -> Column:
    """Normalize the text to the lowercase letters and digits used for matching, preserving line breaks."""
    lowercased = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    lines = F.replace(
        F.replace(lowercased, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.regexp_replace(
        F.regexp_replace(lines, IGNORED_LINE_STARTS, ""), IGNORED_CHARACTERS, ""
    )


def _extract_passages(lines: Column, header_lengths: Column) -> Column:
    """Return a deduplicated array of the entire text followed by its headers, paragraphs and lines."""
    headers = F.coalesce(
        F.transform(
            header_lengths, lambda length: F.left(_canonicalize_passage(lines), length)
        ),
        F.array(),
    )
    return F.array_distinct(
        F.concat(F.array(lines), headers, F.split(lines, "\n\n+"), F.split(lines, "\n"))
    )


def _canonical_prefix(lines: Column) -> Column:
    """Return the canonical form's prefix. Reading 10x its length allows for line breaks and longer spellings."""
    return F.substring(
        _canonicalize_passage(
            F.substring(F.ltrim(lines, F.lit("\n")), 1, 10 * PREFIX_LENGTH)
        ),
        1,
        PREFIX_LENGTH,
    )


def _canonicalize_passage(passage: Column) -> Column:
    replacements = {"\n": "", **EQUIVALENT_SPELLINGS}.items()
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, passage
    )


def _hash_passage(passage: Column) -> Column:
    return F.sha2(_canonicalize_passage(passage), 256)
