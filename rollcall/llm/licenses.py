"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization removes the differences between copies of the same license: case, whitespace, punctuation, comment
markers, list numbers, copyright lines and spelling variants. Digests of the canonical text are joined to the digests
of known licenses. Matches are therefore exact over the entire text: a license with one modified term does not match.

Licenses can also be embedded in other text, so each full paragraph and each full line is looked up as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from rollcall.llm.license_texts import known_licenses
from rollcall.llm.texts import document_key
from rollcall.operators.joins import lookup
from rollcall.sources.tables import Table, columns_of_type

LICENSES = Table("licenses", columns_of_type("string", "license text"))

# Maps spelling variants to their canonical form. Applied after spaces have been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n\r©(]*+"
# "Copyright" alone does not identify a copyright line, since a wrapped line of the license body may start with it.
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{])|\(c\)\h*+\d{4}|©).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h++[\p{L}\"])"
_NOTICE_LEAD = (
    r"(?:(?:this \p{L}++ is )?(?:licen[cs]ed|released|distributed|published|available) under"
    r"(?: the terms of)?(?: the| an?)?\b|spdx-license-identifier:|licen[cs]e:)"
)
_VERSION_WORD = r"v(?:ersion)?(?=\n*+\d)"
_COPYRIGHT_OWNER = r"(copyright\n*+)owner"


def canonicalize_text(text: Column | str) -> Column:
    """Return the canonical form of a text, preserving line feeds. Null is treated as an empty string."""
    text = replace(lower(coalesce(text, lit(""))), lit("&"), lit("and"))
    text = regexp_replace(text, f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", "")
    text = regexp_replace(text, _LINE_START + _NOTICE_LEAD, "licensed under")
    text = regexp_replace(text, r"[^a-z\p{L}\p{N}\n]++", "")
    text = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return regexp_replace(
        regexp_replace(text, _VERSION_WORD, ""), _COPYRIGHT_OWNER, "$1holder"
    )


def _digest(canonical_text: Column | str) -> Column:
    return sha2(replace(canonical_text, lit("\n")), 256)


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the few hundred ``license`` and ``text`` rows defined in ``license_texts``."""
    return LICENSES.literal(spark, known_licenses())


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of license files, each named after its license, into ``license`` and ``text`` rows."""
    license_id = regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
    return spark.read.text(path, wholetext=True).select(
        license_id.alias("license"), col("value").alias("text")
    )


def scan_licenses(
    docs: DataFrame,
    extra_licenses: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, sorted ``licenses``, ``is_license`` flag (full-text match) and ``matches``.

    Each match has the ``license``, its ``scope`` (``text``, ``paragraph`` or ``line``) and the zero-based ``position``
    of that paragraph or line. A full-text match suppresses paragraph and line matches. ``canonical_sha256`` is the
    digest of the full canonical text. Null and empty texts never match. Ids may be null or duplicated; rows are
    deduplicated by id and text. Other columns are ignored.
    """
    licenses = built_in_licenses(docs.sparkSession)
    if extra_licenses is not None:
        licenses = licenses.unionByName(extra_licenses.select("license", "text"))
    reference_df = licenses.select(
        "license", canonicalize_text("text").alias("text")
    ).filter(col("text").rlike("[^\n]"))
    reference_df = reference_df.select(
        _digest("text").alias("digest"), "license"
    ).distinct()

    # Wrap the canonical text in a generator so it is evaluated once rather than once per split.
    texts = docs.select(
        document_key(id_col, text_col), explode(array(canonicalize_text(text_col)))
    )
    texts = texts.toDF("document", "canonical")
    segments_by_scope = create_map(
        *(lit("text"), array("canonical")),
        *(
            lit("paragraph"),
            when(col("canonical").contains("\n\n"), split("canonical", "\n\n+")),
        ),
        *(lit("line"), split("canonical", "\n")),
    )
    segments = texts.select(
        "document", explode(segments_by_scope).alias("scope", "parts")
    )
    segments = segments.select(
        "document", "scope", posexplode("parts").alias("position", "part")
    )
    segments = segments.filter(
        (col("scope") != "paragraph") | btrim("part", lit("\n")).contains("\n")
    )
    digests = segments.select(
        "document", "scope", "position", _digest("part").alias("digest")
    )

    is_full_text = col("scope") == "text"
    is_match = col("license").isNotNull()
    joined = lookup(
        digests,
        broadcast(reference_df) if extra_licenses is None else reference_df,
        ["digest"],
    ).filter(is_full_text | is_match)
    doc_matches = joined.groupBy("document").agg(
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        bool_or(is_full_text & is_match).alias("is_license"),
        collect_set(when(is_match, struct("license", "scope", "position"))).alias(
            "matches"
        ),
    )
    matches = sort_array(
        F.filter(
            "matches", lambda match: (match["scope"] == "text") == col("is_license")
        )
    )
    return doc_matches.select(
        col("document.id").alias(id_col),
        array_distinct(matches["license"]).alias("licenses"),
        "is_license",
        matches.alias("matches"),
        "canonical_sha256",
    )
