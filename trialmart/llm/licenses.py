"""License detection by canonical digest lookup, using only built-in Spark functions.

Two texts match the same license if they differ only in case, whitespace, punctuation, comment markers, copyright
holders or equivalent spellings (following the SPDX matching guidelines). Each text is normalized to remove those
differences, hashed, and joined to the digests of known licenses. The full text is looked up to detect license
files, and each paragraph and line is looked up to detect notices in other documents. Matching is exact: a license
with one word changed is a different license and does not match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_sort,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    when,
)

from trialmart.llm import known_licenses
from trialmart.sources.scratch import materialize_with_metric

# Larger catalogues use a shuffle join instead of a broadcast join. Each row is about 100 bytes.
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants to their canonical form. Applied after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Keywords that grant or restrict rights and are never treated as part of a copyright holder's name.
_LICENSE_KEYWORDS_PATTERN = (
    "all rights|some rights|licen[cs]e[ds]?|released|distributed|published|available|spdx|permission|permitted"
    "|not|no|only|must|use|commercial|forbidden|prohibited|confidential|proprietary"
)
# Matches a copyright statement at the start of a line, but not prose that happens to begin with "copyright".
_COPYRIGHT_PREFIX_PATTERN = (
    r"(?m)^[^\p{L}\p{N}©\n]*+(?:©|[cC]\)\h*\d{4}|(?i:(?:portions\h+)?copyright):?\h*(?:©|\([cC]\)|\d{4}|[\[<{])"
    r"|Copyright\h+(?!Holder|Owner|Licen|Notice|Treaty|Act\b)\p{Lu}\p{Ll})"
)
# Matches years and holders up to the end of the sentence. Periods in URLs, emails, initials and "Inc. and" don't end it.
_COPYRIGHT_HOLDERS_PATTERN = (
    rf"(?:(?!(?<![\w./@])(?i:{_LICENSE_KEYWORDS_PATTERN})(?![\w@]))"
    r"(?:[^.;\n]|\.(?!\h+\p{L})|(?<=\b(?:\p{Lu}|Dr|St))\.|(?<=\b(?:Co|Corp|Inc|Jr|Ltd))\.(?=\h+\p{Ll})))*+"
)
_COPYRIGHT_STATEMENT_PATTERN = rf"{_COPYRIGHT_PREFIX_PATTERN}{_COPYRIGHT_HOLDERS_PATTERN}(?i:[^\p{{L}}\p{{N}}]*+(all rights reserved))?"

# Each copyright statement is replaced by a pair of these Unicode noncharacters, enclosing any "all rights reserved".
_COPYRIGHT_MARKER = "￿"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
# Captures text that follows a copyright statement on the same line, up to the end of the paragraph.
_EXTRA_CLAUSE_PATTERN = rf"{_COPYRIGHT_MARKER}(?:{_ALL_RIGHTS_RESERVED})?{_COPYRIGHT_MARKER}([^\n{_COPYRIGHT_MARKER}]++(?:\n[^\n{_COPYRIGHT_MARKER}]++)*+)"

# Matches a normalized license notice and captures the license name.
_LICENSE_NOTICE_PATTERN = (
    r"^(?:spdxlicenseidentifier|(?:this[a-z]{0,16}?is)?(?:licensed|released|distributed|published|available)under"
    r"(?:thetermsof)?(?:the|a(?=creative))?)(.{1,80}?)(?:license)?$"
)


def _normalize_and_mark_copyrights(text: Column) -> Column:
    """Replace copyright statements with markers, lowercase, and keep only letters, digits, newlines and markers."""
    marked_text = regexp_replace(
        replace(nvl(text, lit("")), lit(_COPYRIGHT_MARKER)),
        _COPYRIGHT_STATEMENT_PATTERN,
        f"{_COPYRIGHT_MARKER}$1{_COPYRIGHT_MARKER}",
    )
    without_spaces = replace(replace(marked_text, lit("&"), lit("and")), lit(" "))
    return lower(
        regexp_replace(
            without_spaces, rf"[^a-z\n\p{{L}}\p{{N}}{_COPYRIGHT_MARKER}]+", ""
        )
    )


def _strip_copyright_markers(marked_text: Column) -> Column:
    return replace(
        replace(
            marked_text,
            lit(f"{_COPYRIGHT_MARKER}{_ALL_RIGHTS_RESERVED}{_COPYRIGHT_MARKER}"),
        ),
        lit(_COPYRIGHT_MARKER),
    )


def _hash_normalized_text(lines: Column) -> Column:
    canonical = replace(lines, lit("\n"))
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return sha2(
        regexp_replace(canonical, _LICENSE_NOTICE_PATTERN, "licensedunder$1"), 256
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the text's canonical form. Null is treated as an empty string."""
    return _hash_normalized_text(
        _strip_copyright_markers(_normalize_and_mark_copyrights(text))
    )


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a catalogue (`license_id`, `digest`) from custom `texts` (`license_id`, `text`). Catalogues can be unioned."""
    return texts.select("license_id", canonical_digest(col("text")).alias("digest"))


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of common open-source and Creative Commons licenses: full texts, headers and notices."""

    def create_df(pairs: list[tuple[str, str]], value_column: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*pairs))), names=["license_id", value_column])
        )

    notices = [
        (license_id, f"Licensed under the {name}")
        for license_id, name in known_licenses.names()
    ]
    text_digests = build_catalogue(
        create_df([*known_licenses.texts(), *notices], "text")
    )
    return text_digests.union(
        create_df(list(known_licenses.LICENSE_DIGESTS.items()), "digest")
    )


def _strictest_terms(licenses: Column, has_unknown_clause: Column) -> Column:
    ids_by_terms = {
        terms: lit(list(group))
        for terms, group in known_licenses.LICENSES_BY_TERMS.items()
    }
    base_ids = transform(
        licenses, lambda license_id: regexp_replace(license_id, "-(only|or-later)$", "")
    )
    is_unrated = (size(array_except(base_ids, concat(*ids_by_terms.values()))) > 0) | (
        has_unknown_clause & (size(base_ids) > 0)
    )
    cases = [
        when(arrays_overlap(base_ids, group), terms)
        for terms, group in reversed(ids_by_terms.items())
    ]
    return coalesce(when(is_unrated, "unrated"), *cases)


def _extract_passage_digests(docs: DataFrame) -> DataFrame:
    """Return one row per `passage` digest to look up, with the document's `digest` and extra clause count (`riders`).

    An extra clause is text that follows a copyright statement. Each is emitted twice under the same `rider` index: up
    to the end of its line and up to the end of its paragraph. Every document also has one passage flagged
    `is_formula`, which is "all rights reserved" if that phrase ends a copyright statement and empty otherwise.
    """
    marked_text = col("marked")
    lines = col("lines")
    extra_clauses = col("riders")
    clause_paragraphs = when(
        marked_text.contains(_COPYRIGHT_MARKER),
        regexp_extract_all(marked_text, lit(_EXTRA_CLAUSE_PATTERN)),
    ).otherwise(array())
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    passages = concat(
        array(
            when(
                marked_text.contains(
                    f"{_COPYRIGHT_MARKER}{_ALL_RIGHTS_RESERVED}{_COPYRIGHT_MARKER}"
                ),
                _ALL_RIGHTS_RESERVED,
            ).otherwise("")
        ),
        extra_clauses,
        transform(extra_clauses, lambda clause: substring_index(clause, "\n", 1)),
        array_union(split(lines, "\n"), paragraphs),
    )
    return (
        docs.select(
            "doc_id", _normalize_and_mark_copyrights(col("text")).alias("marked")
        )
        .withColumns(
            {
                "lines": _strip_copyright_markers(marked_text),
                "riders": clause_paragraphs,
            }
        )
        .select(
            "doc_id",
            _hash_normalized_text(lines).alias("digest"),
            size(extra_clauses).alias("riders"),
            passages.alias("all"),
        )
        .select("doc_id", "digest", "riders", posexplode_outer("all"))
        .withColumn("passage", _hash_normalized_text(col("col")))
        .withColumn(
            "rider", expr("if(pos BETWEEN 1 AND 2 * riders, pos % riders, NULL)")
        )
        .select(
            "doc_id",
            "digest",
            "riders",
            "passage",
            "rider",
            (col("pos") == 0).alias("is_formula"),
        )
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match `docs` (`doc_id`, `text`) against `catalogue`, which defaults to the built-in catalogue.

    Returns `doc_id`, the text's canonical `digest`, `license_id` (if the full text is a known license or notice),
    `licenses` (sorted, including paragraph and line matches) and the strictest `terms` among them. `terms` is null
    if no license matches, and `unrated` if any match is not in `LICENSES_BY_TERMS`. Document text is never shuffled.

    On a copyright line, only the years and holders are ignored. The rest of the line is looked up; if it is not a
    known notice it may be an extra condition, so `terms` is also `unrated` in that case. "All rights reserved"
    directly after a copyright statement is boilerplate and only counts when no other license matches.

    Null texts and texts without letters or digits match nothing. Rows are deduplicated by ID (including null) and
    digest. If the catalogue has several license IDs for one digest, the first in sort order is reported.
    """
    entries = builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    unique_entries = (
        entries.filter(col("digest") != sha2(lit(""), 256))
        .groupBy("digest")
        .agg(F.min("license_id"))
    )
    lookup_df, num_digests = materialize_with_metric(
        unique_entries.toDF("digest", "license_id"), count("*")
    )
    if num_digests <= MAX_BROADCAST_DIGESTS:
        lookup_df = broadcast(lookup_df)

    passage_matches = _extract_passage_digests(docs).join(
        lookup_df.toDF("passage", "notice"), "passage", "left"
    )
    doc_matches = (
        passage_matches.filter("is_formula OR notice IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            expr("collect_set(if(is_formula, NULL, notice)) AS notices"),
            expr("collect_set(if(is_formula, notice, NULL)) AS formulas"),
            expr("size(collect_set(rider)) < max(riders) AS has_unknown_rider"),
        )
    )
    matched_ids = array_sort(array_compact(array_union("notices", array("license_id"))))
    licenses = when(size(matched_ids) > 0, matched_ids).otherwise(col("formulas"))
    terms = _strictest_terms(
        col("licenses"), expr("has_unknown_rider AND license_id IS NULL")
    )
    result_df = doc_matches.join(lookup_df, "digest", "left").withColumn(
        "licenses", licenses
    )
    return result_df.select(
        "doc_id", "digest", "license_id", "licenses", terms.alias("terms")
    )
