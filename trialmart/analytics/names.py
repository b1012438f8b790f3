"""Fuzzy matching of sponsor and condition names. Matches are candidates for manual review; nothing is merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    nullif,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    xxhash64,
)

from trialmart.functions.text import lower_words, words
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables

# Legal entity suffixes are ignored when matching because they do not identify a company.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "co")

_ACRONYM_PATTERN = r"\A[A-Z]{2,8}\z"


def _find_shared_deletion_hashes(keys_df: DataFrame) -> DataFrame:
    """Hash each match key with one `position` deleted (0 means no deletion) and keep hashes that occur more than once.

    Few hashes repeat, so only this step shuffles the full set. Keys that share a hash are one insertion away from
    the same string, so their number is bounded by the alphabet size regardless of the table size.
    """
    key = col("match_key")
    position = col("position")
    variants_df = keys_df.select(
        "key_id", key, explode(sequence(lit(0), length(key))).alias("position")
    ).select(
        "key_id",
        position,
        xxhash64(concat(left(key, position - 1), substr(key, position + 1))).alias(
            "hash"
        ),
    )
    hash_counts_df = variants_df.withColumn(
        "uses", count("*").over(Window.partitionBy("hash"))
    )
    return materialize(hash_counts_df.filter(col("uses") > 1).drop("uses"))


def _find_single_edit_candidates(keys_df: DataFrame) -> DataFrame:
    """Return candidate ID pairs `(key_a, key_b)` for match keys that differ by one code point.

    Every key is hashed with each position deleted. Two keys differ by a substitution if they match after
    deleting the same position, and by an insertion if a deletion variant of one equals the other. The joins
    therefore produce no false negatives, and false positives only on hash collisions.
    """
    variants_df = _find_shared_deletion_hashes(keys_df)
    deletions_df = variants_df.filter(col("position") > 0).withColumnRenamed(
        "key_id", "key_a"
    )
    originals_df = variants_df.filter(col("position") == 0).select(
        col("key_id").alias("key_b"), "hash"
    )
    substitutions_df = salted_join(
        deletions_df,
        deletions_df.withColumnRenamed("key_a", "key_b"),
        ["position", "hash"],
    )
    insertions_df = deletions_df.join(originals_df, "hash")
    return (
        union_all([substitutions_df.filter(col("key_a") < col("key_b")), insertions_df])
        .select("key_a", "key_b")
        .distinct()
    )


def find_similar_sponsor_names(tables: Tables) -> DataFrame:
    """Return all sponsor pairs whose normalised names have an edit distance of at most one.

    Normalisation ignores case, whitespace, punctuation and legal suffixes.
    """
    name_tokens = F.filter(
        lower_words("sponsor_name"), lambda word: ~word.isin(*LEGAL_SUFFIXES)
    )
    keyed_df = tables.sponsors.select(
        "sponsor_id", "sponsor_name", array_join(name_tokens, "").alias("match_key")
    )
    key_ids_df = keyed_df.groupBy("match_key").agg(F.min("sponsor_id").alias("key_id"))
    sponsors_df = materialize(
        lookup_join(keyed_df, key_ids_df, ["match_key"]).filter(col("match_key") != "")
    )

    # Compare each distinct match key once, then join back to sponsors to expand the matches.
    keys_df = sponsors_df.filter(col("sponsor_id") == col("key_id"))
    key_pairs_df = _find_single_edit_candidates(keys_df).union(
        keys_df.select("key_id", "key_id")
    )

    def build_join_side(suffix: str) -> DataFrame:
        column_names = (f"{name}_{suffix}" for name in ("key", "text", "sponsor"))
        return sponsors_df.select(
            "key_id", "match_key", struct("sponsor_id", "sponsor_name")
        ).toDF(*column_names)

    sponsor_a = col("sponsor_a")
    sponsor_b = col("sponsor_b")
    pairs_df = salted_join(
        build_join_side("b"),
        key_pairs_df.join(build_join_side("a"), "key_a"),
        ["key_b"],
    )
    return (
        pairs_df.filter((col("key_a") != col("key_b")) | (sponsor_a < sponsor_b))
        .select(
            least(sponsor_a, sponsor_b)["sponsor_id"].alias("sponsor_id_a"),
            greatest(sponsor_a, sponsor_b)["sponsor_id"].alias("sponsor_id_b"),
            least(sponsor_a, sponsor_b)["sponsor_name"].alias("name_a"),
            greatest(sponsor_a, sponsor_b)["sponsor_name"].alias("name_b"),
            levenshtein("text_a", "text_b", 1).alias("edit_distance"),
        )
        .filter(col("edit_distance") >= 0)
    )


def _get_valid_trial_conditions(tables: Tables) -> DataFrame:
    return tables.trial_conditions.distinct().join(tables.trials, "nct_id", "left_semi")


def group_condition_variants(tables: Tables) -> DataFrame:
    """Group conditions with the same set of words, ignoring case, word order and punctuation.

    Each row includes the group's canonical (most used) name, its size and its distinct trial
    count. A name with no words forms its own group.
    """
    word_set = array_join(
        sort_array(array_distinct(lower_words("condition_name"))), " "
    )
    group_key = coalesce(
        nullif(word_set, lit("")), format_string("#%d", "condition_id")
    )
    links_df = _get_valid_trial_conditions(tables)
    conditions_df = materialize(
        tables.conditions.join(
            links_df.groupBy("condition_id").count(), "condition_id", "left"
        ).select(
            "condition_id",
            "condition_name",
            coalesce("count", lit(0)).alias("trial_count"),
            group_key.alias("group"),
        )
    )

    group_trial_counts_df = (
        lookup_join(
            links_df, conditions_df.select("condition_id", "group"), ["condition_id"]
        )
        .groupBy("group")
        .agg(count_distinct("nct_id").alias("distinct_trials"))
    )
    groups_df = conditions_df.groupBy("group").agg(
        F.min(struct(-col("trial_count"), "condition_id", "condition_name")).alias(
            "canonical"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(
        conditions_df, groups_df.join(group_trial_counts_df, "group", "left"), ["group"]
    ).select(
        "condition_id",
        "trial_count",
        col("canonical.condition_id").alias("canonical_id"),
        col("canonical.condition_name").alias("canonical_name"),
        "group_size",
        coalesce("distinct_trials", lit(0)).alias("group_trials"),
    )


def find_acronym_expansions(tables: Tables) -> DataFrame:
    """Match each condition acronym to the name with those initials that shares the most trials with it."""
    name = col("condition_name")
    acronyms_df = tables.conditions.filter(name.rlike(_ACRONYM_PATTERN)).select(
        "condition_id", name.alias("acronym")
    )
    initials = upper(
        array_join(transform(words(name), lambda word: substring(word, 1, 1)), "")
    )
    full_names_df = tables.conditions.select(
        "condition_id", name.alias("full_name"), initials.alias("acronym")
    )
    candidates_df = lookup_join(
        full_names_df, acronyms_df.select("acronym"), ["acronym"], "left_semi"
    )

    # The composite join key (trial, initials) pairs an acronym only with its own candidates in that trial.
    acronym_links_df = lookup_join(
        _get_valid_trial_conditions(tables), acronyms_df, ["condition_id"]
    )
    candidate_links_df = lookup_join(
        tables.trial_conditions.distinct(), candidates_df, ["condition_id"]
    )
    best_matches_df = (
        acronym_links_df.join(
            candidate_links_df.withColumnRenamed("condition_id", "candidate_id"),
            ["nct_id", "acronym"],
        )
        .groupBy("condition_id", "candidate_id", "full_name")
        .count()
        .groupBy("condition_id")
        .agg(
            min_by("full_name", struct(-col("count"), "candidate_id")).alias(
                "full_name"
            ),
            F.max("count").alias("shared_trials"),
        )
    )
    candidate_counts_df = candidates_df.groupBy("acronym").agg(
        count("*").alias("candidate_count")
    )
    return (
        acronyms_df.join(candidate_counts_df, "acronym", "left")
        .join(best_matches_df, "condition_id", "left")
        .select(
            "condition_id", "acronym", "candidate_count", "full_name", "shared_trials"
        )
        .fillna(0, ["candidate_count", "shared_trials"])
    )
