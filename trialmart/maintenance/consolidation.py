"""Carry out approved merges of sponsors that are one organisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, nvl, stack, struct, when

from trialmart import views
from trialmart.operators.graph import connected_components, relabel
from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables


def choose_survivors(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Every sponsor with its `trial_count`, its `group_size`, and the id, name and class of its group's survivor.

    A group is what chains of `pairs` (`sponsor_id_a`, `sponsor_id_b`) of stored sponsors connect. The member with
    most trials survives, else the one with the lowest id, and takes the first known class in that order.
    """
    stored = tables.sponsors.select("sponsor_id")
    approved = pairs.select("sponsor_id_a", "sponsor_id_b").toDF("src", "dst")
    for end in approved.columns:
        approved = lookup_join(approved, stored.toDF(end), [end], "left_semi")
    edges = materialize(
        approved.select(stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"))
    )

    links = views.join_links_to_trials(
        tables.trial_sponsors.select("nct_id", "sponsor_id"), tables.trials
    )
    counted = tables.sponsors.join(
        links.groupBy("sponsor_id").count(), "sponsor_id", "left"
    ).withColumns({"trial_count": nvl("count", lit(0)), "group": col("sponsor_id")})
    members = materialize(relabel(counted, "group", connected_components(edges)))
    rank = struct(-col("trial_count"), "sponsor_id")
    groups = members.groupBy("group").agg(
        min_by("sponsor_id", rank).alias("survivor_id"),
        min_by("sponsor_name", rank).alias("survivor_name"),
        min_by("sponsor_class", when(col("sponsor_class").isNotNull(), rank)).alias(
            "survivor_class"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["group"]).select(
        "sponsor_id", "sponsor_name", "trial_count", *groups.columns[1:]
    )


def merge_duplicate_sponsors(
    tables: Tables, survivors: DataFrame
) -> dict[str, DataFrame]:
    """`sponsors` with only the survivors, and `trial_sponsors` with every member's links moved to its survivor."""
    classes = survivors.filter("sponsor_id = survivor_id").selectExpr(
        "sponsor_id", "survivor_class AS sponsor_class"
    )
    sponsors = (
        tables.sponsors.drop("sponsor_class")
        .join(classes, "sponsor_id")
        .select(*tables.sponsors.columns)
    )
    # Once written, the ids that change have a known size; if they are few, the links are moved without a shuffle.
    changes = materialize(
        survivors.filter("NOT sponsor_id <=> survivor_id").select(
            "sponsor_id", "survivor_id"
        )
    )
    moved = relabel(tables.trial_sponsors, "sponsor_id", changes)
    # Few links coincide, so looking for them before the shuffle would only hold a whole input split in memory.
    return {
        "sponsors": sponsors,
        "trial_sponsors": moved.repartition(*moved.columns).distinct(),
    }
