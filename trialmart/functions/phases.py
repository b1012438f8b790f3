"""Resolve a study's array of phases to a single phase."""

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, coalesce, get, lit

from trialmart.codes import PHASES_DESCENDING


def highest_known_phase(phases: Column) -> Column:
    """Return the highest recognised phase in the array, or null if there is none."""
    return get(array_intersect(lit(list(PHASES_DESCENDING)), phases), 0)


def highest_phase(phases: Column) -> Column:
    """Return the highest recognised phase, falling back to the first element so that new codes are not lost."""
    return coalesce(highest_known_phase(phases), get(phases, 0))
