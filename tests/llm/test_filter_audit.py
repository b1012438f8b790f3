import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df, collect_sorted, sort_rows
from tests.llm.corpus import documents
from trialmart.llm import filter_audit
from trialmart.llm.filter_audit import QualityFilter, audit_filters, find_failures


def make_test_filters():
    return {
        "short": filter_audit.too_short(4),
        "repetitive": filter_audit.repetitive(50),
        "shouting": filter_audit.shouting(10),
        "symbols": filter_audit.matching("[#|]"),
        "copy": filter_audit.exact_duplicate(),
    }


def reference_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    failed_by_filter = {
        "short": len(words) < 4,
        "repetitive": 2 * len(set(words)) < len(words),
        "shouting": 10 * len(re.findall("[A-Z]", text)) > len(text),
        "symbols": "#" in text or "|" in text,
        "copy": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def reference_audit(rows, good_ids):
    """Compute the expected audit by applying the filters sequentially in every possible order."""
    audit = []
    for source in {row[3] or "" for row in rows}:
        doc_failures = [
            (row[0], reference_failed_filters(row, rows))
            for row in rows
            if (row[3] or "") == source
        ]
        steps, shapley = [], Counter()
        for order in permutations(make_test_filters()):
            remaining = doc_failures
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(
                    name in failed and not failed.isdisjoint(order[: step - 1])
                    for _, failed in doc_failures
                )
                unique = sum(failed == {name} for _, failed in doc_failures)
                good_lost = sum(map(good_ids.__contains__, removed))
                steps.append(
                    (
                        source,
                        ",".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        good_lost,
                        name,
                    )
                )
                shapley[name] += len(removed)
        audit += [(*counts, shapley[name], name) for *counts, name in steps]
    return sort_rows(audit)


@pytest.mark.usefixtures("like_a_cluster")
def test_audit_matches_sequential_filtering_for_all_orders(spark):
    rng, words = random.Random(0), ["an", "an", "an", "An", "ER", "é\xa0a", "#", "👍"]
    texts = [
        rng.choice(" \n\x0b").join(rng.choices(words, k=rng.randint(1, 7)))
        for _ in range(90)
    ]
    rows = [
        (doc_id, rng.choice(texts), None, rng.choice(["hot"] * 3 + ["", None]))
        for doc_id in range(150)
    ]
    rows += [
        (200, None, None, "hot"),
        (201, "", None, "hot"),
        (None, texts[0], None, "hot"),
        rows[7],
        rows[7],
    ]
    rows += [
        (7, "same id, other # text", None, "hot"),
        (300, " ".join(map(str, range(50_000))), None, "spotless"),
    ]
    good_ids = set(range(0, 210, 3))
    good_df = make_df(
        spark, "doc_id BIGINT", [(doc_id,) for doc_id in [*good_ids, *good_ids, None]]
    )

    audit = audit_filters(
        find_failures(documents(spark, rows).repartition(3), make_test_filters()),
        {"good_lost": good_df},
    )

    assert collect_sorted(audit) == reference_audit(rows, good_ids)


def test_texts_exactly_at_threshold_pass(spark):
    rows = [
        (1, "a b a b"),
        (2, "a b c"),
        (3, "a b a b a"),
        (4, "A b c deé👍"),
        (5, "A b c de👍"),
    ]
    failures = find_failures(documents(spark, rows), make_test_filters())
    assert collect_sorted(failures.survivors(make_test_filters()).select("doc_id")) == [
        (1,),
        (4,),
    ]
    assert collect_sorted(
        failures.removed_by("shouting", after=["short"]).select("doc_id")
    ) == [(5,)]


def test_audits_many_filters_with_explicit_orders(spark):
    docs = spark.range(1, 61).toDF("doc_id")
    filters = {
        str(divisor): QualityFilter(col("doc_id") % divisor == 0)
        for divisor in range(2, 10)
    }
    failures = find_failures(docs, filters, part=lit("all"))

    audit = audit_filters(failures, orders=["98765432"], separator="")

    assert collect_sorted(
        audit.select("step", "kept", "removed", "redundant", "unique_fails")
    ) == [
        (1, 54, 6, 0, 0),
        (2, 47, 7, 0, 0),
        (3, 40, 7, 1, 2),
        (4, 36, 4, 6, 0),
        (5, 29, 7, 5, 3),
        (6, 26, 3, 12, 0),
        (7, 21, 5, 15, 5),
        (8, 14, 7, 23, 7),
    ]
    for orders in (None, ["23"], []):
        with pytest.raises(ValueError, match="need"):
            audit_filters(failures, orders=orders)


def test_handles_empty_input(spark):
    assert audit_filters(
        find_failures(documents(spark, []), make_test_filters())
    ).isEmpty()
