import pytest

from tests.builders import make_df, get_physical_plan, collect_sorted
from tests.llm.corpus import documents
from trialmart.llm import selection


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("max_ids", "max_blocks"), [(10**6, 1), (0, 1), (0, 100)])
def test_excludes_exactly_the_given_ids_with_either_join_strategy(
    spark, monkeypatch, max_ids, max_blocks
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", max_ids)
    monkeypatch.setattr(selection, "MAX_FILTER_BLOCKS", max_blocks)
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in [*range(600), 3, 4, None]]
    )
    excluded_ids_df = make_df(
        spark, "doc_id INT", [(doc_id,) for doc_id in [*range(0, 90_000, 3), 3, None]]
    )

    result_df = selection.exclude_doc_ids(docs_df, excluded_ids_df)

    assert result_df.dtypes == docs_df.dtypes
    assert ("SortMergeJoin" in get_physical_plan(result_df)) == (max_ids == 0)
    assert collect_sorted(result_df) == collect_sorted(
        docs_df.filter("doc_id % 3 != 0 OR doc_id IS NULL")
    )
