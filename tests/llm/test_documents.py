import pytest
from pyspark.sql.functions import expr

from fillhouse.llm import documents as picking
from fillhouse.sources.scratch import materialize
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

ROWS = [(n, generate_text(n, 5)) for n in range(1000)] + EDGE_CASE_ROWS


def make_selection_case(spark):
    docs_df = documents(spark, ROWS)
    is_selected = expr("nvl(doc_id, 0) % 8 < 2")
    keys = materialize(
        docs_df.filter(is_selected).select(picking.document_key().alias("key"))
    )
    return (
        docs_df,
        keys,
        values(docs_df.filter(is_selected)),
        values(docs_df.filter(~is_selected)),
    )


@pytest.mark.parametrize(
    "broadcast_keys, filter_keys", [(1000, 1000), (0, 1000), (0, 0)]
)
def test_results_match_across_join_strategies(
    spark, monkeypatch, broadcast_keys, filter_keys
):
    monkeypatch.setattr(picking, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(picking, "MAX_FILTER_KEYS", filter_keys)
    docs_df, keys, matched_rows, unmatched_rows = make_selection_case(spark)

    assert values(picking.semi_join_keys(docs_df, keys)) == matched_rows
    assert values(picking.anti_join_keys(docs_df, keys)) == unmatched_rows


def test_few_unmatched_rows_are_shuffled_above_broadcast_limit(spark, monkeypatch):
    original_join = picking.skew_join
    shuffled_counts = []

    def join_spy(left, *args):
        shuffled_counts.append(left.count())
        return original_join(left, *args)

    monkeypatch.setattr(picking, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(picking, "skew_join", join_spy)
    docs_df, keys, matched_rows, unmatched_rows = make_selection_case(spark)
    picking.anti_join_keys(docs_df, keys)

    assert (
        len(matched_rows)
        <= sum(shuffled_counts)
        < len(matched_rows) + len(unmatched_rows) / 50
    )
