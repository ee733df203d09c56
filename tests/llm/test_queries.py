"""Tests comparing the corpus queries with their reference SQL on the sample tables."""

import pytest
from pyspark.sql import functions as F

from tabflow.llm import queries, queries_sql
from tests.helpers import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    queries.embedding_dedup: queries_sql.EMBEDDING_GROUPS_SQL,
    queries.substring_dedup: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP_SQL,
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_folder, query):
    assert_tables_equal(
        query(spark, medium_folder).toArrow(),
        run_sql(medium_folder, SQL_BY_QUERY[query]),
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_folder):
    expected = run_sql(large_folder, queries_sql.EXACT_NEIGHBOURS_SQL).to_pandas()
    actual = queries.nearest_neighbours(spark, large_folder).toPandas()
    matched = expected.merge(actual, on=["query_id", "vec_id"])
    assert len(actual) == len(expected) and len(matched) >= 0.9 * len(expected)
    assert matched["score_x"].tolist() == pytest.approx(
        matched["score_y"].tolist(), rel=1e-12
    )


def test_url_verdicts_follow_matched_rule(spark, medium_folder):
    verdicts_df = queries.url_verdicts(spark, medium_folder).drop("trust", "distrust")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_tables_equal(
        rule_verdicts_df.toArrow(),
        run_sql(medium_folder, queries_sql.URL_RULE_MATCHES_SQL),
    )


def test_packing_overhead_is_below_one_percent(spark, medium_folder):
    packed_df = queries.sequence_packing(spark, medium_folder)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens <= num_sequences * 2048 < 1.01 * num_tokens
