"""Tests for the built-in text queries against the provided tables."""

import duckdb
import pyarrow as pa
import pytest

from gridloom.llm import queries, queries_sql
from gridloom.sources.datasets import table_path
from tests.support.frames import assert_same_table
from tests.test_lost_executors import losing_local_data


@pytest.fixture
def sql(given_tables):
    """Return a function that runs DuckDB SQL on the provided tables and an optional ``result`` view."""

    def execute(statement, result_df=None):
        with duckdb.connect() as connection:
            for name in queries.SCHEMAS:
                connection.read_parquet(table_path(given_tables, name)).create_view(
                    name
                )
            if result_df is not None:
                connection.register("result", result_df.toArrow())
            return pa.table(connection.sql(statement))

    return execute


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries_sql.KEPT_LINES),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.license_report, queries_sql.COMMON_LICENSE_NAMES),
    ],
    ids=["lines", "near duplicates", "licences"],
)
def test_query_matches_reference_sql_despite_executor_data_loss(
    spark, given_tables, sql, query, statement
):
    expected = sql(statement)
    with losing_local_data(spark):
        actual = query(spark, given_tables).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_table(actual, expected)


def get_single_row(table):
    return tuple(table.to_pylist()[0].values())


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, given_tables, sql
):
    statement = """
        SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
        FROM result JOIN labels USING (doc_id) WHERE held_out
    """
    recall, false_positive_rate = get_single_row(
        sql(statement, queries.toxicity_scores(spark, given_tables))
    )
    assert recall >= 0.6 and false_positive_rate <= 0.03


def test_flags_all_verbatim_benchmark_leaks_with_few_extra_matches(
    spark, given_tables, sql
):
    statement = """
        SELECT count(*) FILTER (verbatim), bool_and(contaminated) FILTER (verbatim), count(*) FILTER (contaminated)
        FROM (
            SELECT contaminated, EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) AS verbatim
            FROM result JOIN documents USING (doc_id)
        )
    """
    n_verbatim, all_verbatim_flagged, n_flagged = get_single_row(
        sql(statement, queries.benchmark_leaks(spark, given_tables))
    )
    assert all_verbatim_flagged and 0 < n_verbatim <= n_flagged <= 1.1 * n_verbatim


def test_span_dedup_empties_later_exact_duplicates(spark, given_tables, sql):
    statement = """
        SELECT count(*), max(length(trim(result.text))) FROM result JOIN (
            SELECT doc_id FROM documents WHERE len(string_split(text, ' ')) > 60
            QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)
        ) USING (doc_id)
    """
    n_duplicates, max_remaining_length = get_single_row(
        sql(statement, queries.span_dedup(spark, given_tables))
    )
    assert n_duplicates > 0 == max_remaining_length


def test_packed_sequences_are_nearly_full(spark, given_tables, sql):
    statement = "SELECT max(n), avg(n) FROM (SELECT sum(length) AS n FROM result GROUP BY sequence_id)"
    max_length, mean_length = get_single_row(
        sql(statement, queries.packing_plan(spark, given_tables))
    )
    assert max_length == 4096 and mean_length > 0.98 * 4096


def test_held_out_documents_compress_well(spark, given_tables, sql):
    statement = "SELECT avg(held_out::int), median(bits_per_byte) FILTER (held_out), max(score) FROM result"
    held_out_fraction, bits_per_byte, max_score = get_single_row(
        sql(statement, queries.language_model_scores(spark, given_tables))
    )
    assert 0.1 < held_out_fraction < 0.3 and bits_per_byte < 2.6 and max_score < 0
