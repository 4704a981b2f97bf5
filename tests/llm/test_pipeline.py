import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridloom.llm.__main__ import main
from gridloom.llm.queries import SCHEMAS
from gridloom.session import materialize_columns
from gridloom.sources.datasets import table_path
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    prose,
    replace_words,
)
from tests.support.made_up import make_arrow_table

# The insult, the footer and the benchmark item are synthetic test data.
INSULT = "you grubnik, you utter grubnik"
FOOTER = "Subscribe to our newsletter"
ITEM = prose("item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 100) for doc_id in range(100)}
TOXIC_DOCS = {doc_id: f"{prose(doc_id, 100)} {INSULT}" for doc_id in range(100, 125)}
EDGE_CASE_DOCS = {
    -1: f"{INSULT}\n{FOOTER}",
    200: f"{prose(200, 50)}\n{FOOTER}",
    201: f"{prose(201, 50)}\n{FOOTER}",
    202: replace_words(CLEAN_DOCS[3], [40]),
    203: f"{prose(203, 50)} {ITEM}",
    204: None,
    205: prose(205, 50_000),
    None: prose(206, 50),
}
ROWS = [
    *CLEAN_DOCS.items(),
    *TOXIC_DOCS.items(),
    *EDGE_CASE_DOCS.items(),
    (5, CLEAN_DOCS[5]),
]


def write_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    tables = {
        "labels": labels,
        "benchmark": [(1, ITEM)],
        "conversations": [(1, 0, "user", "hello")],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), documents=ROWS, **tables)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = make_documents_df(spark, ROWS).selectExpr(
        "*", "-1L AS n_chars", "'mine' AS n_lines", "'mine' AS others"
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(dict(ROWS))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{-1, *TOXIC_DOCS}, set(), {202}, {203}], strict=True
    ):
        docs_df = materialize_columns(stage(spark, docs_df, corpus), name)
        expected_ids = expected_ids - dropped_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and set(collect_by_id(docs_df)) == expected_ids
        )
    rows_by_id = collect_by_id(docs_df)
    assert_extra_columns_preserved(list(rows_by_id.values()))
    assert (
        docs_df.count() == len(expected_ids)
        and rows_by_id[0].n_lines == rows_by_id[0].others == "mine"
    )
    assert (rows_by_id[200].text, rows_by_id[201].text, rows_by_id[204].text) == (
        EDGE_CASE_DOCS[200],
        prose(201, 50),
        None,
    )
    assert rows_by_id[201].n_chars == len(rows_by_id[201].text)
    assert set(collect_by_id(pack_stage(spark, docs_df, corpus))) == expected_ids


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_cli_commands_write_output(spark, corpus, tmp_path):
    def run_command(command, table, *options):
        main([command, table_path(corpus, table), str(tmp_path / command), *options])
        return spark.read.parquet(str(tmp_path / command))

    assert (
        run_command(
            "decontaminate", "documents", "--benchmark", table_path(corpus, "benchmark")
        ).count()
        == len(ROWS) - 1
    )
    assert (
        run_command("pack", "documents", "--capacity", "1000")
        .selectExpr("max(length(ids))")
        .first()[0]
        == 4000
    )
    assert (
        run_command("format-chats", "conversations").first().text
        == "<s>[INST]hello[/INST]"
    )
