import random

import pyarrow.parquet as pq
import pytest

from gridloom.llm.repeated_lines import LineIndex, remove_repeated_lines
from tests.llm.made_up import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    make_documents_df,
    lower_ascii,
    prose,
)
from tests.support.frames import assert_rows


def brute_force_deduplicate_lines(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    def nulls_last_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_brute_force_including_edge_cases(spark, capsys):
    rng = random.Random(0)
    edge_case_lines = [
        "",
        "nine char",
        "ten chars!",
        " TEN CHARS!\r",
        "ten chars!\xa0",
        "élan vital",
        "Élan vital",
    ]
    line_pool = [
        *edge_case_lines,
        "ÉLAN VITAL",
        "😀" * 9,
        "😀" * 10,
        *(prose(seed, 5) for seed in range(150)),
    ]
    rows = [
        (doc_id, "\n".join(["in all documents", *rng.choices(line_pool, k=4)]))
        for doc_id in range(-50, 550)
    ]
    long_text = "\n".join(f"line number {number}" for number in range(30_000))
    rows += [
        *enumerate(BLANK_TEXTS, 600),
        rows[0],
        rows[9],
        (3, "under one id\n" + line_pool[2]),
        (3, "under one id"),
    ]
    rows += [
        (None, "without an id\nunder one id"),
        (None, "without an id"),
        (700, long_text),
        (701, f"own\n{long_text}\n"),
    ]

    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    expected = [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in brute_force_deduplicate_lines(rows)
    ]
    assert_rows(
        result_df.select(
            "doc_id", "text", "n_lines", "n_dropped", *CONFLICTING_COLUMNS
        ),
        expected,
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_line_index_is_incremental_compacted_and_idempotent(
    spark, tmp_path, configure, capsys
):
    def deduplicate_batch(batch_id, lines):
        index = LineIndex(spark, str(tmp_path / "it's an index"), buckets=2)
        return (
            index.deduplicate(
                batch_id, make_documents_df(spark, [(-batch_id, "\n".join(lines))])
            )
            .first()
            .text
        )

    lines = [f"made-up line {number}" for number in range(4)]
    for batch_id in (0, 1, 2, 2, 3):
        assert deduplicate_batch(batch_id, lines[: batch_id + 1]) == lines[batch_id]
    with pytest.raises(ValueError, match="batch 4"):
        deduplicate_batch(5, lines)
    with pytest.raises(ValueError, match="other documents"):
        deduplicate_batch(0, lines)
    assert not spark.catalog.listTables()

    compacted_hashes = [
        pq.read_table(path)["hash_high"].to_pylist()
        for path in tmp_path.glob("*/level-1/*-0-1/*/*.parquet")
    ]
    assert sum(map(len, compacted_hashes)) == 2 and all(
        hashes == sorted(hashes) for hashes in compacted_hashes
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    newer_run_df, older_run_df = LineIndex(
        spark, str(tmp_path / "it's an index")
    ).runs_before(3)
    newer_run_df.join(older_run_df, ["hash_high", "hash_low"], "left_anti").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
