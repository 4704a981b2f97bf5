import random
import re

import pytest

from gridloom.llm.license_templates import (
    COMMON_NAMES,
    ADDITIONAL_NAMES,
    NOTICES,
    LicenseTemplate,
)
from gridloom.llm.licenses import build_license_index, scan_licenses
from tests.llm.made_up import (
    BLANK_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    prose,
)


def brute_force_license_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [
        (re.findall(r"\w+", template.text), template)
        for template in COMMON_NAMES + ADDITIONAL_NAMES
    ]
    return len(words), sorted(
        (start, template.name, template.label, 1.0)
        for phrase, template in phrases
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    )


def test_license_names_match_brute_force_including_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "lesser",
        "public",
        "License",
        "licensé",
        "MIT",
        "apache",
        "CC",
        "by",
        "nc",
        "version 2.0",
    ]
    texts = [
        "".join(
            fragment + rng.choice(" -\n_.")
            for fragment in rng.choices(fragments, k=rng.randrange(30))
        )
        for _ in range(400)
    ]
    texts += [*BLANK_TEXTS, "mit", "license", prose(0, 200_000) + " MIT license"]
    result_rows = scan_licenses(
        make_documents_df(spark, [*enumerate(texts), (None, "cc by"), (0, texts[0])])
    ).collect()
    assert_extra_columns_preserved(result_rows)
    assert (
        len(result_rows) == len(texts) + 2
        and sum(len(row.matches) for row in result_rows) > 100
    )
    assert all(
        (row.n_words, list(map(tuple, row.matches)))
        == brute_force_license_matches(row.text)
        for row in result_rows
    )


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    mit_notice = NOTICES[0].text
    reworded = mit_notice.replace(
        "this software and", "this very fine work and all"
    ).replace("merge, ", "")
    scattered = f" {prose(1, 60)} ".join(mit_notice.split(", "))
    texts = [
        reworded,
        mit_notice.replace("free of charge", "for a fee"),
        scattered,
        *(notice.text for notice in NOTICES),
    ]
    rows_by_id = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, enumerate(f"{prose(0, 40)} {text} end" for text in texts)
            )
        )
    )
    assert [match.label for match in rows_by_id[0].matches] == [
        "mit"
    ] and 0.6 <= rows_by_id[0].matches[0].score <= 1
    assert rows_by_id[1].matches == rows_by_id[2].matches == []
    for doc_id, notice in enumerate(NOTICES, 3):
        assert (40, notice.name, notice.label, 1.0) in map(
            tuple, rows_by_id[doc_id].matches
        )


def test_custom_templates(spark):
    docs_df = make_documents_df(
        spark, [(1, "the house rules apply"), (2, "rules of the house")]
    )
    rows_by_id = collect_by_id(
        scan_licenses(
            docs_df,
            build_license_index(
                docs_df, [LicenseTemplate("own", "house", "House rules")]
            ),
        )
    )
    assert [len(rows_by_id[doc_id].matches) for doc_id in (1, 2)] == [1, 0]
    with pytest.raises(ValueError, match="needs words"):
        build_license_index(docs_df, [LicenseTemplate("blank", "blank", "...")])


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
