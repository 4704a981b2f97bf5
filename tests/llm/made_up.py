"""Synthetic texts, documents and reference implementations for the tests."""

import random
import string

from tests.support.made_up import make_df

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "dor",
    "ni",
    "pe",
    "ua",
    "ß",
    "the",
    "ing",
    "o",
    "bar",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "variant",
    "row_key",
    "lane",
    "result",
    "removed",
    "dropped",
    "key",
    "bands",
    "verdict",
    "shard",
    "other",
]

BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]


def lower_ascii(text):
    return (text or "").translate(_TO_LOWER)


def split_tokens(text):
    return [word.decode() for word in lower_ascii(text).encode().split()]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count):
    return " ".join(words(seed, count))


def sentences(seed, count, length=9):
    return [prose(f"{seed}/{i}", length) + "." for i in range(count)]


def replace_words(text, positions, seed=0):
    return " ".join(
        f"new{seed}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def add_typos(text, n_edits, seed=0):
    rng, chars = random.Random(seed), list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        chars[position : position + 1] = rng.choice([[], ["q"], ["z", chars[position]]])
    return "".join(chars)


def edit_distance(pattern, text, anywhere=False):
    """Compute the Levenshtein distance by dynamic programming; with ``anywhere``, to the closest substring of ``text``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``, plus every column in ``CONFLICTING_COLUMNS`` set to 'mine'."""
    extra_cols = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, "doc_id long, text string", rows)
        .repartition(n_partitions)
        .selectExpr("*", *extra_cols)
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def connected_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
