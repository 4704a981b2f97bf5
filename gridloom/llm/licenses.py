"""License detection using a positional inverted index of rare words.

Each template is indexed by its words with the highest IDF in the corpus. For every occurrence of such a word in a text,
the word's postings vote for the position where their template would start. If enough of a template's rare words agree
on a position, the candidate is verified by matching the template's required key phrases exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import KeyIndex, concat_ranges, run_start_mask
from gridloom.llm.frames import (
    select_id_and_text,
    map_arrow_batches,
    apply_text_udf,
    share,
    with_struct_fields,
)
from gridloom.llm.license_templates import TEMPLATES, LicenseTemplate
from gridloom.llm.text import NOT_ALPHANUMERIC, Texts, Words

_RARE_WORDS_PER_TEMPLATE = 12
_MIN_SUPPORT = 0.6
_SLACK_RATIO = 0.25
_POSITION_BITS = 40
_SCAN_RESULT_SCHEMA = "struct<n_words long, matches array<struct<first_word long, template string, label string, score double>>>"


def _tokenize_words(texts: pa.Array | Sequence[str]) -> Words:
    return Texts.of(texts).lower().words(NOT_ALPHANUMERIC)


def _hash_words(text: str) -> np.ndarray:
    hashes = _tokenize_words([text]).hashes()
    if not len(hashes):
        raise ValueError(f"a template or key phrase needs words: {text!r}")
    return hashes


def _contains_phrase(region: np.ndarray, phrase: np.ndarray) -> bool:
    return len(region) >= len(phrase) and bool(
        (sliding_window_view(region, len(phrase)) == phrase).all(1).any()
    )


class LicenseIndex:
    """Inverted index from each template's rarest words to (template, position) postings.

    Templates with key phrases allow fuzzy matches: words may be substituted, inserted or deleted, shifting the rest by
    up to a quarter of the template's length. Templates without key phrases require an exact word-for-word match.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: np.ndarray,
        idf: np.ndarray,
    ):
        self._templates = templates
        self._vocabulary = KeyIndex(vocabulary)
        self._phrases = [
            list(map(_hash_words, template.key_phrases or [template.text]))
            for template in templates
        ]
        template_word_ids = [
            self._vocabulary.find(_hash_words(template.text)) for template in templates
        ]
        is_fuzzy = [bool(template.key_phrases) for template in templates]
        self._lengths = np.array(list(map(len, template_word_ids)))
        self._slack = np.where(is_fuzzy, self._lengths * _SLACK_RATIO, 0).astype(int)
        postings = []
        for template_id, word_ids in enumerate(template_word_ids):
            distinct, positions = np.unique(word_ids, return_index=True)
            rarest = np.argsort(-idf[distinct], kind="stable")[
                : min(_RARE_WORDS_PER_TEMPLATE, max(2, len(distinct) // 2))
            ]
            weights = idf[distinct[rarest]] / idf[distinct[rarest]].sum()
            postings += zip(
                distinct[rarest],
                [template_id] * len(rarest),
                positions[rarest],
                weights,
            )
        words, self._template, self._position, self._weight = map(
            np.array, zip(*sorted(postings))
        )
        self._postings = np.searchsorted(words, np.arange(len(vocabulary) + 1))

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray):
        """Yield (row, template id, start position, postings) for each position that may reach the minimum support."""
        word_ids = self._vocabulary.find(hashes)
        positions = np.flatnonzero(word_ids >= 0)
        counts = np.diff(self._postings)[word_ids[positions]]
        postings = concat_ranges(self._postings[word_ids[positions]], counts)
        positions = np.repeat(positions, counts)
        template_ids = self._template[postings]
        starts = positions - self._position[postings]
        rows = np.searchsorted(offsets, positions, "right") - 1
        # Offset each text so that votes from different texts never fall into the same window.
        votes = (
            (template_ids << _POSITION_BITS) + starts + 2 * self._lengths.max() * rows
        )
        order = np.argsort(votes, kind="stable")
        votes = votes[order]
        postings = postings[order]
        slack = self._slack[template_ids[order]]
        low = np.searchsorted(votes, votes - slack)
        high = np.searchsorted(votes, votes + slack, "right")
        prefix_sums = np.append(0, np.cumsum(self._weight[postings]))
        for i in np.flatnonzero(
            (prefix_sums[high] - prefix_sums[low] >= _MIN_SUPPORT - 1e-6)
            & run_start_mask(votes)
        ):
            vote = order[i]
            yield int(rows[vote]), int(template_ids[vote]), int(starts[vote]), postings[
                low[i] : high[i]
            ]

    def scan(self, column: pa.Array) -> list[tuple[int, list[tuple]]]:
        words = _tokenize_words(column)
        hashes = words.hashes()
        offsets = words.bounds.tolist()
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(column))]
        for row, template_id, start, postings in self._candidates(hashes, words.bounds):
            template = self._templates[template_id]
            slack = int(self._slack[template_id])
            end = start + self._lengths[template_id]
            region = hashes[
                max(offsets[row], start - slack) : min(offsets[row + 1], end + slack)
            ]
            score = round(float(self._weight[np.unique(postings)].sum()), 6)
            if score < _MIN_SUPPORT or not all(
                _contains_phrase(region, phrase)
                for phrase in self._phrases[template_id]
            ):
                continue
            match = (max(0, start - offsets[row]), template.name, template.label, score)
            matches = matches_by_row[row]
            if (
                slack
                and matches
                and matches[-1][1] == template.name
                and match[0] - matches[-1][0] <= 2 * slack
            ):
                *previous_fields, previous_score = matches.pop()
                match = (*previous_fields, max(score, previous_score))
            matches.append(match)
        return list(zip(words.counts().tolist(), map(sorted, matches_by_row)))


def build_license_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseIndex:
    """Index the templates, weighting their words by inverse document frequency in ``docs``."""
    vocabulary = np.unique(
        np.concatenate([_hash_words(template.text) for template in templates])
    )
    vocab_size = len(vocabulary)
    broadcast_vocab = share(docs.sparkSession, KeyIndex(vocabulary))

    def count_documents(block: pa.RecordBatch) -> tuple:
        """Count documents per vocabulary word, with the total document count under the sentinel id ``vocab_size``."""
        words = _tokenize_words(block["text"])
        word_ids = broadcast_vocab.value.find(words.hashes())
        positions = np.flatnonzero(word_ids >= 0)
        doc_word_pairs = np.unique(
            np.searchsorted(words.bounds, positions, "right") * vocab_size
            + word_ids[positions]
        )
        distinct_ids, counts = np.unique(
            doc_word_pairs % vocab_size, return_counts=True
        )
        return np.append(distinct_ids, vocab_size), np.append(counts, len(block))

    doc_counts = (
        map_arrow_batches(
            select_id_and_text(docs), count_documents, "word long, n_docs long"
        )
        .groupBy("word")
        .agg(F.sum("n_docs"))
    )
    doc_freq = np.zeros(vocab_size + 1)
    for word_id, n_docs in doc_counts.collect():
        doc_freq[word_id] = n_docs
    return LicenseIndex(
        templates,
        vocabulary,
        1 + np.log((1 + doc_freq[vocab_size]) / (1 + doc_freq[:vocab_size])),
    )


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Scan each full text and add ``n_words`` and ``matches`` (``first_word``, ``template``, ``label``, ``score``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased. The score is the
    IDF-weighted fraction of the template's rare words found at their expected positions. Matches are sorted by
    ``first_word``, then by template name. Null and empty texts have no words and no matches. Each row is scanned
    independently, regardless of id. Other columns are preserved; existing columns with the output names are replaced.
    """
    broadcast_index = share(docs.sparkSession, index or build_license_index(docs))
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs, lambda column: broadcast_index.value.scan(column), _SCAN_RESULT_SCHEMA
        ),
    )
