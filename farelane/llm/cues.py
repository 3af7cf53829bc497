"""Word, stem and regex features used by the toxicity labeling functions and classifiers."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.arrays import (
    Words,
    lengths_to_offsets,
    unique_with_counts,
    slice_by_text_size,
)

WORD, PATTERN = "word", "pattern"
# A stem is a fixed-length word prefix, used to match the word's inflections and compounds.
STEM_LENGTHS = {"stem4": 4, "stem5": 5, "stem7": 7}
TERM_KINDS = (WORD, *STEM_LENGTHS)

# Abusive English words by category. Lexicons for other languages are mined from labels.
LEXICONS = {
    "insults": "cretin dimwit dumbass idiot idiots imbecile jerk loser losers moron morons scumbag",
    "contempt": "brainless disgusting dumb idiotic pathetic repulsive stupid vile worthless",
    "degradation": "degenerate filth lowlife parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucking motherfucker shit",
}
# RE2 patterns for hostile phrasing and tone.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are) (?:such an? |so |an? )?(?:fool|joke|ugly|useless)\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|kill yourself|screw you|shut up)\b",
    "threat": r"(?i)\bi(?:'ll| will| am going to) (?:beat|destroy|hurt|kill) you\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[i1]d[i1]0t)",
    "shouting": r"[A-Z]{4} [A-Z]{2,}!!",
}

_LETTER_CLASSES = bytes(
    byte > 127 or chr(byte) in string.ascii_letters for byte in range(256)
)
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"


class TextFeature(NamedTuple):
    """A binary text feature: a lowercase word or stem, or a regex pattern."""

    kind: str
    value: str


def cues_in(texts: pa.Array, features: Sequence[TextFeature]) -> pa.ListArray:
    """Return the indices of the features present in each text, in ascending order."""
    ids_by_kind = {kind: [] for kind in (*TERM_KINDS, PATTERN)}
    for feature_id, feature in enumerate(features):
        ids_by_kind[feature.kind].append(feature_id)
    match_keys = [np.empty(0, np.int64)]
    for span in slice_by_text_size(texts):
        text_indices, codes, words = _tokenize_words(texts[span])
        for kind in filter(ids_by_kind.get, TERM_KINDS):
            feature_terms = pa.array(
                [features[feature_id].value for feature_id in ids_by_kind[kind]],
                words.type,
            )
            term_indices = (
                pc.index_in(_extract_terms(words, kind), feature_terms)
                .fill_null(-1)
                .to_numpy()[codes]
            )
            hits = np.flatnonzero(term_indices >= 0)
            match_keys.append(
                (text_indices[hits] + span.start) * len(features)
                + np.take(ids_by_kind[kind], term_indices[hits])
            )
        for feature_id in ids_by_kind[PATTERN]:
            rows = pc.indices_nonzero(
                pc.match_substring_regex(texts[span], features[feature_id].value)
            )
            match_keys.append(
                (rows.to_numpy().astype(np.int64) + span.start) * len(features)
                + feature_id
            )
    rows, feature_ids = np.divmod(
        unique_with_counts(np.concatenate(match_keys))[0], max(len(features), 1)
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_ids.astype(np.int32)
    )


def count_terms(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield weighted document frequencies for each term, keyed by ``kind`` and ``value``.

    The ``texts`` column counts all texts containing the term; ``toxic`` counts only toxic ones.
    """
    text_indices, codes, words = _tokenize_words(texts)
    for kind in TERM_KINDS:
        terms = _extract_terms(words, kind).dictionary_encode()
        pair_keys, _ = unique_with_counts(
            terms.indices.to_numpy().astype(np.int64)[codes] * len(texts) + text_indices
        )
        term_indices, rows = np.divmod(pair_keys, len(texts))
        columns = {
            "kind": pa.repeat(kind, len(terms.dictionary)),
            "value": terms.dictionary.cast(pa.string()),
            "texts": np.bincount(term_indices, weights[rows]).astype(np.int64),
            "toxic": np.bincount(term_indices, (labels * weights)[rows]).astype(
                np.int64
            ),
        }
        yield pa.record_batch(columns)


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and dictionary code, along with the lowercased dictionary."""
    words = Words.of(texts, _LETTER_CLASSES)
    encoded = words.values.dictionary_encode()
    dictionary = pc.utf8_trim(
        encoded.dictionary.cast(pa.large_string()), _UNICODE_PUNCTUATION
    )
    return words.owners(), encoded.indices.to_numpy(), pc.utf8_lower(dictionary)


def _extract_terms(words: pa.Array, kind: str) -> pa.Array:
    return (
        words if kind == WORD else pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[kind])
    )
