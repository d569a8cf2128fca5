"""Compression-based toxicity scoring: toxic windows compress better with a toxic dictionary.

A toxic document is mostly non-toxic words, so a dictionary of its most frequent strings would
barely differ from a non-toxic one. The two dictionaries are therefore trained contrastively:

- Toxic text supplies the words whose stems are far more frequent there than in non-toxic text.
- Non-toxic text supplies the substrings of those words that also occur in non-toxic words.

Both dictionaries contain the shared substrings, so only the toxic words themselves cause a
difference in compressed size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import zstandard
from pyspark.sql import DataFrame

from changeflow.llm.classifier import TextClassifier, fit_classifier
from changeflow.llm.labelled import LabelledTexts, collect_texts

REJECTION_THRESHOLD = 0.3

# Below 64 bytes Zstandard stores literals uncompressed, so output size depends only on matches.
_WINDOW_BYTES = 63
_WINDOW_OVERLAP = 15
_MIN_MATCH_LENGTH = 4

# Thresholds on bytes saved by the toxic dictionary. A window counts towards each one it meets.
_SAVINGS = np.array([[1], [2], [3], [5]])
_PASSAGE_WINDOWS = 32

# Boundary markers make a whole word a longer match than the same letters inside another word.
_WORD_START, _WORD_END = b"^", b"$$"
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)

_STEM_BYTES = (4, 5, 6, 7, 8, 10, 24)
_MIN_RATE_RATIO = 4.0
_MAX_ENTRY_BYTES = _WINDOW_BYTES - len(_WORD_START + _WORD_END)


@dataclass(frozen=True)
class ToxicityDictionaries:
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def prepare(self) -> Callable[[str], np.ndarray]:
        """Build a feature extractor that counts windows the toxic dictionary compresses better.

        Overlapping windows are counted per sliding passage and the maximum is used, so a long
        non-toxic text cannot dilute a toxic paragraph. Text length is included as a feature to
        account for chance matches.
        """
        compress_toxic = _build_compressor(self.toxic).compress
        compress_nontoxic = _build_compressor(self.ordinary).compress

        def extract_features(text: str) -> np.ndarray:
            data = _add_word_boundaries(_words(text))
            starts = range(
                0, max(1, len(data) - _WINDOW_OVERLAP), _WINDOW_BYTES - _WINDOW_OVERLAP
            )
            windows = (data[start : start + _WINDOW_BYTES] for start in starts)
            bytes_saved = np.array(
                [
                    len(compress_nontoxic(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            cumulative_counts = np.cumsum(bytes_saved >= _SAVINGS, axis=1)
            passage_counts = cumulative_counts.copy()
            passage_counts[:, _PASSAGE_WINDOWS:] -= cumulative_counts[
                :, :-_PASSAGE_WINDOWS
            ]
            max_counts = passage_counts.max(axis=1)
            sqrt_rates = np.sqrt(
                max_counts / (min(len(bytes_saved), _PASSAGE_WINDOWS) + 4)
            )
            return np.concatenate(
                [sqrt_rates, np.log1p(max_counts), [np.log(len(bytes_saved))]]
            )

        return extract_features


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    dictionary_words: int = 4000,
) -> TextClassifier:
    """Train a toxicity classifier from ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Training uses a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text;
    null, duplicate and conflicting labels are handled as in ``labelled_sample``. Each row is scored
    independently on its full text, without a shuffle, so identical texts get identical scores.
    Null, empty and blank texts score 0, as do all texts if there are no toxic training examples.
    """
    sample = collect_texts(docs, labels, max_rows, max_bytes)
    return fit_classifier(sample, _DictionaryTrainer(sample, dictionary_words).train)


def remove_toxic(
    docs: DataFrame, classifier: TextClassifier, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(classifier.probability() < threshold)


class _DictionaryTrainer:
    """Indexes the words in each sample text so dictionaries can be trained on any subset."""

    def __init__(self, sample: LabelledTexts, max_words: int):
        word_to_id: dict[bytes, int] = {}
        self._used = [
            np.array(
                [
                    word_to_id.setdefault(word, len(word_to_id))
                    for word in _extract_entries(text)
                ],
                np.int32,
            )
            for text in sample.texts
        ]
        self._labels = sample.labels
        self._most_words = max_words
        self._words = np.array(list(word_to_id), dtype=object)
        self._stems = [
            np.unique(self._words.astype(f"S{size}"), return_inverse=True)[1].astype(
                np.int32
            )
            for size in _STEM_BYTES
        ]

    def train(self, mask: np.ndarray) -> ToxicityDictionaries:
        """Train both dictionaries on the texts selected by ``mask``."""
        toxic_counts, nontoxic_counts = (
            self._text_counts(mask & (self._labels == label)) for label in (1, 0)
        )
        is_toxic = self._is_toxic(toxic_counts, nontoxic_counts)
        top_words = sorted(zip(toxic_counts[is_toxic], self._words[is_toxic]))[
            -self._most_words :
        ]
        entries = [_add_word_boundaries([word]) for _, word in top_words]
        substrings = _find_shared_substrings(
            entries, self._words[~is_toxic & (nontoxic_counts > 0)]
        )
        return ToxicityDictionaries(
            _serialize_dictionary([*entries, *substrings]),
            _serialize_dictionary(substrings),
        )

    def _text_counts(self, mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self._words))
        for text_index in np.flatnonzero(mask):
            counts[self._used[text_index]] += 1
        return counts

    def _is_toxic(
        self, toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
    ) -> np.ndarray:
        """Flag words overrepresented in toxic text whose stem is significantly overrepresented."""
        has_toxic_stem = np.zeros(len(toxic_counts), bool)
        base_rate = (toxic_counts.sum() + 1) / (
            toxic_counts.sum() + nontoxic_counts.sum() + 2
        )
        min_odds = _MIN_RATE_RATIO * base_rate / (1 - base_rate)
        # Correct for multiple comparisons: more recurring words mean more false positives.
        min_log_ratio = np.log1p(np.count_nonzero(toxic_counts > 2))
        for stem_ids in self._stems:
            positives = np.bincount(stem_ids, toxic_counts)
            negatives = np.bincount(stem_ids, nontoxic_counts)
            is_significant = (
                _log_likelihood_ratio(positives, negatives, base_rate) >= min_log_ratio
            )
            has_toxic_stem |= (is_significant & (positives > min_odds * negatives))[
                stem_ids
            ]
        return has_toxic_stem & (toxic_counts > min_odds * nontoxic_counts)


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed positive rate against ``base_rate``."""
    total = np.maximum(positives + negatives, 1)
    return sum(
        count * np.log(np.maximum(count, 1) / (total * expected_rate))
        for count, expected_rate in ((positives, base_rate), (negatives, 1 - base_rate))
    )


def _find_shared_substrings(
    entries: Sequence[bytes], nontoxic_words: Sequence[bytes]
) -> list[bytes]:
    """Return the maximal substrings of the entries that also occur in non-toxic words."""
    if not entries:
        return []
    automaton = ahocorasick.Automaton()
    for entry in entries:
        for start in range(len(entry)):
            for end in range(start + _MIN_MATCH_LENGTH, len(entry) + 1):
                automaton.add_word(entry[start:end].decode("latin-1"), entry[start:end])
    automaton.make_automaton()
    matches = {
        substring
        for _, substring in automaton.iter(
            _add_word_boundaries(nontoxic_words).decode("latin-1")
        )
    }
    return sorted(
        matches
        - {
            shorter
            for substring in matches
            for shorter in (substring[1:], substring[:-1])
        }
    )


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _extract_entries(text: str) -> list[bytes]:
    """Return the distinct words of a text that are short enough to match within one window."""
    return [
        word for word in dict.fromkeys(_words(text)) if len(word) <= _MAX_ENTRY_BYTES
    ]


def _add_word_boundaries(words: Sequence[bytes]) -> bytes:
    return _WORD_START + (_WORD_END + _WORD_START).join(words) + _WORD_END


def _serialize_dictionary(entries: Sequence[bytes]) -> bytes:
    # Normalized text has no NUL bytes, so no match spans two entries.
    # Pad the end because Zstandard does not index the last eight bytes.
    return b"\0".join([b"", *entries, bytes(8)])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH_LENGTH,
        # Many entries share a stem, so the search must be deep enough to check all of them.
        search_log=8,
        hash_log=17,
        chain_log=16,
        window_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
