"""Score quality by compression: good text compresses better with a dictionary trained on good text."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from changeflow.llm.classifier import TextClassifier, fit_classifier
from changeflow.llm.labelled import collect_texts

_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9

# In long texts the compressor increasingly references earlier input instead of the dictionary, so
# texts are compressed in chunks to weight every part equally.
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class QualityDictionaries:
    """One Zstandard dictionary trained on good text and one trained on bad."""

    good: bytes
    bad: bytes

    def prepare(self) -> Callable[[str], tuple[float, float]]:
        """Return a function that extracts two compression features from a text.

        The first is the bytes saved by the good dictionary over the bad one, per input byte. The
        second is the better of the two compression ratios. It detects highly repetitive text,
        which compresses to almost nothing with either dictionary.
        """
        compressors = [_build_compressor(self.good), _build_compressor(self.bad)]

        def extract_features(text: str) -> tuple[float, float]:
            chunks = _split_chunks(text)
            good_size, bad_size = (
                sum(len(codec.compress(chunk)) for chunk in chunks)
                for codec in compressors
            )
            raw_size = max(1, sum(len(chunk) + _FRAME_BYTES for chunk in chunks))
            return (bad_size - good_size) / raw_size, min(
                good_size, bad_size
            ) / raw_size

        return extract_features


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
) -> TextClassifier:
    """Fit a quality classifier on ``labels`` (``doc_id``, ``label``), where 1 means good.

    Training uses a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text;
    null, duplicate and conflicting labels are handled as in ``labelled_sample``. Each row is scored
    independently on its full text, without a shuffle, so identical texts get the same score.
    Null, empty and blank texts score 0, as do all texts if there are no positive examples.
    """
    sample = collect_texts(docs, labels, max_rows, max_bytes)

    def train(train_mask: np.ndarray) -> QualityDictionaries:
        good, bad = (
            compress(sample.texts, train_mask & (sample.labels == label))
            for label in (1, 0)
        )
        return QualityDictionaries(
            _train_dictionary(good, dictionary_bytes),
            _train_dictionary(bad, dictionary_bytes),
        )

    return fit_classifier(sample, train)


def _train_dictionary(texts: Iterable[str], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to a raw-content dictionary.
        return b"\n".join(chunks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        dict_data=compression_dict,
        write_content_size=False,
        write_dict_id=False,
    )


def _split_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    ]
