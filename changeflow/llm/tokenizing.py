"""Batch text encoding with the ``tokenizers`` library."""

import os
import string
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changeflow.llm.batches import split_words

_MAX_CACHE_BYTES = 16 << 20
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    ``is_word_based`` declares that the tokenizer drops whitespace and encodes each word
    independently of adjacent words and trailing punctuation. Each distinct word is then encoded
    only once, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    is_word_based: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        is_word_based: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, is_word_based)


class Encoder:
    """Per-task text encoder. Emits 16-bit token ids if every id fits, otherwise 32-bit."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        max_id = max(vocabulary.end_id, *token_to_id.values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = self._cut(np.array([vocabulary.end_id], self.id_type), [1])
        self._is_word_based = vocabulary.is_word_based

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [token_to_id[token] for token in token_to_id if token.endswith(suffix)]
            ] = True
        self._known = pa.table(
            {"piece": pa.array([], pa.string()), "ids": self._end[:0]}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and text end offsets."""
        if self._is_word_based:
            words, indices, counts = split_words(texts)
            encoded = self._encode_words(words)
        else:
            indices = np.arange(len(texts))
            counts = np.ones(len(texts), np.int64)
            encoded = self._encode_each(texts.to_pylist())
        indices = np.insert(indices, np.cumsum(counts), len(encoded))
        ids, ends = self._joined(pa.concat_arrays([encoded, self._end]).take(indices))
        return ids, ends[np.cumsum(counts + 1) - 1]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, calling the tokenizer only for cache misses."""
        pieces = _split_trailing_punctuation(words).dictionary_encode()
        # Build the hash table from this batch's pieces, since the cache is many times larger.
        indices = pc.index_in(self._known["piece"], pieces.dictionary)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(pieces.dictionary)), cached_indices)
        new_pieces = pieces.dictionary.take(new_indices)
        new_ids = self._encode_pieces(new_pieces)
        self._remember(new_pieces, new_ids)

        encoded = pa.concat_arrays([*cached_ids.chunks, new_ids])
        order = np.argsort(np.concatenate([cached_indices, new_indices]))
        ids, ends = self._joined(encoded.take(order[pieces.indices.to_numpy()]))
        return self._cut(ids, ends[1::2])

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        # Frequent words appear early, so a full cache needs no eviction.
        if (
            len(pieces)
            and self._known["piece"].nbytes + pieces.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table({"piece": pieces, "ids": ids})]
            )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(pieces)
        encoded = pa.nulls(len(pieces), pa.large_binary())
        strategies = [
            (is_alpha, self._encode_together),
            (pc.invert(is_alpha), self._encode_each),
        ]
        for mask, encode in strategies:
            texts = pieces.filter(mask).to_pylist()
            starts = range(0, len(texts) + 1, _TEXTS_PER_CALL)
            ids = pa.concat_arrays(
                encode(texts[start : start + _TEXTS_PER_CALL]) for start in starts
            )
            encoded = pc.replace_with_mask(encoded, mask, ids)
        return encoded

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one text for speed, then split at end-of-word tokens."""
        ids, _ = self._joined(self._encode_each([" ".join(words)]))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            self._cut(ids, ends)
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids_per_text = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self.id_type)
        return self._cut(ids, np.cumsum([len(text_ids) for text_ids in ids_per_text]))

    def _cut(self, ids: np.ndarray, ends: np.ndarray | list[int]) -> pa.Array:
        """Split token ids at the given end offsets into one binary value per segment."""
        offsets = np.concatenate([[0], ends]).astype(np.int64) * self.id_type.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)

    def _joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flatten binary segments into token ids and end offsets; the inverse of ``_cut``."""
        lengths = pc.binary_length(segments).to_numpy() // self.id_type.itemsize
        return np.frombuffer(
            segments.buffers()[2], self.id_type, lengths.sum()
        ), np.cumsum(lengths)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (letters, trailing punctuation) if possible, else ("", word)."""
    words = words.cast(pa.string())
    stems = pc.ascii_rtrim(words, string.punctuation)
    lengths = pc.if_else(pc.utf8_is_alpha(stems), pc.binary_length(stems), 0).to_numpy()
    _, word_offsets, data = words.buffers()
    offsets = np.repeat(np.frombuffer(word_offsets, np.int32, len(words) + 1), 2)[:-1]
    offsets[1::2] += lengths
    return pa.Array.from_buffers(
        pa.string(), 2 * len(words), [None, pa.py_buffer(offsets), data]
    )
