"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length 1 to 3 within words, including word
boundaries. Each document is assigned the language with the smallest out-of-place distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import in_slices, map_texts
from changeflow.llm.texts import whole_text
from changeflow.operators.ranking import top_per_group

UNDETERMINED = "und"

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram frequency ranks.

    ``ranks`` has a row for each of the sorted ``grams`` and a column for each language. Ranks are
    zero-based, and ``size`` is the sentinel for an n-gram missing from a language's profile.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str, max_doc_ngrams: int) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance and a similarity from 0 to 1."""
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_doc_ngrams, self.size)]
        ]
        rows = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[rows]
        is_ranked = (self.grams[rows] == profile)[:, None] & (ranks < self.size)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_ranked, rank_diffs, self.size).sum(axis=0)
        best = int(np.argmin(distances))
        return self.languages[best], 1 - distances[best] / (self.size * len(profile))


def fit_language_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, over every ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Ties in
    frequency are broken by n-gram length, then by code point. The profiles are sent to every task,
    so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", whole_text())
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_group(totals, ["lang"], [F.desc("count"), "gram"], size)
    table = ranked.limit(size * max_languages + 1).toArrow()

    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    ngrams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.min_scalar_type(size))
    ranks[rows, columns] = table["position"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, max_doc_ngrams: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based on its full text.

    The score is 1 if all n-gram ranks match the language's profile and 0 if the profile contains
    none of the n-grams. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if there are no profiles. Ties are broken by language name. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored.
    """

    def predict(text: str) -> tuple[str, float]:
        return profiles.nearest(text, max_doc_ngrams)

    prediction = map_texts(
        lambda: predict, "lang_pred string, score double", whole_text()
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()))
            lang_column = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": lang_column, "gram": ngrams, "count": counts}
            )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    codes = _to_code_points(text)
    starts = range(0, len(codes), _CHUNK_CHARS)
    chunk_counts = [
        np.unique(_extract_ngrams(codes, start), return_counts=True) for start in starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _to_code_points(text: str) -> np.ndarray:
    """Return the lower-cased letters as code points, with one boundary marker around each word."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(codes.view("<U1"))
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    return np.where(is_letter, codes, _WORD_BOUNDARY)[is_letter | follows_letter]


def _extract_ngrams(codes: np.ndarray, start: int) -> np.ndarray:
    """Extract the n-grams that begin in the chunk at ``start`` and do not span two words."""
    unigrams = codes[start : start + _CHUNK_CHARS + 2].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
    chunk = unigrams[:_CHUNK_CHARS]
    return np.concatenate(
        [
            chunk[chunk != _WORD_BOUNDARY],
            bigrams[:_CHUNK_CHARS],
            trigrams[unigrams[1:-1] != _WORD_BOUNDARY],
        ]
    )
