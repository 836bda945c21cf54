"""Licence detection using MinHash LSH to retrieve candidates and exact containment to verify them.

Shingles are word bigrams, lowercased and stripped of punctuation. Each text is split into sliding
windows of eight shingles with 50% overlap, so any run of up to five shingles fits in one window.

A passage that meets the containment threshold must share a contiguous run of shingles with the
template, and the threshold determines the minimum length of that run. Every template run of that
length is indexed. The window containing such a run has a Jaccard similarity to it of at least
run length / 8, and the number of bands is chosen to reach the target recall at that similarity.
The index is small enough to ship in the task closure, so the scan is map-only.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    col,
    get,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spendloom.llm.license_templates import (
    LICENSE_CATEGORIES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from spendloom.llm.texts import (
    lengths_to_offsets,
    positions_within_runs,
    slice_batches,
    to_utf8_bytes,
)

_STRIDE, _WINDOW, _BAND_ROWS = 4, 8, 2
# Maximum span of a match, as a multiple of the template length.
_MAX_SPAN_RATIO = 2
# Templates up to this length are names and must match exactly: one word can change the licence.
_MAX_NAME_WORDS = 10
_SLICE_BYTES = 384 << 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# ASCII punctuation, plus UTF-8 encoded punctuation from the Latin-1 and General Punctuation blocks.
_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")

_RESULT_SCHEMA = (
    "doc_id bigint, matches array<struct<start: int, stop: int, license: string, category: string,"
    " containment: double>>"
)


class _TemplateMatch(NamedTuple):
    """A match of ``shared`` template shingles, spanning words ``first`` to ``last`` inclusive."""

    template: int
    shared: int
    first: int
    last: int


def min_bands_for_recall(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands that achieves ``recall`` at the given similarity."""
    return ceil(log(1 - recall) / log(1 - similarity**_BAND_ROWS))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the strictest ``category`` and ``matches`` for each row.

    A template matches a passage that contains at least a ``containment`` fraction of its shingles.
    Templates of up to ten words require an exact phrase match. A matching passage is retrieved with
    probability at least ``recall``. Each match has half-open character offsets. Overlaps are
    resolved by highest score (shared shingles minus twice the missing ones), then shortest span,
    then earliest position, then template order.

    Null and empty texts yield no licences and a null category. Long texts are not truncated. Rows
    are processed independently, so null and duplicate doc_ids are preserved. Other columns are
    ignored, and empty input produces an empty result.
    """
    index = _TemplateIndex(templates, containment, recall)
    schema = to_arrow_schema(DataType.fromDDL(_RESULT_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilters = index.screens()
        for batch in slice_batches(batches, _SLICE_BYTES):
            matches = index.scan(batch["text"].to_pylist(), prefilters)
            yield pa.record_batch([batch["doc_id"], matches], schema=schema)

    matched_categories = array_intersect(
        lit(list(reversed(LICENSE_CATEGORIES))), "matches.category"
    )
    return (
        documents.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
        .mapInArrow(scan_partition, _RESULT_SCHEMA)
        .select(
            "doc_id",
            array_sort(array_distinct("matches.license")).alias("licenses"),
            get(matched_categories, 0).alias("category"),
            "matches",
        )
    )


class _TemplateIndex:
    """LSH index over the templates' shingle runs, with the shingles needed to verify matches."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], containment: float, recall: float
    ):
        template_words = [
            _normalize_text(template.text.encode()).split() for template in templates
        ]
        if min(map(len, template_words), default=0) < 3:
            raise ValueError("there must be templates, each of at least three words")
        self.templates = templates
        self.words = template_words
        self.pairs = [set(pairwise(words)) for words in template_words]
        self.shingles = [_hash_shingles(words) for words in template_words]
        self.needed = [
            (
                len(bigrams)
                if len(words) <= _MAX_NAME_WORDS
                else ceil(round(containment * len(bigrams), 9))
            )
            for words, bigrams in zip(template_words, self.pairs, strict=True)
        ]

        # With m shingles missing, the remaining ones form at most m + 1 contiguous runs.
        run_lengths = [
            min(
                ceil(min_shared / (len(bigrams) - min_shared + 1)),
                _WINDOW - _STRIDE + 1,
            )
            for bigrams, min_shared in zip(self.pairs, self.needed, strict=True)
        ]
        n_bands = min_bands_for_recall(min(run_lengths) / _WINDOW, recall)
        multipliers = np.random.default_rng(0).integers(
            0, 2**32, (n_bands, _BAND_ROWS), np.uint32
        )
        self.factors = multipliers | np.uint32(1)

        band_keys = []
        for shingles, run_length in zip(self.shingles, run_lengths, strict=True):
            runs = np.lib.stride_tricks.sliding_window_view(shingles, run_length)
            minhashes = (self.factors.T[:, :, None, None] * runs).min(axis=3)
            band_keys.append(
                np.unique((np.arange(n_bands)[:, None] << 32) + _band_key(*minhashes))
            )
        template_ids = np.repeat(
            np.arange(len(band_keys)), [len(keys) for keys in band_keys]
        )
        order = np.argsort(np.concatenate(band_keys))
        self.keys = np.concatenate(band_keys)[order]
        self.owners = template_ids[order]

    def screens(self) -> np.ndarray:
        """Build a prefilter bitmap for each band from the upper 16 bits of its template keys."""
        prefilters = np.zeros(len(self.factors) << 16, bool)
        prefilters[self.keys >> 16] = True
        return prefilters.reshape(len(self.factors), -1)

    def scan(self, texts: list[bytes], prefilters: np.ndarray) -> list[list[tuple]]:
        """Return each text's matches. Texts are concatenated to hash, but verified separately."""
        doc_words = [_normalize_text(text).split() for text in texts]
        doc_offsets = lengths_to_offsets([len(words) for words in doc_words])
        shingles = _hash_shingles([word for words in doc_words for word in words])
        doc_matches = defaultdict(list)
        for template_id, windows in self._retrieve(shingles, prefilters):
            for positions in self._dense_passages(template_id, windows, shingles):
                doc_idx = np.searchsorted(doc_offsets, positions[0], "right") - 1
                if match := self._verify(
                    template_id, doc_words[doc_idx], positions - doc_offsets[doc_idx]
                ):
                    doc_matches[doc_idx].append(match)
        return [
            self._report(text, doc_matches[i]) if i in doc_matches else []
            for i, text in enumerate(texts)
        ]

    def _retrieve(
        self, shingles: np.ndarray, prefilters: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each candidate template id with the windows that share a band key with it."""
        padded = np.pad(
            shingles, (0, -len(shingles) % _STRIDE + _STRIDE), constant_values=1
        )
        half_windows = np.ascontiguousarray(padded.reshape(-1, _STRIDE).T)
        windows, keys = [], []
        for band, multipliers in enumerate(self.factors):
            half_minhashes = [
                (half_windows * multiplier).min(axis=0) for multiplier in multipliers
            ]
            band_keys = _band_key(
                *(np.minimum(hashes[:-1], hashes[1:]) for hashes in half_minhashes)
            )
            windows.append(np.flatnonzero(prefilters[band].take(band_keys >> 16)))
            keys.append(band_keys[windows[-1]] + np.int64(band << 32))
        windows, keys = np.concatenate(windows), np.concatenate(keys)
        lo, hi = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        template_ids = self.owners[
            np.repeat(lo, hi - lo) + positions_within_runs(hi - lo)
        ]
        windows = np.repeat(windows, hi - lo)
        for template_id in np.unique(template_ids):
            yield template_id, np.unique(windows[template_ids == template_id])

    def _dense_passages(
        self, template_id: int, windows: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matching shingle positions for each passage near a window that has enough hits."""
        max_span = _MAX_SPAN_RATIO * len(self.shingles[template_id])
        min_shared = self.needed[template_id]
        stops = np.minimum(windows * _STRIDE + _WINDOW + max_span, len(shingles))
        starts = np.maximum(windows * _STRIDE - max_span, np.append(0, stops[:-1]))
        positions = np.repeat(starts, stops - starts) + positions_within_runs(
            stops - starts
        )
        hits = positions[
            (shingles[positions] == self.shingles[template_id][:, None]).any(axis=0)
        ]
        ends = np.searchsorted(hits, hits + max_span)
        for first in np.flatnonzero(ends - np.arange(len(hits)) >= min_shared):
            yield hits[first : ends[first]]

    def _verify(
        self, template_id: int, words: list[bytes], positions: np.ndarray
    ) -> _TemplateMatch | None:
        """Verify a candidate by comparing actual words rather than hashes, within a single text."""
        template_words = self.words[template_id]
        first = positions[0]
        if (
            len(template_words) <= _MAX_NAME_WORDS
            and words[first : first + len(template_words)] != template_words
        ):
            return None
        shared = {}
        for position in positions.tolist():
            if (bigram := tuple(words[position : position + 2])) in self.pairs[
                template_id
            ]:
                shared.setdefault(bigram, position)
        if len(shared) < self.needed[template_id]:
            return None
        return _TemplateMatch(
            template_id, len(shared), min(shared.values()), max(shared.values()) + 1
        )

    def _report(self, text: bytes, matches: list[_TemplateMatch]) -> list[tuple]:
        """Return the best non-overlapping matches with character offsets, sorted by position."""

        def sort_key(match: _TemplateMatch) -> tuple:
            n_missing = len(self.pairs[match.template]) - match.shared
            return (
                2 * n_missing - match.shared,
                match.last - match.first,
                match.first,
                match.template,
            )

        word_spans = [
            word.span() for word in re.finditer(rb"\S+", _normalize_text(text))
        ]
        char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        covered = np.zeros(len(word_spans), bool)
        selected = []
        for template_id, n_shared, first, last in sorted(matches, key=sort_key):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                start, stop = char_offsets[
                    [word_spans[first][0], word_spans[last][1]]
                ].tolist()
                template = self.templates[template_id]
                containment = n_shared / len(self.pairs[template_id])
                selected.append(
                    (start, stop, template.license, template.category, containment)
                )
        return sorted(selected)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and replace punctuation with spaces, preserving byte offsets."""
    ascii_normalized = text.lower().translate(_ASCII_PUNCTUATION)
    return _UNICODE_PUNCTUATION.sub(
        lambda match: b" " * len(match[0]), ascii_normalized
    )


def _hash_shingles(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    return hashes[:-1] * _HASH_MULTIPLIER ^ hashes[1:]


def _band_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * _HASH_MULTIPLIER ^ second) * _HASH_MULTIPLIER
