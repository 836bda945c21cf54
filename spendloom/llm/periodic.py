"""Find periodic runs in text using online detection of tandem repeats.

A tandem repeat (or square) is a word sequence immediately followed by itself. Whenever a block of
2^k words is completed, a detector is started at its end and scans a small multiple of 2^k further
words. It tracks their longest border (a suffix that is also a prefix), updating it for each new
word as in Knuth-Morris-Pratt. When the border is half the scanned length, the detector reports a
tandem repeat. Overlapping repeats with the same period merge into a run, which is extended until a
word breaks the period.

No run of three or more periods is missed, because each contains, early enough, the end of a block
about as long as its period. Only O(log n) detectors are live at a time, and one with no partial
match is idle until its first word recurs. Scanning n words therefore takes O(n log n) steps in the
worst case and about n for ordinary prose. Texts are processed independently, with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress
from math import inf
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spendloom.llm.texts import map_texts

_RESULT_SCHEMA = (
    "struct<n_words: bigint, n_dropped: bigint, collapsed: binary,"
    " runs: array<struct<start: bigint, length: bigint, period: bigint>>>"
)


class PeriodicRun(NamedTuple):
    """A span of ``length`` words from index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


class _TandemRepeatDetector:
    """Scans the words from ``start`` up to ``end`` for tandem repeats beginning at ``start``."""

    __slots__ = ("borders", "end", "matched", "start")

    def __init__(self, start: int, end: float):
        self.start, self.end, self.matched = start, end, 0
        self.borders: dict[int, int] = (
            {}
        )  # KMP failure table: prefix length -> border, if nonzero

    def advance(self, text: list) -> bool:
        """Update the match with the last word of ``text``. Return False if no suffix matches."""
        word, matched = text[-1], self.matched
        while matched and text[self.start + matched] != word:
            matched = self.borders.get(matched, 0)
        if text[self.start + matched] == word:
            matched += 1
            self.borders[len(text) - self.start] = matched
        self.matched = matched
        return matched > 0


def find_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` text for each row.

    Words are split on ASCII whitespace and indexed from 0. A run is a span that is maximal for its
    smallest period and has at least ``min_words`` words and ``min_periods`` periods.
    ``min_periods`` must be at least 3. Runs can overlap or nest, and are sorted by start, then
    period. The collapsed text drops every word after the first period of a run and joins the
    remaining words with single spaces.

    Null and empty texts have no words and collapse to an empty string. Each text is processed in
    full by a single task, however long it is. Rows are independent, so duplicate rows and null or
    duplicate ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    if min_periods < 3:
        raise ValueError(f"min_periods must be at least 3, not {min_periods}")
    result = map_texts(
        lambda: partial(_analyze_runs, min_words, min_periods),
        _RESULT_SCHEMA,
        col("text"),
    )
    return documents.select("doc_id", result.alias("outcome")).selectExpr(
        "doc_id",
        "outcome.n_words",
        "outcome.runs",
        "outcome.n_dropped",
        "string(outcome.collapsed) AS collapsed",
    )


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Remove the words that ``find_periodic_runs`` drops from each text, keeping all rows and columns.

    Each word is removed with its leading whitespace and all other formatting is preserved, so texts
    without runs, including null and empty ones, are unchanged. Long texts, duplicate rows and empty
    input are handled as in ``find_periodic_runs``.
    """
    collapsed = map_texts(
        lambda: partial(_remove_runs, min_words, min_periods), "binary", col("text")
    )
    return documents.withColumn("text", coalesce(collapsed.cast("string"), "text"))


def iter_periodic_runs(
    words: Iterable, min_words: int = 6, min_periods: int = 4
) -> Iterator[PeriodicRun]:
    """Yield each periodic run in a stream of words as soon as the run ends."""
    text: list = []
    detectors_by_first_word: dict[object, list[_TandemRepeatDetector]] = {}
    active: list[_TandemRepeatDetector] = []
    open_runs: dict[int, int] = {}  # period -> start index
    # A run's first min_periods - 2 periods contain the end of a block over half their total length.
    lookahead_blocks = 4 / (min_periods - 2)

    for position, word in enumerate(chain(words, [object()])):
        text.append(word)
        if open_runs:
            for period in [
                period for period in open_runs if text[position - period] != word
            ]:
                start = open_runs.pop(period)
                if position - start >= max(min_words, min_periods * period):
                    yield PeriodicRun(start, position - start, period)

        candidates = [
            detector
            for detector in detectors_by_first_word.get(word, ())
            if detector.end > position
        ]
        if candidates or active:
            active += [detector for detector in candidates if not detector.matched]
            active = [
                detector
                for detector in active
                if detector.end > position and detector.advance(text)
            ]
            for detector in active:
                start, period = detector.start, detector.matched
                if start + 2 * period == len(text) and period not in open_runs:
                    while start and text[start - 1] == text[start - 1 + period]:
                        start -= 1
                    open_runs[period] = start

        largest_completed_block = position & -position or inf
        candidates.append(
            _TandemRepeatDetector(
                position, position + lookahead_blocks * largest_completed_block
            )
        )
        detectors_by_first_word[word] = candidates


def _analyze_runs(min_words: int, min_periods: int, text: bytes) -> tuple:
    words = text.split()
    runs = sorted(
        iter_periodic_runs(words, min_words, min_periods),
        key=attrgetter("start", "period"),
    )
    keep_mask = _build_keep_mask(len(words), runs)
    return (
        len(words),
        keep_mask.count(False),
        b" ".join(compress(words, keep_mask)),
        runs,
    )


def _remove_runs(min_words: int, min_periods: int, text: bytes) -> bytes | None:
    """Collapse the runs in a text. Return None if it has none, to avoid serialising it back."""
    words = text.split()
    if not (runs := list(iter_periodic_runs(words, min_words, min_periods))):
        return None
    stripped = text.rstrip()
    words_with_whitespace = re.findall(rb"\s*\S+", stripped)
    return (
        b"".join(compress(words_with_whitespace, _build_keep_mask(len(words), runs)))
        + text[len(stripped) :]
    )


def _build_keep_mask(n_words: int, runs: Iterable[PeriodicRun]) -> bytearray:
    keep_mask = bytearray([True]) * n_words
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return keep_mask
