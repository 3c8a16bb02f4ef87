"""Detect license notices in documents using patience alignment against templates.

Anchors are words that occur exactly once in both a text window and a template. The longest
sequence of anchors in the same order on both sides is kept, and the gaps between them are aligned
recursively. Coverage is the fraction of a template's words that are aligned.

A native Spark regex first screens out text that contains no template's leading keyword. Only the
remaining text is sent to Python, and no shuffle is required.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import Columns, map_texts
from duebook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

_WORD_PATTERN = re.compile(r"[^\W_]+")

# Maximum length of a notice, including inserted words, as a multiple of its template's length.
_MAX_SPAN_RATIO = 2

_NOTICES_SCHEMA = (
    "notices array<struct<license:string,coverage:double,start:int,end:int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find license notices anywhere in each text, ignoring case, punctuation and line breaks.

    A match must reach `min_coverage` and include all of its template's keywords. Overlapping
    matches are resolved by most aligned words, then highest coverage, then license name. Null and
    empty texts have no notices.

    Returns:
        One row per input row: `doc_id`; the `license` and `coverage` of the highest-coverage notice
        (the first on ties, or null and 0 if there is none); and all `notices` in text order, each
        with its `license`, `coverage`, and zero-based `start` and `end` character offsets.
    """
    scanner = _LicenseScanner(templates, min_coverage)

    def scan_batch(texts: pa.StringArray) -> Columns:
        return [[scanner.notices(text) for text in texts.to_pylist()]]

    has_keyword = F.lower("text").rlike("|".join(scanner.leading_words))
    texts = docs.select("doc_id", F.when(has_keyword, F.col("text")).alias("text"))
    coverages = F.col("notices.coverage")
    best = F.get(
        "notices", (F.array_position(coverages, F.array_max(coverages)) - 1).cast("int")
    )
    return map_texts(texts, scan_batch, _NOTICES_SCHEMA).select(
        "doc_id",
        best["license"].alias("license"),
        F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"),
        "notices",
    )


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return index pairs of matching words in `text` and `template`, increasing on both sides."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, tmpl_gap = gaps.pop()
        if not text_gap or not tmpl_gap:
            continue
        text_index, tmpl_index = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, tmpl_gap)
        matches = [
            (i, tmpl_index[word])
            for word, i in text_index.items()
            if word in tmpl_index
        ]
        # If the gap has no unique words in common, fall back to a matching first or last word.
        endpoints = [(text_gap[0], tmpl_gap[0]), (text_gap[-1], tmpl_gap[-1])]
        anchors = (
            _longest_increasing_subsequence(matches)
            or [(a, b) for a, b in endpoints if text[a] == template[b]][:1]
        )
        if anchors:
            aligned += anchors
            bounds = [
                (text_gap.start - 1, tmpl_gap.start - 1),
                *anchors,
                (text_gap.stop, tmpl_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(aligned)


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[i]: i for i in span if counts[words[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


class _TokenizedTemplate:
    """A license template tokenized into lowercase words."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _words(template.text)
        self.key_words = _words(template.key_words)
        if not self.key_words or not set(self.key_words) <= set(self.words):
            raise ValueError(
                f"the key words of {template.license} must be words of its text"
            )
        self._counts = Counter(self.words)

    def aligned_around(
        self, words: list[str], keyword_pos: int, min_coverage: float
    ) -> list[int]:
        """Return the positions in `words` of the best alignment around a leading keyword.

        The result is empty if no alignment includes all keywords and reaches `min_coverage`.

        Word uniqueness is evaluated per window, since a text may contain the same notice twice. A
        template-sized window is tried first, then a maximum-span window at every position around
        the keyword, since the inserted words may all be on one side.
        """
        size = len(self.words)
        max_span = _MAX_SPAN_RATIO * len(self.words)
        min_start = max(0, keyword_pos - max_span + 1)
        upper_bound = self._most_aligned(
            words[min_start : keyword_pos + max_span], min_coverage
        )
        if not upper_bound:
            return []
        offset = keyword_pos - self.words.index(self.key_words[0])
        starts = [
            i for i in range(keyword_pos, min_start - 1, -1) if words[i] in self._counts
        ]
        best: list[int] = []
        for start, stop in [
            (max(0, offset), offset + size),
            *[(i, i + max_span) for i in starts],
        ]:
            window = words[start:stop]
            while window[-1] not in self._counts:
                window.pop()
            if self._most_aligned(window, min_coverage) > len(best):
                aligned = [start + i for i, _ in patience_alignment(window, self.words)]
                if len(aligned) > len(best) and {words[i] for i in aligned} >= set(
                    self.key_words
                ):
                    best = aligned
            if len(best) == upper_bound:
                break
        return best if len(best) / size >= min_coverage else []

    def _most_aligned(self, window: list[str], min_coverage: float) -> int:
        """Return an upper bound on the aligned word count, or 0 if the window cannot match."""
        if not all(word in window for word in self.key_words):
            return 0
        upper_bound = (Counter(window) & self._counts).total()
        return upper_bound if upper_bound / len(self.words) >= min_coverage else 0


class _LicenseScanner:
    """Matches each template at every occurrence of its leading keyword."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self.leading_words: dict[str, list[_TokenizedTemplate]] = defaultdict(list)
        for template in map(_TokenizedTemplate, templates):
            self.leading_words[template.key_words[0]].append(template)

    def notices(self, text: str) -> list[dict]:
        """Return non-overlapping notices in text order, keeping the best match on overlap."""
        words = _words(text)
        selected, covered = [], set()
        for _, neg_coverage, name, first, last in sorted(self._candidates(words)):
            if covered.isdisjoint(range(first, last + 1)):
                covered.update(range(first, last + 1))
                selected.append((first, last, name, -neg_coverage))
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)] if selected else []
        )
        return [
            {
                "license": name,
                "coverage": coverage,
                "start": spans[first][0],
                "end": spans[last][1],
            }
            for first, last, name, coverage in sorted(selected)
        ]

    def _candidates(self, words: list[str]) -> Iterator[tuple]:
        """Yield alignments that meet the coverage threshold, as tuples that sort best first."""
        for keyword_pos in [
            i for i, word in enumerate(words) if word in self.leading_words
        ]:
            for template in self.leading_words[words[keyword_pos]]:
                if aligned := template.aligned_around(
                    words, keyword_pos, self._min_coverage
                ):
                    coverage = len(aligned) / len(template.words)
                    yield -len(aligned), -coverage, template.license, aligned[
                        0
                    ], aligned[-1]
