"""Per-document steps of substring deduplication: candidate generation and verification.

A *start* is the index of a passage's first word. Ranges of starts are inclusive. Windows from many
documents are processed in one batch, with their positions offset by :data:`TEXT_STRIDE`.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, pairwise

import numpy as np

from orderlake.llm.hashing import (
    combine_word_hashes,
    expand_ranges,
    mix64,
    hash_shingles,
    rolling_sums,
    hash_words,
)

BLOCK_WORDS = 64
TEXT_STRIDE = 1 << 32

# Prevents rounding errors from rejecting a passage exactly at the similarity threshold.
_FLOAT_TOLERANCE = 1e-7
# A boilerplate shingle occurs at least about this many times as often as the rest of its passage.
_COMMON_SHINGLE_FACTOR = 4
# Maximum size of the sources-by-shingles matrix in one prefilter batch.
_MAX_MATRIX_CELLS = 1 << 16
_FLAG_RUN_PATTERN = re.compile(b"\x01+")


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for duplicate passage matching and candidate generation.

    Two passages of at least ``min_words`` words are similar if the Jaccard similarity of their sets
    of ``shingle_words``-word shingles is at least ``min_similarity``. They are compared when at
    least ``min_agreeing`` of their ``hashes`` min-hashes match over a window of ``min_words``. With
    the defaults, this gives 99.8% recall at a similarity of 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not 1 <= self.min_agreeing <= self.hashes:
            raise ValueError("min_agreeing must be from 1 to hashes")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """The number of shingles in a passage of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def merge_ranges(ranges: Iterable[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Merge ranges that start at most ``gap`` after the end of another."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + gap:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def join_intervals(
    matches: np.ndarray, is_self_match: np.ndarray, rules: PassageMatchConfig
) -> tuple:
    """Join each document's matched windows across all hash functions.

    ``matches`` has the rows first, last, anchor, source id and source anchor. ``is_self_match``
    flags windows whose source is their own document. Returns, as columns, the candidates
    ``(source, shift, first, last)`` with enough matching hashes, and the *seen* ranges of starts,
    whose min-hashes have all occurred before.
    """
    first, last, _, source, _ = matches
    breakpoints = np.union1d(first, last + 1)
    window, segment = expand_ranges(
        breakpoints.searchsorted(first), breakpoints.searchsorted(last + 1)
    )
    is_seen = np.bincount(segment) >= rules.hashes
    group_keys = segment * len(source) + np.sort(source).searchsorted(source)[window]
    _, group_idx, match_counts = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    selected = np.zeros(len(source), bool)
    selected[
        window[(match_counts[group_idx] >= rules.min_agreeing) | is_seen[segment]]
    ] = True
    bounds = breakpoints[np.flatnonzero(np.diff(is_seen, prepend=False, append=False))]
    return _merge_anchor_candidates(*matches[2:, selected & ~is_self_match], rules), (
        bounds[::2],
        bounds[1::2] - 1,
    )


def _merge_anchor_candidates(
    anchor: np.ndarray, source: np.ndarray, source_anchor: np.ndarray, rules
) -> tuple:
    """Merge the starts around these anchors as :func:`merge_candidates` does, returning columns."""
    shift = source_anchor - anchor
    order = np.lexsort((anchor, shift, source))
    anchor = anchor[order]
    source = source[order]
    shift = shift[order]
    is_boundary = np.ones(len(anchor) + 1, bool)
    is_boundary[1:-1] = ((np.diff(source) | np.diff(shift)) != 0) | (
        np.diff(anchor) > rules.width
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        source[is_first],
        shift[is_first],
        anchor[is_first] - rules.width + 1,
        anchor[is_last],
    )


def merge_candidates(candidates: Iterable[Iterable[int]]) -> list[tuple]:
    """Merge contiguous candidates ``(source, shift, first, last)`` with equal source and shift."""
    diagonals = defaultdict(list)
    for source_id, shift, first, last in candidates:
        diagonals[source_id, shift].append((first, last))
    return [
        (*diagonal, *starts)
        for diagonal, ranges in diagonals.items()
        for starts in merge_ranges(ranges, gap=1)
    ]


def find_mixed_source_pairs(
    signature: np.ndarray, matches: np.ndarray, rules: PassageMatchConfig
) -> tuple:
    """Find pairs of overlapping windows whose min-hashes first occurred in different locations.

    ``matches`` is as in :func:`join_intervals`. Returns each pair's combined signature, its anchor,
    and whether that signature occurred earlier in the document. A window starts inside at most one
    window of each other hash, so a text has fewer than ``rules.hashes`` pairs per window.
    """
    order = np.argsort(matches[0])
    signature, (first, last, anchor, source, source_anchor) = (
        signature[order],
        matches[:, order],
    )
    next_idx = np.arange(len(first)) + 1
    shift = source_anchor - anchor
    # No single text reaches this limit; it prevents a pair explosion when many texts share an id.
    limit = next_idx + rules.hashes * rules.width
    left, right = expand_ranges(
        next_idx, np.minimum(first.searchsorted(last, "right"), limit)
    )
    is_mixed = (source[left] != source[right]) | (shift[left] != shift[right])
    left, right = left[is_mixed], right[is_mixed]
    anchors = anchor[np.where(signature[left] < signature[right], left, right)]
    pairs = signature[left] + signature[right]
    order = np.lexsort((anchors, pairs))
    pairs, anchors = pairs[order], anchors[order]
    is_repeat = np.zeros(len(pairs), bool)
    is_repeat[1:] = (pairs[1:] == pairs[:-1]) & (np.diff(anchors // TEXT_STRIDE) == 0)
    is_distinct = ~is_repeat | (np.diff(anchors, prepend=0) != 0)
    return pairs[is_distinct], anchors[is_distinct], is_repeat[is_distinct]


def find_ambiguous_ranges(
    matches: np.ndarray, is_frequent: np.ndarray, rules: PassageMatchConfig
) -> tuple:
    """Find ranges of starts where the first source of a min-hash may mask a better match.

    ``matches`` is as in :func:`join_intervals`. ``is_frequent`` flags windows whose min-hash occurs
    in more than two documents. Ranges extend over all the shared text to cover whole passages.
    """
    first, last, anchor = matches[:3]
    breakpoints = np.union1d(first, last + 1)
    window, segment = expand_ranges(
        breakpoints.searchsorted(first), breakpoints.searchsorted(last + 1)
    )
    seeds = breakpoints[:-1][
        np.bincount(segment, is_frequent[window]) >= rules.min_agreeing
    ]
    anchors = np.unique(
        anchor[window[np.bincount(segment)[segment] >= rules.min_agreeing]]
    )
    firsts, lasts = _chain_anchors(anchors, rules)
    has_seed = seeds.searchsorted(firsts) < seeds.searchsorted(lasts, "right")
    return firsts[has_seed], lasts[has_seed]


def build_pending_probes(
    words: list[bytes],
    known: list[tuple],
    is_removed: np.ndarray,
    quota: int,
    rules: PassageMatchConfig,
) -> tuple[list, list]:
    """Build lookup probes for passages that have remaining words and may still be duplicates.

    ``known`` lists each shingle with unchecked earlier sources: its position, its occurrence count,
    and whether it is always followed by the same shingle. A shingle with more than ``quota``
    occurrences is *common* and is matched against only some of its sources.

    Returns the probes and the ``known`` entries left to check afterwards. A probe represents a run
    of shingles that always occur together. It holds the first shingle, its position, the run length,
    the range of starts to compare, and the minimum number of shingles a source must be found to
    share (null if the run cannot remove any more words).
    """
    hashes = hash_words(words)
    shingles = combine_word_hashes(hashes, rules.shingle_words).view(np.int64)
    freqs = np.zeros(len(shingles), np.int64)
    is_chained = np.zeros(len(shingles), bool)
    positions, counts, chained = map(np.array, zip(*known))
    freqs[positions], is_chained[positions] = counts, chained
    is_common = freqs > quota
    is_checked = np.zeros(len(shingles), bool)
    probes = []
    is_shingle_removed = (
        rolling_sums(is_removed, rules.shingle_words) == rules.shingle_words
    )
    # A similar passage shares this many shingles in some window, however its edits are distributed.
    min_window_overlap = int(
        rules.width * rules.min_similarity / (2 - rules.min_similarity)
    )
    candidate_ranges = (
        (low + start, low + stop, min_shared)
        for low, high in _find_flag_runs(
            _possible_repeat_mask(shingles, freqs > 0, rules)
        )
        if not is_shingle_removed[span := slice(low, high)].all()
        for start, stop, min_shared in _find_candidate_ranges(
            hashes[low : high + rules.shingle_words - 1],
            freqs[span] > 0,
            is_shingle_removed[span],
            rules,
        )
    )
    for start, stop, min_shared in candidate_ranges:
        # A source adds nothing if its overlap lies within one removed span; pick the most frequent.
        removed_spans = [
            range(start + low, start + high)
            for low, high in _find_flag_runs(is_shingle_removed[start:stop])
        ]
        resolved_span = max(
            removed_spans, key=lambda removed: freqs[removed].sum(), default=()
        )
        # A rare shingle's sources are checked only once, so assume they contain the common shingles.
        is_assumed = is_common[start:stop] | (
            _find_previous_occurrences(shingles[start:stop]) >= 0
        )
        min_shared_rare = max(
            min_window_overlap - int(rolling_sums(is_assumed, rules.width).max()),
            min_shared - int(is_common[start:stop].sum()),
        )
        idx = start + np.flatnonzero(freqs[start:stop])
        # A source must share more than the few boilerplate shingles, so assume them and skip the lookup.
        boilerplate = idx[
            ~is_common[idx]
            & (freqs[idx] > _COMMON_SHINGLE_FACTOR * (np.median(freqs[idx]) + 2))
        ]
        boilerplate = boilerplate[
            np.argsort(-freqs[boilerplate], kind="stable")[: max(min_shared - 1, 0)]
        ]
        min_shared, min_shared_rare = min_shared - len(
            boilerplate
        ), min_shared_rare - len(boilerplate)
        if not all(position in resolved_span for position in boilerplate.tolist()):
            resolved_span = ()
        assumed = np.union1d(idx[is_common[idx]], boilerplate)
        idx = np.setdiff1d(idx, boilerplate)
        continues_run = (
            (np.diff(idx) == 1) & (np.diff(freqs[idx]) == 0) & is_chained[idx[:-1]]
        )
        heads = idx[np.append(True, ~continues_run)]
        tails = idx[np.append(~continues_run, True)]
        starts = _extend_ranges(
            heads - rules.width + 1, tails, _chain_anchors(assumed, rules), rules
        )
        runs = np.column_stack(
            [shingles[heads], is_common[heads], heads, tails, *starts]
        )
        for shingle, common, head, tail, first, last in runs.tolist():
            required = None
            if head not in resolved_span or tail not in resolved_span:
                required = min_shared if common else min_shared_rare
                is_checked[head : tail + 1] = not common
            probes.append((shingle, head, tail - head + 1, first, last, required))
    return probes, list(compress(known, (~is_checked[positions]).tolist()))


def _extend_ranges(
    first: np.ndarray, last: np.ndarray, chains: tuple, rules: PassageMatchConfig
) -> tuple:
    """Extend each range of starts over the :func:`_chain_anchors` ranges its words overlap or abut."""
    firsts, lasts = chains
    if not len(firsts):
        return first, last
    low = lasts.searchsorted(first - rules.min_words)
    high = firsts.searchsorted(last + rules.min_words, "right") - 1
    return (
        np.where(low <= high, np.minimum(first, firsts.take(low, mode="clip")), first),
        np.where(low <= high, np.maximum(last, lasts.take(high, mode="clip")), last),
    )


class SourcePrefilter:
    """Prunes a text's candidate sources by the shingles they contain, without fetching their words.

    ``probes`` and ``known`` are the output of :func:`build_pending_probes` when all sources are
    checked: a probe represents its whole run, and every source is assumed to contain the known
    shingles that have no probe.
    """

    def __init__(
        self, words: list[bytes], is_removed: np.ndarray, rules, probes=(), known=()
    ):
        hashes = hash_words(words)
        shingles = combine_word_hashes(hashes, rules.shingle_words).view(np.int64)
        self._distinct, first_positions, self._numbers = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._places = np.arange(len(shingles))
        self._is_new = first_positions[self._numbers] == self._places
        self._detours = _detours(hashes, rules)
        self._rules = rules
        is_shingle_removed = (
            rolling_sums(is_removed, rules.shingle_words) == rules.shingle_words
        )
        min_ends = _min_passage_ends(self._places, is_shingle_removed, rules)
        self._nearest = min_ends[min_ends < len(shingles)]

        heads, sizes = (
            np.array([probe[1:3] for probe in probes], np.int64).reshape(-1, 2).T
        )
        probe_idx, positions = expand_ranges(heads, heads + sizes)
        self._heads = np.arange(len(self._distinct))
        self._heads[self._numbers[positions]] = self._numbers[heads[probe_idx]]
        self._is_granted = np.zeros(len(self._distinct), bool)
        self._is_granted[self._numbers[[position for position, _, _ in known]]] = True
        self._is_granted[self._numbers[positions]] = False

    def passes(
        self, source_shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each source, given as ``source_shingles[start:end]``, may remove more words."""
        # Sources with identical shingles are evaluated only once.
        prefix_sums = np.append(0, np.cumsum(source_shingles))
        _, unique_idx, inverse = np.unique(
            prefix_sums[ends] - prefix_sums[starts],
            return_index=True,
            return_inverse=True,
        )
        starts = starts[unique_idx]
        ends = ends[unique_idx]
        results = [np.zeros(0, bool)]
        batch_size = max(_MAX_MATRIX_CELLS // len(self._places), 1)
        for offset in range(0, len(starts), batch_size):
            source, idx = expand_ranges(
                starts[offset : offset + batch_size], ends[offset : offset + batch_size]
            )
            has_shingle = np.zeros((source[-1] + 1, len(self._distinct)), bool)
            has_shingle[source, self._distinct.searchsorted(source_shingles[idx])] = (
                True
            )
            results.append(
                self._may_add(has_shingle.take(self._heads, axis=1) | self._is_granted)
            )
        return np.concatenate(results)[inverse]

    def _may_add(self, has_shingle: np.ndarray) -> np.ndarray:
        """Return, for each source's row of shingles, whether a passage with remaining words can match."""
        similarity = self._rules.min_similarity
        starts = np.s_[:, : len(self._nearest)]
        gain = 1 - similarity + _FLOAT_TOLERANCE
        is_shared = has_shingle.take(self._numbers, axis=1)

        def reduce_over_ends(
            reducer: np.ufunc, values: np.ndarray, fill_value: float
        ) -> np.ndarray:
            suffix_scan = reducer.accumulate(
                np.where(is_shared, values, fill_value)[:, ::-1], axis=1
            )
            return suffix_scan.take(-1 - self._nearest, axis=1)

        missing = (~is_shared).cumsum(1)
        unshared = (~is_shared & self._is_new).cumsum(1)
        is_gap_start = np.zeros_like(is_shared)
        is_gap_start[:, 1:] = is_shared[:, :-1] & ~is_shared[:, 1:]
        penalties = unshared + (is_gap_start * self._detours[:-1]).cumsum(1)
        score = gain * (self._places - missing) - similarity * penalties
        # If text was reordered, the source diverges at the end of the passage instead of at one gap.
        reorder_credit = similarity * (
            self._rules.shingle_words - 1 - self._detours[1:]
        )
        meets_score = (
            reduce_over_ends(np.maximum, score + (gain + reorder_credit), -np.inf)
            >= score[starts]
        )
        # The score counts every occurrence of a shingle, but each can offset penalties only once.
        min_unshared = (
            reduce_over_ends(np.minimum, unshared, len(self._places)) - unshared[starts]
        )
        min_unshared = np.maximum(
            min_unshared, missing.take(self._nearest, axis=1) > missing[starts]
        )
        has_enough_shared = similarity * min_unshared <= gain * has_shingle.sum(
            axis=1, keepdims=True
        )
        return (is_shared[starts] & meets_score & has_enough_shared).any(axis=1)


def has_remaining_self_repeat(
    shingles: np.ndarray, is_removed: np.ndarray, rules: PassageMatchConfig
) -> bool:
    """Return whether any passage with remaining words is at least half duplicate shingles."""
    num_starts = len(shingles) - rules.width + 1
    distinct_counts = _count_distinct_per_passage(
        shingles, np.arange(len(shingles)), num_starts, rules.width
    )
    return (
        (2 * distinct_counts <= rules.width)
        & (rolling_sums(~is_removed, rules.min_words) > 0)
    ).any()


def may_remove_more_words(
    shingles: np.ndarray,
    is_known: np.ndarray,
    is_removed: np.ndarray,
    rules: PassageMatchConfig,
) -> bool:
    """Return whether a passage with remaining words can match a source with only known shingles.

    As in the Jaccard similarity, each shingle counts once per passage, so repetition cannot offset
    unknown shingles. Prepending known shingles never lowers the similarity, so only the start of
    each known run is checked.
    """
    is_shingle_removed = (
        rolling_sums(is_removed, rules.shingle_words) == rules.shingle_words
    )
    weights = is_known - rules.min_similarity + _FLOAT_TOLERANCE
    previous = _find_previous_occurrences(shingles)
    for low, high in _find_flag_runs(_possible_repeat_mask(shingles, is_known, rules)):
        starts = np.array([start for start, _ in _find_flag_runs(is_known[low:high])])
        ends = _min_passage_ends(starts, is_shingle_removed[low:high], rules)
        for start, min_end in (
            low + np.column_stack([starts, ends])[ends < high - low]
        ).tolist():
            score = np.cumsum(weights[start:high] * (previous[start:high] < start))
            if (is_known[min_end:high] & (score[min_end - start :] >= 0)).any():
                return True
    return False


def _min_passage_ends(
    starts: np.ndarray, is_shingle_removed: np.ndarray, rules: PassageMatchConfig
) -> np.ndarray:
    """Return each start's earliest end shingle for a long enough passage with a remaining word."""
    remaining = np.append(np.flatnonzero(~is_shingle_removed), len(is_shingle_removed))
    return remaining[remaining.searchsorted(starts)].clip(starts + rules.width - 1)


def _find_candidate_ranges(
    hashes: np.ndarray,
    is_known: np.ndarray,
    is_shingle_removed: np.ndarray,
    rules: PassageMatchConfig,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, min shared shingles)`` where a passage with remaining words may match."""
    known = np.flatnonzero(is_known)
    similarity = rules.min_similarity
    is_new = (
        _find_previous_occurrences(combine_word_hashes(hashes, rules.shingle_words)) < 0
    )
    is_gap_start = np.append(False, is_known[:-1] & ~is_known[1:])
    unshared = np.cumsum(
        (~is_known & is_new) + is_gap_start * _detours(hashes, rules)[:-1]
    )[known]
    distinct_counts = np.append(0, np.cumsum(is_new))
    gain = 1 - similarity + _FLOAT_TOLERANCE
    score = gain * np.arange(len(known)) - similarity * unshared
    max_ends = _find_last_at_least(score, score + gain)
    min_ends = known.searchsorted(_min_passage_ends(known, is_shingle_removed, rules))
    start_idx = np.flatnonzero(min_ends <= max_ends)
    if not len(start_idx):
        return
    end_idx = _find_first_at_least(score + gain, min_ends[start_idx], score[start_idx])
    size = distinct_counts[known[end_idx] + 1] - distinct_counts[known[start_idx]]
    end_by_start = np.full(len(is_known), -1)
    min_shared = np.full(len(is_known), len(is_known))
    min_shared[known[start_idx]] = similarity * np.maximum(
        size, (unshared[end_idx] - unshared[start_idx]) / gain
    )
    end_by_start[known[start_idx]] = known[max_ends[start_idx]]
    for start, stop in _find_flag_runs(
        np.maximum.accumulate(end_by_start) >= np.arange(len(end_by_start))
    ):
        yield start, stop, int(min_shared[start:stop].min())


def _find_first_at_least(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at least that start's threshold."""
    range_max = {1: np.append(values, np.inf)}
    step = 1
    while 2 * step <= len(values):
        range_max[2 * step] = np.full(len(values) + 1, np.inf)
        np.maximum(
            range_max[step][:-step],
            range_max[step][step:],
            out=range_max[2 * step][:-step],
        )
        step *= 2
    for step in reversed(range_max):
        starts = starts + step * (range_max[step][starts] < thresholds)
    return starts


def _detours(hashes: np.ndarray, rules: PassageMatchConfig) -> np.ndarray:
    """Return the gap penalty at each shingle position, including one past the last.

    The penalty is the minimum number of source-only shingles in a source that diverges there. Such
    a source needs a full shingle to realign, less any trailing words that occur twice in the text.
    Diverging earlier costs one shared shingle per word.
    """
    size = rules.shingle_words
    unique_counts = np.zeros(len(hashes) + 1, np.int64)
    ngrams = np.zeros(len(hashes) + 1, np.uint64)
    for length in range(1, size):
        ngrams = mix64(ngrams[:-1]) + hashes[length - 1 :]
        order = ngrams.argsort()
        is_boundary = np.ones(len(ngrams) + 1, bool)
        sorted_ngrams = ngrams[order]
        is_boundary[1:-1] = sorted_ngrams[1:] != sorted_ngrams[:-1]
        unique_counts[length + order] += is_boundary[:-1] & is_boundary[1:]
    unique_counts = unique_counts[size:]
    penalties = unique_counts.copy()
    for lag in range(1, size):
        np.minimum(penalties[lag:], unique_counts[:-lag] + lag, out=penalties[lag:])
    return np.append(0, penalties)


def _find_flag_runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end of each run of true values."""
    return map(re.Match.span, _FLAG_RUN_PATTERN.finditer(flags.tobytes()))


def _chain_anchors(
    anchors: np.ndarray, rules: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last starts around sorted anchors, merged where words overlap or abut."""
    is_boundary = (
        np.diff(anchors, prepend=-np.inf, append=np.inf)
        >= rules.width + rules.min_words
    )
    return anchors[is_boundary[:-1]] - rules.width + 1, anchors[is_boundary[1:]]


class Excerpt:
    """A partial view of a text, built from the blocks that were fetched."""

    def __init__(self, blocks: dict[int, bytes], rules: PassageMatchConfig):
        self._width = rules.width
        self._origins = []
        self._shingles = []
        self._blocks = blocks
        for first, last in merge_ranges(zip(blocks, blocks), gap=1):
            words = b" ".join(map(blocks.get, range(first, last + 1))).split()
            self._origins.append(first * BLOCK_WORDS)
            self._shingles.append(hash_shingles(words, rules.shingle_words))

    @cached_property
    def starts(self) -> np.ndarray:
        """The starts of the passages fully contained in the blocks, in ascending order."""
        ends = (
            origin + len(segment) - self._width + 1
            for origin, segment in zip(self._origins, self._shingles)
        )
        return np.concatenate(list(map(np.arange, self._origins, ends)))

    @cached_property
    def marks(self) -> np.ndarray:
        """The fingerprint of the passage at each start: the sum of its shingle hashes."""
        return np.concatenate(
            [rolling_sums(segment, self._width) for segment in self._shingles]
        )

    def second_marks(self) -> np.ndarray:
        """Return another 64 bits of each fingerprint, for corpus-wide comparisons."""
        return np.concatenate(
            [rolling_sums(mix64(segment), self._width) for segment in self._shingles]
        )

    def shares_a_span(self, other: "Excerpt") -> bool:
        """Return whether the shingles shared with ``other`` span a full passage in this excerpt."""
        (sorted_shingles, positions), other_shingles = self._index, np.sort(
            np.concatenate(other._shingles)
        )
        ranks = sorted_shingles.searchsorted(other_shingles)
        if (
            not len(sorted_shingles)
            or not (
                is_shared := sorted_shingles.take(ranks, mode="clip") == other_shingles
            ).any()
        ):
            return False
        last = positions[
            sorted_shingles.searchsorted(other_shingles[is_shared], "right") - 1
        ].max()
        return last - positions[ranks[is_shared]].min() + 1 >= self._width

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(self._shingles)
        order = np.argsort(shingles, kind="stable")
        return shingles[order], order

    def text(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, truncated at the end of the text."""
        block_ids = range(start // BLOCK_WORDS, (end - 1) // BLOCK_WORDS + 1)
        words = b" ".join(
            self._blocks.get(block_id, b"") for block_id in block_ids
        ).split()
        return b" ".join(words[start % BLOCK_WORDS :][: end - start])

    def between(self, first: int, last: int) -> tuple[int, np.ndarray]:
        """Return the first valid start in a range, and the shingles of the range's passages."""
        first = max(first, 0)
        segment_idx = max(bisect_right(self._origins, first) - 1, 0)
        start = first - self._origins[segment_idx]
        return (
            first,
            self._shingles[segment_idx][start : start + last - first + self._width],
        )


def verify_candidates(
    target: Excerpt,
    sources: list[tuple[int, Excerpt]],
    candidates: list,
    seen_ranges: list,
    rules,
) -> tuple[list, list]:
    """Verify a text against its candidate sources, given as ``(id, excerpt)`` in ascending id order.

    Returns the duplicate passages ``(source, start word, end word)`` and the unresolved passages,
    which start in ``seen_ranges`` but have no exact match in any source. Each unresolved entry
    holds a passage's two fingerprints and the starts at which it occurs.
    """
    sources = [
        (source_id, source)
        for source_id, source in sources
        if target.shares_a_span(source)
    ]
    excerpts_by_id = defaultdict(list)
    for source_id, source in sources:
        excerpts_by_id[source_id].append(source)
    candidates = [
        candidate for candidate in candidates if candidate[0] in excerpts_by_id
    ]
    if not sources and not seen_ranges:
        return [], []

    source_idx = _find_first_sources(
        target.marks, [source.marks for _, source in sources]
    )
    passages = []
    # Within a run of starts from one source, both start minus index and the source are constant.
    is_boundary = np.diff(target.starts - np.arange(len(source_idx))) | np.diff(
        source_idx
    )
    for first, stop in pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(source_idx)]
    ):
        if first < stop and source_idx[first] >= 0:
            start, end = (
                int(target.starts[first]),
                int(target.starts[stop - 1]) + rules.min_words,
            )
            passages.append((sources[source_idx[first]][0], start, end))

    is_unmatched = np.zeros(target.starts.max(initial=0) + 1, bool)
    is_unmatched[target.starts[source_idx < 0]] = True
    for source_id, shift, first, last in candidates:
        origin, shingles = target.between(first, last)
        is_pending = is_unmatched[origin : last + 1]
        for source in excerpts_by_id[source_id] if is_pending.any() else ():
            source_origin, source_shingles = source.between(first + shift, last + shift)
            if min(len(shingles), len(source_shingles)) < rules.width:
                continue
            is_shared = _isin_sorted(shingles, source_shingles)
            # Most candidates would yield no passage even if every pending start were similar.
            if any(
                _extract_passage_spans(is_pending, is_shared, rules)
            ) and _may_be_similar(shingles, source_shingles, rules):
                is_similar = _similar_passage_mask(
                    shingles,
                    source_shingles,
                    is_pending,
                    origin + shift - source_origin,
                    rules,
                )
                spans = _extract_passage_spans(is_similar, is_shared, rules)
                passages += [
                    (source_id, origin + start, origin + end) for start, end in spans
                ]

    passages += find_additional_passages(
        target, excerpts_by_id, candidates, [span[1:] for span in passages], rules
    )

    is_seen = np.zeros_like(is_unmatched)
    for first, last in seen_ranges:
        is_seen[first : last + 1] = True
    unresolved = defaultdict(list)
    if seen_ranges and (selected := (is_unmatched & is_seen)[target.starts]).any():
        fingerprints = (
            half[selected].view(np.int64).tolist()
            for half in (target.marks, target.second_marks())
        )
        for high, low, start in zip(*fingerprints, target.starts[selected].tolist()):
            unresolved[high, low].append(start)
    return passages, [
        (*fingerprint, starts) for fingerprint, starts in unresolved.items()
    ]


def find_additional_passages(
    target: Excerpt,
    excerpts_by_id: dict[int, list[Excerpt]],
    candidates: list,
    removed_spans: list,
    rules,
) -> Iterator[tuple[int, int, int]]:
    """Yield similar passages of any length that cover words outside ``removed_spans``."""
    is_removed = np.zeros(target.starts.max(initial=0) + rules.min_words, bool)
    for start, end in removed_spans:
        is_removed[start:end] = True
    for source_id, starts, source_starts, anchor_shifts in _merge_adjacent_candidates(
        candidates, rules
    ):
        origin, shingles = target.between(*starts)
        removed_view = is_removed[
            origin : origin + len(shingles) + rules.shingle_words - 1
        ]
        for source in () if removed_view.all() else excerpts_by_id[source_id]:
            source_origin, source_shingles = source.between(*source_starts)
            shared_idx = (
                np.flatnonzero(_isin_sorted(shingles, source_shingles))
                if len(source_shingles)
                else ()
            )
            is_long_enough = (
                len(shared_idx) and shared_idx[-1] - shared_idx[0] + 1 >= rules.width
            )
            if (
                is_long_enough
                and not removed_view[
                    shared_idx[0] : shared_idx[-1] + rules.shingle_words
                ].all()
            ):
                shifts = (
                    np.interp(origin + shared_idx, *anchor_shifts).astype(np.int64)
                    + origin
                    - source_origin
                )
                for start, end in _find_maximal_passages(
                    shingles,
                    source_shingles,
                    shared_idx,
                    shared_idx + shifts,
                    removed_view,
                    rules,
                ):
                    removed_view[start:end] = True
                    yield source_id, origin + start, origin + end


def _possible_repeat_mask(
    shingles: np.ndarray, is_known: np.ndarray, rules: PassageMatchConfig
) -> np.ndarray:
    """Flag the shingles of passages that start and end with known shingles and have enough of them."""
    mask = np.zeros(len(shingles), bool)
    known = np.flatnonzero(is_known)
    if not len(known) or known[-1] - known[0] + 1 < rules.width:
        return mask
    unknown = np.cumsum(~is_known & (_find_previous_occurrences(shingles) < 0))[known]
    gain = 1 - rules.min_similarity + _FLOAT_TOLERANCE
    score = gain * np.arange(len(known)) - rules.min_similarity * unknown
    max_ends = known[_find_last_at_least(score, score + gain)]
    end_by_start = np.full(len(shingles), -1)
    end_by_start[known] = np.where(max_ends - known + 1 >= rules.width, max_ends, -1)
    return np.maximum.accumulate(end_by_start) >= np.arange(len(shingles))


def _merge_adjacent_candidates(
    candidates: list, rules: PassageMatchConfig
) -> Iterator[tuple]:
    """Merge a source's candidates whose words overlap or abut in both texts, regardless of shift.

    Yields the source id, the range of starts in each text, and anchor positions with their shifts.
    """
    by_source = defaultdict(list)
    for source_id, shift, first, last in candidates:
        by_source[source_id].append((first, last, first + shift, last + shift))

    def group_adjacent(ranges: list[tuple], offset: int) -> Iterable[list[tuple]]:
        merged = merge_ranges(
            (range_pair[offset : offset + 2] for range_pair in ranges), rules.min_words
        )
        firsts = [first for first, _ in merged]
        groups = defaultdict(list)
        for range_pair in ranges:
            groups[bisect_right(firsts, range_pair[offset])].append(range_pair)
        return groups.values()

    for source_id, ranges in by_source.items():
        for group in (
            inner
            for outer in group_adjacent(ranges, 0)
            for inner in group_adjacent(outer, 2)
        ):
            firsts, lasts, source_firsts, source_lasts = zip(*group)
            shifts = sorted(
                (anchor, source_first - first)
                for first, last, source_first, _ in group
                for anchor in (first + rules.width - 1, last)
            )
            starts = (min(firsts), max(lasts)), (min(source_firsts), max(source_lasts))
            yield source_id, *starts, tuple(zip(*shifts))


def _find_maximal_passages(
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    shared_idx: np.ndarray,
    expected_idx: np.ndarray,
    is_removed,
    rules,
) -> Iterator[tuple[int, int]]:
    """Yield the word span of the longest similar passage from each shared run, unless fully removed.

    Extending a passage to the ends of a run never lowers its similarity, so only run boundaries
    need to be checked.
    """
    first, stop, source_first, source_stop = _find_shared_runs(
        shingles, source_shingles, shared_idx, expected_idx
    )
    is_shared = np.zeros(len(shingles), bool)
    previous = _find_previous_occurrences(shingles)
    is_shared[shared_idx] = True
    source_only = np.append(
        0,
        np.cumsum(
            ~_isin_sorted(source_shingles, shingles)
            & (_find_previous_occurrences(source_shingles) < 0)
        ),
    )
    # A passage can only be similar if the cumulative score is no lower at its end than at its start.
    missing = np.cumsum(~is_shared & (previous < 0))[first]
    gain = 1 - rules.min_similarity + _FLOAT_TOLERANCE
    gains = gain * (stop - first)
    score = np.cumsum(gains) - rules.min_similarity * (
        missing + source_only[source_first]
    )
    # Shared shingles can offset only a limited number of missing ones, however often they repeat.
    max_missing = (
        gain * np.count_nonzero(previous[shared_idx] < 0) / rules.min_similarity
    )
    last_runs = missing.searchsorted(missing + max_missing, "right") - 1
    last_runs = np.minimum(last_runs, _find_last_at_least(score - gains, score))
    remaining = np.append(0, np.cumsum(~is_removed))
    has_remaining = (
        remaining[stop[last_runs] + rules.shingle_words - 1] > remaining[first]
    )
    for run in np.flatnonzero(
        has_remaining & (stop[last_runs] - first >= rules.width)
    ).tolist():
        start = int(first[run])
        last_run = last_runs[run]
        limit = stop[last_runs[run]]
        if is_removed[start : limit + rules.shingle_words - 1].all():
            continue
        runs = slice(run, last_run + 1)
        ends = stop[runs]
        is_new = previous[start:limit] < start
        size = np.cumsum(is_new)[ends - start - 1]
        max_shared = np.cumsum(is_new & is_shared[start:limit])[ends - start - 1]
        # The source span runs from the first run to the last or, if text was reordered, covers all runs.
        lows = np.stack([np.full(len(ends), source_first[run]), source_first[runs]])
        lows = np.minimum.accumulate(lows, axis=1)
        highs = np.stack([source_stop[runs], np.maximum.accumulate(source_stop[runs])])
        union = size + np.maximum(source_only[highs] - source_only[lows], 0)
        is_possible = (
            np.minimum(max_shared, highs - lows) / union >= rules.min_similarity
        )
        for last, alignment in np.argwhere(
            (is_possible & (ends - start >= rules.width)).T
        )[::-1]:
            end = int(ends[last]) + rules.shingle_words - 1
            if is_removed[start:end].all():
                break
            target_set = set(shingles[start : ends[last]].tolist())
            source_set = set(
                source_shingles[lows[alignment, last] : highs[alignment, last]].tolist()
            )
            if (
                len(target_set & source_set) / len(target_set | source_set)
                >= rules.min_similarity
            ):
                yield start, end
                break


def _find_shared_runs(
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    shared_idx: np.ndarray,
    expected_idx,
) -> tuple:
    """Return the start and exclusive end, in both texts, of each run of shingles at ``shared_idx``.

    If a shingle occurs several times in the source, use the occurrence best aligned with the nearest
    shingle that occurs only once, falling back to the one closest to ``expected_idx``.
    """
    order = source_shingles.argsort()
    sorted_source = source_shingles[order]
    ranks = sorted_source.searchsorted(shingles[shared_idx])
    is_ambiguous = np.append(sorted_source[1:] == sorted_source[:-1], False)[ranks]
    source_idx = order[ranks]
    if is_ambiguous.any():
        order = np.argsort(source_shingles, kind="stable")
        stride = 2 * len(source_shingles)
        keys = sorted_source.searchsorted(sorted_source) * stride + order
        if len(unambiguous := np.flatnonzero(~is_ambiguous)):
            nearest = unambiguous[
                np.interp(
                    shared_idx, shared_idx[unambiguous], np.arange(len(unambiguous))
                )
                .round()
                .astype(int)
            ]
            expected_idx = shared_idx + (source_idx - shared_idx)[nearest]
        search_keys = ranks * stride + expected_idx.clip(0, len(source_shingles) - 1)
        above = np.minimum(keys.searchsorted(search_keys), len(keys) - 1)
        below = np.maximum(above - 1, 0)
        is_below_closer = abs(keys[below] - search_keys) < abs(
            keys[above] - search_keys
        )
        source_idx = order[np.where(is_below_closer, below, above)]
    is_boundary = np.ones(len(shared_idx) + 1, bool)
    is_boundary[1:-1] = (shared_idx[1:] != shared_idx[:-1] + 1) | (
        source_idx[1:] != source_idx[:-1] + 1
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        shared_idx[is_first],
        shared_idx[is_last] + 1,
        source_idx[is_first],
        source_idx[is_last] + 1,
    )


def _find_last_at_least(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each value in ``starts``, return the last index in ``ends`` with a value at least as high."""
    return len(ends) - 1 - np.maximum.accumulate(ends[::-1]).searchsorted(starts)


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    sorted_values = np.sort(values)
    previous = np.full(len(values), -1)
    if (is_repeat := sorted_values[1:] == sorted_values[:-1]).any():
        order = np.argsort(values, kind="stable")
        previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _find_first_sources(
    fingerprints: np.ndarray, source_fingerprints: list[np.ndarray]
) -> np.ndarray:
    """Return the index of the first source containing each fingerprint, or -1 if there is none."""
    combined = np.concatenate([fingerprints[:0], *source_fingerprints])
    if not len(combined):
        return np.full(len(fingerprints), -1)
    distinct, first_idx = np.unique(combined, return_index=True)
    ranks = np.minimum(distinct.searchsorted(fingerprints), len(distinct) - 1)
    source_idx = np.repeat(
        np.arange(len(source_fingerprints)), list(map(len, source_fingerprints))
    )
    return np.where(distinct[ranks] == fingerprints, source_idx[first_idx[ranks]], -1)


def _may_be_similar(
    shingles: np.ndarray, source_shingles: np.ndarray, rules: PassageMatchConfig
) -> bool:
    """Return whether the overlap is enough for even the most repetitive passage in ``shingles``."""
    distinct = set(shingles.tolist())
    min_distinct = max(rules.width - (len(shingles) - len(distinct)), 1)
    return (
        len(distinct.intersection(source_shingles.tolist())) / min_distinct
        >= rules.min_similarity
    )


def _similar_passage_mask(
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    is_pending: np.ndarray,
    shift: int,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Flag each pending passage that is similar to the source passage starting ``shift`` later."""
    positions = [np.arange(len(shingles)), np.arange(len(source_shingles)) - shift]
    count_distinct = partial(
        _count_distinct_per_passage, starts=len(is_pending), width=rules.width
    )
    union = count_distinct(
        np.concatenate([shingles, source_shingles]), np.concatenate(positions)
    )
    # If a text has no repeated shingles, every passage has exactly ``width`` distinct ones.
    sizes = (
        (
            rules.width
            if len(set(values.tolist())) == len(values)
            else count_distinct(values, idx)
        )
        for values, idx in zip((shingles, source_shingles), positions)
    )
    intersection = sum(sizes) - union
    source_starts = np.arange(len(is_pending)) + shift
    in_bounds = (source_starts >= 0) & (
        source_starts + rules.width <= len(source_shingles)
    )
    return (
        is_pending
        & in_bounds
        & (intersection / np.maximum(union, 1) >= rules.min_similarity)
    )


def _extract_passage_spans(
    is_similar: np.ndarray, is_shared: np.ndarray, rules
) -> Iterator[tuple[int, int]]:
    """Yield the word span of each run of similar passages, from its first to last shared shingle."""
    flags = is_shared.tobytes()
    for first, stop in _find_flag_runs(is_similar):
        limit = stop - 1 + rules.width
        start = flags.find(1, first, limit)
        last = flags.rfind(1, first, limit)
        if start >= 0 and last - start + 1 >= rules.width:
            yield start, last + rules.shingle_words


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _count_distinct_per_passage(
    shingles: np.ndarray, places: np.ndarray, starts: int, width: int
) -> np.ndarray:
    """Count the distinct shingles in the passage at each start in ``range(starts)``."""
    order = np.lexsort((places, shingles))
    shingles = shingles[order]
    stop = places[order] + 1
    # Count an occurrence only in passages that do not also contain the previous occurrence.
    first = stop - width
    is_repeat = shingles[1:] == shingles[:-1]
    np.maximum(first[1:], stop[:-1], out=first[1:], where=is_repeat)
    increments, decrements = (
        np.bincount(np.maximum(idx, 0), minlength=starts) for idx in (first, stop)
    )
    return np.cumsum(increments[:starts] - decrements[:starts])
