"""Per-task search for one block of benchmark passages in a batch of normalised texts.

The search is lossless (Rasmussen, Stoye and Myers, 2006). By the q-gram lemma, a passage of ``m``
characters retains at least ``m + 1 - q (k + 1)`` of its q-grams after ``k`` edits, all within ``k + 1``
adjacent diagonals. Shared q-grams are counted in a sliding window over overlapping bands of
diagonals, and adjacent passages whose window reaches this threshold form a *region*.

Verbatim runs are verified by direct comparison. Each region is aligned once, using the *core* its passages share:
no passage can be within its edit budget unless the core is. Individual passages are aligned only near a true fuzzy match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa

from zonecast.llm.batches import concat_ranges
from zonecast.llm.folding import END, NormalizedTexts, fold

_QGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_HITS_PER_BATCH = 2**21
_BANDS_PER_BATCH = 2**11
_OUT_OF_BOUNDS = -1


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leakage, measured in normalised characters.

    Every substring of ``passage_chars`` is a passage, at any offset in its item, and a shorter item is a single
    passage. The edit budget is ``edit_rate`` times the passage length, capped so that the lemma guarantees one shared
    q-gram. Every substring of ``verbatim_chars`` in a longer item is also a passage, but must match exactly.

    An item under ``min_chars`` is *short* and matches only in full, exactly and at word boundaries. With fewer than
    ``decisive_words`` words it can occur by chance, so it is reported but does not count as contamination.
    """

    passage_chars: int = 100
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 30
    block_chars: int = 2**20
    verbatim_chars: int = 52
    decisive_words: int = 4

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.edit_rate * self.q < 1
        ):
            raise ValueError(
                "need q <= min_chars <= passage_chars, and an edit rate below 1 / q"
            )
        if self.verbatim_chars < self.q:
            raise ValueError("need q <= verbatim_chars")


class PassageIndex:
    """A q-gram hash index over one block of benchmark items.

    Hash collisions only inflate the counts, which can cost an extra alignment but never loses a match.
    A passage id is twice its offset in the concatenated items, plus one if it must match verbatim. *Matches* are
    arrays whose rows are the text index, passage id, edit distance, and start and end in the concatenated texts.
    """

    def __init__(self, items: pa.Table, rules: LeakRules):
        normalized = fold(items["text"].to_pylist())
        self.item_ids = items["item_id"].combine_chunks()
        self.codes = normalized.codes.astype(np.int32)
        self.starts = normalized.starts
        self.ends = normalized.ends
        self.owners = np.searchsorted(self.ends, np.arange(len(self.codes))).astype(
            np.int32
        )
        self.q = rules.q
        self.verbatim_chars = rules.verbatim_chars
        item_lengths = self.ends - self.starts
        texts = normalized.texts()
        self.short = item_lengths < rules.min_chars
        self.decisive = ~self.short | (
            np.array([text.count(" ") for text in texts]) + 1 >= rules.decisive_words
        )
        self.lengths = np.minimum(item_lengths, rules.passage_chars)
        self.budgets = np.minimum(
            (self.lengths * rules.edit_rate + 1e-9).astype(int),
            self.lengths // self.q - 1,
        )
        self.stride = int(self.budgets.max(initial=0)) + 1

        self.short_items = ahocorasick.Automaton()
        for item in np.flatnonzero(self.short & (item_lengths > 0)).tolist():
            self.short_items.add_word(
                f" {texts[item]} ",
                [*self.short_items.get(f" {texts[item]} ", []), item],
            )

        qgram_counts = np.where(self.short, 0, item_lengths - self.q + 1)
        self.slot_bits = min(int(qgram_counts.sum()).bit_length() + 6, 28)
        offsets = concat_ranges(self.starts, qgram_counts)
        slots = self._slots(normalized.codes)[offsets]
        order = np.argsort(slots, kind="stable")
        self.offsets = offsets.astype(np.int32)[order]
        used_slots, self.firsts, self.counts = np.unique(
            slots[order], return_index=True, return_counts=True
        )
        # An occupancy bitmap with a prefix popcount per word gives each slot's rank among the used slots.
        self.used = np.zeros(2**self.slot_bits // 32, np.uint32)
        np.bitwise_or.at(self.used, used_slots >> 5, np.uint32(1) << (used_slots & 31))
        self.used_before = np.cumsum(
            np.bitwise_count(self.used), dtype=np.int32
        ) - np.bitwise_count(self.used)

    def search(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the best match per text and passage, sorted by both. Ties go to the earliest match."""
        matches = _best_matches(self._short_matches(texts))
        for offsets, diagonals in self._hits(texts.codes):
            matches = _best_matches(
                matches, *self._verbatim_matches(texts, offsets, diagonals)
            )
            for fuzzy_matches in self._edited_matches(
                texts, *self._regions(offsets, diagonals), settled=matches
            ):
                matches = _best_matches(matches, fuzzy_matches)
        return matches

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _QGRAM_HASH_BASE
        return hashes >> 32 - self.slot_bits

    def _hits(
        self, codes: np.ndarray, base_offset: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and diagonals of all shared q-grams, in overlapping chunks to bound the batch size."""
        overlap = self.lengths.max() + self.verbatim_chars + self.stride
        slots = self._slots(codes)
        bitmap_words = self.used.take(slots >> 5)
        positions = np.flatnonzero((bitmap_words >> (slots & 31) & 1).astype(bool))
        slots = slots[positions]
        bitmap_words = bitmap_words[positions]
        ranks = self.used_before[slots >> 5] + np.bitwise_count(
            bitmap_words & (np.uint32(1) << (slots & 31)) - 1
        )
        counts = self.counts[ranks]
        if counts.sum() > _HITS_PER_BATCH and len(codes) > 4 * overlap:
            midpoint = len(codes) // 2
            yield from self._hits(codes[: midpoint + overlap], base_offset)
            yield from self._hits(codes[midpoint:], base_offset + midpoint)
        else:
            offsets = self.offsets[concat_ranges(self.firsts[ranks], counts)]
            yield offsets, np.repeat(positions + base_offset, counts) - offsets

    def _short_matches(self, texts: NormalizedTexts) -> np.ndarray:
        matches = []
        if len(self.short_items):
            self.short_items.make_automaton()
            padded_text = " " + texts.codes.tobytes().decode("utf-32-le").replace(
                chr(END), " "
            )
            matches = [
                (item, end_index - 1)
                for end_index, items in self.short_items.iter(padded_text)
                for item in items
            ]
        items, ends = np.array(matches, np.int64).reshape(-1, 2).T
        starts = ends - self.lengths[items]
        docs = texts.ends.searchsorted(starts)
        return np.array(
            [docs, 2 * self.starts[items], np.zeros_like(ends), starts, ends]
        )[:, ends <= texts.ends[docs]]

    def _verbatim_matches(
        self, texts: NormalizedTexts, offsets: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify long runs of consecutive hits character by character and yield the passages that match exactly."""
        hits = np.sort(diagonals << 32 | offsets)
        run_starts, qgram_counts = _find_consecutive_runs(hits)
        is_long = qgram_counts + self.q > self.lengths[~self.short].min(
            initial=self.verbatim_chars
        )
        diagonals, offsets = np.divmod(
            concat_ranges(
                hits[run_starts[is_long]], qgram_counts[is_long] + self.q - 1
            ),
            2**32,
        )
        char_matches = (diagonals << 32 | offsets)[
            self.codes[offsets] == texts.codes[diagonals + offsets]
        ]
        run_starts, run_lengths = _find_consecutive_runs(char_matches)
        diagonals, offsets = np.divmod(char_matches[run_starts], 2**32)
        items = self.owners[offsets]
        verbatim_lengths = np.where(
            (self.ends - self.starts)[items] > self.verbatim_chars,
            self.verbatim_chars,
            run_lengths + 1,
        )
        for verbatim_flag, lengths in enumerate(
            (self.lengths[items], verbatim_lengths)
        ):
            counts = np.maximum(run_lengths - lengths + 1, 0)
            passage_ids = 2 * concat_ranges(offsets, counts) + verbatim_flag
            starts = concat_ranges(offsets + diagonals, counts)
            ends = starts + lengths.repeat(counts)
            yield np.array(
                [
                    texts.ends.searchsorted(starts),
                    passage_ids,
                    np.zeros_like(starts),
                    starts,
                    ends,
                ]
            )

    def _regions(
        self, offsets: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each region's first passage offset, its passage count, and the first diagonal of its band.

        Bands are two strides wide and start one stride apart, so every alignment fits within one of them. A region
        is split where its core would become shorter than half a passage.
        """
        hits = diagonals // self.stride << 32 | offsets
        hits = np.sort(np.r_[hits, hits - 2**32])
        extra_hits_needed = self.lengths - self.q * (self.budgets + 1)
        min_extra_hits = extra_hits_needed[~self.short].min(initial=len(hits))
        first_indices = np.flatnonzero(
            hits[min_extra_hits:] - hits[: len(hits) - min_extra_hits]
            < self.lengths.max()
        )
        items = self.owners[hits[first_indices] & 2**32 - 1]
        last_indices = first_indices + extra_hits_needed[items]
        slack = (
            self.lengths[items]
            - self.q
            - (hits.take(last_indices, mode="clip") - hits[first_indices])
        )
        meets_threshold = (slack >= 0) & (last_indices < len(hits))
        first_indices = first_indices[meets_threshold]
        items = items[meets_threshold]
        slack = slack[meets_threshold]

        # Each passage is attributed to the first hit it contains, so it must start after the previous hit.
        bands, offsets = np.divmod(hits[first_indices], 2**32)
        slack = np.where(
            first_indices > 0,
            np.minimum(slack, hits[first_indices] - hits[first_indices - 1] - 1),
            slack,
        )
        first_offsets = np.maximum(offsets - slack, self.starts[items])
        counts = np.maximum(
            np.minimum(offsets, self.ends[items] - self.lengths[items])
            - first_offsets
            + 1,
            0,
        )
        range_keys = (bands << 32 | first_offsets)[counts > 0]
        counts = counts[counts > 0]
        run_starts = np.flatnonzero(range_keys != np.roll(range_keys + counts, 1))
        range_keys = range_keys[run_starts]
        counts = np.add.reduceat(counts, run_starts)

        max_passages = max(self.lengths.max() // 2, 1)
        num_splits = -(-counts // max_passages)
        split_offsets = max_passages * concat_ranges(
            np.zeros_like(num_splits), num_splits
        )
        bands, first_offsets = np.divmod(
            range_keys.repeat(num_splits) + split_offsets, 2**32
        )
        return (
            first_offsets,
            np.minimum(counts.repeat(num_splits) - split_offsets, max_passages),
            bands * self.stride,
        )

    def _edited_matches(
        self,
        texts: NormalizedTexts,
        first_offsets: np.ndarray,
        counts: np.ndarray,
        diagonals: np.ndarray,
        settled: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Align each region's core with every text it overlaps. If it matches, align the passages not in ``settled``."""
        lengths = self.lengths[self.owners[first_offsets]]
        first_docs = texts.ends.searchsorted(first_offsets + diagonals - self.stride)
        doc_counts = (
            texts.starts.searchsorted(
                first_offsets + diagonals + counts + lengths + 3 * self.stride
            )
            - first_docs
        )
        regions = np.array([first_offsets, counts, lengths, diagonals]).repeat(
            doc_counts, axis=1
        )
        regions = np.vstack([concat_ranges(first_docs, doc_counts), regions])
        for region_start in range(0, regions.shape[1], _BANDS_PER_BATCH):
            docs, first_offsets, counts, lengths, diagonals = regions[
                :, region_start : region_start + _BANDS_PER_BATCH
            ]
            is_match, *_ = self._align(
                texts, docs, first_offsets + counts - 1, lengths - counts + 1, diagonals
            )
            candidates = np.array([docs, lengths, diagonals])[:, is_match].repeat(
                counts[is_match], axis=1
            )
            candidates = np.vstack(
                [candidates, concat_ranges(first_offsets[is_match], counts[is_match])]
            )
            candidates = candidates[
                :,
                ~np.isin(
                    candidates[0] << 33 | 2 * candidates[3],
                    settled[0] << 33 | settled[1],
                ),
            ]
            for candidate_start in range(0, candidates.shape[1], _BANDS_PER_BATCH):
                docs, lengths, diagonals, offsets = candidates[
                    :, candidate_start : candidate_start + _BANDS_PER_BATCH
                ]
                is_match, *alignment = self._align(
                    texts, docs, offsets, lengths, diagonals
                )
                yield np.array([docs, 2 * offsets, *alignment])[:, is_match]

    def _align(
        self,
        texts: NormalizedTexts,
        docs: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Align each item substring within its band of its text. Return a within-budget mask, edits, starts and ends.

        The band is widened by one stride on each side, since edits may precede or follow all shared q-grams.
        """
        max_length = lengths.max()
        window_starts = offsets + diagonals - self.stride
        positions = window_starts + np.arange(4 * self.stride + max_length)[:, None]
        doc_starts = texts.starts[docs]
        doc_ends = texts.ends[docs]
        windows = texts.codes.take(positions, mode="clip").astype(np.int32)
        windows[(positions < doc_starts) | (positions >= doc_ends)] = _OUT_OF_BOUNDS
        patterns = self.codes.take(
            offsets + np.arange(max_length)[:, None], mode="clip"
        )
        edits, starts, ends = _banded_alignment(patterns, lengths, windows)
        is_match = edits <= self.budgets[self.owners[offsets]]
        return (
            is_match,
            edits,
            np.maximum(window_starts + starts, doc_starts),
            np.minimum(window_starts + ends, doc_ends),
        )


def _find_consecutive_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive integers."""
    run_starts = np.flatnonzero(np.diff(values, prepend=values[:1]) != 1)
    return run_starts, np.diff(run_starts, append=len(values))


def _best_matches(*matches: np.ndarray) -> np.ndarray:
    combined = np.concatenate(matches, axis=1)
    combined = combined[:, np.lexsort(combined[::-1])]
    return combined[:, np.diff(combined[:2], prepend=-1).any(axis=0)]


def _banded_alignment(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Align each column's pattern with the best substring of its window. Return edit distances, starts and ends.

    Each DP cell stores ``edits * width + start``, so taking the minimum also propagates the start position.
    """
    width = len(windows) - len(patterns)
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    costs = np.tile(diagonals, len(lengths))
    final_costs = costs.copy()
    for row, characters in enumerate(patterns):
        next_costs = costs + (windows[row : row + width] != characters) * np.int32(
            width
        )
        np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
        costs = (
            np.minimum.accumulate(next_costs - diagonals * width) + diagonals * width
        )
        np.copyto(final_costs, costs, where=lengths == row + 1)
    edits, starts = np.divmod(final_costs.min(axis=0), width)
    return edits, starts, final_costs.argmin(axis=0) + lengths
