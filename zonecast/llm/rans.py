"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block is assigned to lane ``i % lanes``. Each lane has one 63-bit state, and all lanes share a
stream of 32-bit words, so a *step* encodes one token in every lane at once. The encoder periodically records a
*checkpoint*: all states, the stream offset and a checksum. Decoding can start at any checkpoint, so the
*segments* between checkpoints can be decoded in parallel, or selectively for random access.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20

_WORD_BITS = 32
_STATE_LOWER_BOUND = 2**31


class CorruptTokensError(ValueError):
    """Raised when stored tokens do not match their checksums."""


class FrequencyTable:
    """Token id frequencies, quantised to a total of ``2**SCALE_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed id, allocating the rest in proportion to the counts."""
        free_slots = 2**SCALE_BITS - int(np.count_nonzero(counts))
        total = int(counts.sum())
        if free_slots < 0:
            raise ValueError(f"a table holds at most {2**SCALE_BITS} different ids")
        cum_slots = [
            free_slots * cum_count // max(total, 1)
            for cum_count in np.cumsum(counts).tolist()
        ]
        return cls(np.diff(cum_slots, prepend=0) + (counts > 0))

    @cached_property
    def owners(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return ids.repeat(self.frequencies)


class EncodedBlock(NamedTuple):
    """An encoded block of ``size`` tokens, with a checkpoint every ``steps`` steps."""

    size: int
    steps: int
    checkpoints: np.ndarray
    words: np.ndarray

    @property
    def lanes(self) -> int:
        """The number of interleaved states."""
        return self.checkpoints["states"].shape[1]


def checkpoint_dtype(lanes: int) -> np.dtype:
    """Return the dtype of a stored checkpoint: word offset, CRC-32 of its segment's ids, and lane states."""
    return np.dtype(
        [("words_before", "<i8"), ("crc32", "<u4"), ("states", "<i8", (lanes,))]
    )


def encode(
    ids: np.ndarray, table: FrequencyTable, lanes: int, steps: int
) -> EncodedBlock:
    """Encode a non-empty array of token ids. Tokens are encoded in reverse so that decoding runs forwards."""
    if ids.max() >= len(table.frequencies) or not table.frequencies.take(ids).all():
        raise ValueError("an id does not occur in the frequency table")
    lanes = min(lanes, len(ids))
    segment_size = lanes * steps
    checkpoints = np.empty(-(-len(ids) // segment_size), checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND)
    emitted = []
    n_words = 0
    for offset in reversed(range(0, len(ids), lanes)):
        tokens = ids[offset : offset + lanes].astype(np.intp)
        frequencies = table.frequencies.take(tokens)
        active_states = states[: len(tokens)]
        renorm_lanes = np.flatnonzero(active_states >> 63 - SCALE_BITS >= frequencies)
        emitted.append(active_states.take(renorm_lanes))
        active_states[renorm_lanes] = emitted[-1] >> _WORD_BITS
        n_words += len(renorm_lanes)
        quotients, remainders = np.divmod(active_states, frequencies)
        active_states[:] = (
            (quotients << SCALE_BITS) + remainders + table.starts.take(tokens)
        )
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                -n_words,
                _checksum(ids[offset : offset + segment_size]),
                states,
            )
    checkpoints["words_before"] += n_words
    return EncodedBlock(
        len(ids), steps, checkpoints, np.concatenate(emitted[::-1]).astype("<u4")
    )


def decode(
    block: EncodedBlock, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the token ids in ``[start, stop)``. Only the segments that contain them are decoded and verified."""
    stop = block.size if stop is None else stop
    segment_size = block.lanes * block.steps
    n_skipped = start // segment_size * segment_size
    checkpoints = block.checkpoints[start // segment_size : -(-stop // segment_size)]
    states = checkpoints["states"].flatten()
    cursors = checkpoints["words_before"].copy()
    segment_bounds = np.arange(len(checkpoints) + 1) * block.lanes
    words = np.append(block.words, np.uint32(0))

    # Lanes that run past the end of the block decode garbage values, which are truncated below.
    steps = min(block.steps, -(-(block.size - n_skipped) // block.lanes))
    ids = np.empty((len(checkpoints), steps, block.lanes), "<u4")
    for step in range(steps):
        slots = states & 2**SCALE_BITS - 1
        tokens = table.owners.take(slots).astype(np.intp)
        ids[:, step] = tokens.reshape(-1, block.lanes)
        states = (
            table.frequencies.take(tokens) * (states >> SCALE_BITS)
            + slots
            - table.starts.take(tokens)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        cum_reads = renorm_lanes.searchsorted(segment_bounds)
        read_counts = cum_reads[1:] - cum_reads[:-1]
        word_offsets = (cursors - cum_reads[:-1]).repeat(read_counts) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states.take(renorm_lanes) << _WORD_BITS | words.take(
            word_offsets, mode="clip"
        )
        cursors += read_counts

    ids = ids.ravel()[: block.size - n_skipped]
    for offset, expected_crc in zip(
        range(0, len(ids), segment_size), checkpoints["crc32"]
    ):
        if _checksum(ids[offset : offset + segment_size]) != expected_crc:
            raise CorruptTokensError("a segment decodes to other ids than were written")
    return ids[start - n_skipped : stop - n_skipped]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))
