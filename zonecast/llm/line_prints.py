"""Compute several independent 64-bit SimHash fingerprints per normalised line from its distinct character 4-grams.

Each distinct n-gram votes once; otherwise long lines would converge to their language's mean. Votes use tabulation hashing.
"""

import numpy as np

from zonecast.llm.batches import concat_ranges
from zonecast.llm.hamming import BITS, mix64

NUM_FINGERPRINTS = 4

_NGRAM_HASH_BASE = 0x9E3779B1
_HALF_BITS = 12
_NGRAM_HASH_BITS = 2 * _HALF_BITS
# Lines are sorted in batches small enough to pack the line index and an n-gram hash into 32 bits.
_LINES_PER_BATCH = 2 ** (32 - _NGRAM_HASH_BITS)
_CHUNKS_PER_BATCH = 2**10
_MAX_VOTES_PER_NIBBLE = 15
_MAX_CHUNKS_PER_BYTE = 17
_EVEN_BITS = np.uint64(0x5555555555555555)
_EVEN_PAIRS = np.uint64(0x3333333333333333)
_LOWER_NIBBLES = np.uint64(0x0F0F0F0F0F0F0F0F)
_VOTE_TABLES = mix64(
    np.arange(1, 1 + (NUM_FINGERPRINTS << _HALF_BITS + 1), dtype=np.uint64)
).reshape(2, -1, NUM_FINGERPRINTS)
# N-gram 0 pads a line's last chunk, so it must not set any bits.
_VOTE_TABLES[1, 0] = _VOTE_TABLES[0, 0]


def compute_fingerprints(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a ``[line, fingerprint]`` array for normalised lines, setting each bit by majority vote of the n-grams."""
    ngrams, ngram_counts = _distinct_ngrams(codes, ends)
    chunk_counts = -(-ngram_counts // _MAX_VOTES_PER_NIBBLE)
    line_stops = np.cumsum(ngram_counts).repeat(chunk_counts)
    index_in_line = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = (
        line_stops
        - ngram_counts.repeat(chunk_counts)
        + _MAX_VOTES_PER_NIBBLE * index_in_line
    )

    # Count all bits of a word in parallel (SWAR): three n-grams per 2-bit counter, then a chunk of 15 per nibble.
    nibbles = np.empty((4, NUM_FINGERPRINTS, len(chunk_starts)), np.uint64)
    for batch_start in range(0, len(chunk_starts), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        positions = chunk_starts[batch] + np.arange(_MAX_VOTES_PER_NIBBLE)[:, None]
        batch_ngrams = ngrams.take(positions, mode="clip") * (
            positions < line_stops[batch]
        )
        votes = _VOTE_TABLES[0].take(batch_ngrams >> _HALF_BITS, axis=0)
        votes ^= _VOTE_TABLES[1].take(batch_ngrams & 2**_HALF_BITS - 1, axis=0)
        for bit in (0, 1):
            pair_sums = (
                ((votes >> 1 if bit else votes) & _EVEN_BITS)
                .reshape(3, 5, -1, NUM_FINGERPRINTS)
                .sum(axis=0)
            )
            lower_sums = (pair_sums & _EVEN_PAIRS).sum(axis=0)
            nibbles[bit, :, batch], nibbles[bit + 2, :, batch] = (
                lower_sums.T,
                (pair_sums >> 2 & _EVEN_PAIRS).sum(axis=0).T,
            )

    # Sum the nibbles of up to 17 chunks into byte counters. Most lines need only one such group.
    group_starts = np.flatnonzero(index_in_line % _MAX_CHUNKS_PER_BYTE == 0)
    byte_sums = np.concatenate(
        [
            np.add.reduceat(counters & _LOWER_NIBBLES, group_starts, axis=2)
            for counters in (nibbles, nibbles >> 4)
        ]
    )
    byte_sums = (
        np.ascontiguousarray(byte_sums.T)
        .view(np.uint8)
        .reshape(len(group_starts), NUM_FINGERPRINTS * BITS)
    )
    is_overflow = index_in_line[group_starts] > 0
    totals = byte_sums[~is_overflow].astype(np.uint32)
    overflow_starts = np.flatnonzero(
        index_in_line[group_starts[is_overflow]] == _MAX_CHUNKS_PER_BYTE
    )
    packed_overflow = byte_sums[is_overflow].astype(np.uint32).view(np.uint64)
    totals[chunk_counts > _MAX_CHUNKS_PER_BYTE] += np.add.reduceat(
        packed_overflow, overflow_starts
    ).view(np.uint32)
    return np.packbits(
        totals > (ngram_counts[:, None] // 2).astype(np.uint32), axis=1
    ).view(np.uint64)


def _distinct_ngrams(
    codes: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct n-gram hashes, concatenated in line order, and the count per line."""
    lengths = np.diff(ends, prepend=-1)
    keys = (np.arange(len(ends), dtype=np.uint32) << _NGRAM_HASH_BITS).repeat(lengths)
    keys |= _hash_ngrams(codes, ends) >> 32 - _NGRAM_HASH_BITS
    for batch in np.split(keys, ends[_LINES_PER_BATCH - 1 :: _LINES_PER_BATCH] + 1):
        batch.sort()
    unique_indices = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[unique_indices] & 2**_NGRAM_HASH_BITS - 1, np.diff(
        unique_indices.searchsorted(ends + 1), prepend=0
    )


def _hash_ngrams(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the 4-gram at each position by combining its two bigram hashes. N-grams are truncated at line ends."""
    hashes = codes * _NGRAM_HASH_BASE
    hashes[:-1] += codes[1:]
    hashes[ends] = 0
    second_bigrams = np.roll(hashes, -2)
    second_bigrams[ends] = second_bigrams[ends - 1] = 0
    hashes *= _NGRAM_HASH_BASE**2 % 2**32
    hashes += second_bigrams
    hashes *= _NGRAM_HASH_BASE
    return hashes
