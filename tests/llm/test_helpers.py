"""Test text normalization, edit distance, salted joins, connected components and Hamming joins against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import generate_text, add_typos
from tests.plans import get_physical_plan
from zonecast.llm import edits, hamming, line_prints
from zonecast.llm.batches import slice_by_size
from zonecast.llm.components import connected_components
from zonecast.llm.edits import edit_distance, is_within_edit_distance
from zonecast.llm.folding import fold
from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aB1É数😀 .\n\x00", max_size=12), max_size=6))
def test_fold_preserves_words_and_tracks_source_offsets(texts):
    normalized = fold(texts)
    assert normalized.texts() == [brute_force.fold(text) for text in texts]
    for text, start, end, raw_start in zip(
        texts, normalized.starts, normalized.ends, normalized.raw_starts
    ):
        reconstructed = "".join(
            text[offset - raw_start] for offset in normalized.origins[start:end]
        )
        assert brute_force.fold(reconstructed) == brute_force.fold(text)


@HYPOTHESIS_SETTINGS
@given(
    st.text("abé", max_size=80), st.text("abé", max_size=80), st.text("ab", max_size=30)
)
def test_edit_distance_and_bounds_match_brute_force(source, target, shared):
    source = source + shared
    target = shared + target + shared
    distance = brute_force.levenshtein(source, target)
    assert edit_distance(source, target) == distance
    assert is_within_edit_distance(source, target, distance)
    assert not is_within_edit_distance(source, target, distance - 1)


@HYPOTHESIS_SETTINGS
@given(
    st.integers(0, 10**6), st.integers(0, 60), st.integers(0, 40), st.integers(0, 40)
)
def test_banded_edit_distance_is_exact(seed, num_typos, num_dropped, num_appended):
    source = generate_text(seed, 40)
    target = add_typos(source[num_dropped:] + source[:num_appended], num_typos, seed)
    distance = brute_force.levenshtein(source, target)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edits, "_COLUMNS_AT_ONCE", (2, 7))
        patch.setattr(edits, "_NARROW_BAND", 1)
        assert is_within_edit_distance(source, target, distance)
        assert not is_within_edit_distance(target, source, distance - 1)


def test_line_fingerprints_are_batch_independent_and_reflect_ngram_similarity():
    lines = [generate_text(seed, seed % 90) for seed in range(600)] + [
        "",
        "a",
        generate_text(0, 3000),
    ]
    batched = line_prints.compute_fingerprints(fold(lines).codes, fold(lines).ends)
    unbatched = [
        line_prints.compute_fingerprints(fold([line]).codes, fold([line]).ends)[0]
        for line in lines
    ]
    assert (batched == unbatched).all()

    pairs = [
        (
            generate_text(seed, 60),
            f"{generate_text(seed, 40)} {generate_text(-seed, 20, 'fr')}",
        )
        for seed in range(1, 200)
    ]
    ngrams = [
        [{line[i : i + 4] for i in range(len(line) + 1)} for line in pair]
        for pair in pairs
    ]
    angles = [
        np.arccos(len(left & right) / np.sqrt(len(left) * len(right)))
        for left, right in ngrams
    ]
    normalized = fold([line for pair in pairs for line in pair])
    fingerprints = line_prints.compute_fingerprints(normalized.codes, normalized.ends)
    assert np.bitwise_count(
        fingerprints[::2] ^ fingerprints[1::2]
    ).mean() / 64 == pytest.approx(np.mean(angles) / np.pi, abs=0.01)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 700), max_size=5))
def test_majority_bits_matches_brute_force(sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=sum(sizes), dtype=np.uint64)
    hash_groups = np.split(hashes, np.cumsum(sizes, dtype=int))[:-1]
    expected = [
        sum(2**bit for bit in range(64) if 2 * (group >> bit & 1).sum() > len(group))
        for group in hash_groups
    ]
    assert (
        hamming.majority_bits(hashes, np.array(sizes, int)).view(np.uint64).tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_size_limit(sizes):
    batches = [sizes[batch] for batch in slice_by_size(np.array(sizes, int), 20)]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) <= 20 for batch in batches)


@HYPOTHESIS_SETTINGS
@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**8, 10**11]))
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(
    flipped_bits, corpus_size
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(diff_mask & mask == 0 for mask in hamming.block_masks(4, corpus_size))


def test_salted_join_salts_hot_key_without_changing_results(spark):
    facts_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    counts_df = store(
        facts_df.filter("key != 7").groupBy("key").count().toDF("key", "n_rows")
    )
    joined_df = join_salted(facts_df, counts_df, "key", spread_by="id", how="left")
    assert "salt" in get_physical_plan(joined_df)
    key_counts = Counter(key for _, key in rows(facts_df))
    assert rows(joined_df, "id", "n_rows") == [
        (row_id, None if key == 7 else key_counts[key])
        for row_id, key in rows(facts_df)
    ]


def test_connected_components_on_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (77, 77),
        (100, 900),
    ]
    actual = rows(
        connected_components(spark.createDataFrame(edges, "left long, right long"))
    )
    assert actual == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 900]
    ]


@pytest.mark.parametrize("tile_rows", [hamming.TILE_ROWS, 40])
def test_hamming_join_components_match_brute_force_regardless_of_tile_size(
    spark, tile_rows
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(60)] + [2**64 - 1] * 120
    fingerprints = sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            for centre in centres * 5
        }
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = store(
        spark.createDataFrame(
            list(enumerate(signed_fingerprints)), "node long, fingerprint long"
        )
    )
    edges = set(
        rows(
            hamming.find_hamming_edges(fingerprints_df, "node", 4, tile_rows=tile_rows)
        )
    )
    expected = brute_force.groups(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    assert (
        brute_force.groups(
            len(fingerprints), lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )
    assert len(edges) < 20 * len(fingerprints)
