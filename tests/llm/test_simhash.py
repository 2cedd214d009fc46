"""Test SimHash components against an all-pairs comparison of fingerprints computed in Python."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from eventstrata.llm.queries import simhash_components
from eventstrata.llm.simhash import links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
    write_tables,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_components_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    originals = [generate_prose(rng, 400) for _ in range(4)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(120)
    ]
    texts = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "two\tWORDS ", generate_prose(rng, 40_000)]
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    assert len(set(components.values())) < len(set(fingerprints.values())) - 20

    rows = collect_by_id(simhash_components(spark, write_tables(tmp_path, texts)))
    assert {doc_id: tuple(row) for doc_id, row in rows.items()} == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in texts
    }


@pytest.mark.parametrize(
    "max_distance, capacity", [(0, 64), (2, 999), (2, 3), (3, 999)]
)
def test_finds_all_pairs_within_hamming_distance_for_any_cell_capacity(
    spark, max_distance, capacity
):
    rng = random.Random(max_distance)
    centres = [0, (1 << 64) - 1, rng.getrandbits(64)]
    varying_bits = [0, 1, 2, 3, 30, 31, 32, 60, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(0, 5)))
        for _ in range(150)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    points_df = spark.createDataFrame(signed_rows, "point long, fingerprint long")
    edges = links(points_df, max_distance, cell_capacity=capacity).distinct().collect()
    assert {(low, high) for high, low in edges} == {
        (low, high)
        for low, high in combinations(range(len(fingerprints)), 2)
        if (fingerprints[low] ^ fingerprints[high]).bit_count() <= max_distance
    }
