"""Tests that SimHash fingerprints and clusters match brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tacitrec.llm import queries
from tacitrec.llm.components import connected_components
from tacitrec.llm.kernels.simhash import count_filter
from tacitrec.llm.simhash import (
    SimHashSettings,
    find_near_duplicates,
    cluster_fingerprints,
    partition_masks,
)
from tacitrec.runtime.limits import TASK_ROWS
from tests.llm.corpora import reference_components, edge_case_documents, edge_case_rows
from tests.support import fetch_rows, create_df, settings


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def collect_groups(components):
    pairs = [
        (node % 2**64, component % 2**64) for node, component in components.collect()
    ]
    return set(map(frozenset, reference_components(dict(pairs), pairs).values()))


def test_query_matches_all_pairs_reference(spark, sample_data):
    texts = fetch_rows(sample_data, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    groups = reference_groups(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(other for other in fingerprints if fingerprints[other] in groups[fp]),
        )
        for doc_id, fp in sorted(fingerprints.items())
    ]
    rows = queries.simhash_dedup(spark, sample_data).collect()
    assert sorted(row[:3] for row in rows) == expected


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 2048), (4, 6), (7, 16)])
def test_clusters_match_reference_with_skewed_buckets(spark, distance, tile_size):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        flip_random_bits(rng, c, rng.randint(1, 7)) for c in centres for _ in range(60)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(100)}
    signed_df = create_df(
        spark,
        "node long",
        [(value - 2**64 * (value >= 2**63),) for value in fingerprints],
    )

    components = cluster_fingerprints(
        signed_df, SimHashSettings(max_distance=distance, tile_size=tile_size)
    )

    expected = reference_groups(fingerprints, distance).values()
    assert collect_groups(components) == {
        frozenset(group) for group in expected if len(group) > 1
    }


@pytest.mark.parametrize("matches", [1, 4, 7])
def test_count_filter_returns_exactly_the_pairs_with_enough_matching_bytes(matches):
    fingerprint_bytes = np.random.default_rng(0).integers(0, 2, (60, 8), dtype=np.uint8)
    fingerprint_bytes[:25, :5] = 9
    tiles = [range(25), range(25, 27), range(27, 60)]
    pairs = count_filter(
        fingerprint_bytes.view(np.int64).ravel(), np.array([25, 2, 33]), matches
    )
    assert sorted(map(tuple, np.hstack(list(pairs)).T)) == [
        (a, b)
        for tile in tiles
        for a, b in combinations(tile, 2)
        if (fingerprint_bytes[a] == fingerprint_bytes[b]).sum() >= matches
    ]


def test_any_set_of_matching_bytes_covers_a_partition_key():
    for matches in range(1, 9):
        for key_bytes in range(1, min(matches, 3) + 1):
            masks = [mask % 2**64 for mask in partition_masks(matches, key_bytes)]
            for positions in combinations(range(8), matches):
                match_mask = sum(255 << 8 * position for position in positions)
                assert any(mask & match_mask == mask for mask in masks)
    assert len(partition_masks(4, 2)) == 7


@pytest.mark.parametrize("task_rows", [1, 20, TASK_ROWS.default])
def test_connected_components_handles_chain_and_star_graphs(spark, task_rows):
    edges = [
        *pairwise(range(40)),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (1, 0),
    ]
    with settings(spark, {TASK_ROWS.setting: task_rows}):
        components = connected_components(
            create_df(spark, "node long, other long", edges)
        )
    assert collect_groups(components) == {
        frozenset(range(40)),
        frozenset([500, *range(100, 140)]),
    }
    assert components.select("component").distinct().count() == 2


def test_connected_components_does_not_coalesce_small_graph(spark, monkeypatch):
    edges = create_df(spark, "node long, other long", [(1, 2), (2, 3), (3, 4), (8, 9)])
    for method_name in "coalesce", "mapInArrow":
        monkeypatch.setattr(
            type(edges), method_name, lambda *_: pytest.fail("links were gathered")
        )
    assert collect_groups(connected_components(edges)) == {
        frozenset([1, 2, 3, 4]),
        frozenset([8, 9]),
    }


def test_edge_cases_are_grouped_by_text(spark):
    rows = find_near_duplicates(edge_case_documents(spark)).collect()
    expected = Counter(
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in edge_case_rows()
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == expected
    assert Counter(
        (row.doc_id, row.component_id) for row in rows if not row.kept
    ) == Counter([(3, 2), (4, 2), (None, 2), (7, 7), (None, 1), (2**63 - 1, 1)])
