"""Tests that shards are contiguous ranges of group keys that minimize the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from xxhash import xxh64_intdigest

from tacitrec.llm import queries
from tacitrec.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows
from tests.support import fetch_rows


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[a], total - prefix_sums[a]) for a in range(b + 1))
            for b, total in enumerate(prefix_sums)
        ]
    return best[-1]


def compute_shard_loads(rows):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def assert_minimax(rows, texts, num_shards):
    sizes, shards_by_key = Counter(), defaultdict(set)
    for row in rows:
        key = xxh64_intdigest(texts[row.doc_id].encode(), 42)
        sizes[key] += len(texts[row.doc_id].encode()) + 1
        shards_by_key[key].add(row.shard)
    shard_ids = [shard for key in sorted(shards_by_key) for shard in shards_by_key[key]]
    assert (
        len(rows) == len(texts)
        and len(shard_ids) == len(shards_by_key)
        and shard_ids == sorted(shard_ids)
    )
    assert set(shard_ids) == set(range(min(num_shards, len(shards_by_key))))
    optimal_size = optimal_max_shard_size(
        [sizes[key] for key in sorted(sizes)], num_shards
    )
    assert max(compute_shard_loads(rows).values()) == optimal_size


@pytest.mark.parametrize(
    ("groups", "shards", "split_bits"),
    [(300, 7, 3), (300, 16, 10), (17, 16, 10), (3, 5, 2), (9, 1, 2)],
)
def test_boundaries_minimize_max_shard_size(spark, groups, shards, split_bits):
    rng = random.Random(groups)
    distinct_texts = [
        f"{n}é" + "x" * int(20 * rng.paretovariate(1.5)) for n in range(groups)
    ]
    texts = dict(enumerate(distinct_texts + rng.choices(distinct_texts, k=groups // 2)))
    result = assign_shards(
        documents(spark, texts.items()), shards, split_bits=split_bits
    )
    assert_minimax(result.collect(), texts, shards)


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(spark):
    texts = {n: "same" if n % 3 == 0 else f"{n:04}" for n in range(1050)}
    rows = assign_shards(documents(spark, texts.items()), 8).collect()
    *other_loads, max_load = sorted(compute_shard_loads(rows).values())
    # The skewed group splits the other 3,500 bytes into two ranges, wasting up to one of their seven shards.
    assert max_load == 1750 and len(other_loads) == 7 and max(other_loads) <= 3500 / 6


def test_query_reports_sizes_and_checksums(spark, sample_data):
    texts = dict(fetch_rows(sample_data, "SELECT doc_id, text FROM documents"))
    rows = queries.balanced_shards(spark, sample_data).collect()
    assert_minimax(rows, texts, 16)
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_edge_cases_get_slots_and_are_written_to_assigned_shards(spark, tmp_path):
    rows = assign_shards(edge_case_documents(spark), 4).collect()
    written = write_shards(
        edge_case_documents(spark), 4, str(tmp_path / "shards")
    ).collect()

    assert compute_shard_loads(rows).total() == sum(
        len((row[1] or "").encode()) + 1 for row in edge_case_rows()
    )
    assert len({row.shard for row in rows if row.size == 1}) == 1
    assigned, stored = (
        Counter((row.doc_id, row.shard) for row in result) for result in (rows, written)
    )
    assert stored == assigned
