"""Tests that source mixing follows an earliest-deadline-first schedule with lag under one block."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tacitrec.llm import pfair
from tacitrec.llm.mixing import MixWeights, capped_targets, mix, schedule_mix
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows
from tests.support import collect_sorted_rows, settings


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, f"text {n}", "en", source) for n, source in enumerate(sources)]
    )


def reference_schedule(weights, block_counts):
    """Yield ``(source, block, release, deadline)`` until the selected source has no blocks left."""
    scheduled = Counter()
    while True:
        release = {
            source: math.floor(scheduled[source] / weights[source])
            for source in weights
        }
        deadline, source = min(
            (math.ceil((scheduled[source] + 1) / weights[source]), source)
            for source in weights
            if release[source] <= scheduled.total()
        )
        if scheduled[source] == block_counts[source]:
            return
        yield source, scheduled[source], release[source], deadline
        scheduled[source] += 1


@pytest.mark.parametrize(
    ("shares", "block_rows"),
    [
        ({"a": 12, "b": 1, "c": 1, "d": 1, "e": 2}, 1),
        ({"a": 5, "b": 3, "c": 2}, 3),
        ({"a": 1}, 7),
    ],
)
def test_schedule_is_earliest_deadline_first(spark, shares, block_rows):
    sizes = {"a": 200, "b": 40, "c": 41, "d": 30, "e": 35}
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }

    rows = schedule_mix(
        make_corpus(spark, sizes), MixWeights(shares), block_rows
    ).collect()

    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    selected = [row for row in rows if row.selected]
    assert len({(row.slot, row.place) for row in selected}) == len(selected)
    slots = {
        row.slot: (row.source, row.block, row.release, row.deadline) for row in selected
    }
    block_counts = {
        source: math.ceil(size / block_rows) for source, size in sizes.items()
    }
    assert slots == dict(enumerate(reference_schedule(weights, block_counts)))
    scheduled = Counter()
    for slot in range(len(slots)):
        scheduled[slots[slot][0]] += 1
        assert all(
            abs(scheduled[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )


def test_mix_follows_schedule_order_regardless_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 90, "b": 20, None: 9})
    targets = MixWeights({"a": 3, "z": 9}, others=1)
    scheduled = schedule_mix(docs, targets).filter("selected").orderBy("slot").collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 9}):
        mixed = mix(docs.repartition(5), targets).collect()
    assert [row.doc_id for row in mixed] == [row.doc_id for row in scheduled]
    assert Counter(row.source for row in mixed) == {"a": 90, "b": 20, None: 9}


def test_capped_targets_downsample_only_the_dominant_source(spark):
    docs = make_corpus(
        spark, {"hot": 600, "a": 100, "b": 60, None: 8, **dict.fromkeys("stuvwx", 2)}
    )
    quotas = dict(capped_targets(docs).table.collect())
    assert quotas == {
        "hot": 156,
        "a": 100,
        "b": 60,
        None: 8,
        **dict.fromkeys("stuvwx", 2),
    }
    source_counts = Counter(
        row.source for row in mix(docs, capped_targets(docs)).collect()
    )
    # The dominant source also takes the first slot of the second period.
    assert source_counts == {
        "hot": 156 + 1,
        "a": 100,
        "b": 60,
        None: 8,
        **dict.fromkeys("stuvwx", 2),
    }


@pytest.mark.parametrize(
    ("sizes", "block_rows"),
    [
        ({"a": 4001, "b": 3500, "c": 3002, "rare": 1, None: 1}, 1),
        ({"a": 4001, "b": 3500, "c": 3002, "rare": 9, None: 1}, 7),
        ({f"site{n}": 2 + n % 4 for n in range(3000)}, 1),
    ],
    ids=["rare sources", "rare sources in blocks", "thousands of sources"],
)
def test_sources_below_cap_are_fully_scheduled(spark, sizes, block_rows):
    docs = make_corpus(spark, sizes)
    block_counts = Counter(
        {source: math.ceil(size / block_rows) for source, size in sizes.items()}
    )
    num_slots = block_counts.total()

    rows = schedule_mix(docs, capped_targets(docs), block_rows).collect()

    assert Counter(row.source for row in rows if row.selected) == sizes
    assert {row.slot for row in rows} == set(range(num_slots))
    for row in rows:
        weight = Fraction(block_counts[row.source], num_slots)
        assert row.weight == float(weight)
        assert math.floor(row.block / weight) == row.release <= row.slot
        assert math.ceil((row.block + 1) / weight) == row.deadline > row.slot


def test_segmented_schedule_matches_single_pass(spark, monkeypatch):
    monkeypatch.setattr(pfair, "_STRETCH_SLOTS", 7)
    monkeypatch.setattr(pfair, "_PARTS", 6)
    shares = [2, 401, 0, 1, 97, 13, 5]
    group_sizes = [9, 1, 1, 20, 3, 2, 1]
    period = pfair.Period(shares, group_sizes)
    sources = [
        (group, member)
        for group, size in enumerate(group_sizes)
        for member in range(size)
    ]
    block_counts = {
        (group, member): shares[group] for group, member in sources if shares[group]
    }
    weights = {
        source: Fraction(share, period.slots) for source, share in block_counts.items()
    }

    assert collect_sorted_rows(period.turns(spark)) == sorted(
        (group, block * group_sizes[group] + member, slot)
        for slot, ((group, member), block, *_) in enumerate(
            reference_schedule(weights, block_counts)
        )
    )


def test_edge_cases_get_unique_slots(spark):
    docs = edge_case_documents(spark)
    slots = collect_sorted_rows(schedule_mix(docs, capped_targets(docs)).select("slot"))
    assert slots == [(slot,) for slot in range(len(edge_case_rows()))]


def test_zero_weight_source_is_not_selected(spark):
    rows = schedule_mix(make_corpus(spark, {"a": 2}), MixWeights({"b": 1})).collect()
    assert [(row.weight, row.slot, row.selected) for row in rows] == [
        (0.0, None, False)
    ] * 2


@pytest.mark.parametrize("shares", [{"a": -1}, {"a": 0.5}, {"a": 10**6}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError):
        MixWeights(shares)
