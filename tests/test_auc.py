"""AUC computed from sorted scores matches a brute-force pairwise comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tacitrec.operators import auc
from tacitrec.operators.scoring import ItemScorer, PairScorer, VectorScorer
from tacitrec.plans import evaluation, evaluation_sql, preparation_sql, recommending_sql
from tests.support import (
    PAIRS_SCHEMA,
    fetch_rows,
    create_df,
    model,
    collect_sorted_rows,
    settings,
)


def test_ties_count_as_losses_and_mean_excludes_users_without_pairs(spark):
    scores = {(1, 1): 0.9, (1, 2): 0.4, (1, 3): 0.4, (1, 4): 0.1, (1, 5): float("nan")}
    scores |= {(2, 1): 0.0, (2, 2): -0.0, (3, 1): 0.5, (3, 2): None}
    scores_df = create_df(
        spark,
        f"{PAIRS_SCHEMA}, score double",
        [(*pair, s) for pair, s in scores.items()],
    )
    samples = auc.EvaluationSamples(
        auc.count_positives(
            create_df(spark, PAIRS_SCHEMA, [(1, 1), (1, 2), (1, 5), (2, 1), (3, 1)])
        ),
        create_df(spark, PAIRS_SCHEMA, [(1, 3), (1, 4), (2, 2), (3, 2), (3, 9)]),
        hot_users=[1],
    )

    user_auc_df = auc.sampled_auc(
        samples, lambda df: df.join(scores_df, ["user_id", "item_id"])
    )

    assert collect_sorted_rows(user_auc_df) == [
        (1, 2, 2, 3, 0.75),
        (2, 1, 1, 0, 0.0),
        (3, 1, 0, 0, None),
    ]
    assert collect_sorted_rows(auc.mean_auc(user_auc_df)) == [(2, 0.375)]


def test_per_user_auc_is_consistent_with_sampled_negatives(spark, odd_data, any_limits):
    scores = {
        row[:2]: row[2] for row in fetch_rows(odd_data, recommending_sql.ALL_SCORES)
    }
    watched = defaultdict(list)
    for _, user, video, *_ in fetch_rows(odd_data, preparation_sql.IDENTIFIED_REPORTS):
        watched[user].append(video)

    def get_scores(user, videos):
        return [scores[user, video] for video in videos if (user, video) in scores]

    result = evaluation.auc_per_user(spark, odd_data).collect()

    assert {row.user_id for row in result} == {
        u for u in watched if get_scores(u, watched[u])
    }
    for row in result:
        positive_ids = watched[row.user_id]
        positives, negatives = get_scores(row.user_id, positive_ids), get_scores(
            row.user_id, row.negative_ids
        )
        outcomes = [
            positive > negative for positive in positives for negative in negatives
        ]
        assert row.negative_ids == sorted(row.negative_ids)
        assert not set(row.negative_ids) & set(positive_ids) and len(
            row.negative_ids
        ) <= len(set(positive_ids))
        assert row.positives == len(positives)
        assert (row.pairs, row.wins) == (len(outcomes), sum(outcomes))
        assert row.auc == (sum(outcomes) / len(outcomes) if outcomes else None)


@pytest.mark.parametrize(
    ("scorer", "query"),
    [("factors", evaluation.auc_mean), ("popularity", evaluation.auc_custom_scorer)],
)
def test_sampled_auc_is_close_to_exact_auc(spark, sample_data, scorer, query):
    exact = {
        row[0]: row[1:]
        for row in fetch_rows(sample_data, evaluation_sql.EXACT_AUC_PER_SCORER)
    }
    assert tuple(query(spark, sample_data).first()) == pytest.approx(
        exact[scorer], abs=0.03
    )


def test_exact_auc_joins_per_user_lists_without_extra_shuffle(spark):
    positives = auc.count_positives(
        create_df(spark, PAIRS_SCHEMA, [(1, 1), (1, 3), (2, 2)])
    )
    scorer = VectorScorer(model(spark, {1: [1], 2: [-1]}, {1: [1], 2: [2], 3: [3]}))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        user_auc_df = auc.exhaustive_auc(positives, scorer)
        assert collect_sorted_rows(user_auc_df) == [
            (1, 2, 1, 1, 0.5),
            (2, 1, 2, 1, 0.5),
        ]

    plan = user_auc_df._jdf.queryExecution().executedPlan().toString()
    join_to_aggregate = plan[plan.index("SortMergeJoin") : plan.index("collect_list")]
    assert join_to_aggregate and "Exchange" not in join_to_aggregate


def test_exact_auc_counts_duplicates_and_excludes_null_and_unknown_ids(
    spark, any_limits
):
    rows = [(1, 3), (1, 3), (1, 99), (2, 1), (7, 2), (None, 4), (1, None), (3, 99)]
    item_vectors = {item: [item] * 30 for item in (1, 2, 3, 4)}
    scorer = VectorScorer(
        model(spark, {1: [1] * 30, 2: [0] * 30, 3: [1] * 30}, item_vectors)
    )

    def compute_exact_auc(pairs):
        return collect_sorted_rows(
            auc.exhaustive_auc(
                auc.count_positives(create_df(spark, PAIRS_SCHEMA, pairs)), scorer
            )
        )

    assert compute_exact_auc(rows) == [(1, 2, 2, 4, 1.0), (2, 1, 2, 0, 0.0)]
    assert compute_exact_auc([]) == []


def modulo_score(user, item):
    return None if user * item % 7 == 3 else float(user * item % 7 + item % 2)


def vector_scorer(spark):
    def score_batch(users, items):
        remainders = users.ids * items.ids % 7
        return np.where(remainders == 3, np.nan, remainders + items.matrix[..., 0])

    item_vectors = {item: [item % 2, 0] for item in range(90)}
    return VectorScorer(
        model(spark, dict.fromkeys(range(12), [0, 0]), item_vectors), score_batch
    )


def pair_scorer(spark):
    scores = [
        (user, item, modulo_score(user, item))
        for user in range(14)
        for item in range(95)
    ]
    return PairScorer(
        create_df(spark, f"{PAIRS_SCHEMA}, score double", scores).filter(
            "score IS NOT NULL"
        )
    )


def item_scorer(spark):
    scores = [(item, modulo_score(1, item)) for item in range(95)]
    return ItemScorer(create_df(spark, "item_id bigint, score double", scores))


def plain_function(_):
    score_expr = "nullif(user_id * item_id % 7, 3) + item_id % 2 * 1D AS score"
    return lambda df: df.selectExpr("*", score_expr)


@pytest.mark.parametrize(
    "make", [vector_scorer, pair_scorer, item_scorer, plain_function]
)
def test_sampled_and_exact_auc_support_all_scorer_types(spark, any_limits, make):
    def compute_expected_counts(user, negatives):
        scores = [
            modulo_score(1 if make is item_scorer else user, item) for item in range(90)
        ]
        pos_scores = [
            scores[i]
            for u, i in pair_counts.elements()
            if u == user and scores[i] is not None
        ]
        neg_scores = [scores[item] for item in negatives if scores[item] is not None]
        return (
            user,
            len(pos_scores),
            len(neg_scores),
            sum(pos > neg for pos in pos_scores for neg in neg_scores),
        )

    pair_counts = Counter(
        map(tuple, np.random.default_rng(0).integers([12, 90], size=(400, 2)).tolist())
    )
    positives = auc.count_positives(
        create_df(spark, PAIRS_SCHEMA, pair_counts.elements())
    )
    scorer = make(spark)
    unseen = {
        user: sorted({i for _, i in pair_counts if not pair_counts[user, i]})
        for user in range(12)
    }
    negatives_df = create_df(
        spark,
        PAIRS_SCHEMA,
        [(user, item) for user in unseen for item in unseen[user][::5]],
    )

    exact = collect_sorted_rows(auc.exhaustive_auc(positives, scorer).drop("auc"))
    sampled = collect_sorted_rows(
        auc.sampled_auc(
            auc.EvaluationSamples(positives, negatives_df, []), scorer
        ).drop("auc")
    )

    assert exact == [
        compute_expected_counts(user, items) for user, items in unseen.items()
    ]
    assert sampled == [
        compute_expected_counts(user, items[::5]) for user, items in unseen.items()
    ]
