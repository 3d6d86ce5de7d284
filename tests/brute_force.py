"""Brute-force reference implementations for verifying the library's results."""

import numpy as np


def top_k(query, candidates, how_many, excluded=()):
    scores = {
        key: dot(query, vector)
        for key, vector in candidates.items()
        if key not in excluded
    }
    top_keys = sorted(scores, key=lambda key: (-scores[key], key))[: max(how_many, 0)]
    return [
        (position, key, scores[key]) for position, key in enumerate(top_keys, start=1)
    ]


def dot(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += float(a) * float(b)
    return total


def solve_side(rows, fixed_factors, settings):
    """Solve for the loss-minimising vector of each id in ``(id, other_id, strength)`` rows."""
    matrix = np.array(list(fixed_factors.values()), dtype=float)
    lhs = {key: matrix.T @ matrix for key, _, _ in rows}
    rhs = {key: np.zeros(settings.rank) for key in lhs}
    for key, other_id, strength in rows:
        vector = np.asarray(fixed_factors[other_id], dtype=float)
        extra_confidence = settings.alpha * abs(strength)
        lhs[key] += extra_confidence * np.outer(vector, vector)
        if strength > 0:
            lhs[key] += settings.reg_param * np.eye(settings.rank)
            rhs[key] += (1 + extra_confidence) * vector
    return {key: np.linalg.lstsq(lhs[key], rhs[key])[0] for key in lhs}


def iterations(rows, users, settings):
    """Yield the user factors, item factors and loss after each ALS iteration."""
    users = {user: users.get(user, np.zeros(settings.rank)) for user, _, _ in rows}
    for _ in range(settings.iterations):
        items = solve_side(
            [(item, user, value) for user, item, value in rows], users, settings
        )
        users = solve_side(rows, items, settings)
        yield users, items, loss(rows, users, items, settings)


def loss(rows, users, items, settings):
    total = np.sum(
        (np.array(list(users.values())) @ np.array(list(items.values())).T) ** 2
    )
    for user, item, strength in rows:
        x, y = users[user], items[item]
        total += (1 + settings.alpha * abs(strength)) * (
            (strength > 0) - x @ y
        ) ** 2 - (x @ y) ** 2
        if strength > 0:
            total += settings.reg_param * (x @ x + y @ y)
    return total


def assert_close(actual, expected, tolerance=1e-8):
    """Assert that the keys match and each vector's relative L2 error is within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-12
        )
