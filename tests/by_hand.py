"""Pure-Python reference implementations of the models, for small lists of ``(user, item, play_count)``."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np


def baskets(rows) -> dict:
    items_by_user = defaultdict(set)
    for user, item, _ in rows:
        if user is not None and item is not None:
            items_by_user[user].add(item)
    return dict(items_by_user)


def audiences(rows) -> dict:
    return baskets((item, user, count) for user, item, count in rows)


def pair_counts(rows) -> Counter:
    plays_by_user = defaultdict(list)
    for user, item, count in rows:
        if user is not None and item is not None:
            plays_by_user[user].append((item, count))
    return Counter(
        (a, b)
        for user_plays in plays_by_user.values()
        for (a, _), (b, count) in permutations(user_plays, 2)
        if a != b and count is not None
    )


def shared_users(rows) -> Counter:
    return Counter(
        pair for basket in baskets(rows).values() for pair in permutations(basket, 2)
    )


def top_k(scores: dict, k: int) -> dict:
    """Return the top ``k`` candidate IDs per source ID, by descending score with nulls last, breaking ties by ID."""
    candidates_by_source = defaultdict(list)
    for (a, b), score in scores.items():
        candidates_by_source[a].append((score is None, -(score or 0), b))
    return {
        a: [b for *_, b in sorted(candidates)[:k]]
        for a, candidates in candidates_by_source.items()
    }


def nb_scores(rows, threshold_factor: float = 0.1) -> dict:
    num_users = len({user for user, _, _ in rows if user is not None})
    item_counts = Counter(item for _, item, count in rows if count is not None)
    users_by_item = audiences(rows)
    return {
        (a, b): (
            None
            if pair_count == num_users
            else (pair_count / len(users_by_item[b]))
            / ((num_users - pair_count) / num_users)
        )
        for (a, b), pair_count in pair_counts(rows).items()
        if np.float32(pair_count) > np.float32(item_counts[a] * threshold_factor)
    }


def rule_confidences(
    rows, min_support: str = "0.00001", min_confidence: str = "0.2"
) -> dict:
    num_users = len(baskets(rows))
    users_by_item = audiences(rows)
    return {
        (a, b): pair_count / len(users_by_item[a])
        for (a, b), pair_count in shared_users(rows).items()
        if pair_count >= Fraction(min_support) * num_users
        and pair_count >= Fraction(min_confidence) * len(users_by_item[a])
    }
