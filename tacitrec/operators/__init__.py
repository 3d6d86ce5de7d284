"""Reusable DataFrame transformations for building jobs and queries.

Operators share a few column names, whether the items are videos, clips or artists:

* interactions: ``user_id``, ``item_id`` and ``strength``; a user-item pair may repeat.
* views: ``log_id``, ``user_id``, ``item_id``, ``view_count``, ``watch_seconds``, ``viewed_at``.
* catalog: ``title_line``, ``item_id`` and ``title``; an item may have any number of lines.
* recommendations: ``user_id``, ``position`` (one-based), ``item_id`` and ``score``.
"""
