"""DataFrame transformations that are independent of paths and table names.

These terms refer to the same schemas throughout the package:

* *ratings*: ``user_id, item_id, rating``, one row per rating event, including duplicates.
* *interactions*: one row per user and movie, with ``n_rows`` and the sum of ``rating``.
* *user-item pairs*, *links*: the distinct pairs of ``user_id`` and ``item_id``.
* *profiles*: the ratings to be scored; interactions, or distinct ratings with their ``copies``.
* *matrix*, *cells*: ``item_a, item_b, n``. A matrix *row* is all cells with the same ``item_a``.
* *lists*: recommendations as ``user_id, item_id, rank`` and usually ``score``, a few rows per user.

A *materialized* (or *stored*) DataFrame is backed by files, such as the result of ``materialize``.
Operators expect one when they read an input twice. Any other DataFrame gives the same result, but
is computed twice.
"""
