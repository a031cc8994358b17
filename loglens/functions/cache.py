"""Reuse of built column expressions.

Building a wide expression tree from Python costs one JVM round trip per
function call - thousands for the parse and classification layers. The trees
never change for given parameters and are unresolved (they name columns, not
a particular DataFrame), so they are built once per Spark context and reused
by every job that needs them.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def expression_cache(build):
    """Memoises ``build(*args)`` per active Spark context."""
    cached = {}

    @functools.wraps(build)
    def get(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), args)
        if key not in cached:
            if any(k[0] != id(sc) for k in cached):
                cached.clear()
            cached[key] = build(*args)
        return cached[key]

    return get
