"""Caching for large column expressions. Building one takes hundreds of JVM calls, too many to repeat per batch."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the expressions returned by `build` until the SparkContext changes, since they live in its JVM."""
    cached_build = lru_cache(maxsize=1)(lambda _context: build())

    @wraps(build)
    def wrapper() -> T:
        return cached_build(SparkContext.getOrCreate())

    return wrapper
