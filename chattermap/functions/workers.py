"""Per-process cache that persists across tasks on a Python worker."""

import sys
from collections.abc import Callable, Hashable
from types import ModuleType

_PROCESS_CACHE_NAME = "_chattermap_per_process"


def get_or_build_cached[T](key: str, version: Hashable, factory: Callable[[], T]) -> T:
    """Return the cached value for ``key``, building it on a cache miss or version mismatch.

    Each task gets its own copy of this package's globals, so the cache is stored in a separate
    module. Only one version is kept per key, which bounds worker memory.
    """
    cache = vars(
        sys.modules.setdefault(_PROCESS_CACHE_NAME, ModuleType(_PROCESS_CACHE_NAME))
    )
    if key not in cache or cache[key][0] != version:
        cache[key] = (version, factory())
    return cache[key][1]
