"""Run the tests of a module marked ``side_by_side`` in a thread pool, reporting each result individually.

A Spark job on small tables uses only one core. Marked tests may use ``tmp_path``, parametrized arguments,
and module- or session-scoped fixtures.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_OUTCOME_KEY = pytest.StashKey[Future]()
_NUM_THREADS = 7


def _resolve_arguments(item, request):
    overrides = {"tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("test")}
    overrides.update(item.callspec.params if hasattr(item, "callspec") else {})
    param_names = inspect.signature(item.obj).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }


def run_module_concurrently(item, request):
    """Run all of a module's selected tests on the first call, then re-raise this test's exception, if any."""
    if _OUTCOME_KEY not in item.stash:
        kwargs_by_test = {
            test: _resolve_arguments(test, request)
            for test in item.session.items
            if test.parent is item.parent
        }
        with ThreadPoolExecutor(_NUM_THREADS) as pool:
            for test, kwargs in kwargs_by_test.items():
                test.stash[_OUTCOME_KEY] = pool.submit(test.obj, **kwargs)
    item.stash[_OUTCOME_KEY].result()
