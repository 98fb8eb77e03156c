"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_ACTIONS = 8


def run_together(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run the actions concurrently, in the caller's job group, and return their results in order."""
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_ACTIONS) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]


def run_in_order(
    dependencies: Mapping[str, Iterable[str]],
    action: Callable[[str, Mapping[str, T]], T],
) -> dict[str, T]:
    """Run ``action`` for each name once its dependencies finish. ``dependencies`` must be in topological order."""
    inherit_context = inheritable_thread_target(SparkSession.active())
    futures: dict[str, Future] = {}

    def run_action(name: str) -> T:
        return action(
            name,
            {
                dependency: futures[dependency].result()
                for dependency in dependencies[name]
            },
        )

    with ThreadPoolExecutor(max(len(dependencies), 1)) as pool:
        for name in dependencies:
            futures[name] = pool.submit(inherit_context(run_action), name)
    return {name: future.result() for name, future in futures.items()}
