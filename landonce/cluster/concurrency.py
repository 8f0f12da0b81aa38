"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions in a bounded thread pool and return their results in input order.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job
    group, so stopping a stream also cancels any jobs its micro-batch submitted here.
    """
    if len(actions) <= 1:
        return [action() for action in actions]

    def run_in_session(action: Callable[[], Any]) -> Any:
        # Some Spark lookups, such as registered formats, use the thread's active session.
        session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
        session_class.setActiveSession(spark._jsparkSession)
        return action()

    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(run_in_session), fn)
            for fn in actions
        ]
    return [future.result() for future in futures]
