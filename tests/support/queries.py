"""Finding and running the ready-made queries."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache


def find_queries(*modules):
    """The functions of the modules that need nothing but ``spark`` and ``data_dir``."""

    def required(function):
        return [
            p.name
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]

    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and required(function) == ["spark", "data_dir"]
    ]


@contextmanager
def started_ahead(spark, queries, folders):
    """Yield ``answer(query, folder)``, with a few queries at a time already running in the background.

    On small tables a query mostly waits for planning, so overlapping them shortens a run a lot.
    """
    pool = ThreadPoolExecutor(4)
    runs = {
        (query, folder): pool.submit(query, spark, folder)
        for query in queries
        for folder in folders
    }

    @cache
    def answer(query, folder):
        run = runs[query, folder]
        return query(spark, folder) if run.cancel() else run.result()

    try:
        yield answer
    finally:
        pool.shutdown(cancel_futures=True)
