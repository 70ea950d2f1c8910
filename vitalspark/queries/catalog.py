"""Registry of all predefined queries, keyed by name."""

import inspect

from vitalspark.queries import (
    audit,
    daily,
    loads,
    models,
    records,
    snapshots,
    streams,
    trends,
)

QUERIES = {
    name: query
    for module in (streams, loads, daily, snapshots, records, trends, audit, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
