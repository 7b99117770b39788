"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

import inspect

from promosight.plans import (
    attribution,
    contacts,
    customers,
    explore,
    fatigue,
    ingest,
    overview,
    quality,
    reliance,
    scoring,
    streams,
    trends,
)

_MODULES = (overview, explore, fatigue, contacts, attribution, reliance, quality, trends, customers, scoring, streams, ingest)


def jobs() -> dict:
    """Public ``(spark, data_dir)`` job functions of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return dict(sorted(found.items()))
