"""Find the library function that implements a query by its name."""

from __future__ import annotations

import importlib

MODULES = (
    "crosstally.operators.roster",
    "crosstally.operators.warehouse",
    "crosstally.operators.landing",
    "crosstally.operators.feeds",
    "crosstally.operators.presence",
    "crosstally.operators.billing",
    "crosstally.plans.reconcile",
    "crosstally.plans.reports",
    "crosstally.plans.runs",
    "crosstally.plans.mirror_repair",
)


def query_function(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
