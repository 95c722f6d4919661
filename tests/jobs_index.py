"""Job functions by name, looked up in the job modules."""

from __future__ import annotations

from factorpanel.jobs import feeds, model, paper, primitives

MODULES = (model, paper, primitives, feeds)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
