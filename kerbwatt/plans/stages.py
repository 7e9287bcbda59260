"""Stages that are built on first use, once, and stored if they are read more than once."""

from __future__ import annotations

import copy
import threading
from collections.abc import Callable, Iterable
from functools import wraps
from typing import Self

from pyspark.sql import DataFrame

from kerbwatt.assumptions import Assumptions
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import materialize


class Stages:
    """Base of the models. ``KEEP`` and ``keep`` name the stages to store rather than leave lazy."""

    KEEP: frozenset[str] = frozenset()

    def __init__(
        self, inputs: Inputs, assumptions: Assumptions, keep: Iterable[str] = ()
    ) -> None:
        self.inputs = inputs
        self.assumptions = assumptions
        self._keep = self.KEEP.union(keep)
        if unknown := [name for name in self._keep if not hasattr(type(self), name)]:
            raise ValueError(
                f"{type(self).__name__} has no stage named {', '.join(sorted(unknown))}"
            )
        self._built: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    def under(self, assumptions: Assumptions) -> Self:
        """The same model under other assumptions. The two share every stage that the change leaves alone."""
        variant = copy.copy(self)
        variant.assumptions = assumptions
        return variant

    def is_kept(self, name: str) -> bool:
        """Whether the stage is stored."""
        return name in self._keep

    def together(self, *names: str) -> list[DataFrame]:
        """The named stages, built at the same time."""
        return run_concurrently(
            self.inputs.spark, lambda name: getattr(self, name), names
        )

    def store(
        self, name: str, settings: tuple, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Store a kept stage that was built under the given assumptions; by default in scratch space."""
        return materialize(build(), name)

    def _once(
        self, name: str, settings: tuple, build: Callable[[], DataFrame]
    ) -> DataFrame:
        key = (name, settings)
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._built:
                self._built[key] = (
                    self.store(name, settings, build) if self.is_kept(name) else build()
                )
        return self._built[key]


def stage(*reads: str) -> Callable[[Callable], property]:
    """Declare a stage and the groups of assumptions that it or any stage before it reads."""

    def declare(build: Callable) -> property:
        @wraps(build)
        def get(model: Stages) -> DataFrame:
            settings = tuple(
                getattr(model.assumptions, group) for group in ("snapshot_year", *reads)
            )
            return model._once(build.__name__, settings, lambda: build(model))

        return property(get)

    return declare
