"""Totals per key by an accumulator that the caller writes in Python.

For totals that no built-in aggregate gives. Each task adds its rows to partial
accumulators, and only these are shuffled and merged, so a busy key is worked on by
many tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame

HELD = 50_000  # keys whose accumulators a task holds before it hands them on


class Accumulator(Protocol):
    """Four operations. Rows may come in any order, and partial results may be merged in any grouping."""

    def create(self) -> Any:
        """An accumulator without rows."""

    def add(self, held: Any, value: Any) -> Any:
        """``held`` with one more value."""

    def merge(self, left: Any, right: Any) -> Any:
        """Both accumulators as one."""

    def result(self, held: Any) -> Sequence:
        """The output columns."""


def accumulate(df: DataFrame, keys: Sequence[str], value: str, accumulator: Accumulator, schema: str) -> DataFrame:
    """``*keys`` and the columns of ``schema`` that ``accumulator`` gives for the values of each key.
    Null keys form groups of their own."""
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    columns = [part.split()[0] for part in schema.split(",")]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, Any] = {}

        def handed_on() -> pd.DataFrame:
            rows = pd.DataFrame([(*key, pickle.dumps(one)) for key, one in held.items()], columns=[*keys, "_held"])
            held.clear()
            return rows

        for batch in batches:
            for key, one in zip(keys_of(batch, keys), batch[value]):
                held[key] = accumulator.add(held[key] if key in held else accumulator.create(), one)
            if len(held) > HELD:
                yield handed_on()
        yield handed_on()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            done = []
            for key, one in zip(keys_of(batch, keys), map(pickle.loads, batch["_held"])):
                if total is not None and key == current:
                    total = accumulator.merge(total, one)
                else:
                    if total is not None:
                        done.append((*current, *accumulator.result(total)))
                    current, total = key, one
            yield pd.DataFrame(done, columns=[*keys, *columns])
        if total is not None:
            yield pd.DataFrame([(*current, *accumulator.result(total))], columns=[*keys, *columns])

    parts = df.select(*keys, value).mapInPandas(partial, f"{key_schema}, _held binary")
    together = parts.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInPandas(merged, f"{key_schema}, {schema}")


def keys_of(batch: pd.DataFrame, keys: list[str]) -> Iterator[tuple]:
    """The key of each row, with None for null."""
    return zip(*(batch[k].astype(object).where(batch[k].notna(), None) for k in keys))
