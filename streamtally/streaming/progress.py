"""Job-wide counters of streams, totalled over batches and runs.

Each batch's file holds the totals up to and including that batch, so a reader
needs the newest file only, and a batch replayed after a failure replaces its
own figures.
"""

from __future__ import annotations

import json

from streamtally.streaming import fsio


def _newest(folder: str, before: int | None = None) -> dict:
    done = [int(n[:-5]) for n in fsio.list_names(folder) if n.endswith(".json") and n[:-5].isdigit()]
    done = [b for b in done if before is None or b < before]
    return fsio.read_json(f"{folder}/{max(done):012d}.json") if done else {}


def add_counters(folder: str, batch_id: int, values: dict[str, int | None]) -> None:
    """Add one batch's figures to the totals before it."""
    before = _newest(folder, batch_id)
    totals = {name: int(before.get(name, 0)) + int(value or 0) for name, value in values.items()}
    fsio.write_text(f"{folder}/{batch_id:012d}.json", json.dumps(totals))


def read_counters(folder: str, names: list[str]) -> dict[str, int]:
    """The totals over all batches of all runs; 0 where nothing was counted."""
    totals = _newest(folder)
    return {name: int(totals.get(name, 0)) for name in names}
