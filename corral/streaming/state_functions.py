"""Per-group state updates run by Spark's Python workers inside stateful streaming queries.

The module depends only on pandas and PySpark, and is shipped to workers by
value, so the streaming jobs run whether or not this package is installed on
the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def first_two_per_animal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The two earliest lines of each animal in each batch; later ones never raise its alert."""
    for batch in batches:
        yield batch.sort_values("received_at").groupby("animal_id").head(2)


def second_counting_lines(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For a group of animals: the arrival time of each one's second counting line, emitted once.

    The state is a JSON object with the number of lines of each animal, counted up to two.
    """
    seen: dict[str, int] = json.loads(state.get[0]) if state.exists else {}
    lines = pd.concat(batches).sort_values("received_at")
    alerts = []
    for animal, time in zip(lines["animal_id"], lines["received_at"]):
        count = seen.get(animal, 0)
        if count == 1:
            alerts.append((animal, time))
        if count < 2:
            seen[animal] = count + 1
    state.update((json.dumps(seen),))
    if alerts:
        yield pd.DataFrame(alerts, columns=["animal_id", "alert_received_at"])
