"""Stream the rows of a partition to a function in whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def group_starts(rows: pd.DataFrame, by: list[str]) -> np.ndarray:
    """The first row of each run of equal values."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in by:
        values = rows[column].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows ordered by ``by`` as frames that end where a group ends, with the first row of each group.

    A frame is about as large as a batch, or as its largest group. This saves
    the cost of a call per group where groups are many and small.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        start = group_starts(batch, by)[-1]
        if held and (start or group_starts(pd.concat([held[-1].tail(1), batch.head(1)]), by)[-1]):
            done = pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            yield done, group_starts(done, by)
            held = []
        elif start:
            done = batch.iloc[:start].reset_index(drop=True)
            yield done, group_starts(done, by)
        held.append(batch.iloc[start:])
    if held:
        done = pd.concat(held, ignore_index=True)
        yield done, group_starts(done, by)
