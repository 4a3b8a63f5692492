"""Drop repeated broker records from a stream, however late they come, with little state.

A broker numbers the records of a partition without gaps, so what has been seen is a few ranges of
offsets.  State holds these ranges for each block of offsets: one range once a block is complete.
Blocks also spread the records of a busy partition over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RECORD_ID = ["topic", "partition", "offset"]
#: Offsets in one block, which is also the most distinct records that a task gets for one key.
BLOCK_OFFSETS = 1 << 16


def add_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places of the offsets that are new, each once; starts and ends of the ranges seen with them).

    Ranges are sorted and apart from each other; an end is the first offset behind its range.
    """
    values, place = np.unique(offsets, return_index=True)
    if len(starts):
        before = np.searchsorted(starts, values, "right") - 1
        new = (before < 0) | (values >= ends[before])
        values, place = values[new], place[new]
    if len(values):
        gap = np.flatnonzero(np.diff(values) > 1)
        starts = np.concatenate([starts, values[[0, *(gap + 1)]]])
        ends = np.concatenate([ends, values[[*gap, len(values) - 1]] + 1])
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        apart = starts[1:] > ends[:-1]
        starts, ends = starts[np.concatenate([[True], apart])], ends[np.concatenate([apart, [True]])]
    return np.sort(place), starts, ends


def drop_repeated_records(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """``records`` with the first arrival of each (topic, partition, offset), none of which may be null.

    Works on streams (in append mode) and on tables.
    """
    if not records.isStreaming:
        return records.dropDuplicates(RECORD_ID)
    columns = records.columns

    def first_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for batch in batches:
            new, starts, ends = add_offsets(batch["offset"].to_numpy(np.int64), starts, ends)
            yield batch[columns].iloc[new]
        state.update((starts.tolist(), ends.tolist()))

    blocks = records.withColumn("_offset_block", F.floor(F.col("offset") / block_offsets))
    return blocks.groupBy("topic", "partition", "_offset_block").applyInPandasWithState(
        first_arrivals, records.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
