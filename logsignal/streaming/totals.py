"""Running totals per key over micro-batches, as processing-time streams.

These follow the micro-batches the stream delivers (each trigger's records
form one batch), keeping keyed state across batches:

* ``running_totals_stream``: cumulative sum per key, emitting only the keys a
  batch touched (update mode);
* ``snapshot_totals_stream``: cumulative sum per key, emitting every key seen
  so far after each batch (complete mode);
* ``compounded_totals_stream``: per key ``S += x`` then ``T += S`` for each
  batch with batch sum ``x``.  Two aggregations cannot be chained in one
  streaming query, so both sums live in one ``applyInPandasWithState`` state;
  the batch sum is taken first, so each group call sees one row per key.

All state is checkpointed by the query; a restart continues from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def running_totals_stream(scores: DataFrame, key: str = "sex", value: str = "score") -> DataFrame:
    """Streaming cumulative sum per key; write it in update mode."""
    return scores.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("running"))


def snapshot_totals_stream(scores: DataFrame, key: str = "sex", value: str = "score") -> DataFrame:
    """The same sums, meant for complete mode (every key after each batch)."""
    return running_totals_stream(scores, key, value)


def _compound(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    running, compounded = state.get if state.exists else (0, 0)
    x = sum(int(pdf["score"].sum()) for pdf in batches)
    running += x
    compounded += running
    state.update((running, compounded))
    yield pd.DataFrame({"sex": [key[0]], "running": [running], "compounded": [compounded]})


def compounded_totals_stream(scores: DataFrame) -> DataFrame:
    """Streaming chained totals per key (write in update mode).

    Each micro-batch is one batch: rows of a key arrive in one group call,
    whose sum ``x`` updates ``S`` and then ``T``.
    """
    return (scores.select("sex", F.col("score").cast("long").alias("score"))
            .groupBy("sex")
            .applyInPandasWithState(_compound, "sex int, running long, compounded long",
                                    "running long, compounded long", "update", GroupStateTimeout.NoTimeout))
