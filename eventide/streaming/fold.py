"""A caller-supplied keyed fold over a stream, with the fold state per key.

Each micro-batch brings some of a key's rows; they are sorted by the given
order and folded into the key's saved state, and the new state is emitted
(an updating table, one row per key).  For the result to match a fold in
arrival order, the source must deliver each key's rows in that order across
micro-batches, or the fold must not depend on it (as an arg-max that breaks
ties on the offset does not).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package

STATE_SCHEMA = T.StructType([T.StructField("fold_state", T.StringType())])


def _to_text(state: dict, schema: T.StructType) -> str:
    out = {}
    for field in schema.fields:
        v = state.get(field.name)
        if isinstance(v, (pd.Timestamp, dt.datetime)):
            v = pd.Timestamp(v).isoformat()
        elif hasattr(v, "item"):
            v = v.item()
        out[field.name] = None if v is None or (isinstance(v, float) and v != v) else v
    return json.dumps(out)


def _from_text(text: str, schema: T.StructType) -> dict:
    raw = json.loads(text)
    for field in schema.fields:
        v = raw.get(field.name)
        if v is not None and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            raw[field.name] = pd.Timestamp(v)
    return raw


def keyed_fold_stream(df: DataFrame, key: str, order: Sequence[str],
                      fold: Callable[[dict | None, pd.DataFrame], dict | None],
                      state_schema: T.StructType) -> DataFrame:
    """Fold each key's rows with ``fold(state, rows)``, emitting the state on change.

    ``fold`` is the same function :func:`eventide.operators.aggregates.keyed_fold`
    takes.  Output columns: ``key`` and the fields of ``state_schema``; write
    it in update mode.
    """
    ship_package(fold)
    output = T.StructType([T.StructField(key, df.schema[key].dataType), *state_schema.fields])

    def step(group, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = _from_text(state.get[0], state_schema) if state.exists else None
        rows = pd.concat(list(frames), ignore_index=True).sort_values(list(order),
                                                                      kind="stable")
        new = fold(saved, rows)
        if new is None:
            yield pd.DataFrame(columns=output.fieldNames())
            return
        state.update((_to_text(new, state_schema),))
        yield pd.DataFrame([{key: group[0], **new}], columns=output.fieldNames())

    return df.groupBy(key).applyInPandasWithState(step, output, STATE_SCHEMA, "update",
                                                  GroupStateTimeout.NoTimeout)
