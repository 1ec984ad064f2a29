"""Stateful folds, where each result depends on the previous one and window functions cannot apply.

Rows of a non-skewed key stream through the state machine in Arrow batches. A hot key is folded in
parallel, with exact results, in three steps:

1. reduce each slice to a small digest that summarizes its effect on any entry state;
2. propagate the state through the key's digests to get the entry state of every slice;
3. replay each slice from its entry state.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from feedmill.operators.timeline import SLICE_COLUMN, Timeline

State = tuple[int, ...]
Batches = Iterator[pa.RecordBatch]

_IS_FIRST_COL = "_first"
_ENTRY_STATE_COL = "_entry"


class StateMachine(Protocol):
    """A state machine over integer columns. The state is None before a key's first row."""

    inputs: tuple[str, ...]
    fields: tuple[str, ...]

    def step(self, state: State | None, *row: int) -> State:
        """Return the state after processing one row."""

    def digest(self, *columns: list[int]) -> object:
        """Summarize the effect of consecutive rows on any state. Only needed for hot keys."""

    def skip(self, state: State | None, digest: object) -> State:
        """Return a state equivalent to that after the digested rows. Only needed for hot keys."""


def fold(timeline: Timeline, **machines: StateMachine) -> Timeline:
    """Add a struct column per state machine that holds its state after each row.

    If these columns are already populated in a key's first row, the key resumes from that state.
    Streaming queries use this to carry state across micro-batches.
    """
    null_states = {
        name: F.lit(None).cast(
            StructType([StructField(f, LongType()) for f in machine.fields])
        )
        for name, machine in machines.items()
        if name not in timeline.whole.columns
    }
    unsliced = _replay_groups(
        timeline.whole.withColumns(null_states), timeline.keys, timeline.order, machines
    )
    if timeline.sliced is None:
        return replace(timeline, whole=unsliced)

    sliced = timeline.sliced.withColumns(null_states)
    entry_states = _compute_entry_states(
        sliced, timeline.keys, timeline.order, machines
    )
    seeded = sliced.unionByName(
        entry_states.withColumn(_ENTRY_STATE_COL, F.lit(True)), allowMissingColumns=True
    )
    replayed = _replay_groups(
        seeded, [SLICE_COLUMN], [F.desc(_ENTRY_STATE_COL), *timeline.order], machines
    )
    return replace(
        timeline,
        whole=unsliced,
        sliced=replayed.filter(F.isnull(_ENTRY_STATE_COL)).drop(_ENTRY_STATE_COL),
    )


def _replay_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    machines: Mapping[str, StateMachine],
) -> DataFrame:
    return _sort_and_flag_first(df, group_cols, order_cols).mapInArrow(
        partial(_replay_batches, machines), df.schema
    )


def _compute_entry_states(
    sliced: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    machines: Mapping[str, StateMachine],
) -> DataFrame:
    """Return one row of entry states per slice, excluding each key's first slice."""
    group_cols = [*key_cols, SLICE_COLUMN]
    input_cols = [column for machine in machines.values() for column in machine.inputs]
    state_schema = sliced.select(*group_cols, *machines).schema
    digest_schema = StructType(
        [
            StructField(f.name, BinaryType()) if f.name in machines else f
            for f in state_schema
        ]
    )
    digests = (
        sliced.select(
            *dict.fromkeys([*group_cols, *machines, *order_cols, *input_cols])
        )
        .groupBy(SLICE_COLUMN)
        .applyInArrow(
            lambda table: _digest_slice(machines, group_cols, order_cols, table),
            digest_schema,
        )
    )
    return _sort_and_flag_first(digests, key_cols, [SLICE_COLUMN]).mapInArrow(
        partial(_digests_to_entry_states, machines), state_schema
    )


def _sort_and_flag_first(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    is_first = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) == 1
    )
    return df.withColumn(_IS_FIRST_COL, is_first).sortWithinPartitions(
        *group_cols, *order_cols
    )


def _replay_batches(machines: Mapping[str, StateMachine], batches: Batches) -> Batches:
    """Run the machines over sorted rows. A group's first row resets or supplies the state."""
    current_states = dict.fromkeys(machines)
    for batch in batches:
        group_starts = pc.indices_nonzero(batch[_IS_FIRST_COL]).to_pylist()
        for name, machine in machines.items():
            initial_states = _extract_initial_states(batch[name])
            resets = dict.fromkeys(group_starts) | initial_states
            state = current_states[name]
            step = machine.step
            states = []
            for i, row in enumerate(zip(*_to_int_lists(batch, machine.inputs))):
                if i in resets:
                    state = resets[i] or step(None, *row)
                else:
                    state = step(state, *row)
                states.append(state)
            current_states[name] = state
            field_arrays = np.array(states, np.int64).reshape(-1, len(machine.fields)).T
            batch = _replace_column(
                batch,
                name,
                pa.StructArray.from_arrays(list(field_arrays), machine.fields),
            )
        yield batch.drop_columns(_IS_FIRST_COL)


def _digest_slice(
    machines: Mapping[str, StateMachine],
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    table: pa.Table,
) -> pa.Table:
    """Reduce a slice to one row holding each machine's initial state, if any, and digest."""
    batch = (
        table.sort_by([(name, "ascending") for name in order_cols])
        .combine_chunks()
        .to_batches()[0]
    )
    result = table.select(group_cols).slice(0, 1)
    for name, machine in machines.items():
        initial_state = _extract_initial_states(batch[name]).get(0)
        remaining = batch.slice(1 if initial_state else 0)
        digest = (
            machine.digest(*_to_int_lists(remaining, machine.inputs))
            if len(remaining)
            else None
        )
        result = result.append_column(
            name, pa.array([pickle.dumps((initial_state, digest))])
        )
    return result


def _digests_to_entry_states(
    machines: Mapping[str, StateMachine], batches: Batches
) -> Batches:
    """Replace digests with entry states, dropping each key's first slice, which needs none."""
    current_states = dict.fromkeys(machines)
    for batch in batches:
        first_flags = batch[_IS_FIRST_COL].to_pylist()
        for name, machine in machines.items():
            entry_states = []
            for is_first, pickled in zip(first_flags, batch[name]):
                entry_state = None if is_first else current_states[name]
                entry_states.append(entry_state)
                initial_state, digest = pickle.loads(pickled.as_py())
                current_states[name] = (
                    machine.skip(initial_state or entry_state, digest)
                    if digest
                    else initial_state
                )
            state_type = pa.struct([(field, pa.int64()) for field in machine.fields])
            batch = _replace_column(batch, name, pa.array(entry_states, state_type))
        yield batch.filter(pc.invert(batch[_IS_FIRST_COL])).drop_columns(_IS_FIRST_COL)


def _extract_initial_states(column: pa.StructArray) -> dict[int, State]:
    indices = pc.indices_nonzero(column.is_valid()).to_pylist()
    return {
        i: tuple(state.values())
        for i, state in zip(indices, column.drop_null().to_pylist())
    }


def _to_int_lists(batch: pa.RecordBatch, names: Sequence[str]) -> list[list[int]]:
    return [batch[name].fill_null(0).to_numpy().tolist() for name in names]


def _replace_column(
    batch: pa.RecordBatch, name: str, column: pa.Array
) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, column)
