"""Run user-defined Python processors over batches of records."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.sources.rule_tables import DeclaredField

BatchProcessor = Callable[[pd.Series], pd.Series]
SchemaProvider = Callable[[str], Sequence[DeclaredField] | None]


def run_processor(processor: BatchProcessor, payload: Column) -> Column:
    """Apply the processor to each payload and return a struct of `output` bytes or an `error`.

    The processor receives a batch of non-null payloads and returns one str or bytes value for each.
    If it raises, the batch is bisected and retried until the failing records are isolated, so it
    must be free of side effects.
    """
    process_batch = partial(_process_with_error_isolation, processor)

    @F.pandas_udf("output binary, error string")
    def process(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for payloads in batches:
            non_null = payloads.dropna()
            results = pd.DataFrame(
                process_batch(non_null), non_null.index, ["output", "error"], object
            )
            yield results.reindex(payloads.index)

    return process(payload)


def _process_with_error_isolation(
    processor: BatchProcessor, payloads: pd.Series
) -> list[tuple]:
    if payloads.empty:
        return []
    try:
        outputs = list(processor(payloads))
    except Exception as error:
        if len(payloads) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        mid = len(payloads) // 2
        return _process_with_error_isolation(
            processor, payloads.iloc[:mid]
        ) + _process_with_error_isolation(processor, payloads.iloc[mid:])
    if len(outputs) != len(payloads):
        raise ValueError("A batch processor must return one value per payload.")
    return [
        (output.encode() if isinstance(output, str) else output, None)
        for output in outputs
    ]
