"""Merge and remove text spans, represented as half-open ranges of UTF-8 byte offsets."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import bind_once
from feedmill.llm.texts import lists, make_struct_array
from feedmill.llm.vectors import merge_spans

SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones. Null input returns an empty array."""

    def merge(span_lists: pa.Array) -> pa.Array:
        row_indices = span_lists.value_parent_indices().to_numpy()
        endpoints = (
            span_lists.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        row_indices, starts, ends = merge_spans(row_indices, *endpoints)
        return lists(
            row_indices, len(span_lists), make_struct_array(start=starts, end=ends)
        )

    return F.arrow_udf(merge, SPANS_SCHEMA)(spans)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` outside the sorted `spans`. Null text is treated as empty.

    With `whole_characters`, partially covered characters are also removed to keep the UTF-8 valid.
    """

    def remove_from_bytes(data: Column) -> Column:
        def align_to_char(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = [offset + direction * distance for distance in range(4)]
            continuation_flags = (
                F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf")
                for pos in candidates
            )
            return F.coalesce(
                *(
                    F.when(~flag, pos)
                    for flag, pos in zip(continuation_flags, candidates)
                ),
                offset
            )

        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            start = F.coalesce(align_to_char(prev_end, 1), F.lit(0))
            end = F.coalesce(align_to_char(next_start, -1), F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        gaps = F.zip_with(
            F.array_prepend(spans["end"], None), spans["start"], extract_gap
        )
        return F.coalesce(F.array_join(gaps, "").cast("binary"), data)

    return bind_once(F.coalesce(text, F.lit("")).cast("binary"), remove_from_bytes)


def cut_documents(rows: DataFrame) -> DataFrame:
    """Remove each row's `spans` from the text of its `doc` struct and return the documents.

    Documents without spans are unchanged. Those left empty or whitespace-only by the removal are
    dropped. If an `n_chars` column exists, it is updated to match the new text.
    """
    remaining_text = remove_spans(
        F.col("doc.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    has_spans = F.coalesce(F.array_size("spans") > 0, F.lit(False))
    # The explode blocks filter pushdown, which would make Spark evaluate the span removal twice.
    rows = rows.select(
        "doc",
        has_spans.alias("touched"),
        F.explode(F.array(remaining_text)).alias("rest"),
    )
    updated_doc = F.col("doc").withField("text", F.col("rest"))
    doc_schema = rows.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("rest").cast(doc_schema["n_chars"].dataType)
        )
    filtered_df = rows.filter(~F.col("touched") | F.col("rest").rlike(r"\S"))
    return filtered_df.select(
        F.when(filtered_df.touched, updated_doc).otherwise(filtered_df.doc).alias("doc")
    ).select("doc.*")
