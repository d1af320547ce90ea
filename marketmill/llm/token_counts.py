"""Count tokens per field or section from a single encoding of the whole document.

Encoding each section separately would miscount, because tokens merge across section boundaries. Instead, each token's
character span is joined to the section spans, so the counts sum to the model's actual input length. Both span lists
are sorted and belong to the same row, so the interval join runs as a task-local merge with no shuffle.
"""

import operator
from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import spans
from marketmill.llm.encoders import OffsetEncoder, broadcast_encoder
from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_bytes,
    whole_text,
)
from marketmill.llm.words import Ragged, concat_ranges, counts_to_offsets

# How to allocate a token that crosses a boundary: to the section of its first or last character, to the section with
# most of its characters (ties go to the earliest), or to each section in proportion to the overlap.
AllocationRule = Literal["first", "last", "majority", "proportional"]

COUNTS_SCHEMA = "doc_id long, section int, kind string, start long, end long, n_tokens double, n_crossing long, doc_tokens long"

_SLICE_BYTES = 2**18


def find_sentence_spans(text: Column) -> Column:
    """Split text into contiguous spans, one per sentence or line, including trailing whitespace."""

    def lengths_to_spans(lengths: Column) -> Column:
        ends = spans.prefix_scan(lengths, operator.add)
        return F.zip_with(
            lengths, ends, lambda length, end: spans.span(end - length, end, "sentence")
        )

    pattern = r"(?s)(?=.)(?:[^.!?\n]++|[.!?]++(?=\S))*+[.!?]*+\s*+"
    return spans.bind_once(
        F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda sentence: F.length(sentence),
        ),
        lengths_to_spans,
    )


def join_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return `doc_id`, the concatenated fields as `text`, and `sections` labeled by field. Nulls count as empty."""
    sections, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(whole_text(field))
        sections.append(spans.span(start, end, field))
        start = end + len(separator)
    text = F.concat_ws(separator, *map(whole_text, fields))
    return docs.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Return one row per document section with its index, its span, and the `n_tokens` allocated by `rule`.

    `sections` is an array of `(start, end, kind)` over `text`, indexed from 0 in start order. `n_crossing` counts the
    tokens that lie only partly in a section. Uncovered text forms an extra section with null index, kind and span,
    emitted if a token overlaps it or the document has no other section. `n_tokens` therefore sums to `doc_tokens`. It
    is an integer except under the proportional rule.

    Overlapping characters belong to the section that starts first. Sections are clipped to the text, and those with a
    null start or end are ignored. Null text is treated as empty and has no tokens. Every row is counted, including
    duplicates and rows with a null `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"The rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, OffsetEncoder, ranks_path)

    def count_batches(batches: Batches) -> Iterator[Columns]:
        encoder = get_encoder()
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            yield _count_batch(batch, encoder, rule)

    normalized_spans = F.transform(
        sections, lambda span: spans.span(span["start"], span["end"], span["kind"])
    )
    valid_spans = F.filter(
        normalized_spans,
        lambda span: span["start"].isNotNull() & span["end"].isNotNull(),
    )
    sorted_spans = F.coalesce(F.sort_array(valid_spans), spans.empty_spans())
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        whole_text().alias("text"),
        sorted_spans.alias("sections"),
    )
    counts = map_batches(input_df, count_batches, COUNTS_SCHEMA)
    return (
        counts
        if rule == "proportional"
        else counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))
    )


def _count_batch(
    batch: pa.RecordBatch, encoder: OffsetEncoder, rule: AllocationRule
) -> Columns:
    """Count tokens per section, using batch-wide offsets so that one interval join covers all documents."""
    texts = batch["text"].to_pylist()
    doc_offsets = counts_to_offsets([len(text) for text in texts])
    token_spans = [
        np.stack(encoder.spans(text)) + offset
        for text, offset in zip(texts, doc_offsets)
    ]
    doc_tokens = np.array([doc_spans.shape[1] for doc_spans in token_spans])

    sections = batch["sections"].flatten()
    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    doc_idx = np.repeat(np.arange(len(texts)), sections_per_doc)
    starts, ends = (
        np.clip(
            sections.field(bound).to_numpy() + doc_offsets[doc_idx],
            doc_offsets[doc_idx],
            doc_offsets[doc_idx + 1],
        )
        for bound in ("start", "end")
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    # Map each segment between boundaries to a bin: one per section, then one per document for its uncovered text.
    boundaries = np.unique(np.concatenate([doc_offsets, starts, ends]))
    next_section = np.searchsorted(ends, boundaries[:-1], "right")
    is_covered = np.append(starts, doc_offsets[-1])[next_section] <= boundaries[:-1]
    segment_bins = np.where(
        is_covered,
        next_section,
        len(sections) + np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1,
    )
    n_tokens, n_crossing = _allocate_tokens(
        *np.concatenate(token_spans, axis=1),
        boundaries,
        segment_bins,
        len(sections) + len(texts),
        rule,
    )

    uncovered_doc_idx = np.flatnonzero(
        (n_tokens + n_crossing > 0)[len(sections) :] | (sections_per_doc == 0)
    )
    output_bins = np.concatenate(
        [np.arange(len(sections)), len(sections) + uncovered_doc_idx]
    )
    output_doc_idx = np.concatenate([doc_idx, uncovered_doc_idx])
    section_or_null = pa.array(output_bins, mask=output_bins >= len(sections))
    section_columns = [
        concat_ranges(0, sections_per_doc),
        sections.field("kind"),
        starts - doc_offsets[doc_idx],
        ends - doc_offsets[doc_idx],
    ]
    return [
        batch["doc_id"].take(output_doc_idx),
        *[pa.array(column).take(section_or_null) for column in section_columns],
        n_tokens[output_bins],
        n_crossing[output_bins],
        doc_tokens[output_doc_idx],
    ]


def _allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    boundaries: np.ndarray,
    segment_bins: np.ndarray,
    n_bins: int,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's allocated token count and the number of tokens it shares with other bins."""
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends, "left") - 1
    is_crossing = first != last
    n_tokens = np.bincount(segment_bins[first[~is_crossing]], minlength=n_bins).astype(
        float
    )
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first = first[is_crossing]
    last = last[is_crossing]

    token_segments = Ragged.of(concat_ranges(first, last - first + 1), last - first + 1)
    token_idx = token_segments.rows
    segment_idx = token_segments.values
    overlap = np.minimum(ends[token_idx], boundaries[segment_idx + 1]) - np.maximum(
        starts[token_idx], boundaries[segment_idx]
    )
    _, earliest_idx, pair_idx = np.unique(
        token_idx * n_bins + segment_bins[segment_idx],
        return_index=True,
        return_inverse=True,
    )
    token_idx = token_idx[earliest_idx]
    bin_idx = segment_bins[segment_idx[earliest_idx]]
    overlap = np.bincount(pair_idx, overlap)

    if rule == "proportional":
        n_tokens += np.bincount(bin_idx, overlap / (ends - starts)[token_idx], n_bins)
    elif rule == "majority":
        sort_order = np.lexsort((earliest_idx, -overlap, token_idx))
        n_tokens += np.bincount(
            bin_idx[sort_order[np.unique(token_idx, return_index=True)[1]]],
            minlength=n_bins,
        )
    else:
        n_tokens += np.bincount(
            segment_bins[first if rule == "first" else last], minlength=n_bins
        )
    return n_tokens, np.bincount(
        bin_idx[overlap < (ends - starts)[token_idx]], minlength=n_bins
    )
