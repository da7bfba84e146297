"""Exact substring deduplication across documents using suffix arrays.

Building one suffix array for the whole corpus would require shuffling every position. Identical
windows share an anchor (see :mod:`reelwright.llm.excerpts`), so the array can be partitioned by
anchor, and most partitions contain no duplicates. Documents are stored in compressed blocks, then:

1. Count anchors. An anchor found in only one text has no duplicates, so its windows are not sorted.
2. Shuffle the remaining excerpts by anchor and run a deep-shallow suffix sort. In each run of
   suffixes that match for a full window, mark all but the earliest document's as duplicates.
   Windows of hot anchors are partitioned by their own hashes instead, to avoid skew.
3. Send the duplicate positions back to their blocks and remove those spans from the texts.

Hashes are only used for partitioning; window equality is always verified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.distribution.partitioning import (
    compute_num_blocks,
    estimate_size_in_bytes,
)
from reelwright.llm.arrays import (
    ROW_BYTES,
    build_binary_array,
    iter_bounded_slices,
    find_equal_runs,
    flatten_text_bytes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    replace_columns,
    find_true_runs,
)
from reelwright.llm.batches import limit_arrow_batch_size, release_unused_memory
from reelwright.llm.excerpts import (
    NO_DUPLICATE,
    WindowRuns,
    find_anchored_runs,
    extract_excerpts,
    settle_equal_excerpts,
    explode_windows,
)
from reelwright.llm.parcels import (
    PACKED_ARROW_SCHEMA,
    PACKED_SPARK_SCHEMA,
    KeyShuffle,
    serialize_table,
    deserialize_tables,
)
from reelwright.llm.suffix_sort import SHALLOW_BYTES, sort_suffixes
from reelwright.sources.folders import checkpoint

_SHARED_ANCHORS_SCHEMA = "block bigint, key array<bigint>, is_hot array<boolean>"
_MARKS_SCHEMA = (
    "block bigint, start array<int>, windows array<tinyint>, twin array<int>"
)
_SPANS_SCHEMA = "repeats array<struct<start: int, size: int>>, kept binary"

_EXCERPTS_PER_BATCH = 1 << 17
_SUFFIXES_PER_BATCH = 1 << 15
_FILE_BYTES = 64 << 20
_MAX_FILES = 1 << 20


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication. ``min_bytes`` is the minimum repeated span length.

    The other settings limit task memory and do not affect results: ``block_bytes`` is the document
    block size, ``hot_count`` is the frequency above which an anchor is a hot key, and
    ``max_fan_out`` is the maximum number of buckets a task writes to.
    """

    min_bytes: int = 50
    block_bytes: int = 6 << 20
    hot_count: int = 8192
    max_fan_out: int = 1024

    def __post_init__(self):
        if self.min_bytes < SHALLOW_BYTES:
            raise ValueError(f"A repeat has at least {SHALLOW_BYTES} bytes")


def find_repeated_spans(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``repeats`` (maximal repeated UTF-8 byte spans) and ``kept`` (the remaining bytes).

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross
    document boundaries. Repeats within a document or between rows with the same id are retained.
    Null ids sort last, and null text is treated as empty. With ``whole_characters``, spans are
    expanded to character boundaries.
    """
    spark = documents.sparkSession
    length = settings.min_bytes
    rows_df = documents.drop("repeats", "kept").select(struct("*").alias("row"))

    def coalesce_by_size(df: DataFrame, size_bytes: int) -> DataFrame:
        """Coalesce to avoid small files; packing and span removal are cheap per block."""
        num_partitions = compute_num_blocks(
            spark, size_bytes, _FILE_BYTES, 1 + settings.block_bytes // 16
        )
        return df.coalesce(min(num_partitions, _MAX_FILES))

    packed_df = coalesce_by_size(
        limit_arrow_batch_size(rows_df), estimate_size_in_bytes(documents)
    ).mapInArrow(
        lambda batches: _pack_blocks(batches, settings.block_bytes),
        "size bigint, rows binary",
    )
    # Checkpoint to keep block ids and byte positions stable, since all later stages reference them.
    blocks_df = checkpoint(packed_df.withColumn("block", monotonically_increasing_id()))
    total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = compute_num_blocks(
        spark, total_bytes, 2 * settings.block_bytes, 1 + settings.block_bytes // 16
    )
    # Use enough bits that fewer than 1 in 200 anchors appears shared due to a hash collision.
    anchor_bits = min(63, total_bytes.bit_length() + 4)
    anchor_shuffle = KeyShuffle.to_buckets(
        num_buckets,
        settings.max_fan_out,
        lambda counts: _resolve_hot_anchors(counts, settings.hot_count),
    )
    excerpt_shuffle = KeyShuffle.to_buckets(
        num_buckets, settings.max_fan_out, settle_equal_excerpts
    )
    schema = StructType([*rows_df.schema, *StructType.fromDDL(_SPANS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def emit_anchor_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (_Block(batch.slice(i, 1), length) for i in range(len(batch))):
                anchor_counts = block.tally_anchors(anchor_bits)
                yield from anchor_shuffle.send(anchor_counts, block.number).to_batches()

    def emit_excerpts(packed_block: pa.Table, anchors: pa.Table) -> pa.Table:
        block = _Block(packed_block, length)
        tables = [
            excerpt_shuffle.send(batch, block.number)
            for batch in block.excerpts(anchors, anchor_bits)
        ]
        return release_unused_memory(
            pa.concat_tables([PACKED_ARROW_SCHEMA.empty_table(), *tables])
        )

    def remove_marked_spans(packed_block: pa.Table, marks: pa.Table) -> pa.Table:
        result = _Block(packed_block, length).cut(marks, whole_characters)
        return release_unused_memory(result.cast(arrow_schema))

    def cogroup_with_blocks(df: DataFrame):
        return blocks_df.groupBy("block").cogroup(df.groupBy("block"))

    shared_anchors_df = anchor_shuffle.receive(
        blocks_df.mapInArrow(emit_anchor_counts, PACKED_SPARK_SCHEMA),
        lambda counts: _find_shared_anchors(counts, settings.hot_count),
        _SHARED_ANCHORS_SCHEMA,
    )
    marks_df = excerpt_shuffle.receive(
        cogroup_with_blocks(shared_anchors_df).applyInArrow(
            emit_excerpts, PACKED_SPARK_SCHEMA
        ),
        lambda excerpts: _mark_repeats(excerpts, length),
        _MARKS_SCHEMA,
    )
    spans_df = cogroup_with_blocks(marks_df).applyInArrow(remove_marked_spans, schema)
    return coalesce_by_size(spans_df, total_bytes).select("row.*", "repeats", "kept")


def remove_repeated_spans(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, expanded to character boundaries.

    Fully duplicated documents are dropped. Documents without repeats are unchanged, even if their
    text is null or empty. ``n_chars``, if present, is updated to match the new text.
    """
    nested_df = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    has_repeats = size("repeats") > 0
    deduped_text = col("kept").cast("string")
    columns = {name: col("others")[name] for name in documents.columns}
    columns["text"] = when(has_repeats, deduped_text).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(has_repeats, F.length(deduped_text)).otherwise(
            columns["n_chars"]
        )
    spans_df = find_repeated_spans(nested_df, settings, whole_characters=True)
    remaining_df = spans_df.where(~has_repeats | (F.length("kept") > 0))
    return remaining_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


class _Block:
    """A deserialized block: its rows and concatenated text bytes, read in windows of ``length``."""

    def __init__(self, packed_block: pa.Table | pa.RecordBatch, length: int):
        self.number = packed_block["block"][0].as_py()
        self.length = length
        self.rows = deserialize_tables(packed_block["rows"])["row"].chunk(0)
        self.data, self.offsets = flatten_text_bytes(self.rows.field("text"))

    def tally_anchors(self, anchor_bits: int) -> pa.Table:
        """Count each anchor in the block and flag those that occur in more than one text."""
        runs = find_anchored_runs(self.data, self.offsets, self.length, anchor_bits)
        order = np.argsort(runs.anchors)
        keys = runs.anchors[order]
        rows = self._rows_at(runs.starts)[order]
        group_starts, counts = find_equal_runs(keys)
        other_row_cumsum = sizes_to_offsets(
            rows != np.repeat(rows[group_starts], counts)
        )
        return pa.table(
            {
                "key": keys[group_starts],
                "count": counts,
                "is_shared": other_row_cumsum[group_starts + counts]
                > other_row_cumsum[group_starts],
                "block": np.full(len(group_starts), self.number),
                "settled": np.zeros(len(group_starts), bool),
            }
        )

    def excerpts(
        self, shared_anchors: pa.Table, anchor_bits: int
    ) -> Iterator[pa.Table]:
        """Yield excerpts for shared anchors, exploding those of hot anchors into single windows."""
        anchors = _flatten_column(shared_anchors, "key")
        is_hot = _flatten_column(shared_anchors, "is_hot")
        runs = find_anchored_runs(self.data, self.offsets, self.length, anchor_bits)
        matches = np.flatnonzero(pc.is_in(runs.anchors, pa.array(anchors)))
        doc_ids = (
            self.rows.field("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        )
        for start in range(0, len(matches), _EXCERPTS_PER_BATCH):
            batch = WindowRuns(
                *(
                    values[matches[start : start + _EXCERPTS_PER_BATCH]]
                    for values in runs
                )
            )
            batch_doc_ids = doc_ids.to_numpy()[self._rows_at(batch.starts)]
            excerpts = extract_excerpts(
                self.number, self.data, batch, batch_doc_ids, self.length
            )
            has_hot_anchor = np.isin(batch.anchors, anchors[is_hot])
            settled, pending = _split_by_settled(
                settle_equal_excerpts(excerpts.filter(has_hot_anchor))
            )
            yield pa.concat_tables([excerpts.filter(~has_hot_anchor), settled])
            for batch_slice in iter_bounded_slices(
                pending["windows"].to_numpy(), _EXCERPTS_PER_BATCH
            ):
                yield explode_windows(pending[batch_slice], self.length)

    def cut(self, marks: pa.Table, whole_characters: bool) -> pa.Table:
        """Return each row with its marked windows merged into spans, plus the remaining bytes."""
        starts, windows = find_true_runs(self._marked_windows(marks))
        ends = starts + windows + self.length - 1
        rows = self._rows_at(starts)
        if whole_characters:
            is_continuation = np.append(self.data >> 6 == 0b10, False)
            is_continuation[self.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        rows = rows[is_new_span]

        span_offsets = starts.searchsorted(self.offsets)
        sizes = ends - starts
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], sizes], ["start", "size"]
        )
        boundaries = np.column_stack([starts, ends]).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=len(self.data))
        kept_bytes = self.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        return pa.table(
            {
                "row": self.rows,
                "repeats": build_list_array(span_offsets, spans),
                "kept": build_binary_array(
                    self.offsets - sizes_to_offsets(sizes)[span_offsets], kept_bytes
                ),
            }
        )

    def _marked_windows(self, marks: pa.Table) -> np.ndarray:
        starts, windows, source_starts = (
            _flatten_column(marks, name) for name in ("start", "windows", "twin")
        )
        is_marked = np.zeros(len(self.data), bool)

        def split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
            return [
                indices[chunk]
                for chunk in iter_bounded_slices(windows[indices], _SUFFIXES_PER_BATCH)
            ]

        for batch in split_into_batches(np.flatnonzero(source_starts == NO_DUPLICATE)):
            is_marked[concat_ranges(starts[batch], windows[batch])] = True
        # Duplicate references (``twin``) can be chained, so propagate marks until convergence.
        duplicate_batches = split_into_batches(
            np.flatnonzero(source_starts != NO_DUPLICATE)
        )
        num_marked = 0
        while np.count_nonzero(is_marked) > num_marked:
            num_marked = np.count_nonzero(is_marked)
            for batch in duplicate_batches:
                source_marks = is_marked[
                    concat_ranges(source_starts[batch], windows[batch])
                ]
                is_marked[concat_ranges(starts[batch], windows[batch])] = source_marks
        return is_marked

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, side="right") - 1


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into serialized blocks, flushing each once it reaches ``block_bytes``."""
    buffer, buffered_bytes = [], 0

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "size": [buffered_bytes],
                "rows": [serialize_table(pa.Table.from_batches(buffer))],
            }
        )

    for batch in batches:
        sizes = np.diff(flatten_text_bytes(batch["row"].field("text"))[1]) + ROW_BYTES
        while len(sizes):
            end = sizes.cumsum().searchsorted(block_bytes - buffered_bytes) + 1
            buffer.append(batch[:end])
            buffered_bytes, batch, sizes = (
                buffered_bytes + sizes[:end].sum(),
                batch[end:],
                sizes[end:],
            )
            if buffered_bytes >= block_bytes:
                yield build_block()
                buffer, buffered_bytes = [], 0
    if buffer:
        yield build_block()


def _aggregate_by_key(anchor_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and minimum block id for each row's key."""
    keys, counts, blocks = (
        anchor_counts[name].to_numpy() for name in ("key", "count", "block")
    )
    order = np.argsort(keys)
    group_starts, sizes = find_equal_runs(keys[order])
    totals = np.empty_like(counts)
    min_blocks = np.empty_like(blocks)
    totals[order] = np.repeat(np.add.reduceat(counts[order], group_starts), sizes)
    min_blocks[order] = np.repeat(
        np.minimum.reduceat(blocks[order], group_starts), sizes
    )
    return totals, min_blocks


def _resolve_hot_anchors(anchor_counts: pa.Table, hot_count: int) -> pa.Table:
    """Mark all but one row per hot anchor as settled; that row propagates the total count."""
    settled, pending = _split_by_settled(anchor_counts)
    totals, min_blocks = _aggregate_by_key(pending)
    is_hot = totals > hot_count
    counts = np.where(is_hot, totals, pending["count"].to_numpy())
    is_redundant = is_hot & (pending["block"].to_numpy() != min_blocks)
    return pa.concat_tables(
        [settled, replace_columns(pending, count=counts, settled=is_redundant)]
    )


def _find_shared_anchors(anchor_counts: pa.Table, hot_count: int) -> pa.Table:
    """Return, per block, the anchors that are hot or occur in more than one text."""
    totals, _ = _aggregate_by_key(anchor_counts)
    is_hot = totals > hot_count
    in_other_blocks = totals > anchor_counts["count"].to_numpy()
    anchors = replace_columns(anchor_counts.select(["block", "key"]), is_hot=is_hot)
    return _group_by_block(
        anchors.filter(is_hot | in_other_blocks | anchor_counts["is_shared"].to_numpy())
    )


def _mark_repeats(excerpts: pa.Table, length: int) -> pa.Table:
    """Return, per block, the windows that also occur in an earlier document."""
    columns = ["block", "start", "windows", "twin"]
    keys = excerpts["key"].to_numpy()
    is_settled = excerpts["settled"].to_numpy()
    rows = np.flatnonzero(~is_settled)
    rows = rows[np.argsort(keys[rows])]
    group_starts, _ = find_equal_runs(keys[rows])
    suffix_counts = np.add.reduceat(
        excerpts["windows"].to_numpy()[rows], group_starts, dtype=np.int64
    )
    bounds = np.append(group_starts, len(rows))
    marks = [excerpts.select(columns).filter(is_settled)]
    for group_slice in iter_bounded_slices(suffix_counts, _SUFFIXES_PER_BATCH):
        batch = excerpts.take(
            rows[bounds[group_slice.start] : bounds[group_slice.stop]]
        )
        data, offsets = flatten_text_bytes(batch["text"].combine_chunks())
        starts = concat_ranges(offsets[:-1], batch["windows"].to_numpy())
        suffixes, matches_prev = sort_suffixes(
            data, starts, suffix_counts[group_slice], length
        )

        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[suffixes]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(~matches_prev))[
            np.cumsum(~matches_prev) - 1
        ]
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffixes] = doc_ids > min_doc_ids
        run_starts, windows = find_true_runs(is_repeat)
        excerpt_indices = offsets.searchsorted(run_starts, side="right") - 1
        matches = batch.select(columns).take(excerpt_indices)
        block_positions = (
            matches["start"].to_numpy() + run_starts - offsets[excerpt_indices]
        ).astype(np.int32)
        marks.append(
            replace_columns(
                matches, start=block_positions, windows=windows.astype(np.int8)
            )
        )
    return _group_by_block(pa.concat_tables(marks))


def _split_by_settled(records: pa.Table) -> tuple[pa.Table, pa.Table]:
    return records.filter(records["settled"]), records.filter(
        pc.invert(records["settled"])
    )


def _group_by_block(table: pa.Table) -> pa.Table:
    """Group by block, collecting the other columns into lists."""
    table = table.take(np.argsort(table["block"].to_numpy(), kind="stable"))
    group_starts, sizes = find_equal_runs(table["block"].to_numpy())
    list_columns = {
        name: build_list_array(sizes_to_offsets(sizes), table[name].combine_chunks())
        for name in table.column_names[1:]
    }
    return pa.table({"block": table["block"].take(group_starts), **list_columns})


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
