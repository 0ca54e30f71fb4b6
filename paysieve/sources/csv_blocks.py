"""Following the quotes of a CSV file through the blocks in which tasks read it.

Lines come in Arrow batches, in the order of the scan. A line says whether it ends within quotes if it starts outside
them (``opens``) and if it starts within them (``stays``).

A task can't know whether its block starts within quotes, so it follows both cases. They usually agree from the first
closing quote on. Until they do, a batch is joined both ways, and the blocks' outlines later tell which way was right.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks carry the code they run, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEY = ("uri", "block_start")
_BLOCK_SUMMARY_FIELDS = {
    "uri": pa.string(),
    "block_start": pa.int64(),
    "line_count": pa.int64(),
    "opens": pa.bool_(),
    "stays": pa.bool_(),
}
_FRAGMENT_FIELDS = {
    "scan_position": pa.int64(),
    "line_text": pa.binary(),
    "is_first": pa.bool_(),
    "if_within": pa.bool_(),
    "may_be_quoted": pa.bool_(),
}
# A row is a block's outline or one of its pieces. The first scan position identifies the block.
BLOCK_ROWS_SCHEMA = pa.schema(
    {
        "first_position": pa.int64(),
        "is_edge": pa.bool_(),
        **_BLOCK_SUMMARY_FIELDS,
        **_FRAGMENT_FIELDS,
    }
)

_EDGE_BUFFER_BYTES = 2**20


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``outline_blocks`` with the edges side by side, so that a search for them skips most stored pages."""
    held, held_bytes = [], 0
    for rows in summarize_blocks(batches):
        yield rows.filter(pc.invert(rows["is_edge"]))
        if edges := rows.filter(rows["is_edge"]):
            held.append(edges)
            held_bytes += edges.nbytes
        if held_bytes > _EDGE_BUFFER_BYTES:
            yield from held
            held, held_bytes = [], 0
    yield from held


def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its joined lines, then its outline: the number of lines, and ``opens`` and ``stays`` as a whole.

    ``if_within`` is the start of the block for which a piece is right, or null for both. A batch that would lie wholly
    inside a cell, like any in a file without quotes, comes only once: as single lines that ``may_be_quoted``.
    """
    for block, stretches in _iter_blocks(batches, BLOCK_KEY):
        # A file's first block never starts within quotes, so there the two cases agree from the outset.
        outline = {
            **block,
            "is_edge": True,
            "line_count": 0,
            "opens": False,
            "stays": block["block_start"] > 0,
        }
        for lines in stretches:
            first_position = outline.setdefault(
                "first_position", lines["scan_position"][0].as_py()
            )
            from_outside, from_within = (
                _compute_quote_state(lines, outline[name])
                for name in ("opens", "stays")
            )
            if from_outside[0] == from_within[0]:
                yield join_lines(lines, from_outside, first_position)
            elif from_within.all() and not from_outside.any():
                yield join_lines(
                    lines,
                    from_outside,
                    first_position,
                    if_within=False,
                    may_be_quoted=True,
                )
            else:
                yield join_lines(lines, from_outside, first_position, if_within=False)
                yield join_lines(lines, from_within, first_position, if_within=True)
            outline["line_count"] += len(lines)
            outline |= {"opens": bool(from_outside[-1]), "stays": bool(from_within[-1])}
        yield pa.RecordBatch.from_pylist([outline], BLOCK_ROWS_SCHEMA)


def join_lines(
    lines: pa.RecordBatch, within: np.ndarray, first_position: int, **marks: bool
) -> pa.RecordBatch:
    """Join the lines of each record in a batch, given where they are ``within`` quotes. All pieces get the ``marks``.

    A record that crosses the edge of a block or batch comes in pieces. Those pieces and a file's header are edges.
    """
    bounds = np.flatnonzero(np.r_[True, ~within[1:-1], True])
    texts = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines["line_text"]),
        b"\n",
    )
    positions = lines["scan_position"].to_numpy()[bounds[:-1]]
    is_first = ~within[bounds[:-1]]
    is_last = ~within[bounds[1:]]
    is_header = (positions == first_position) & (lines["block_start"][0].as_py() == 0)
    is_edge = is_header | ~(is_first & is_last)
    own = {
        "scan_position": positions,
        "line_text": texts,
        "is_first": is_first,
        "is_edge": is_edge,
    }
    shared = {"first_position": first_position, **marks}
    filled = {
        field.name: pa.repeat(pa.scalar(shared.get(field.name), field.type), len(texts))
        for field in BLOCK_ROWS_SCHEMA
    }
    return pa.record_batch(filled | own, schema=BLOCK_ROWS_SCHEMA)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Each block's ``keys`` with its lines, a batch at a time."""

    def stretches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = reduce(
                pc.or_,
                (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in keys),
            )
            for start, end in pairwise(
                np.flatnonzero(np.r_[True, changes.to_numpy(False), True])
            ):
                yield batch.slice(start, end - start)

    return groupby(
        stretches(), lambda lines: {name: lines[name][0].as_py() for name in keys}
    )


def _compute_quote_state(lines: pa.RecordBatch, at_start: bool) -> np.ndarray:
    """Whether quotes are open before each line, and after the last."""
    opens, stays = (
        np.r_[at_start, lines[name].to_numpy(False)] for name in ("opens", "stays")
    )
    settled = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), 0))
    swapped = np.logical_xor.accumulate(opens & ~stays)
    return opens[settled] ^ swapped[settled] ^ swapped
