"""NumPy and Arrow helpers shared by the tasks of several operators."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow binary array at `offsets`, given in elements rather than bytes."""
    byte_offsets = np.asarray(offsets, dtype=np.int64) * data.itemsize
    raw_bytes = np.ascontiguousarray(data).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(raw_bytes)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices whose sizes total at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (max_rows or len(sizes)))
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by non-null `keys` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts, _ = runs(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))
        last_run_start = int(starts[-1]) if len(starts) else 0
        if last_run_start:
            yield pa.Table.from_batches(
                [*pending, batch.slice(0, last_run_start)]
            ).combine_chunks()
            pending = []
        pending.append(batch.slice(last_run_start))
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending).combine_chunks()


def label_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its undirected component."""
    roots = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        sources, targets = roots[sources], roots[targets]
        roots_differ = sources != targets
        sources = sources[roots_differ]
        targets = targets[roots_differ]
    return roots


def to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate((sources, targets)), return_inverse=True
    )
    roots = label_connected_components(
        len(nodes), endpoints[: len(sources)], endpoints[len(sources) :]
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]
