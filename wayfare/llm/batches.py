"""Pass texts to Python workers in small batches to bound executor memory overhead."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wayfare.llm.words import segment_offsets, find_run_starts

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20
# A task processes about this much text at a time, which takes roughly 40x as much memory.
BATCH_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ARROW_BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    _release_memory()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(segment_offsets(sizes)[:-1] // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], target_bytes)
    )


def _release_memory() -> None:
    """Release memory freed by earlier batches to the operating system.

    Workers are reused across tasks. With separate allocators, Arrow and NumPy would each retain
    their peak memory, so Arrow is switched to the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
