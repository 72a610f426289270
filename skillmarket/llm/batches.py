"""Helpers for running NumPy and Arrow code over text columns in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1024 * 1024

# Arrow batch size to use instead of Spark's 64 MB default, unless the session sets its own. Python worker memory
# and the JVM's off-heap buffers both grow to several times the batch size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "768k"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``max_bytes`` of text each. Individual texts are never split."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def make_batch_text_udf(
    func: Callable[..., Sequence], schema: StructType
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column plus any extra columns and returns a struct matching ``schema``.

    ``func`` receives a slice of each input as an Arrow array and returns one sequence of values per field.
    """
    fields = list(to_arrow_type(schema))

    def process_slice(inputs: list[pa.Array]) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(func(*inputs), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                process_slice([column[rows] for column in inputs])
                for rows in slice_by_bytes(inputs[0])
            ]
        )
        # Workers are reused across tasks and would otherwise retain their peak memory while later stages need it.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return results

    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))
    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it for each field reference.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def make_per_text_udf(
    func: Callable[..., tuple], schema: StructType
) -> Callable[..., Column]:
    """Wrap ``make_batch_text_udf`` for a ``func`` that is vectorized within one text and returns its fields."""
    return make_batch_text_udf(
        lambda *inputs: zip(*map(func, *(column.to_pylist() for column in inputs))),
        schema,
    )


def with_struct_fields(df: DataFrame, struct: Column, schema: StructType) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column, replacing any column of the same name."""
    temp_col = schema.names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, and their start offsets followed by the total length."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def encode_distinct(
    data: np.ndarray,
    splits: np.ndarray,
    section_bounds: np.ndarray,
    encode: Callable[[pa.Array], pa.LargeListArray],
) -> list[np.ndarray]:
    """Return the token IDs for each section of ``data``, encoding each distinct fragment only once.

    ``section_bounds`` contains ascending offsets from 0 to ``len(data)``. The data is split into fragments at those
    offsets and at the offsets in ``splits``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = is_boundary[section_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    encoded = encode(fragments.dictionary).take(fragments.indices)
    return np.split(
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[np.searchsorted(bounds, section_bounds[1:-1])],
    )
