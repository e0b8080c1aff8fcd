"""Share large array-backed objects between tasks through a single local file on each node."""

import mmap
import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rosterspark.llm.scaling import shuffle_cleanup
from rosterspark.session import create_scratch_dir
from rosterspark.sources.location import Location

_ALIGNMENT = 64
_BATCH_ROWS = 1_024


class SharedArrays:
    """Like a broadcast variable, but with arrays that are memory-mapped instead of loaded.

    Many instances can be in use at once without a task or the driver holding them all in memory.
    """

    def __init__(self, spark: SparkSession, value: object):
        buffers, content = [], bytearray()
        pickled = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        self._name = f"{uuid.uuid4().hex}.arrays"
        self._parts = []
        for part in (pickled, *(buffer.raw() for buffer in buffers)):
            self._parts.append(slice(len(content), len(content) + len(part)))
            content += part
            content += bytes(-len(content) % _ALIGNMENT)
        file = Location(spark, create_scratch_dir(spark)) / self._name
        file.create(content)
        spark.sparkContext.addFile(file.uri)

    def open(self) -> object:
        """Deserialize the object with read-only, memory-mapped arrays."""
        with open(SparkFiles.get(self._name), "rb") as file:
            content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        pickled, *buffers = (content[part] for part in self._parts)
        return pickle.loads(pickled, buffers=buffers)


class SharedMatrix:
    """A float32 matrix built by one task from a bounded-size ``df`` and readable by all tasks.

    It is distributed as a file, which avoids a collect and a broadcast.
    """

    def __init__(
        self,
        df: DataFrame,
        build_matrix: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    ):
        def emit_matrix_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrix = np.asarray(build_matrix(batches), np.float32)
            for start in range(0, len(matrix), _BATCH_ROWS):
                chunk = matrix[start : start + _BATCH_ROWS]
                yield pa.record_batch({"values": [row.tobytes() for row in chunk]})

        spark = df.sparkSession
        # Executors that start later fetch every added file, so this one must outlive staged tables.
        output_dir = Location(spark, create_scratch_dir(spark)) / "matrix"
        with shuffle_cleanup(spark):
            df.repartition(1).mapInArrow(
                emit_matrix_rows, "values BINARY"
            ).write.parquet(output_dir.path)
        (self._name,) = (
            name for name in output_dir.names() if name.endswith(".parquet")
        )
        spark.sparkContext.addFile((output_dir / self._name).uri)

    def open(self) -> np.ndarray:
        """Load a copy of the matrix into memory."""
        with pq.ParquetFile(SparkFiles.get(self._name), memory_map=True) as file:
            batches = file.iter_batches(_BATCH_ROWS, use_threads=False)
            chunks = [
                np.frombuffer(b"".join(b["values"].to_pylist()), np.float32)
                for b in batches
            ]
            return np.concatenate(chunks).reshape(file.metadata.num_rows, -1)
