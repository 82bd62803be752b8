"""Words and shingles of whole texts, shared by the operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame

# Characters of text handled at once in a Python worker; one longer text is a slice of its own.
SLICE_CHARS = 4_000_000
# Distinct words a worker remembers before it starts over.
CACHE_WORDS = 300_000

MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class WordCache(dict):
    """Remembers ``compute(word)`` for every word looked up; call ``trim`` between texts."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __reduce__(self):
        return WordCache, (self.compute,)

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> None:
        if len(self) > CACHE_WORDS:
            self.clear()


def share(sc: SparkContext, value: object) -> Callable[[], object]:
    """Broadcast an object; tasks call the result to get the one copy of their Python worker.

    The object travels with the code of its class, so executors need no copy of this package, and what
    it remembers serves later tasks too.
    """
    shared = sc.broadcast({"pickled": cloudpickle.dumps(value)})

    def get():
        held = shared.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held["pickled"])
            del held["pickled"]
        return held["value"]
    return get


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
              text: str = "text", most: int = SLICE_CHARS) -> DataFrame:
    """Apply a function to record batches that hold at most ``most`` bytes of text, or one row.

    ``make`` is called once per task and returns the function, so caches live as long as the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, text, most):
                yield function(part)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text each, or one row."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0), dtype=np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


class Shingles:
    """Distinct hashed word shingles of a text.

    Letters A-Z are lower-cased and words are runs of anything but ASCII white space. A text with
    fewer words than a shingle has one shingle, its whole word sequence; a text without words, or
    a null, has none.
    """

    def __init__(self, words: int = 5):
        self.words = words
        self.cache = WordCache(xxhash.xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint64)
        parts = text.encode("utf-8", "surrogatepass").lower().split()
        if not parts:
            return np.empty(0, np.uint64)
        self.cache.trim()
        hashes = np.fromiter(map(self.cache.__getitem__, parts), np.uint64, len(parts))
        width = min(self.words, len(parts))
        out = np.full(len(parts) - width + 1, width, np.uint64)
        for i in range(width):
            out = mix(out * GOLDEN + hashes[i:len(hashes) - width + 1 + i])
        return np.unique(out)
