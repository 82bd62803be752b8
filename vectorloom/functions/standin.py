"""A deterministic stand-in embedding model.

Component ``j`` (0-based) of the vector for input ``s`` under model ``m`` is the first eight hex
digits of ``md5(m + ":" + j + ":" + s)`` read as an unsigned integer, divided by 2**31, minus 1.
The values lie in [-1, 1) and are exact in a double. Equal inputs give equal vectors, and each
(model, dimension) variant is its own embedding rather than a truncation of another, as with a
real model. It lets the embed jobs run, retry and resume without a network.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 2147483648.0


def _prefixes(model: str, dim: int) -> list[bytes]:
    return [f"{model}:{j}:".encode("utf-8") for j in range(dim)]


def stand_in_vector(text: str, model: str, dim: int, prefixes: list[bytes] | None = None) -> list[float]:
    """The stand-in vector of one model input.

    The first eight hex digits of a digest are its first four bytes read big-endian.
    """
    body = text.encode("utf-8")
    md5 = hashlib.md5
    from_bytes = int.from_bytes
    return [from_bytes(md5(p + body).digest()[:4], "big") / SCALE - 1.0
            for p in (prefixes or _prefixes(model, dim))]


def stand_in_vector_col(model: Column, dim: int, text: Column) -> Column:
    """The same vector as a JVM-side column expression."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda j: F.conv(F.substring(F.md5(F.concat(model, F.lit(":"), j.cast("string"), F.lit(":"), text)), 1, 8),
                         16, 10).cast("bigint") / F.lit(SCALE) - F.lit(1.0))


class StandInModel:
    """A batch embedding model with the stand-in formula, optionally failing on a rule.

    ``fail_over_chars`` makes a call fail when one of its inputs is longer than that many
    characters (a model's input limit), with the error ``refusal`` if given. ``fail_every``/``wave`` make the call for a chunk fail
    when ``(chunk_start // chunk_size + wave) % fail_every == 0``, an outage that moves with
    each wave. Calls are deterministic, so a failure repeats on every attempt of the same wave.
    """

    def __init__(self, fail_over_chars: int | None = None, fail_every: int | None = None,
                 wave: int = 1, chunk_size: int = 50, refusal: str | None = None):
        self.fail_over_chars = fail_over_chars
        self.refusal = refusal
        self.fail_every = fail_every
        self.wave = wave
        self.chunk_size = chunk_size

    def __call__(self, texts: Sequence[str], model: str, dim: int, chunk_start: int | None = None):
        if self.fail_over_chars is not None:
            longest = max((len(t) for t in texts), default=0)
            if longest > self.fail_over_chars:
                raise ValueError(self.refusal or f"input of {longest} characters exceeds the model limit of "
                                 f"{self.fail_over_chars}")
        if self.fail_every is not None and chunk_start is not None:
            if (chunk_start // self.chunk_size + self.wave) % self.fail_every == 0:
                raise RuntimeError("Error code: 503 - service unavailable")
        prefixes = _prefixes(model, dim)
        return [stand_in_vector(t, model, dim, prefixes) for t in texts]
