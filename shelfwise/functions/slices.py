"""Column functions that work through an Arrow batch slice by slice.

Spark hands a Python function up to 64 MB at once.  As Python objects, and
with what is made of them, texts take many times that, so only a small part of
them is turned into objects at a time.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable

import pyarrow as pa

#: Bytes of text that are turned into Python objects at a time.
SLICE = 1 << 20


def return_memory() -> None:
    """Gives memory that is no longer used back to the system.

    Spark keeps its Python workers for later jobs, and allocators keep what
    was freed, so idle workers would go on taking what their largest task took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_texts(texts: pa.Array, work: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """``work`` of each text, as an array of ``kind``; equal texts are worked on once."""
    done: list[pa.Array] = []
    held: list[object] = []
    seen: dict[bytes | None, int] = {}
    places, size = [], 0
    for scalar in texts:
        text = scalar.as_py()
        raw = None if text is None else text.encode()
        key = None if raw is None else hashlib.blake2b(raw, digest_size=16).digest()
        if key not in seen:
            seen[key] = len(seen)
            held.append(work(text))
            size += len(raw or b"")
        places.append(seen[key])
        if size > SLICE:
            done.append(pa.array(held, kind))
            held, size = [], 0
    done.append(pa.array(held, kind))
    found = pa.concat_arrays(done)
    if len(seen) < len(places):
        found = found.take(pa.array(places, pa.int64()))
    done, held = [], []
    return_memory()
    return found
