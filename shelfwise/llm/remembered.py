"""What a worker remembers about texts that recur."""

from __future__ import annotations


class Remembered(dict):
    """Token ids of short texts, as bytes, in bounded memory.

    Spark uses its Python workers again for later jobs, so whoever fills this
    in a task empties it at the end.
    """

    #: Bytes that may be taken, those that an entry takes besides its own, and
    #: characters of the longest text worth remembering.
    ROOM, ENTRY, LONGEST = 1 << 25, 150, 64

    taken = 0

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= self.LONGEST:
            if self.taken > self.ROOM:
                self.clear()
            self[text] = ids
            self.taken += self.ENTRY + 4 * len(text) + len(ids)
        return ids

    def clear(self) -> None:
        super().clear()
        self.taken = 0
