"""Encoding and decoding with a merge-type sentencepiece vocabulary.

A text starts as single characters.  An agenda holds every adjacent pair of
symbols that together form a piece, best score first and leftmost among
equals; taking a pair off the agenda joins it and puts the pairs with its new
neighbours on.  Short words go through their agendas side by side: in each step
every word joins the pair that comes first on its own.  Words recur, so each one
is worked out once and remembered, and every word new to an Arrow batch is checked
against the sentencepiece library before the batch leaves the task.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.remembered import Remembered
from shelfwise.llm.repeats import text_batches
from shelfwise.session import share_package
from shelfwise.sources.tables import read_table

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Runs of spaces with the letters, or with the other characters, after them.
LETTERS_APART = r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +"
WHOLE_WORDS = r" +[^ ]*|[^ ]+"
#: Words whose ids are looked up together, and those that are checked as one text.
TOGETHER, CHECKED = 1 << 17, 1 << 10
#: The place of a pair that forms no piece.
NEVER = np.iinfo(np.int64).max


class MergeCodec(Remembered):
    """Maps a word to the ids of its pieces, as little-endian 32-bit integers."""

    #: Enough for the different words of about 30 MB of text.
    ROOM = 1 << 27

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.pieces = {
            library.id_to_piece(i): (-library.get_score(i), i)
            for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        }
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fresh: list[tuple[str, bytes]] = []
        letter = re.compile(r"[^\W\d_]").fullmatch
        mixes = any(bool(letter(a)) != bool(letter(b)) for p in self.pieces for a, b in zip(p.lstrip(SPACE), p.lstrip(SPACE)[1:]))
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        if inner or any("\n" in p for p in self.pieces):
            raise ValueError("pieces that span words or lines are not supported")
        self.words = re.compile(WHOLE_WORDS if mixes else LETTERS_APART).findall
        # The same for arrays: ids of single characters, and which two ids form a third.
        self.letters = np.full(sys.maxunicode + 1, -1, np.int64)
        for piece, (_, i) in self.pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        pairs = sorted(
            (self.pieces[piece[:cut]][1] * len(ids) + self.pieces[piece[cut:]][1], i) for piece, (_, i) in self.pieces.items()
            for cut in range(1, len(piece)) if piece[:cut] in self.pieces and piece[cut:] in self.pieces)
        self.pairs, self.formed = np.array([*pairs, (NEVER, 0)], np.int64).T.copy()
        self.order = np.unique([-library.get_score(i) for i in ids], return_inverse=True)[1].astype(np.int64)

    def merge(self, text: str) -> list[int]:
        """The ids of one word, by the agenda of adjacent pairs."""
        find, end = self.pieces.get, len(text)
        symbols: list[str] = list(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(found[0], i, i + 1, pair) for i in range(end - 1) if (found := find(pair := text[i : i + 2]))]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has been joined to something else since
            symbols[left], symbols[right] = pair, ""
            follower = after[left] = after[right]
            after[right] = -1
            if follower < end:
                before[follower] = left
                if found := find(wider := pair + symbols[follower]):
                    heappush(agenda, (found[0], left, follower, wider))
            if (leader := before[left]) >= 0 and (found := find(wider := symbols[leader] + pair)):
                heappush(agenda, (found[0], leader, left, wider))
        out: list[int] = []
        for symbol in filter(None, symbols):
            out += [found[1]] if (found := find(symbol)) else [self.bytes[b] for b in symbol.encode()]
        return out

    def merge_short(self, words: list[str]) -> list[bytes]:
        """The ids of many short words, as bytes, by one step of every agenda at a time."""
        symbols = self.letters[np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        # Characters that are no pieces become bytes, which only the agenda of one word can do.
        apart = np.zeros(len(words), bool)
        apart[word[symbols < 0]] = True
        symbols, word = symbols[~apart[word]], word[~apart[word]]
        place, of = np.arange(len(symbols)), word
        formed, turn = np.zeros(len(symbols), np.int64), np.full(len(symbols), NEVER)

        def pair_up(left: np.ndarray) -> None:
            """Looks up what the symbols at ``left`` form with those after them."""
            turn[left] = NEVER
            left = left[left + 1 < len(symbols)]
            left = left[word[left] == word[left + 1]]
            key = symbols[left] * len(self.order) + symbols[left + 1]
            found = np.searchsorted(self.pairs, key)
            left, found = left[self.pairs[found] == key], found[self.pairs[found] == key]
            formed[left] = self.formed[found]
            turn[left] = self.order[formed[left]]

        pair_up(place)
        done = [(place[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            first = np.minimum.reduceat(np.where(turn < NEVER, (turn << 32) + np.arange(len(turn)), NEVER), starts)
            left = first[first < NEVER] & 0xFFFFFFFF
            symbols[left] = formed[left]
            open_ = np.repeat(first < NEVER, sizes)
            done.append((place[~open_], symbols[~open_]))
            open_[left + 1] = False
            left = (np.cumsum(open_) - 1)[left]
            symbols, word, place, formed, turn = (x[open_] for x in (symbols, word, place, formed, turn))
            pair_up(np.concatenate([left, left[left > 0] - 1]))
        place, symbols = map(np.concatenate, zip(*done, strict=True))
        order = np.argsort(place)
        ends = 4 * np.cumsum(np.bincount(of[place], minlength=len(words)))
        ids = symbols[order].astype("<u4").tobytes()
        out = [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.flatnonzero(apart).tolist():
            out[i] = np.array(self.merge(words[i].replace(" ", SPACE)), "<u4").tobytes()
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Remembers the short ones of ``words``."""
        if self.taken > self.ROOM:
            self.clear()
        new = [w for w in set(words) if w not in self and len(w) <= self.LONGEST]
        if new:
            found = list(zip(new, self.merge_short(new), strict=True))
            self.update(found)
            self.fresh += found
            self.taken += sum(self.ENTRY + 4 * len(w) + len(ids) for w, ids in found)

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merge(word.replace(" ", SPACE)), dtype="<u4").tobytes()
        self.fresh.append((word, ids))
        return self.keep(word, ids)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of whole texts, with begin and end ids around them."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        out: list[list[bytes]] = []
        held: list[tuple[list[bytes], list[str]]] = []

        def look_up() -> None:
            self.learn(chain.from_iterable(words for _, words in held))
            for ids, words in held:
                ids.append(b"".join(map(self.__getitem__, words)))
            held.clear()

        count = 0
        for text in texts:
            out.append([begin])
            words = self.words(" " + text.replace(SPACE, " ")) if text else []
            for at in range(0, len(words), TOGETHER):
                held.append((out[-1], words[at : at + TOGETHER]))
                count += len(held[-1][1])
                if count >= TOGETHER:
                    look_up()
                    count = 0
        look_up()
        return [b"".join([*ids, end]) for ids in out]

    def check(self) -> None:
        """Compares the words seen since the last check with the library's own ids."""
        # A line end is never merged, so what follows it is encoded as inside a text.
        *before, line_end = (np.array([i], "<u4").tobytes() for i in self.library.encode("\n"))
        for at in range(0, len(self.fresh), CHECKED):
            words, own = zip(*self.fresh[at : at + CHECKED], strict=True)
            ids = self.library.encode("\n" + "\n".join(words))
            if b"".join([*before, line_end, line_end.join(own)]) != np.array(ids, "<u4").tobytes():
                raise ValueError(f"the sentencepiece library encodes words from {words[0][:80]!r} to {words[-1][:80]!r} differently")
        self.fresh.clear()


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> MergeCodec:
    return MergeCodec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, decoded) for each row of (doc_id, text): its ids as
    little-endian 32-bit integers, and the text that they decode to.

    A null text counts as empty and has the begin and end ids alone.
    """
    share_package(docs.sparkSession)
    model_on_workers = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model_on_workers.value)
        for batch in text_batches(batches):
            ids = codec.encode(text or "" for text in batch.column("text").to_pylist())
            codec.check()
            decoded = [codec.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                  names=["doc_id", "ids", "decoded"])
        codec.clear()

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def document_piece_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizers`` is the folder that holds the vocabulary, by default the one
    that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = encode_documents(read_table(spark, root, "documents"), file.read())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
