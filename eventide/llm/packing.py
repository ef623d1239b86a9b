"""Pack tokenised documents into fixed-length training sequences, best fit first.

Documents become pieces of at most one sequence. Pieces are dealt into groups of
bounded size, and each group is packed by best-fit decreasing: the longest piece
first, each into the open sequence it fills most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel

from eventide.llm.tables import in_small_batches

SEQUENCE = 4096
GROUP_BYTES = 32 << 20   # text bytes a group stands for; a group has about as many tokens at most
LONGEST = 64             # characters of a word worth remembering
REMEMBERED = 500_000     # words a worker remembers, some 80 MB, before it starts afresh
ENCODED_AT_ONCE = 1000

#: Latin letters that are one letter in lower case too, and marks that end a word.
LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
MARKS = ".,;:!?"

PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, encoding each distinct word once.

    The vocabulary drops white space, never joins across it, and splits marks from
    letters, so the ids of a text are those of its words in order, and a word's closing mark
    stands by itself. Words of Latin letters need none of its normalisation but lower case.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.letters.normalizer = Sequence([])
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.marks = dict(zip(MARKS, self.encoded(self.tokenizer, list(MARKS))))
        self.known: dict[str, bytes] = {"": b""}

    def encoded(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded in one call."""
        found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.bincount(np.array(found.word_ids, np.intp), minlength=len(words)).cumsum()).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words, by their forms without closing mark and capitals where that is the same."""
        bare = {word: word[:-1] if word[-1] in self.marks and word[-2:-1] in LETTERS else word for word in words}
        plain = {form: form.lower() for form in bare.values() if LETTERS.issuperset(form)}
        ids = {}
        for tokenizer, forms in ((self.letters, {*plain.values()}), (self.tokenizer, {*bare.values()} - plain.keys())):
            for some in batched(forms, ENCODED_AT_ONCE):
                ids.update(zip(some, self.encoded(tokenizer, list(some))))
        return {word: ids[plain.get(form, form)] + (self.marks[word[-1]] if form != word else b"")
                for word, form in bare.items()}

    def of_text(self, text: str | None) -> bytes:
        found = (text or "").replace("\n", " ").split(" ")
        new = set(found).difference(self.known)
        if not new:
            return b"".join(map(self.known.__getitem__, found))
        if len(self.known) > REMEMBERED:
            new, self.known = set(found) - {""}, {"": b""}
        own = self.learn(new)
        self.known.update((word, ids) for word, ids in own.items() if len(word) <= LONGEST)
        return b"".join([own[word] if word in own else self.known[word] for word in found])


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> WordEncoder:
    """The worker's encoder, kept with its words from one task to the next."""
    return WordEncoder(tokenizer)


class OpenSequences:
    """A segment tree over remaining capacities that finds the tightest sequence with enough room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)     # open sequences below each tree node
        self.at: dict[int, list[int]] = {}      # their numbers by remaining capacity

    def add(self, room: int, number: int) -> None:
        self.at.setdefault(room, []).append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, number)`` of the tightest open sequence with room for ``length``."""
        node = self.leaves + length
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, packed in decreasing order of length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room_left, started = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = room_left.take(length)
        if found is None:
            found, started = (capacity, started), started + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            room_left.add(room - length, number)
    return sequence, offset


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE,
           with_ids: bool = False) -> DataFrame:
    """The tokenised documents, each closed by ``end_id``, cut only where longer than ``capacity``.
    Ids travel as text, because pandas would round large ones beside a null.
    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit numbers in ``ids``."""
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    closing = np.array([end_id], "<u4").tobytes()
    columns = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(shipped.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.of_text(text) + closing
                for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((doc_id, number, start // 4, len(own) // 4, zlib.crc32(own)) + (own,) * with_ids)
            yield pd.DataFrame(rows, columns=columns)

    return in_small_batches(docs).select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = SEQUENCE,
         with_ids: bool = False) -> DataFrame:
    """Place every piece of every document: its columns, ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0. A null text is an empty
    document, which still has its end token. Repeated rows are packed as often
    as they occur; a row without an id keeps a null id.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long") + 4)).first()[0] or 0
    groups = int(-(-size // GROUP_BYTES)) or 1
    cut = pieces(docs, tokenizer_path, end_id, capacity, with_ids)
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))  # equal rows are dealt out too
    grouped = cut.withColumn("pack_group", group)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        encoder_of.cache_clear()  # all texts are encoded by now, and the group needs the memory
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, rows["offset"] = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows.pop("pack_group") * (1 << 32) + sequence
        return rows

    schema = PIECES + ", ids binary" * with_ids + ", offset long, sequence_id long"
    placed = grouped.groupBy("pack_group").applyInPandas(place, schema)
    return placed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
