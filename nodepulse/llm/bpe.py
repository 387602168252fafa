"""Byte-pair encoding and decoding of documents with a given vocabulary of ranks."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(SPLIT).findall
WIDE = re.compile(r"\s | \s").search


class PerfectHash:
    """The place of each of n byte strings in a table of exactly n, by two hashes and no search.

    Strings are grouped by their first hash.  A group's entry in ``seeds`` is either the
    seed that spreads it over places of its own or, for a single string, its place as
    ``-place - 1``.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        groups: list[list[bytes]] = [[] for _ in keys]
        for key in keys:
            groups[xxhash.xxh64_intdigest(key) % n].append(key)
        self.seeds, self.keys = [0] * n, [None] * n
        free = iter(())
        for i in sorted(range(n), key=lambda i: -len(groups[i])):
            group = groups[i]
            if len(group) > 1:
                seed = 1
                while len(places := {xxhash.xxh64_intdigest(k, seed) % n for k in group}) < len(group) or any(
                    self.keys[p] is not None for p in places
                ):
                    seed += 1
                self.seeds[i] = seed
                for key in group:
                    self.keys[xxhash.xxh64_intdigest(key, seed) % n] = key
            elif group:
                place = next(free, None)
                if place is None:  # all larger groups are placed by now
                    free = iter([p for p in range(n) if self.keys[p] is None])
                    place = next(free)
                self.seeds[i], self.keys[place] = -place - 1, group[0]

    def place(self, key: bytes) -> int:
        """The key's place, -1 for a string that isn't in the table."""
        seed = self.seeds[xxhash.xxh64_intdigest(key) % len(self.keys)]
        place = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % len(self.keys)
        return place if self.keys[place] == key else -1


class Codec:
    """Encodes and decodes texts; ``ranks`` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.table = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.table.keys]
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for key, rank in ranks.items():
            self.tokens[rank] = key
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # By token: the tokens that may follow it and what the two are joined to. The last
        # entry, -1, stands for a part that has become one with the part before it.
        self.joined: list[dict[int, int]] = [{} for _ in range(self.size + 1)]
        for key, rank in ranks.items():
            for i in range(1, len(key)):
                if key[:i] in ranks and key[i:] in ranks:
                    self.joined[ranks[key[:i]]][ranks[key[i:]]] = rank
        self.start()

    def start(self) -> None:
        self.words = Encodings(self.encode_word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "words"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.start()

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts, lowest id first and leftmost first among equals, until no two can be joined.

        The heap holds an id and a position in one number; a position's entry is out of
        date once the part there or its neighbour has changed.
        """
        parts, joined, end = [self.bytes[b] for b in piece], self.joined, len(piece)
        bits = end.bit_length()
        low = (1 << bits) - 1
        heap = [joined[a][b] << bits | i for i, (a, b) in enumerate(pairwise(parts)) if b in joined[a]]
        heapify(heap)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        parts.append(-1)  # follows the last part, precedes the first, and can't be joined
        while heap:
            r = heappop(heap)
            i = r & low
            r >>= bits
            j = after[i]
            ups = joined[parts[i]]
            if parts[j] not in ups or ups[parts[j]] != r:
                continue
            parts[i], parts[j] = r, -1
            after[i] = k = after[j]
            before[k], h = i, before[i]
            ups = joined[r]
            if parts[k] in ups:
                heappush(heap, ups[parts[k]] << bits | i)
            ups = joined[parts[h]]
            if r in ups:
                heappush(heap, ups[r] << bits | h)
        return [part for part in parts if part >= 0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        pieces = PIECES(word)
        if len(pieces) > 1:
            return tuple(chain.from_iterable(map(self.words.__getitem__, pieces)))
        data = word.encode()
        place = self.table.place(data)
        return (self.ids[place],) if place >= 0 else tuple(self.merge(data))

    def encode(self, text: str) -> list[int]:
        """The text's token ids."""
        return list(chain.from_iterable(map(self.words.__getitem__, split_words(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Encodings(dict):
    """The encodings of the strings met so far, made when first asked for; all are dropped once ``limit`` are held."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]], limit: int = 800_000):
        self.encode, self.limit = encode, limit

    def __missing__(self, text: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = self[text] = self.encode(text)
        return found


def split_words(text: str) -> list[str]:
    """The text in parts that can be encoded separately and repeat often.

    A text may be cut before each blank that stands alone between other characters,
    because every piece that the split pattern finds ends there.  Where white space
    runs on, the pattern itself cuts the text.
    """
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text and not WIDE(text) else PIECES(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def coded(docs: DataFrame, ranks: dict[bytes, int], fields: dict[str, str], row: Callable[[Codec, str], tuple]) -> DataFrame:
    """Columns ``doc_id`` and ``fields``, made by ``row`` from a document's text."""
    arrow = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    names, types = ["doc_id", *fields], [arrow[kind] for kind in fields.values()]
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                columns = zip(*(row(shared.value, text.as_py()) for text in part["text"]), strict=True)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns, types)], names=names)

    schema = {"doc_id": docs.schema["doc_id"].dataType.simpleString()} | fields
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Columns ``doc_id`` and ``ids``, the token ids of the whole text (none for a null or empty one)."""
    return coded(docs, ranks, {"ids": "array<int>"}, lambda codec, text: (codec.encode(text),))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both for comparison with other tokenizers.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by blanks)
    and ``decoded_sha256`` (of the decoded bytes).  One row for each document; a null text
    counts as empty, and other columns are ignored.
    """

    decimal = [b"%d" % i for i in range(max(ranks.values()) + 1)]

    def digests(codec: Codec, text: str) -> tuple[int, str, str]:
        ids = codec.encode(text)
        shown = b" ".join(map(decimal.__getitem__, ids))
        return len(ids), hashlib.sha256(shown).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return coded(docs, ranks, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, digests)
