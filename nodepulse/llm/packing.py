"""Packing tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations_with_replacement

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nodepulse.llm.arrays import stored
from nodepulse.llm.bpe import SPLIT

END = array("I", [0]).tobytes()  # the id after each document
COMMON = 48  # lengths that combinations of three are built from
SWEEPS = 60
LONG_SPACE = re.compile(r"\s{10000}")
PIECE = ("skip", "length", "sequence", "offset")
TABLE = "length int, first bigint, last bigint, sequence bigint, offset bigint, rest_run boolean"


@cache
def encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Encodes a text as the byte-level ``tokenizer`` (its JSON text) does, without special tokens, into 32-bit ids.

    The same vocabulary as ranks gives the same ids in a third of the time, but not
    where white space runs on without end, so such texts go to the tokenizer itself.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their strings in a text are ordinary text
    # The alphabet writes printable bytes as themselves and the others, in order, as characters from 256 on.
    letters = sorted(ByteLevel.alphabet())
    others = [b for b in range(256) if chr(b) not in letters]
    byte_of = {c: ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in letters}
    vocabulary = model.get_vocab(with_added_tokens=False)
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        wide = LONG_SPACE.search(text)
        return array("I", model.encode(text, add_special_tokens=False).ids if wide else fast.encode_ordinary(text)).tobytes()

    return encode


def tokenised(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """For each document its number of tokens, the checksums of its full windows, and the ids of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step = encoder(tokenizer), 4 * window
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, rows = batch.slice(i, 256), []
                for text in part["text"]:
                    ids = encode(text.as_py()) + END
                    whole = len(ids) // step * step
                    rows.append((len(ids) // 4, [zlib.crc32(ids[k : k + step]) for k in range(0, whole, step)], ids[whole:]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, zip(*rows, strict=True), types)], names=names)

    names, types = ["doc_id", "doc_tokens", "windows", "rest"], [pa.int64(), pa.list_(pa.int64()), pa.binary()]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_tokens bigint, windows array<bigint>, rest binary"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def combinations(counts: dict[int, int], window: int) -> list[tuple[int, ...]]:
    """Two or three lengths that fill a window; those of three hold two of the most common lengths."""
    found = {(a, window - a) for a in counts if window - a in counts and a <= window - a}
    common = sorted(counts, key=lambda n: (-counts[n], n))[:COMMON]
    for a, b in combinations_with_replacement(common, 2):
        if (c := window - a - b) in counts:
            found.add(tuple(sorted((a, b, c))))
    return sorted(found)


def repeats(options: list[tuple[int, ...]], counts: dict[int, int]) -> list[int]:
    """How often to use each combination: non-negative least squares against ``counts``, rounded down.

    One unknown is solved at a time; each occurs in three equations at most.
    """
    left, solution = {n: float(c) for n, c in counts.items()}, [0.0] * len(options)
    weights = [{n: lengths.count(n) for n in lengths} for lengths in options]
    for _ in range(SWEEPS):
        for i, weight in enumerate(weights):
            step = sum(left[n] * w for n, w in weight.items()) / sum(w * w for w in weight.values())
            step = max(step, -solution[i])
            solution[i] += step
            for n, w in weight.items():
                left[n] -= step * w
    free, used = dict(counts), []
    for weight, x in zip(weights, solution, strict=True):
        times = min(int(x + 1e-6), *(free[n] // w for n, w in weight.items()))
        for n, w in weight.items():
            free[n] -= times * w
        used.append(times)
    return used


def plan(counts: dict[int, int], window: int) -> tuple[list[tuple], int]:
    """Where the pieces of each length go, by their number among those of that length, and the sequences used.

    Rows with ``rest_run`` set give the place of the first such piece in a run of all
    pieces left over, which is cut into windows.
    """
    options, rows, sequence, taken = combinations(counts, window), [], 0, dict.fromkeys(counts, 0)
    for lengths, times in zip(options, repeats(options, counts), strict=True):
        offset = 0
        for n in lengths if times else ():
            rows.append((n, taken[n], taken[n] + times, sequence, offset, False))
            taken[n] += times
            offset += n
        sequence += times
    place = sequence * window
    for n in sorted(counts, reverse=True):
        if count := counts[n] - taken[n]:
            rows.append((n, taken[n], counts[n], 0, place, True))
            place += n * count
    return rows, -(-place // window)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024) -> DataFrame:
    """Lay all tokens of ``docs`` into sequences of ``window`` tokens; only the last may need padding.

    ``tokenizer`` is the JSON text of a tokenizer.  A document's tokens are those of its
    text and a closing id 0.  Documents are cut into windows; what is left of each is
    packed by combinations of lengths that fill a window, solved against the histogram
    of lengths, and the remainder end to end with cuts.

    One row for each piece: ``doc_id``, ``start`` and ``length`` in the document,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null
    text counts as empty and is one piece with id 0; repeated rows are packed as often as
    they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = stored(tokenised(docs, tokenizer, window), "tokens")
    size = (F.length("rest") / 4).cast("int")
    counts = {n: c for n, c in tokens.groupBy(size.alias("n")).count().collect() if n}  # a row for each length below a window
    rows, sequences = plan(counts, window)

    whole = tokens.select("doc_id", "doc_tokens", F.posexplode("windows").alias("at", "ids_crc32")).select(
        "doc_id",
        (F.col("at") * F.lit(window).cast("bigint")).alias("start"),
        F.lit(window).cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.monotonically_increasing_id() + sequences).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )

    # Pieces of one length are numbered in buckets of bounded size, however many there are.
    buckets = 64 + sum(counts.values()) // 100_000
    pieces = tokens.select("doc_id", "doc_tokens", "rest", size.alias("length")).where("length > 0")
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "rest"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "bucket").count()
    starts = starts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "rest"))
    pieces = pieces.withColumn("within", within - 1).join(starts, ["length", "bucket"])
    pieces = pieces.withColumn("number", F.col("before") + F.col("within")).drop("bucket", "before", "within")
    table = F.broadcast(spark.createDataFrame(rows, TABLE).withColumnRenamed("length", "n"))
    number = F.col("number")
    placed = pieces.join(table, (F.col("length") == F.col("n")) & (number >= F.col("first")) & (number < F.col("last")))

    nth = number - F.col("first")
    place = F.col("offset") + nth * F.col("length")

    def piece(skip: Column, length: Column, sequence: Column, offset: Column) -> Column:
        return F.struct(*(x.cast("bigint").alias(n) for x, n in zip((skip, length, sequence, offset), PIECE, strict=True)))

    length, at = F.col("length"), F.pmod(place, F.lit(window))
    first = F.least(length, window - at)
    sequence = F.floor(place / window)
    cut = F.array(piece(F.lit(0), first, sequence, at), piece(first, length - first, sequence + 1, F.lit(0)))
    one = F.array(piece(F.lit(0), length, F.col("sequence") + nth, F.col("offset")))
    laid = placed.select("doc_id", "doc_tokens", "rest", length.alias("n"), F.explode(F.when(F.col("rest_run"), cut).otherwise(one)).alias("p"))
    laid = laid.where("p.length > 0").select(
        "doc_id",
        (F.col("doc_tokens") - F.col("n") + F.col("p.skip")).alias("start"),
        F.col("p.length").alias("length"),
        F.crc32(F.expr("substring(rest, int(4 * p.skip + 1), int(4 * p.length))")).alias("ids_crc32"),
        "doc_tokens",
        F.col("p.sequence").alias("sequence_id"),
        F.col("p.offset").alias("offset"),
    )
    return whole.union(laid)
