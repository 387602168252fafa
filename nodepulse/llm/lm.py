"""Language-model scores of documents from the word and word-pair counts of the corpus.

Counts of pairs and of rare words are quantised on a logarithmic scale and kept in a Bloom
filter: a key is entered once for each level that its count reaches, and probing level after
level until one is missing gives the count back.  Each worker reads the filter part by part from
the shared folder, so neither it nor the driver ever holds all of a large one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse import config
from nodepulse.llm.arrays import Tally, mix, stored, summed, text_bytes, text_slices, words

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text; no word has this hash but by chance
HELD = 1 << 20  # words whose exact counts every worker holds
PART = 1 << 20  # tokens counted in one part of the filter
BITS, HASHES = 12, 6  # for each key and level; finds 4 in 1000 keys that were not entered
STEPS = 2  # levels for each doubling of a count
KEPT = 0.9  # of a pair's counted probability; the rest falls to single words
SLICE = 4 << 20  # bytes of text scored at once
CACHED = 128 << 20  # bytes of filter that a task keeps between slices
AT_ONCE = 4 << 20  # tokens looked up in one reading of a larger filter; they take about 100 MB of each task

BIT = np.array([128 >> i for i in range(8)], dtype=np.uint8)  # by its place in a byte


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each text, and each text's number of tokens."""
    hashes, _, _, sizes = words(*text_bytes(batch["text"]))
    return np.insert(hashes, np.cumsum(sizes), END), sizes + 1


def pairs(seen: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it; a text's first token follows an end."""
    return mix(mix(np.concatenate([[END], seen[:-1]])) + seen)


def counted(texts: DataFrame, keys) -> DataFrame:
    """The number ``n`` of each key in the texts, in parts that are still to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield from tally.add(keys(tokens(part)[0]))
        yield from tally.rest()

    return texts.mapInArrow(count, "key bigint, n bigint")


def level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0xD1342543DE82EF95 % 2**64))


def places(hashes: np.ndarray, i: int, size: int) -> np.ndarray:
    """The ``i``-th bit of each hash in a filter of ``size`` bits: the upper half scaled, after steps by the lower half."""
    upper = (hashes + np.uint64(i) * ((hashes << np.uint64(32)) | np.uint64(1))) >> np.uint64(32)
    return (upper * np.uint64(size)) >> np.uint64(32)


def filter_of(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A Bloom filter of the quantised ``counts``."""
    levels = np.rint(STEPS * np.log2(counts)).astype(np.int64)
    size = 8 * math.ceil(BITS * (len(keys) + levels.sum() + 1) / 8)
    bits = np.zeros(size, dtype=bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        some = level_hash(keys[levels >= level], level)
        for i in range(HASHES):
            bits[places(some, i, size)] = True
    return np.packbits(bits).tobytes()


def probe(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The quantised count of each key, 0 for keys that were not entered."""
    found, left, level = np.zeros(len(keys)), np.arange(len(keys)), 0
    while len(left):
        hashes = level_hash(keys[left], level)
        for i in range(HASHES):
            at = places(hashes, i, 8 * len(bits))
            there = np.flatnonzero(bits[(at >> np.uint64(3)).view(np.int64)] & BIT[(at & np.uint64(7)).view(np.int64)])
            if len(there) < len(left):
                left, hashes = left[there], hashes[there]
        found[left] = 2.0 ** (level / STEPS)
        level += 1
    return found


def part_of(parts: int) -> Column:
    """The part of the filter that a key is in, by its highest bits; ``parts`` is a power of two."""
    return F.shiftrightunsigned("key", 65 - parts.bit_length()) if parts > 1 else F.lit(0).cast("bigint")


def build_filter(counts: DataFrame, parts: int) -> DataFrame:
    """The filter of all keys in ``counts``, a row for each part."""

    def build(group: pa.Table) -> pa.Table:
        keys, n = summed(group["key"].to_numpy().view(np.uint64), group["n"].to_numpy())
        return pa.table({"part": [group["part"][0].as_py()], "bits": [filter_of(keys, n)]})

    built = counts.withColumn("part", part_of(parts)).groupBy("part").applyInArrow(build, "part bigint, bits binary")
    path = config.fresh_dir(counts.sparkSession, "filter")
    built.write.option("maxRecordsPerFile", 1).parquet(path)  # so that a worker reads one part at a time
    return counts.sparkSession.read.schema(built.schema).parquet(path)


def read_filter(files: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    for name in files:
        system, path = FileSystem.from_uri(name)
        with system.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                for part, bits in zip(batch["part"].to_pylist(), batch["bits"].to_pylist(), strict=True):
                    yield part, np.frombuffer(bits, dtype=np.uint8)


def sorted_once(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; ``keys`` itself is sorted."""
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def each_once(slices: Iterator[np.ndarray]) -> np.ndarray:
    """The keys of all slices in order, each once; a slice is reduced before the next is made."""
    return sorted_once(np.concatenate([sorted_once(keys) for keys in slices]))


def look_up(once: np.ndarray, filters, parts: int) -> np.ndarray:
    """The quantised counts of distinct keys in order, each probed in its part of the filter."""
    bounds = np.searchsorted(once, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)) if parts > 1 else []
    bounds, found = np.concatenate([[0], bounds, [len(once)]]).astype(np.int64), np.zeros(len(once))
    for part, bits in filters:
        mine = slice(bounds[part], bounds[part + 1])
        found[mine] = probe(bits, once[mine])
    return found


def picked(keys: np.ndarray, once: np.ndarray, found: np.ndarray) -> np.ndarray:
    """What was ``found`` for each of ``keys``, all of which are in ``once``."""
    some, which = np.unique(keys, return_inverse=True)  # in order they are found many times faster
    return found[np.searchsorted(once, some)][which]


def gathered(slices: Iterator[tuple], least: int) -> Iterator[list[tuple]]:
    """Runs of (rows, tokens, sizes) with at least ``least`` tokens each; the last may have fewer."""
    run, n = [], 0
    for one in slices:
        run.append(one)
        n += len(one[1])
        if n >= least:
            yield run
            run, n = [], 0
    if run:
        yield run


def language_model_scores(docs: DataFrame, train: Column) -> DataFrame:
    """Score every ``text`` of ``docs`` with a model learned from the rows where ``train`` holds.

    Tokens are the lower-cased words and one end for each text.  Columns: ``doc_id``,
    ``held_out`` (not learned from), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words, from exact counts) and
    ``score`` (by pairs of words, with what pairs leave open filled from single words).

    All words and pairs of the training texts count.  A null text is empty and has its end
    only; with no training rows every token is unseen.  Each row has its own result, also if ids
    repeat.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("train").select("text")
    vocabulary = stored(counted(texts, lambda seen: seen).groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    least = 1  # the words in at least so many places are held exactly
    while distinct > HELD and vocabulary.where(F.col("n") >= least).count() > HELD:
        least *= 2
    held = (F.col("n") >= least) | (F.col("key") == int(END))
    frequent, rare = vocabulary.where(held).toArrow(), vocabulary.where(~held)
    parts = 1 << max(0, (total // PART).bit_length())
    files = build_filter(counted(texts, pairs).unionByName(rare), parts)
    size = files.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    files = files.inputFiles()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], frequent["n"].to_numpy()[order]))

    def single(n):
        return (n + 0.5) / (total + 0.5 * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        held = list(read_filter(files)) if size <= CACHED else None

        def exactly(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Which tokens have exact counts, and where."""
            at = np.minimum(np.searchsorted(known, seen), max(len(known) - 1, 0))
            return known[at] == seen if len(known) else np.zeros(len(seen), dtype=bool), at

        slices = ((part.drop_columns("text"), *tokens(part)) for batch in batches for part in text_slices(batch, "text", SLICE))
        for group in gathered(slices, 0 if held else AT_ONCE):
            unsure = [np.flatnonzero(~exactly(seen)[0]) if least > 1 else np.zeros(0, dtype=np.int64) for _, seen, _ in group]
            once = each_once(np.append(pairs(seen), seen[others]) for (_, seen, _), others in zip(group, unsure, strict=True))
            found = look_up(once, held or read_filter(files), parts)
            for (part, seen, sizes), others in zip(group, unsure, strict=True):
                text, n = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(seen))
                exact, at = exactly(seen)
                n[exact] = counts[at[exact]]
                both, n[others] = picked(pairs(seen), once, found), picked(seen[others], once, found)
                before = np.concatenate([[counts[np.searchsorted(known, END)] if total else 0], n[:-1]])
                share = np.minimum(both / np.maximum(before, 1), 1)
                full = np.where(before > 0, KEPT * share + (1 - KEPT) * single(n), single(n))
                sure = np.ones(len(seen), dtype=bool)
                sure[others] = False
                ends = np.searchsorted(others, np.concatenate([[0], np.cumsum(sizes)]))
                columns = {
                    "doc_id": part["doc_id"],
                    "held_out": part["held_out"],
                    "row": part["row"],
                    "n_tokens": sizes.astype(np.int64),
                    "n_known": np.bincount(text, sure & (n > 0), len(sizes)).astype(np.int64),
                    "base": np.bincount(text, np.where(sure, np.log10(single(n)), 0), len(sizes)),
                    "score": np.bincount(text, np.log10(full), len(sizes)),
                    "others": pa.LargeListArray.from_arrays(ends, seen[others].view(np.int64)).cast(pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    # Words that are not held have their exact counts joined for the score by single words.
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, row bigint, n_tokens bigint, n_known bigint, base double, score double, others array<bigint>"
    numbered = rows.select("doc_id", (~F.col("train")).alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
    scored = stored(numbered.mapInArrow(run, schema), "scored")
    result = scored.drop("others")
    if least > 1:
        left = scored.select("row", F.explode("others").alias("key")).join(rare, "key", "left")
        n = F.coalesce("n", F.lit(0))
        left = left.groupBy("row").agg(F.sum(F.log10(single(n))).alias("more"), F.count("n").alias("more_known"))
        result = result.join(left, "row", "left")
        result = result.withColumns(
            {"base": F.col("base") + F.coalesce("more", F.lit(0.0)), "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0))}
        )
    names = ("doc_id", "held_out", "n_tokens", "n_known")
    return result.select(*names, F.lit(total).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")
