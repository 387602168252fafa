"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored
from nodepulse.llm.components import connected_components
from nodepulse.llm.joins import join_by_key

WORDS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The bits set in more than half of the hashes of the text's word shingles."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    width = min(width, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for i in range(0, n, WORDS_AT_ONCE):
        part = words[i : i + WORDS_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(digest, shingles), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (the 64 bits as a long), one row for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes(), width) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def bit_counts(column: str, segments: int) -> list[Column]:
    """The number of set bits in each of ``segments`` equal parts of a 64-bit number."""
    width = 64 // segments
    part = [F.shiftrightunsigned(column, width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(segments)]
    return [F.bit_count(x).cast("bigint") for x in part]


def near_pairs(prints: DataFrame, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in up to ``max_bits`` bits.

    A fingerprint's bit counts by segment are a point whose Manhattan distance to
    another's is at most the number of bits that differ.  Each point is written to the
    grid cells up to half of ``max_bits`` steps away; two points within ``max_bits``
    steps then share a cell, and the pairs of a cell are verified on the full bits.
    """
    if max_bits > 2 or segments not in (1, 2, 4, 8, 16):
        raise ValueError("cells are laid out for up to 2 bits and 1, 2, 4, 8 or 16 segments")
    radix = 64 // segments + 3  # counts from one below zero to one above the most
    powers = [radix**i for i in range(segments)]
    centre = sum(((c + 1) * F.lit(p) for c, p in zip(bit_counts("fingerprint", segments), powers, strict=True)), F.lit(0).cast("bigint"))
    steps = F.array(F.lit(0).cast("bigint"), *[F.lit(s * p).cast("bigint") for p in powers for s in (1, -1)])
    cells = prints.select("fingerprint", centre.alias("centre"), F.explode(steps).alias("step"))
    cells = cells.select("fingerprint", (F.col("centre") + F.col("step")).alias("cell"))
    # Spark takes the size of the fingerprints for that of the cells, which have 33 rows for each, and would broadcast them.
    left = cells.select("cell", F.col("fingerprint").alias("a")).hint("merge")
    right = cells.select("cell", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, "cell").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (hex text) and ``component_id``, one row for each document.

    Documents are linked if their fingerprints differ in up to ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Documents with an
    equal fingerprint are one node, so a group of copies of any size costs one row.
    A null text counts as empty, a text without words has fingerprint zero, and one
    with fewer words than ``width`` is one shingle.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct, "fingerprints")
    parts = connected_components(near_pairs(distinct, max_bits, segments))
    parts = stored(parts.withColumnRenamed("node", "fingerprint"), "components")
    linked = distinct.join(parts, "fingerprint")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "root").select("fingerprint", "lowest")
    group = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("component_id"), "copies"
    )
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    rows = join_by_key(prints, stored(group, "groups"), "fingerprint", "copies")
    return rows.select("doc_id", shown.alias("fingerprint"), "component_id")
