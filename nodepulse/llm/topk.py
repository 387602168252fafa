"""Exact search for the vectors with the highest inner product, with candidates ruled out by pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nodepulse.llm.arrays import stored

PIVOTS = 32
BLOCK = 32_768  # vectors, and queries, that one task holds at most, about
RESULT = "query_id {0}, vec_id {0}, score bigint"


def distances(inner: np.ndarray, square: np.ndarray, pivot_square: np.ndarray, lift: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Distances to the pivots, with a coordinate ``lift`` added that gives all vectors one length."""
    gap = square[:, None] + pivot_square - 2 * inner + (lift[:, None] - pivot_lift) ** 2
    return np.sqrt(np.maximum(gap, 0))


def rows_of(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def one_of(n: int, salt: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")


def each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def best(query: np.ndarray, order: np.ndarray, most: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own, k: int) -> tuple:
    """The k best candidates: evaluated in the order of their bounds until none that is left can enter."""
    found, scores, at, step = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0, 64
    while at < len(order) and (len(found) < k or most[order[at]] >= scores[-1]):
        some = order[at : at + step]
        some = some[ids[some] != own]
        found, scores = np.append(found, some), np.append(scores, vectors[some] @ query)
        first = np.lexsort((ids[found], -scores))[:k]
        found, scores, at, step = found[first], scores[first], at + step, 2 * step
    return found, scores


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components x count as
    floor(``scale`` * x).  Every vector keeps its distances to a few pivots; the
    triangle inequality then bounds its distance to a query from below, and so their
    inner product from above.  Queries meet all vectors in blocks.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are
    ranked by ``vec_id``.  Vectors that are null or hold a null or non-finite component
    take no part, shorter ones count as ending in zeros, and a query with fewer than
    ``k`` others gets all.  Other columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    wide = F.col("embedding").cast("array<double>")
    sound = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", F.coalesce(queries, F.lit(False)).alias("query"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v")
    )
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, asked, width, longest = whole.agg(
        F.count("*"), F.count_if("query"), F.max(F.size("v")), F.max(square)
    ).first()
    if not count:
        return spark.createDataFrame([], RESULT.format(kind)).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").collect()
    pivots = np.zeros((len(chosen), width))
    for row, (v,) in zip(pivots, chosen, strict=True):
        row[: len(v)] = v
    pivot_square = (pivots**2).sum(axis=1)
    pivot_lift = np.sqrt(np.maximum(longest - pivot_square, 0))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.zeros((batch.num_rows, width), dtype=np.int64)
            for row, x in zip(v, batch["v"], strict=True):
                values = x.values.to_numpy()
                row[: len(values)] = values
            square, inner = (v.astype(float) ** 2).sum(axis=1), v @ pivots.T
            lift = np.sqrt(np.maximum(longest - square, 0))
            there = distances(inner, square, pivot_square, lift, pivot_lift)
            here = distances(inner, square, pivot_square, np.zeros(len(v)), pivot_lift)  # as a query
            columns = [[x.tobytes() for x in table] for table in (v, there, here)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["query"], *(pa.array(x, pa.binary()) for x in columns)],
                names=["vec_id", "query", "v", "there", "here"],
            )

    indexed = stored(whole.mapInArrow(index, f"vec_id {kind}, query boolean, v binary, there binary, here binary"), "index")

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(asked):
            v, there, ids = rows_of(candidates["v"], np.int64), rows_of(candidates["there"], float).T.copy(), candidates["vec_id"].to_numpy()
            for own, query, here in zip(asked["vec_id"], rows_of(asked["v"], np.int64), rows_of(asked["here"], float), strict=True):
                least = np.zeros(len(ids))
                for row, distance in zip(there, here, strict=True):
                    np.maximum(least, np.abs(row - distance), out=least)
                reach = float((query.astype(float) ** 2).sum()) + longest
                most = (reach * (1 + 1e-9) - least**2) / 2 + 1  # with room for rounding
                found, scores = best(query, np.argsort(least), most, v, ids, own, k)
                out["query_id"] += [own] * len(found)
                out["vec_id"] += ids[found].tolist()
                out["score"] += scores.tolist()
        return pd.DataFrame(out)

    parts = max(spark.sparkContext.defaultParallelism, -(-count // BLOCK))
    rounds = -(-asked // BLOCK) or 1
    candidates = indexed.select("vec_id", "v", "there", one_of(parts, 1).alias("part"), each_of(rounds).alias("round"))
    asked = indexed.where("query").select("vec_id", "v", "here", each_of(parts).alias("part"), one_of(rounds, 2).alias("round"))
    near = candidates.groupBy("part", "round").cogroup(asked.groupBy("part", "round")).applyInPandas(search, RESULT.format(kind))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
