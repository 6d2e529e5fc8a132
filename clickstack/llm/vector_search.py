"""Exact top-k search by inner product in three phases with one threshold.

Vectors are cut into slices, and an inner product is the sum of its slices'
partial products.  If a total reaches t, at least one of its m partial products
reaches t / m.  So:

1. every block of every slice lists the k largest partial products of each query;
   the exact totals of those few vectors give a safe cutoff t for the k-th place;
2. with the cutoff, every block lists all partial products of t / m or more;
3. the exact totals of all vectors listed are resolved, and the k best stay.

No vector outside the second lists can reach the cutoff, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstack.llm.staging import staged


def scaled(vector: str, scale: float) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda s, x: s + x)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, slices: int = 2, block: int = 4096
) -> DataFrame:
    """The k vectors with the largest inner product for each query, without the query itself.

    Takes ``vec_id`` (unique) and ``embedding``.  Returns query_id, rank (from 1), vec_id
    and score; equal scores go to the smaller vec_id.  Vectors that are null or hold null
    or non-finite components take no part, and only vectors of equal length are compared.
    Of equal vectors only the k + 1 smallest ids can matter, so only those are searched.
    Queries and vectors meet in blocks of about ``block`` rows.
    """
    usable = vectors.select("vec_id", scaled("embedding", scale).alias("v")).where("v is not null and size(v) > 0")
    rows = staged(usable, "vectors")
    same = Window.partitionBy("v").orderBy("vec_id")
    held = staged(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "held-vectors")
    queries = staged(rows.where(is_query), "queries")
    first = _listed(queries.withColumn("cutoff", F.lit(None).cast("long")), held, k, slices, block)
    bound = _best(_totals(first, queries, held), k).where(F.col("rank") == k)
    cut = queries.join(bound.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")), "vec_id", "left")
    second = _listed(staged(cut, "cutoffs").fillna(-(2**62), "cutoff"), held, k, slices, block)
    return _best(_totals(second, queries, held), k)


def _listed(queries: DataFrame, held: DataFrame, k: int, slices: int, block: int) -> DataFrame:
    """(query_id, vec_id) pairs that stand out in a slice: the k largest, or with a cutoff all that reach their share of it."""
    query_blocks = max(1, -(-queries.count() // block))
    vector_blocks = max(1, -(-held.count() // block))
    width = F.ceil(F.size("v") / slices).cast("int")

    def cut(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Slices of the rows, in their own block and once for every block of the other side."""
        return (
            df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .withColumn("dims", F.size("v"))
            .withColumn("v", F.slice("v", F.col("part") * width + 1, width))
        )

    def stand_out(left, right):
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": []}, dtype="int64")
        a, b = np.stack(left["v"].to_list()), np.stack(right["v"].to_list())
        exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53
        partial = a.astype(float) @ b.astype(float).T if exact else a.astype(object) @ b.astype(object).T
        queries, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if left["cutoff"].isna().all():
            most = min(k + 1, len(others))
            found = np.argpartition(-partial.astype(float), most - 1, axis=1)[:, :most]
            i, j = np.repeat(np.arange(len(queries)), most), found.ravel()
        else:
            least = np.floor(left["cutoff"].to_numpy(dtype=float) / slices)
            i, j = np.nonzero(partial >= least[:, None])
        pairs = pd.DataFrame({"query_id": queries[i], "vec_id": others[j]})
        return pairs[pairs["query_id"] != pairs["vec_id"]]

    key = ["q", "c", "part", "dims"]
    left = cut(queries, "q", query_blocks, "c", vector_blocks).groupBy(*key)
    right = cut(held, "c", vector_blocks, "q", query_blocks).groupBy(*key)
    return left.cogroup(right).applyInPandas(stand_out, "query_id long, vec_id long").distinct()


def _totals(pairs: DataFrame, queries: DataFrame, held: DataFrame) -> DataFrame:
    """Exact inner products of the pairs."""
    left = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("a"))
    right = held.select("vec_id", F.col("v").alias("b"))
    return pairs.join(left, "query_id").join(right, "vec_id").select("query_id", "vec_id", product("a", "b").alias("score"))


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
