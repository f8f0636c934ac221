"""Tokens, stop words and similarity joins on short names.

Matching works on *token sets*.  The exact join explodes each side into
``(block, token)`` rows and equi-joins them, so candidate pairs share a block
(for ports and airports: the state) and at least one token; overlap counts come
from one grouped count, and Jaccard distances from the set sizes.  No pair
that shares nothing is ever formed.  The approximate join replaces the token
with MinHash band values, which caps the fan-out of very common tokens at the
cost of recall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.columns import col

# Separators: whitespace, each of . , - / ! @ # $ % & ( ) ] " : ; and the
# two-character sequence |[ (a lone [ or | does not split; apostrophes stay).
TOKEN_SEPARATORS = r"""\s|[.,\-/!@#$%&()\]":;]|\|\["""
MIN_TOKEN_LENGTH = 3


def tokenize(c: str | Column, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Lower-case, split on the separators, keep tokens of ``min_length``+ characters."""
    parts = F.split(F.lower(col(c)), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: F.length(t) >= min_length)


def word_frequencies(*token_columns: DataFrame) -> DataFrame:
    """Occurrences (not documents) of each token across tables of one ``tokens`` column."""
    words = None
    for df in token_columns:
        w = df.select(F.explode("tokens").alias("word"))
        words = w if words is None else words.unionAll(w)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stop_words(frequencies: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, ties broken alphabetically (a top-k, not a sort)."""
    return frequencies.orderBy(F.desc("count"), F.asc("word")).limit(n).select("word")


def token_rows(df: DataFrame, id_col: str, block_col: str, stop: DataFrame | None = None) -> DataFrame:
    """Distinct ``(id, block, token)`` rows of a table with a ``tokens`` column, stop words removed."""
    rows = df.select(id_col, block_col, F.explode("tokens").alias("token")).distinct()
    if stop is not None:
        # At most n stop words.
        rows = rows.join(F.broadcast(stop.select(F.col("word").alias("token"))), "token", "left_anti")
    return rows


def token_sets(rows: DataFrame, id_col: str, block_col: str) -> DataFrame:
    """Sorted token arrays per ``(id, block)``; ids left without tokens get no row."""
    return rows.groupBy(id_col, block_col).agg(F.array_sort(F.collect_set("token")).alias("tokens"))


def exact_similarity_join(
    left_rows: DataFrame,
    right_rows: DataFrame,
    left_id: str,
    right_id: str,
    block_col: str,
    max_distance: float = 1.0,
) -> DataFrame:
    """All pairs in the same block sharing a token with Jaccard distance < ``max_distance``.

    Inputs are distinct ``(id, block, token)`` rows.  Returns
    ``(left_id, right_id, block, distance)``.
    """
    left_sizes = left_rows.groupBy(left_id).agg(F.count(F.lit(1)).alias("_nl"))
    right_sizes = right_rows.groupBy(right_id).agg(F.count(F.lit(1)).alias("_nr"))
    shared = (
        left_rows.join(right_rows, [block_col, "token"])
        .groupBy(left_id, right_id, block_col)
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    pairs = shared.join(left_sizes, left_id).join(right_sizes, right_id)
    distance = 1.0 - F.col("_shared") / (F.col("_nl") + F.col("_nr") - F.col("_shared"))
    return pairs.select(left_id, right_id, block_col, distance.alias("distance")).where(
        F.col("distance") < max_distance
    )


def minhash_bands(sets: DataFrame, id_col: str, block_col: str, bands: int, rows_per_band: int, seed: int) -> DataFrame:
    """MinHash band values of token sets: ``(id, block, band, band_value)``.

    Hash function ``i`` is ``xxhash64(seed, i, token)``; a band is the hash of
    ``rows_per_band`` consecutive minimums.  Everything is computed with array
    expressions on each row; only the band rows are exploded.
    """
    n = bands * rows_per_band

    def hash_function(i: int):
        # One argument only: a two-argument lambda would receive the element's index.
        return lambda t: F.xxhash64(F.lit(seed), F.lit(i), t)

    mins = [F.array_min(F.transform("tokens", hash_function(i))) for i in range(n)]
    band_values = [
        F.xxhash64(F.lit(b), *mins[b * rows_per_band : (b + 1) * rows_per_band]) for b in range(bands)
    ]
    return sets.select(
        id_col, block_col, F.posexplode(F.array(*band_values)).alias("band", "band_value")
    )


def approximate_similarity_join(
    left_sets: DataFrame,
    right_sets: DataFrame,
    left_id: str,
    right_id: str,
    block_col: str,
    seed: int = 7,
    bands: int = 160,
    rows_per_band: int = 1,
    max_distance: float = 1.0,
) -> DataFrame:
    """Pairs in the same block that collide in at least one MinHash band.

    Distances of the returned pairs are exact.  The probability that a pair with
    Jaccard similarity ``s`` is found is ``1 - (1 - s**r)**b``.
    """
    lb = minhash_bands(left_sets, left_id, block_col, bands, rows_per_band, seed)
    rb = minhash_bands(right_sets, right_id, block_col, bands, rows_per_band, seed)
    cand = lb.join(rb, [block_col, "band", "band_value"]).select(left_id, right_id, block_col).distinct()
    ls = left_sets.select(left_id, F.col("tokens").alias("_lt"))
    rs = right_sets.select(right_id, F.col("tokens").alias("_rt"))
    pairs = cand.join(ls, left_id).join(rs, right_id)
    inter = F.size(F.array_intersect("_lt", "_rt"))
    union = F.size(F.array_union("_lt", "_rt"))
    distance = 1.0 - inter / union
    return pairs.select(left_id, right_id, block_col, distance.alias("distance")).where(
        F.col("distance") < max_distance
    )


def hash_terms(df: DataFrame, tokens_col: str = "tokens", out_col: str = "terms", num_features: int = 1 << 18) -> DataFrame:
    """Token arrays to sparse term-count vectors (``pyspark.ml`` hashing trick)."""
    from pyspark.ml.feature import HashingTF

    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_features).transform(df)
