"""Cosine nearest neighbours from randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Vectors are dealt into shards. Within a shard each unit vector is taken relative to the shard's
centre, rotated at random and reduced to its signs and two correction scalars. A search estimates
every cosine from those, with an error bound, and computes exact ones only for vectors whose upper
bound reaches the best found so far. Each task meets one shard with one block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod

from rollbook.functions.expressions import aliased_columns
from rollbook.llm import arrays
from rollbook.llm.lots import with_partition_salt
from rollbook.sources.storage import materialize_with_metrics

# How many numbers a task holds in one temporary matrix.
_MATRIX_CELLS = 1 << 18


class BitCodeIndex:
    """An index of every usable row of ``embeddings`` (``vec_id``, ``embedding``).

    Rows with a null id take no part, and nor do vectors that are null, zero, or hold a null or
    non-finite component. Vectors are compared only with others of their length. Other columns are
    ignored. A shard holds about ``shard_values`` components; nothing is fitted on a sample.
    """

    def __init__(
        self, embeddings: DataFrame, *, shard_values: int = 1 << 19, seed: int = 0
    ):
        self._shard_values = shard_values
        self._seed = seed
        vectors, self._num_shards = _partition_vectors(
            embeddings, "shard", shard_values
        )
        components = dict(vectors.dtypes)["embedding"]
        self._shards, self.num_vectors = materialize_with_metrics(
            vectors.groupBy("shard", "dimension").applyInArrow(
                lambda shard: _encode(shard, seed),
                f"shard long, dimension int, vec_ids array<long>, embedding {components},"
                " centre binary, codes binary, scales binary, errors binary",
            ),
            "coalesce(sum(size(vec_ids)), 0)",
        )

    def search(
        self, queries: DataFrame, k: int = 5, *, confidence: float = 2.5
    ) -> DataFrame:
        """The ``k`` nearest found for each usable query row, other than rows with its own id.

        Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the exact cosine as ``score``. Ties go
        to the smaller id. Rows that share an id count as one, by their best score, and no rows
        give no rows. The error bound is ``confidence`` standard errors wide: at 2.5, fewer than one
        true neighbour in a hundred is missed.
        """
        asked, num_blocks = _partition_vectors(queries, "block", self._shard_values)
        tile = ["shard", "block", "dimension"]
        seed = self._seed

        def spread(rows: DataFrame, name: str, count: int):
            copies = rows.withColumn(name, explode(expr(f"sequence(0L, {count - 1})")))
            return copies.repartition(
                min(num_blocks * self._num_shards, 1 << 16), *tile
            )

        found = (
            spread(self._shards, "block", num_blocks)
            .groupBy(*tile)
            .cogroup(spread(asked, "shard", self._num_shards).groupBy(*tile))
            .applyInArrow(
                lambda shard, block: _search(shard, block, k, confidence, seed),
                "query_id long, vec_id long, score double",
            )
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        return (
            found.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(*aliased_columns(score="max(score)"))
            .select("query_id", *aliased_columns(rank=rank), "vec_id", "score")
            .filter(f"rank <= {k}")
        )


def _partition_vectors(
    rows: DataFrame, name: str, num_values: int
) -> tuple[DataFrame, int]:
    """The usable vectors, numbered by hash into parts of about ``num_values`` components."""
    squares = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
    usable = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimension"
    ).filter(f"vec_id IS NOT NULL AND nullif({squares}, 0) < double('inf')")
    dealt, total = with_partition_salt(
        usable, load="dimension", max_load=num_values // 2
    )
    num_parts = total // num_values + 1
    return dealt.withColumn(name, pmod("lot", lit(num_parts))), num_parts


def _normalise_vectors(rows: pa.Table) -> np.ndarray:
    """The components in the ``embedding`` column as vectors of length 1, in double precision."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(-1, rows["dimension"][0].as_py())
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _build_rotation_matrix(dimension: int, seed: int) -> np.ndarray:
    """A random rotation into the space of the codes: at least 256 bits, for tight bounds."""
    num_bits = max(-(-dimension // 64) * 64, 256)
    noise = np.random.default_rng([seed, dimension]).standard_normal(
        (num_bits, dimension)
    )
    basis, triangle = np.linalg.qr(noise)
    return (basis * np.sign(np.diag(triangle))).T


def _encode(shard: pa.Table, seed: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors = _normalise_vectors(shard)
    centre = vectors.mean(axis=0)
    rotated = (vectors - centre) @ _build_rotation_matrix(len(centre), seed)
    num_bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(axis=1)
    # Scaled like this, the signs project onto their own vector at its full length. What they hold
    # across it points in a random direction, and is the source of the error.
    scales = squared_norms / np.maximum(
        np.abs(rotated).sum(axis=1), np.finfo(float).tiny
    )
    errors = np.sqrt(
        np.maximum(scales**2 * num_bits - squared_norms, 0) / (num_bits - 1)
    )
    components = shard["embedding"].combine_chunks().flatten()
    stored = {
        "centre": centre,
        "codes": np.packbits(rotated > 0),
        "scales": scales,
        "errors": errors,
    }
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "dimension": shard["dimension"][:1],
            "vec_ids": [shard["vec_id"].to_numpy()],
            "embedding": pa.ListArray.from_arrays([0, len(components)], components),
            **{name: [values.tobytes()] for name, values in stored.items()},
        }
    )


def _search(
    shard: pa.Table, block: pa.Table, k: int, confidence: float, seed: int
) -> pa.Table:
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        vec_ids = shard["vec_ids"][0].values.to_numpy()
        query_ids = block["vec_id"].to_numpy()
        centre, scales, errors = (
            arrays.unpack_binary_column(shard[name], np.float64)[0]
            for name in ("centre", "scales", "errors")
        )
        vectors = _normalise_vectors(shard)
        queries = _normalise_vectors(block)
        # For a block of queries, one matrix product over the unpacked bits beats bit counting.
        bits = np.unpackbits(arrays.unpack_binary_column(shard["codes"])[0]).reshape(
            len(vec_ids), -1
        )
        signs = bits.astype(np.float32) * 2 - 1
        rotated = (queries @ _build_rotation_matrix(len(centre), seed)).astype(
            np.float32
        )
        # The constant covers single-precision rounding where the error bound is zero.
        margins = confidence * errors + 1e-5
        step = max(_MATRIX_CELLS // len(vec_ids), 1)
        for first in range(0, len(queries), step):
            some = slice(first, first + step)
            estimates = (
                rotated[some] @ signs.T * scales + (queries[some] @ centre)[:, None]
            )
            for query_id, query, estimate in zip(
                query_ids[some], queries[some], estimates
            ):
                upper = np.where(vec_ids == query_id, -np.inf, estimate + margins)
                ids, scores = _rerank(query, vectors, vec_ids, upper, k)
                found.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(part) for part in zip(*found)], ["query_id", "vec_id", "score"]
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the most promising vectors, and then all whose bound reaches the ``k``-th of those."""

    def best_above(bar: float) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.flatnonzero((upper >= bar) & (upper > -np.inf))
        # Summing row by row gives equal vectors exactly equal scores, which BLAS does not promise.
        scores = (vectors[chosen] * query).sum(axis=1)
        firsts = arrays.find_run_offsets(vec_ids[chosen])[:-1]
        ids = vec_ids[chosen[firsts]]
        scores = np.maximum.reduceat(scores, firsts)
        best = np.argsort(-scores, kind="stable")[:k]
        return ids[best], scores[best]

    num_promising = min(4 * k, len(upper))
    _, scores = best_above(np.partition(upper, -num_promising)[-num_promising])
    return best_above(scores[-1] if len(scores) == k else -np.inf)
