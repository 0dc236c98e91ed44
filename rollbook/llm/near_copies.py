"""Near-duplicate detection using an exact Jaccard join on parity sketches of word shingles.

Two sets are candidates if their sketches match in one of their rarest cells within a size band
(see :mod:`~rollbook.llm.parity_sketches`). Cells are bucketed by the document in which they first
occur (``home``), so two near-duplicates share one or two buckets rather than one per cell.

Candidate pairs are never materialized. Each candidate is first compared with one *leader*, the most
typical set in its buckets, which resolves a duplicate cluster of any size in linear time. Large
clusters without such a centre are then linked within random slices. Only in buckets that still hold
unconnected sets are those outside the leader's cluster compared with all other members. These
comparisons run in tiles of bounded size, each returning at most a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, expr, lit

from rollbook.functions.expressions import aliased_columns
from rollbook.llm import arrays
from rollbook.llm.census import BLOCK_BYTES, CorpusBlocks, SharedKeyLookup
from rollbook.llm.parity_sketches import (
    ShingleSets,
    build_band_sketches,
    sum_similar_weights,
    assign_candidate_buckets,
    build_shingle_sets,
    find_spanning_links,
)
from rollbook.operators.components import connected_components
from rollbook.sources.sizing import materialize_for_join, hint_join_by_size
from rollbook.sources.storage import materialize, materialize_with_metrics


def find_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle set holds the distinct ``width``-word n-grams of the full text, with A-Z lowercased; a
    shorter text is one shingle. Shingles are compared as 64-bit hashes, and no candidate is skipped.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component), ``kept`` (whether the row is its component's representative), and the
    ``row_hash`` required by :func:`~rollbook.llm.corpus.filter_kept_documents`. ``count_links`` adds
    ``n_links``, the number of other rows similar to each row. This requires an all-pairs comparison
    of the distinct sets in each component, though it runs in bounded tiles that return only counts.

    Null, empty or blank texts have no shingles and are never linked. The ``percent`` threshold is
    inclusive. Each row is evaluated on its own text, even if ids repeat, and duplicate rows get the
    same result. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input gives empty output. ``block_bytes`` and ``tile_shingles`` only
    control how the work is partitioned.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    annotated_docs = materialize(
        _generate_candidates(CorpusBlocks(documents, block_bytes), width, percent)
    )
    candidates = annotated_docs.filter("set_id IS NOT NULL")
    texts = annotated_docs.filter("text IS NOT NULL").select("set_id", "text")
    verify_links = partial(_links, texts=texts, width=width, percent=percent)
    components = _find_components(
        materialize(_find_shared_buckets(candidates)), verify_links, tile_shingles
    )

    clustered_docs = candidates.join(components, expr("set_id = node"), "left").select(
        "doc_id",
        "n_shingles",
        "row_hash",
        "set_id",
        *aliased_columns(component="nvl(component, set_id)"),
    )
    non_candidates = annotated_docs.filter("set_id IS NULL")
    extra_columns = ["row_hash"]
    if count_links:
        link_counts = _count_links(clustered_docs, texts, width, percent, tile_shingles)
        clustered_docs = clustered_docs.join(
            materialize_for_join(link_counts), "set_id"
        )
        non_candidates = non_candidates.withColumn("n_links", lit(0))
        extra_columns = ["n_links", *extra_columns]
    sort_key = "struct(doc_id IS NULL AS is_nameless, doc_id, row_hash)"
    representatives = clustered_docs.groupBy("component").agg(
        *aliased_columns(first=f"min({sort_key})")
    )
    labeled_candidates = clustered_docs.join(
        materialize_for_join(representatives), "component"
    ).select(
        "doc_id",
        "n_shingles",
        *aliased_columns(component_id="first.doc_id", kept=f"first <=> {sort_key}"),
        *extra_columns,
    )
    return labeled_candidates.unionByName(
        non_candidates.select(
            "doc_id",
            "n_shingles",
            *aliased_columns(component_id="doc_id", kept="true"),
            *extra_columns,
        )
    )


def _generate_candidates(blocks: CorpusBlocks, width: int, percent: int) -> DataFrame:
    """Return one row per document, with a non-null ``set_id`` for candidates.

    Buckets (``homes``) and text are populated only once per distinct candidate set in each block.
    """

    def extract_cell_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sketches = build_band_sketches(
            build_shingle_sets(block["text"], width), percent
        )
        return sketches.keys, sketches.set_of_key

    def annotate_block(block: pa.Table, lookup: SharedKeyLookup) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"], width)
        sketches = build_band_sketches(shingle_sets, percent)
        key_stats = lookup(sketches.keys)
        row_indices, buckets = assign_candidate_buckets(sketches, key_stats)
        set_ids = {
            i: xxhash.xxh3_128_digest(shingle_sets.members(i))
            for i in np.unique(row_indices).tolist()
        }
        is_representative = np.zeros(len(block), bool)
        is_representative[
            list({set_id: i for i, set_id in set_ids.items()}.values())
        ] = True
        row_indices, buckets = (
            row_indices[is_representative[row_indices]],
            buckets[is_representative[row_indices]],
        )
        log_count_sums = np.bincount(
            sketches.set_of_key, np.log(key_stats.counts), len(block)
        )
        num_cells = np.bincount(sketches.set_of_key, minlength=len(block))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "row_hash": block["row_hash"],
                "n_shingles": shingle_sets.sizes,
                "set_id": pa.array(map(set_ids.get, range(len(block))), pa.binary()),
                "typicality": log_count_sums / np.maximum(num_cells, 1),
                "homes": pa.ListArray.from_arrays(
                    np.searchsorted(row_indices, np.arange(len(block) + 1)), buckets
                ),
                "text": pc.if_else(is_representative, block["text"], None),
            }
        )

    return blocks.census(
        extract_cell_keys,
        annotate_block,
        "doc_id long, row_hash long, n_shingles long, set_id binary, typicality double,"
        " homes array<long>, text string",
    )


def _find_shared_buckets(candidates: DataFrame) -> DataFrame:
    """Return the members of each bucket that holds multiple sets, with the bucket's ``leader``."""
    bucket_members = candidates.selectExpr(
        "explode(homes) AS home", "set_id", "n_shingles", "typicality"
    ).distinct()
    leaders = (
        bucket_members.groupBy("home")
        .agg(
            *aliased_columns(
                leader="max(struct(typicality, set_id, n_shingles))",
                num_sets="count(*)",
            )
        )
        .filter("num_sets > 1")
    )
    return bucket_members.join(materialize_for_join(leaders), "home").select(
        "home", "set_id", "n_shingles", "leader"
    )


def _find_components(
    bucket_members: DataFrame,
    verify_links: Callable[[DataFrame], DataFrame],
    tile_shingles: int,
) -> DataFrame:
    """Find the connected component of each linked set, running the cheapest comparisons first."""
    links = materialize(
        verify_links(
            _ComparisonGroups(
                _group_by_leader(bucket_members), tile_shingles
            ).all_tiles()
        )
    )
    groups = _ComparisonGroups(
        _group_unresolved_buckets(bucket_members, links), tile_shingles
    )
    previous_work = math.inf
    for salt in count():
        # Keep comparing random slices while they are cheap and the last round halved the remaining work.
        if not 4 * groups.load < groups.work < previous_work / 2:
            return connected_components(
                links.unionByName(verify_links(groups.all_tiles()))
            )
        components = connected_components(
            links.unionByName(verify_links(groups.slices(salt)))
        )
        links = materialize(components.selectExpr("component a", "node b"))
        previous_work = groups.work
        groups = _ComparisonGroups(
            _group_unresolved_buckets(bucket_members, links), tile_shingles
        )


def _group_by_leader(bucket_members: DataFrame) -> DataFrame:
    """Group each set with the most typical leader of its buckets, using the leader as the probe."""
    leader_assignments = (
        bucket_members.groupBy("set_id", "n_shingles")
        .agg(*aliased_columns(leader="max(leader)"))
        .filter("set_id != leader.set_id")
    )
    stack_expr = """stack(2, set_id, n_shingles, false, leader.set_id, leader.n_shingles, true)
        AS (set_id, n_shingles, is_probe)"""
    members = leader_assignments.selectExpr(
        "leader.set_id AS arena", stack_expr
    ).distinct()
    return members.withColumn("star", col("set_id"))


def _group_unresolved_buckets(bucket_members: DataFrame, links: DataFrame) -> DataFrame:
    """Group buckets that span multiple clusters by their leader's cluster.

    Each cluster (``star``) in ``links`` is a centre ``a`` and the sets ``b`` known to be connected
    to it. Sets outside the leader's cluster are marked as probes.
    """
    member_centres = links.selectExpr("b AS set_id", "a AS own_centre")
    leader_centres = links.selectExpr("b AS leader_id", "a AS leader_centre")
    clustered_members = materialize(
        bucket_members.join(member_centres, "set_id", "left")
        .join(leader_centres, expr("leader.set_id = leader_id"), "left")
        .select(
            "home",
            "set_id",
            "n_shingles",
            *aliased_columns(
                star="coalesce(own_centre, set_id)",
                arena="coalesce(leader_centre, leader.set_id)",
            ),
        )
    )
    unresolved_buckets = materialize_for_join(
        clustered_members.filter("star != arena").select("home").distinct()
    )
    members = (
        clustered_members.join(unresolved_buckets, "home", "left_semi")
        .drop("home")
        .distinct()
    )
    return materialize(members.withColumn("is_probe", expr("star != arena")))


class _ComparisonGroups:
    """Groups of sets, partitioned into tiles for comparing each probe with every group member.

    Each group (``arena``) is a grid, with probes hashed to rows and all members hashed to columns.
    ``load`` is the total shingle count across groups, and ``work`` is the number of shingles that
    an exhaustive comparison sends to its tiles.
    """

    def __init__(self, members: DataFrame, tile_shingles: int):
        size_aggs = aliased_columns(
            num_rows=f"ceil(sum(IF(is_probe, n_shingles, 0)) / {tile_shingles})",
            num_columns=f"ceil(sum(n_shingles) / {tile_shingles})",
            load="sum(n_shingles)",
        )
        grid_sizes, num_groups, self.load, self.work = materialize_with_metrics(
            members.groupBy("arena").agg(*size_aggs),
            "count(*)",
            "coalesce(sum(load), 0)",
            "coalesce(sum(load * num_rows), 0)",
        )
        self._members = members.join(hint_join_by_size(grid_sizes, num_groups), "arena")
        self._carried = members.drop("arena", "n_shingles", "is_probe").columns
        self._tile_shingles = tile_shingles

    def all_tiles(self) -> DataFrame:
        """Assign sets to tiles so each probe-member pair in a group is compared in exactly one tile."""
        row_expr = "pmod(xxhash64(set_id), num_rows)"
        column_expr = "pmod(xxhash64(set_id), num_columns)"
        tile_indices_expr = f"""array_union(
            transform(sequence(0, num_rows - 1), r -> r * num_columns + {column_expr}),
            IF(is_probe,
               transform(sequence(0, num_columns - 1), c -> {row_expr} * num_columns + c), array()))"""
        probe_expr = f"is_probe AND place DIV num_columns = {row_expr}"
        return self._seats(
            tile_indices_expr,
            probe_expr,
            f"place % num_columns = {column_expr}",
            self.work,
        )

    def slices(self, salt: int) -> DataFrame:
        """Assign each member to one random tile in its group, using a salted hash."""
        tile_indices_expr = f"array(pmod(xxhash64(set_id, {salt}), num_columns))"
        return self._seats(tile_indices_expr, "is_probe", "true", self.load)

    def _seats(
        self,
        tile_indices_expr: str,
        probe_expr: str,
        target_expr: str,
        num_shingles: int,
    ) -> DataFrame:
        """Build tile assignments, hashing tiles into bundles since most groups are one small tile."""
        num_bundles = num_shingles // self._tile_shingles + 1
        tile_id_expr = "xxhash64(arena, place)"
        return self._members.withColumn(
            "place", explode(expr(tile_indices_expr))
        ).select(
            *self._carried,
            *aliased_columns(probes=probe_expr, is_target=target_expr),
            *aliased_columns(
                tile=tile_id_expr, bundle=f"pmod({tile_id_expr}, {num_bundles})"
            ),
        )


def _group_by_bundle(seats: DataFrame, texts: DataFrame) -> GroupedData:
    """Join the tile assignments (``seats``) to one text per set and group them by bundle."""
    required_texts = texts.join(seats, "set_id", "left_semi").dropDuplicates(["set_id"])
    return seats.join(required_texts, "set_id").groupBy("bundle")


def _iter_tiles(
    bundle: pa.Table, width: int
) -> Iterator[tuple[dict[str, np.ndarray], ShingleSets]]:
    """Yield the assignment columns and shingle sets for each tile in a bundle."""
    bundle = bundle.sort_by([("tile", "ascending"), ("set_id", "ascending")])
    hashes, offsets = build_shingle_sets(bundle["text"], width)
    columns = {
        name: bundle[name].to_numpy() for name in bundle.column_names if name != "text"
    }
    for start, end in pairwise(arrays.find_run_offsets(columns["tile"]).tolist()):
        tile_offsets = offsets[start : end + 1]
        tile_columns = {name: values[start:end] for name, values in columns.items()}
        yield tile_columns, ShingleSets(
            hashes[tile_offsets[0] : tile_offsets[-1]], tile_offsets - tile_offsets[0]
        )


def _links(seats: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the sets in each tile and return verified links from probe ``a`` to member ``b``."""

    def find_bundle_links(bundle: pa.Table) -> pa.Table:
        links = []
        for tile, shingle_sets in _iter_tiles(bundle, width):
            _, cluster_labels = np.unique(tile["star"], return_inverse=True)
            probes = np.flatnonzero(tile["probes"])
            targets = np.flatnonzero(tile["is_target"])
            spanning_links = find_spanning_links(
                shingle_sets, cluster_labels, probes, targets, percent
            )
            links += [
                {"a": tile["set_id"][a], "b": tile["set_id"][b]}
                for a, b in spanning_links
            ]
        return pa.Table.from_pylist(
            links, pa.schema({"a": pa.binary(), "b": pa.binary()})
        )

    return _group_by_bundle(seats, texts).applyInArrow(
        find_bundle_links, "a binary, b binary"
    )


def _count_links(
    clustered_docs: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    tile_shingles: int,
) -> DataFrame:
    """For each set, count the other rows linked to a row with that set.

    Linked rows always share a component, so sets are only compared within their own component.
    """

    def count_similar_rows(bundle: pa.Table) -> pa.Table:
        set_ids, row_counts = [], []
        for tile, shingle_sets in _iter_tiles(bundle, width):
            probes = np.flatnonzero(tile["probes"])
            set_ids += tile["set_id"][probes].tolist()
            row_counts += sum_similar_weights(
                shingle_sets, tile["copies"] * tile["is_target"], probes, percent
            )
        return pa.table(
            {
                "set_id": pa.array(set_ids, "binary"),
                "rows": pa.array(row_counts, "int64"),
            }
        )

    members = clustered_docs.groupBy(
        col("component").alias("arena"), "set_id", "n_shingles"
    ).agg(*aliased_columns(copies="count(*)", is_probe="true"))
    return (
        _group_by_bundle(
            _ComparisonGroups(materialize(members), tile_shingles).all_tiles(), texts
        )
        .applyInArrow(count_similar_rows, "set_id binary, rows long")
        .groupBy("set_id")
        .agg(*aliased_columns(n_links="sum(rows) - 1"))
    )
