"""An exact Jaccard similarity join on word shingles, using count-vector R-trees.

Identical shingle sets are deduplicated. The distinct sets are assigned to cells (`similarity_cells`),
each cell's sets are indexed in an R-tree (`count_tree`), and the candidate pairs that survive pruning
are verified against the full sets. A cell too large for one task is split into tiles, and two tiles
are joined only if the sizes and `reach` (overlap bound) of their sets allow a match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from creatorgauge.llm.batches import Columns, batch_udf, map_groups
from creatorgauge.llm.columns import document_key, text_bytes
from creatorgauge.llm.count_tree import CountTree
from creatorgauge.llm.shingles import Similarity
from creatorgauge.llm.similarity_cells import (
    COMMON_HOLDERS,
    ShingleOrder,
    assign_cells,
    summarise_shingle_sets,
    find_common_shingles,
)
from creatorgauge.operators.graphs import connected_components
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.operators.ordering import get_top_n_per_group
from creatorgauge.sources.scratch import materialize

# A tile holds about this many sets, or this many shingles, whichever is reached first.
TILE_SETS, TILE_SHINGLES = 200, 1_000_000
# The sizes of the sets in one band of tiles differ by less than this factor.
_BAND_RATIO = 1.25


def _min_document_key() -> Column:
    """Return an aggregate that selects the `document` key with the smallest `doc_id`, nulls last."""
    return F.min(struct(isnull("document.doc_id"), "document"))["document"]


def _build_count_tree(similarity: Similarity, tile: pa.Table) -> CountTree:
    sets = [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]
    return CountTree(sets, tile["reach"].to_numpy(), similarity)


def _find_similar_pairs(similarity: Similarity, tile: pa.Table) -> Columns:
    tree = _build_count_tree(similarity, tile)
    pairs = [
        (left, right) for left, candidates in tree.candidates() for right in candidates
    ]
    matches = np.array(
        [(*pair, jaccard) for pair in pairs if (jaccard := tree.verify(*pair))]
    ).reshape(-1, 3)
    left, right = (
        tile["digest"].take(matches[:, side].astype(np.int64)) for side in (0, 1)
    )
    return {"one": left, "other": right, "jaccard": matches[:, 2]}


def _find_component_edges(similarity: Similarity, tile: pa.Table) -> Columns:
    """Return edges between components connected by the tile's matches, skipping already connected pairs."""
    tree = _build_count_tree(similarity, tile)
    components = tile["component"].combine_chunks().dictionary_encode()
    component_ids = components.indices.to_numpy()
    roots = np.arange(len(components.dictionary))
    for probe, candidates in tree.candidates():
        while len(
            candidates := candidates[
                roots[component_ids[candidates]] != roots[component_ids[probe]]
            ]
        ):
            if tree.verify(probe, candidates[0]):
                new_root, old_root = roots[component_ids[[candidates[0], probe]]]
                roots[roots == old_root] = new_root
            candidates = candidates[1:]
    return {
        "node": components.dictionary,
        "component": components.dictionary.take(roots),
    }


class JaccardJoin:
    """A similarity self-join of `docs`. The constructor scans them and materializes shared intermediate results.

    Shingles are compared by 64-bit hash. Rows with identical sets, such as duplicate rows, match.
    A text without words has an empty set, which matches nothing, not even another empty set.
    A very long text is shingled whole, using memory proportional to its length. `tile_sets` and
    `common_holders` affect only how the work is distributed, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        *,
        tile_sets: int = TILE_SETS,
        common_holders: int = COMMON_HOLDERS,
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._tile_sets = tile_sets
        order = ShingleOrder(
            similarity, find_common_shingles(docs, similarity, common_holders)
        )
        self._members = materialize(summarise_shingle_sets(docs, order))
        self._sets = materialize(
            self._members.where("n_shingles > 0")
            .groupBy(*self._members.drop("document").columns)
            .agg(_min_document_key().alias("document"), count("*").alias("copies"))
        )
        self._cells = assign_cells(docs, self._sets, order)
        self._shingles = materialize(self._dealt_shingles())

    def _dealt_shingles(self) -> DataFrame:
        """Recompute the `shingles` of each set assigned to a cell, from one representative text."""
        similarity = self._similarity

        def serialize_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [similarity.shingles(text.as_py()).tobytes() for text in texts],
                pa.binary(),
            )

        assigned_sets = self._sets.join(self._cells, "digest", "left_semi").select(
            "document", "digest"
        )
        texts = self._one_row_each(text_bytes().alias("text"), assigned_sets)
        return texts.select(
            "digest", batch_udf(serialize_shingles, "binary")("text").alias("shingles")
        )

    def _one_row_each(self, content: Column, document_keys: DataFrame) -> DataFrame:
        keyed_docs = self._docs.select(document_key().alias("document"), content)
        return get_top_n_per_group(
            keyed_docs, ["document"], ["document"], 1, "place"
        ).join(document_keys, "document")

    def _tile_count(self, n_sets: Column, n_shingles: Column) -> Column:
        return greatest(
            ceil(n_sets / self._tile_sets), ceil(n_shingles / TILE_SHINGLES)
        )

    def _search(
        self, tiles: DataFrame, search_fn: Callable[..., Columns], schema: str
    ) -> DataFrame:
        with_shingles = tiles.select(
            "cell", "tile", "digest", "component", "reach"
        ).join(self._shingles, "digest")
        return map_groups(
            with_shingles,
            ["cell", "tile"],
            partial(search_fn, self._similarity),
            schema,
        )

    def _in_bands(self, cells: DataFrame) -> DataFrame:
        """Add each set's maximum match size in its cell, `largest_partner`, and a `band` grouping similar bounds.

        `needs_smaller` flags a set whose `reach` only allows smaller matches. Two such sets cannot
        match, as each would have to be the smaller. This applies to pages that share only a template.
        """
        sizes = cells.groupBy("cell", "component").count()
        largest = sizes.groupBy("cell").agg(
            F.max(struct("count", "component"))["component"].alias("main")
        )
        percent = self._similarity.percent
        size = col("n_shingles")
        max_match_size = expr(f"{100 + percent} * reach DIV {percent}") - size
        band = struct(
            (col("component") == col("main")).alias("is_main"),
            (max_match_size < size).alias("needs_smaller"),
            floor(log(_BAND_RATIO, size)).alias("size_class"),
        )
        return join_aggregated(cells, largest, ["cell"]).withColumns(
            {"largest_partner": max_match_size, "band": band}
        )

    def _tile_pairs(self, cells: DataFrame) -> DataFrame:
        """Replicate sets to tile pairs.

        Any two sets that could match are co-located, unless both are in the cell's largest component.
        """
        banded = materialize(self._in_bands(cells))
        bands = banded.groupBy("cell", "band").agg(
            self._tile_count(count("*"), F.sum("n_shingles")).alias("tiles"),
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_partner"),
        )
        bands_by_cell = bands.groupBy("cell").agg(
            collect_list(struct(*bands.columns[1:])).alias("bands")
        )
        n_band_tiles = F.filter("bands", lambda entry: entry["band"] == col("band"))[0][
            "tiles"
        ]
        own_tile = xxhash64("band", pmod(xxhash64("digest"), n_band_tiles))
        other_tile = xxhash64("other.band", "number")
        return (
            join_aggregated(banded, bands_by_cell, ["cell"])
            .withColumns({"own": own_tile, "other": explode("bands")})
            .where(
                "other.smallest <= largest_partner AND n_shingles <= other.largest_partner"
            )
            .where(
                "NOT (band.is_main AND other.band.is_main OR band.needs_smaller AND other.band.needs_smaller)"
            )
            .withColumn("number", expr("explode(sequence(0L, other.tiles - 1))"))
            .withColumn(
                "tile", xxhash64(least("own", other_tile), greatest("own", other_tile))
            )
        )

    def _components(self) -> DataFrame:
        """Return the `component` of each matched `digest`, excluding component roots.

        A large cell is first searched tile by tile, under two random tilings. That connects most
        of a near-duplicate cluster in linear time, and only the rest is then joined with all tiles.
        """
        edge_schema = "node binary, component binary"
        n_tiles = self._tile_count(col("cell_sets"), col("cell_shingles"))
        tilings = self._cells.withColumn(
            "tiling", explode(sequence(lit(0), (n_tiles > 1).cast("int")))
        )
        # Near-duplicates are never pruned, so cost is quadratic in tile size. Half-size tiles connect them as well.
        n_half_tiles = 2 * n_tiles - 1
        tile = col("tiling") * n_half_tiles + pmod(
            xxhash64("digest", "cell", "tiling"), n_half_tiles
        )
        tiled = tilings.withColumns({"tile": tile, "component": col("digest")})
        initial = connected_components(
            self._search(tiled, _find_component_edges, edge_schema), "node", "component"
        )
        large_cells = self._labelled(self._cells.where(n_tiles > 1), initial)
        new_edges = self._search(
            self._tile_pairs(large_cells), _find_component_edges, edge_schema
        )
        new_edges = materialize(new_edges.where("node <> component"))
        return (
            initial
            if new_edges.isEmpty()
            else connected_components(initial.union(new_edges), "node", "component")
        )

    @staticmethod
    def _labelled(df: DataFrame, components: DataFrame) -> DataFrame:
        joined = join_aggregated(
            df, components.withColumnRenamed("node", "digest"), ["digest"], "left"
        )
        return joined.withColumn("component", coalesce("component", "digest"))

    def _with_leaders(self) -> DataFrame:
        """Return the members with their component's minimum document key, `leader`, and `component_size`."""
        sets = self._labelled(self._sets, self._components())
        leaders = sets.groupBy("component").agg(
            _min_document_key().alias("leader"), F.sum("copies").alias("component_size")
        )
        leaders_by_digest = join_aggregated(
            sets.select("digest", "component"), leaders, ["component"]
        )
        return join_aggregated(
            self._members, leaders_by_digest, ["digest"], "left"
        ).withColumns(
            {
                "leader": coalesce("leader", "document"),
                "component_size": nvl("component_size", lit(1)),
            }
        )

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest connected ID) and `component_size`."""
        return self._with_leaders().selectExpr(
            "document.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "component_size",
        )

    def deduplicated(self) -> DataFrame:
        """Keep the row with the smallest `doc_id` per component. Rows with the same ID and text count as one."""
        leaders = (
            self._with_leaders()
            .where("document = leader")
            .select("document")
            .distinct()
        )
        return self._one_row_each(struct("*").alias("row"), leaders).select("row.*")

    def membership(self) -> DataFrame:
        """Map the `doc_id` of each row with words to `representative_id`, the smallest ID with the same set."""
        representatives = self._sets.selectExpr(
            "digest", "document.doc_id AS representative_id"
        )
        return join_aggregated(self._members, representatives, ["digest"]).select(
            "document.doc_id", "representative_id"
        )

    def _linked_digests(self) -> DataFrame:
        tiles = self._tile_pairs(self._cells.withColumn("component", col("digest")))
        matches = self._search(
            tiles, _find_similar_pairs, "one binary, other binary, jaccard double"
        )
        return matches.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "jaccard"
        ).distinct()

    def links(self) -> DataFrame:
        """Return every matching pair of representatives as `one_id`, a greater `other_id` and their `jaccard`.

        Unlike `groups`, this enumerates all matches within a near-duplicate cluster, however large.
        """
        links = self._linked_digests()
        for end in ("one", "other"):
            links = join_aggregated(
                links,
                self._sets.selectExpr(
                    f"digest AS {end}", f"document.doc_id AS {end}_id"
                ),
                [end],
            )
        ids = sort_array(array("one_id", "other_id"))
        return links.select(ids[0].alias("one_id"), ids[1].alias("other_id"), "jaccard")

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows that it matches.

        Rows with identical sets are counted without enumerating pairs. Near-duplicates cost the same as in `links`.
        """
        copies = self._sets.select("digest", "copies")
        directed_edges = self._linked_digests().selectExpr(
            "stack(2, one, other, other, one) AS (own, digest)"
        )
        matched_copies = join_aggregated(directed_edges, copies, ["digest"]).selectExpr(
            "own AS digest", "copies"
        )
        counts = (
            matched_copies.unionByName(copies)
            .groupBy("digest")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        with_counts = join_aggregated(self._members, counts, ["digest"], "left")
        return with_counts.select(
            "document.doc_id", zeroifnull("n_links").alias("n_links")
        )
