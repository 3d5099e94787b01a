"""Near-duplicate document clustering with locality-sensitive hashing (LSH) on SetSketch registers.

1. Each text is sketched once. Texts with identical shingle sets collapse into one *node*.
2. Nodes that match in a band of registers share a *bucket*. Buckets with the same minimum node are
   merged into a *cell*, so duplicates that share most bands are compared only a few times.
3. Each cell is compared in *tiles* of bounded size: first by the joint likelihood of the sketches,
   then on the full sets. An oversized cell is split into many tiles, each of which also includes
   the cell's minimum node. This connects a duplicate cluster of any size in linear work.
4. Oversized cells that still span multiple components are resolved exactly by prefix filtering
   (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). This prunes texts
   that merely share a passage and compares the remaining candidates only across components.

Buckets are never capped, no task gets an unbounded group, and pairs are never materialized as rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.likeness import (
    EDGE_SCHEMA,
    CANDIDATES_SCHEMA,
    SKETCH_SCHEMA,
    ShingleSimilarity,
)
from ledgerlake.llm.set_sketch import REGISTER
from ledgerlake.llm.words import SMALL_BATCH_SETTINGS, block_udf
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import lookup_join, salted_join
from ledgerlake.session import default_settings
from ledgerlake.storage.scratch import materialize

TILE_NODES = 64
# A long text occupies one tile slot per this many shingles.
SHINGLES_PER_SLOT = 8192


def group_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and the
    row with that id is kept. Every edge is verified on the full shingle sets of untruncated texts.

    A row whose text is null or has no words matches nothing. The same goes for a row with a null
    id, which is kept and has no component. Duplicate rows get the same result, and different texts
    that share an id are clustered independently. The similarity threshold is inclusive. Empty input
    yields empty output, and other columns are ignored regardless of their names.
    """
    return _assign_components(documents, similarity, tile_nodes).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, preserving the input schema.

    Rows with the same id and text are deduplicated too, unless the id is null or there are no words.
    """
    assignments = _assign_components(documents, similarity, tile_nodes).filter(
        _is_linkable()
    )
    key_counts = assignments.groupBy("row_key", "kept").count()
    duplicates = materialize(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))

    key = unique_column_name("row_key", documents)
    keyed = documents.withColumn(key, _row_key())
    deduped = lookup_join(
        keyed, duplicates.select(F.col("row_key").alias(key)), [key], "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(F.col("row_key").alias(key))
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed, repeated_keys, [key], "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _assign_components(
    documents: DataFrame, similarity: ShingleSimilarity, tile_nodes: int
) -> DataFrame:
    texts = documents.select("doc_id", "text", _row_key().alias("row_key"))
    sketched = texts.withColumn(
        "sketch", block_udf(similarity.sketches, SKETCH_SCHEMA)("text")
    )
    with default_settings(documents.sparkSession, SMALL_BATCH_SETTINGS):
        sketches = materialize(sketched.select("doc_id", "row_key", "sketch.*"))
        nodes = _build_nodes(sketches)
        components = _ComponentFinder(texts, nodes, similarity, tile_nodes).components()

    node_components = nodes.join(components, "node", "left")
    clustered = materialize(
        node_components.filter(F.isnotnull("component") | (F.col("copies") > 1)).select(
            "fingerprint",
            "row_key.doc_id",
            F.coalesce("component", "node").alias("component"),
        )
    )
    min_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    )
    id_lookup = materialize(
        lookup_join(clustered, min_ids, ["component"]).select("fingerprint", "least_id")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("least_id", "doc_id"))
    return lookup_join(sketches.drop("registers"), id_lookup, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with an id, its ``copies`` count and its first row."""
    first = F.min(F.struct("row_key", "n_shingles", "registers")).alias("first")
    copies = F.count("*").alias("copies")
    distinct_sets = (
        sketches.filter(_is_linkable()).groupBy("fingerprint").agg(first, copies)
    )
    node = F.monotonically_increasing_id().alias("node")
    return materialize(distinct_sets.select(node, "fingerprint", "copies", "first.*"))


class _ComponentFinder:
    """Finds connected components of similar nodes. ``known`` holds a node's current component."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: ShingleSimilarity,
        tile_nodes: int,
    ):
        self.texts = texts.select("row_key", "text")
        self.nodes = nodes
        self.likeness = similarity
        self.tile_nodes = tile_nodes

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every node with at least one edge."""
        members = _build_candidate_cells(self._band_buckets())
        cell_sizes = members.groupBy("cell").agg(
            self._blocks_for(F.sum(_slot_count())).alias("blocks")
        )
        oversized = materialize(cell_sizes.filter(F.col("blocks") > 1))
        tile = F.xxhash64("cell", _block_id(F.coalesce("blocks", F.lit(1))))
        tiles = lookup_join(members, oversized, ["cell"]).select(
            tile.alias("tile"), F.explode(F.array("node", "cell")).alias("node")
        )
        candidates = self._doubts(tiles.distinct().withColumn("known", F.col("node")))
        texts = self._texts_of(candidates.select("node").distinct())
        components = connected_components(self._links(candidates, texts))

        unresolved = _get_unresolved_members(
            lookup_join(members, oversized, ["cell"], "left_semi"), components
        )
        if unresolved.isEmpty():
            return components
        texts = self._texts_of(unresolved)
        prefix_cells = _build_candidate_cells(self._prefix_buckets(texts))
        if prefix_cells.isEmpty():
            return components
        edges = materialize(
            self._links(self._doubts(self._tiles_across_groups(prefix_cells)), texts)
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    def _band_buckets(self) -> DataFrame:
        band_width = self.likeness.band_width()
        band_bytes = band_width * REGISTER.itemsize
        num_bands = self.likeness.registers // band_width
        banded = self.nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
        )
        bucket = F.xxhash64(
            "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        )
        component = F.col("node").alias("known")
        return banded.select(bucket.alias("bucket"), "node", component, "n_shingles")

    def _prefix_buckets(self, texts: DataFrame) -> DataFrame:
        """Bucket nodes by prefix shingle, so that every matching pair shares a bucket.

        Shingles are ranked from rare to common. At the first shingle two nodes share, the skipped
        shingles count only toward the union, and only the remaining ones (``left``) can overlap. A
        node enters a bucket only if it could reach the threshold with a best-case partner.
        """
        min_percent = self.likeness.min_percent
        size = F.col("n_shingles")
        remaining = F.col("left")
        shingles = block_udf(self.likeness.shingles, "array<long>")("text").alias(
            "shingles"
        )
        postings = texts.select("node", "known", shingles).select(
            "node",
            "known",
            F.size("shingles").cast("long").alias("n_shingles"),
            F.explode_outer("shingles").alias("bucket"),
        )
        shared_shingles = materialize(
            postings.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        ranked = _join_bucket_summary(postings, shared_shingles)
        ranked = ranked.withColumn(
            "left", F.row_number().over(frequency_window).cast("long")
        )
        prefixes = materialize(
            ranked.filter(100 * remaining >= min_percent * size).drop("count")
        )

        min_aggs = [
            F.min(size).alias("least_size"),
            F.min(size - remaining).alias("least_skipped"),
        ]
        bucket_bounds = materialize(prefixes.groupBy("bucket").agg(*min_aggs))
        return lookup_join(prefixes, bucket_bounds, ["bucket"], "inner").filter(
            (100 * remaining >= min_percent * (size + F.col("least_skipped")))
            & (
                (100 + min_percent) * remaining
                >= min_percent * (size + F.col("least_size"))
            )
        )

    def _tiles_across_groups(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every node pair in a cell, except pairs within its largest component.

        Nodes of the other components are hashed into the cell's leading blocks, and the largest
        component into its trailing blocks. A tile is a block pair with at least one leading block.
        """
        component_sizes = members.groupBy("cell", "known").agg(
            F.sum(_slot_count()).alias("places")
        )
        layouts = component_sizes.groupBy("cell").agg(
            F.max_by("known", F.struct("places", "known")).alias("largest"),
            self._blocks_for(F.sum("places") - F.max("places")).alias("first_blocks"),
            self._blocks_for(F.max("places")).alias("later_blocks"),
        )
        n_leading = F.col("first_blocks")
        n_trailing = F.col("later_blocks")
        in_largest = F.col("known") == F.col("largest")
        block = F.when(in_largest, n_leading + _block_id(n_trailing)).otherwise(
            _block_id(n_leading)
        )
        other_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, n_leading).otherwise(n_leading + n_trailing) - 1,
        )
        with_layout = lookup_join(members, materialize(layouts), ["cell"], "inner")
        tile = F.xxhash64("cell", F.least(block, "other"), F.greatest(block, "other"))
        paired = with_layout.withColumn("other", F.explode(other_blocks))
        return paired.select(tile.alias("tile"), "node", "known")

    def _doubts(self, tiles: DataFrame) -> DataFrame:
        """Filter each tile to candidate nodes by sketch, so only their texts need to be loaded."""
        similarity = self.likeness
        sketches = self.nodes.select("node", "n_shingles", "registers")
        by_tile = salted_join(materialize(tiles), sketches, ["node"], "inner").groupBy(
            "tile"
        )
        candidates = by_tile.applyInArrow(
            lambda tile: similarity.plausible_partners(tile), CANDIDATES_SCHEMA
        )
        return materialize(candidates)

    def _links(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        similarity = self.likeness
        by_tile = salted_join(
            candidates, texts.select("node", "text"), ["node"], "inner"
        ).groupBy("tile")
        return by_tile.applyInArrow(
            lambda tile: similarity.verified_links(tile), EDGE_SCHEMA
        )

    def _texts_of(self, selected_nodes: DataFrame) -> DataFrame:
        """Join each selected node to its ``text`` and materialize the result."""
        node_keys = materialize(
            selected_nodes.join(self.nodes.select("node", "row_key"), "node")
        )
        node_texts = lookup_join(self.texts, node_keys, ["row_key"], "inner").drop(
            "row_key"
        )
        return materialize(node_texts.dropDuplicates(["node"]))

    def _blocks_for(self, slots: Column) -> Column:
        return F.ceil(slots / self.tile_nodes)


def _build_candidate_cells(buckets: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, keyed by each bucket's minimum node."""
    summary = buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), _has_multiple_components()
    )
    mixed_buckets = materialize(summary.filter("mixed").drop("mixed"))
    members = _join_bucket_summary(buckets, mixed_buckets)
    return materialize(members.select("cell", "node", "known", "n_shingles").distinct())


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``known`` for members of cells that still span multiple components."""
    labelled = lookup_join(members.select("cell", "node"), components, ["node"])
    component = F.coalesce("component", "node").alias("known")
    labelled = materialize(labelled.select("cell", "node", component))
    mixed_cells = materialize(
        labelled.groupBy("cell").agg(_has_multiple_components()).filter("mixed")
    )
    return materialize(
        lookup_join(labelled, mixed_cells, ["cell"], "left_semi")
        .drop("cell")
        .distinct()
    )


def _join_bucket_summary(buckets: DataFrame, summary: DataFrame) -> DataFrame:
    """Use a sort-merge join, since AQE splits a skewed bucket only in a shuffle join."""
    return buckets.join(summary.hint("merge"), "bucket")


def _has_multiple_components() -> Column:
    return (F.min("known") < F.max("known")).alias("mixed")


def _slot_count() -> Column:
    return F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), num_blocks)


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _is_linkable() -> Column:
    return F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
