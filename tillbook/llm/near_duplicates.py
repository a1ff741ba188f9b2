"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Texts with identical shingle sets are connected up front and reduced to one representative.
2. Each representative is indexed by every (position, value) pair of its signature. Two texts that
   collide in t of k positions share one of their k - t + 1 shortest posting lists, so only this
   *prefix* is merged. Longer lists are skipped, and their collisions counted from the signatures.
3. Each text is compared with one *anchor*, the most typical text in its prefix lists. This resolves
   a cluster of near duplicates with one comparison per member.
4. Lists that still span several components are merged in full, skipping pairs within a component.
   Lists with the same anchor are merged together so that their texts are shuffled only once, and
   the work is split into *tiles* of bounded size so that no task holds a whole cluster.

Every pair above the match threshold is verified on the full shingle sets before it becomes an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    annotate,
    broadcast_if_small,
    sanitise_text,
    temp_column_name,
)
from tillbook.llm.minhash import NUM_PERMUTATIONS, SimilarityConfig
from tillbook.operators.graph import connected_components
from tillbook.storage.scratch import ScratchSpace, materialize

# Approximate number of texts on each side of a tile. A very long text is weighted as several.
TILE_SIDE = 100
SHINGLES_PER_TEXT = 10_000


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace and only A to Z are lowercased; a text shorter than a shingle
    yields one shingle. ``component_id`` is the smallest id in the connected component, and ``kept``
    flags exactly one row per component, the one with that id. Ties on id are broken by text hash,
    and one of any identical rows is kept. Null ids sort last, so ``component_id`` is null only if
    every id in the component is. Null, empty or blank text has no shingles and forms a singleton
    component. Other columns are ignored, and empty input gives an empty result.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        components = _find_components(scratch, docs, similarity, id_column, text_column)
        columns = (
            F.col("row.id").alias("doc_id"),
            "n_shingles",
            "component_id",
            "kept",
        )
        return materialize(components.select(*columns))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_components` keeps, with all their columns."""
    join_key = temp_column_name()
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        components = _find_components(scratch, docs, similarity, id_column, text_column)
        keep_flags = components.groupBy(F.col("row").alias(join_key)).agg(
            F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
        )
        duplicate_keys = materialize(keep_flags.filter("NOT all_stay"))
    keyed_docs = docs.withColumn(join_key, _row_key(id_column, text_column))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
    )
    if not (
        keep_one_keys := duplicate_keys.filter("one_stays").select(join_key)
    ).isEmpty():
        representatives = keyed_docs.join(
            broadcast_if_small(keep_one_keys), join_key, "left_semi"
        ).dropDuplicates([join_key])
        deduplicated = deduplicated.union(representatives)
    return deduplicated.drop(join_key)


def _row_key(id_column: str, text_column: str) -> Column:
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(sanitise_text(text_column)).alias("hash"),
    )


def _find_components(
    scratch: ScratchSpace,
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(_row_key(id_column, text_column), text_column).toDF(
        "row", "text"
    )
    sketch_schema = "n_shingles long, fingerprint binary, postings array<long>"
    sketches = annotate(texts, "text", sketch_schema, similarity.sketch).drop("text")
    sketches = scratch.keep(
        sketches.withColumn("node", F.monotonically_increasing_id())
    )

    exact_edges = scratch.keep(_exact_duplicate_edges(scratch, sketches))
    distinct_sketches = sketches.join(
        broadcast_if_small(exact_edges), F.expr("node = dst"), "left_anti"
    )
    prefixes = scratch.keep(
        _build_prefixes(scratch, distinct_sketches, similarity.matches)
    )
    candidates = scratch.keep(
        _build_candidates(scratch, texts, sketches, prefixes, similarity)
    )

    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_TEXT).alias("weight")
    weights = candidates.select("node", weight)
    nodes = scratch.keep(_with_anchors(scratch, prefixes).join(weights, "node"))
    anchor_edges = scratch.keep(
        _verify_candidate_edges(
            _build_anchor_tiles(scratch, nodes), candidates, similarity
        )
    )
    members = scratch.keep(_unresolved_hub_members(scratch, nodes, anchor_edges))
    hub_edges = scratch.keep(
        _verify_candidate_edges(
            _build_hub_tiles(scratch, members), candidates, similarity
        )
    )
    return _with_representatives(
        scratch, sketches, exact_edges.union(anchor_edges).union(hub_edges)
    )


def _with_representatives(
    scratch: ScratchSpace, sketches: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each row with the id of its component's representative, and flag the representative."""
    labels = connected_components(edges)
    labelled = sketches.join(broadcast_if_small(labels), "node", "left")
    first_row = F.min(F.struct(F.col("row.id").isNull(), "row", "node")).alias("first")
    representatives = scratch.keep(
        labelled.filter("label IS NOT NULL").groupBy("label").agg(first_row)
    )
    # Use the node id as the join key for isolated nodes to avoid skew on null labels.
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    return labelled.join(
        broadcast_if_small(representatives), "label", "left"
    ).selectExpr(
        "row",
        "n_shingles",
        "coalesce(first.row.id, row.id) AS component_id",
        "coalesce(first.node, node) = node AS kept",
    )


def _exact_duplicate_edges(scratch: ScratchSpace, sketches: DataFrame) -> DataFrame:
    fingerprints = sketches.filter("n_shingles > 0").selectExpr(
        "fingerprint", "node AS dst"
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("dst").alias("src"), F.count("*").alias("n")
    )
    # Here and below, aggregates are materialised before being joined back. Otherwise Spark cannot
    # split a skewed key across tasks.
    representatives = broadcast_if_small(scratch.keep(representatives.filter("n > 1")))
    return (
        fingerprints.join(representatives, "fingerprint")
        .filter("src != dst")
        .select("src", "dst")
    )


def _build_prefixes(
    scratch: ScratchSpace, sketches: DataFrame, min_matches: int
) -> DataFrame:
    """Return ``prefix`` and ``rarity`` for each ``node`` that could reach `min_matches` collisions.

    A singleton posting list cannot produce a collision, so it counts towards the prefix length
    but is left out of the prefix.
    """
    postings = sketches.select("node", F.explode("postings").alias("key"))
    shared_keys = scratch.keep(
        postings.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    )
    return (
        postings.join(shared_keys, "key")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "key"))).alias("lists"),
            (NUM_PERMUTATIONS - F.sum(1 - 1 / F.col("n"))).alias("rarity"),
        )
        .filter(F.size("lists") >= min_matches)
        .withColumn(
            "prefix", F.slice("lists.key", 1, F.size("lists") - min_matches + 1)
        )
        .drop("lists")
    )


def _build_candidates(
    scratch: ScratchSpace,
    texts: DataFrame,
    sketches: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the full shingle set and signature of each node that has a prefix."""
    candidate_nodes = sketches.select("row", "node", "n_shingles").join(
        prefixes, "node", "left_semi"
    )
    candidate_texts = texts.join(
        broadcast_if_small(scratch.keep(candidate_nodes)), "row"
    ).dropDuplicates(["row"])
    candidates = annotate(
        candidate_texts, "text", "shingles binary, signature binary", similarity.detail
    )
    return candidates.drop("row", "text")


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / TILE_SIDE)


def _node_block_id(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_column)


def _explode_block_ids(block_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(block_count_column) - 1))


def _with_anchors(scratch: ScratchSpace, prefixes: DataFrame) -> DataFrame:
    """Add each node's ``anchor``: the lowest-rarity node in its prefix lists, possibly itself."""
    postings = prefixes.select("node", "rarity", F.explode("prefix").alias("key"))
    anchors = postings.groupBy("key").agg(
        F.min(F.struct("rarity", "node")).alias("anchor")
    )
    anchor_candidates = postings.join(scratch.keep(anchors), "key")
    return prefixes.join(
        anchor_candidates.groupBy("node").agg(F.min("anchor").alias("anchor")), "node"
    )


def _build_anchor_tiles(scratch: ScratchSpace, nodes: DataFrame) -> DataFrame:
    """Build tiles that each compare an anchor with one block of the nodes assigned to it."""
    assignments = nodes.selectExpr("node", "weight", "anchor.node AS anchor").filter(
        "node != anchor"
    )
    block_count = _block_count(F.sum("weight")).alias("blocks")
    blocks_per_anchor = scratch.keep(assignments.groupBy("anchor").agg(block_count))
    probes = blocks_per_anchor.select(
        "anchor", _explode_block_ids("blocks"), "anchor", F.lit(True)
    )
    targets = assignments.join(blocks_per_anchor, "anchor").select(
        "anchor", _node_block_id("blocks"), "node", F.lit(False)
    )
    return (
        probes.union(targets)
        .toDF("anchor", "block", "node", "probe")
        .selectExpr(
            "xxhash64(anchor, block) AS tile",
            "node",
            "node AS label",
            "probe",
            "false AS open",
            "CAST(NULL AS array<long>) AS prefix",
        )
    )


def _unresolved_hub_members(
    scratch: ScratchSpace, nodes: DataFrame, anchor_edges: DataFrame
) -> DataFrame:
    """Return one row per ``hub`` and node for the prefix lists that span several components.

    A list's hub is the lowest-rarity anchor of its members. Each row has the node's component
    ``label``, the signature positions of its ``prefix``, and ``places``, the indices within that
    prefix of the lists assigned to this hub.
    """
    labels = anchor_edges.selectExpr("dst AS node", "src AS label")
    postings = nodes.join(labels, "node", "left").select(
        "node",
        "anchor",
        F.coalesce("label", "node").alias("label"),
        F.posexplode("prefix").alias("place", "key"),
    )
    has_multiple_labels = F.min("label") != F.max("label")
    hubs_by_key = postings.groupBy("key").agg(
        F.when(has_multiple_labels, F.min("anchor")["node"]).alias("hub")
    )
    permutation_ids = F.transform("prefix", lambda key: F.pmod(key, NUM_PERMUTATIONS))
    return (
        postings.join(broadcast_if_small(scratch.keep(hubs_by_key.dropna())), "key")
        .groupBy("hub", "node", "label")
        .agg(F.collect_list("place").alias("places"))
        .join(nodes.select("node", "weight", permutation_ids.alias("prefix")), "node")
    )


def _build_hub_tiles(scratch: ScratchSpace, members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of a hub's members not yet known to be connected.

    Nodes outside the hub's largest component are flagged ``open`` and probe all other members.
    """
    component_sizes = members.groupBy("hub", "label").agg(F.sum("weight").alias("n"))
    hubs = component_sizes.groupBy("hub").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"),
        _block_count(F.sum("n") - F.max("n")).alias("open_blocks"),
        _block_count(F.sum("n")).alias("blocks"),
    )
    members = members.join(scratch.keep(hubs), "hub").withColumn(
        "open", F.expr("label != largest")
    )

    def assign_tiles(
        df: DataFrame, tile_row: Column, tile_column: Column, is_probe: bool
    ) -> DataFrame:
        tiled = df.select(
            "*", tile_row.alias("tile_row"), tile_column.alias("tile_column")
        )
        tile_id = F.xxhash64("hub", "tile_row", "tile_column").alias("tile")
        probe_columns = ["prefix", "places"] if is_probe else []
        return tiled.select(
            tile_id,
            "node",
            "label",
            F.lit(is_probe).alias("probe"),
            "open",
            *probe_columns,
        )

    probes = assign_tiles(
        members.filter("open"),
        _node_block_id("open_blocks"),
        _explode_block_ids("blocks"),
        True,
    )
    targets = assign_tiles(
        members, _explode_block_ids("open_blocks"), _node_block_id("blocks"), False
    )
    return probes.unionByName(targets, allowMissingColumns=True)


def _verify_candidate_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from probes (``src``) to targets (``dst``).

    Each shingle set is shuffled once per tile.
    """
    min_matches = similarity.matches
    pairs = (
        tiles.join(candidates.drop("shingles"), "node")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: similarity.collide(tile, min_matches),
            "tile long, node long, label long, partners array<long>",
        )
    )
    return (
        pairs.join(candidates.select("node", "shingles"), "node")
        .groupBy("tile")
        .applyInArrow(lambda tile: similarity.confirm(tile), "src long, dst long")
    )
