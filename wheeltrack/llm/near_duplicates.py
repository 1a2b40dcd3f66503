"""Groups near-duplicate documents using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two nodes with enough
   collisions must share one of their shortest few posting lists (prefix filtering). Only those
   lists are scanned; long lists are skipped and checked through each candidate pair's signatures.
3. Each member of a posting list is first compared only with the list's leader. This connects most
   of a near-duplicate cluster, regardless of its size, with one comparison per member.
4. Lists that still span several components are split into tiles, where members outside the largest
   component are compared with all others. Each yields its few nearest candidates, with further
   passes for members that may have more. No edge between components is missed, and edges within a
   component are not enumerated.

Every edge is verified against the full shingle sets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wheeltrack.functions.columns import unique_column_name
from wheeltrack.llm.minhash import TILE_KEY, MinHashSimilarity
from wheeltrack.llm.postings import compute_prefixes
from wheeltrack.llm.tables import (
    document_key,
    skew_aware_join,
    store,
    store_uncompressed,
)
from wheeltrack.llm.texts import sanitize_text
from wheeltrack.operators.graphs import connected_components
from wheeltrack.session import get_shuffle_partitions
from wheeltrack.storage import release_materialized

TILE_SIDE = 1_000
FIRST_QUOTA = 16
QUOTA_GROWTH = 64


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `component_size` for every row.

    `component_id` is the smallest id in the row's connected component, with nulls sorted last, and
    `kept` is true if it equals the row's id. The similarity threshold is inclusive. Null texts and
    texts without words have no shingles and no edges. Duplicate rows are preserved, and other
    columns are ignored. Empty input produces empty output.
    """
    sketches, nodes = _build_sketches(docs, similarity)
    labels = _label_components(docs, nodes, similarity, tile_side)
    sets = store(
        _with_component(nodes, labels).select("set", "n_rows", "key", "component")
    )
    groups = _select_representatives(sets)
    assignments = store(
        skew_aware_join(sets.drop("key"), groups, "component", "component_size")
    )
    release_materialized(nodes, labels, sets, groups)
    return skew_aware_join(sketches, assignments, "set", "n_rows").select(
        "key.doc_id",
        "n_shingles",
        col("survivor.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("survivor.doc_id")).alias("kept"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest id is kept. If several rows share its id and text, the choice among
    them is arbitrary.
    """
    sketches, nodes = _build_sketches(docs, similarity)
    release_materialized(sketches)
    labels = _label_components(docs, nodes, similarity, TILE_SIDE)
    groups = _select_representatives(_with_component(nodes, labels))
    release_materialized(nodes, labels)
    key = unique_column_name(docs, "key")
    deduplicated = docs.withColumn(key, document_key()).dropDuplicates([key])
    return deduplicated.join(
        groups.select(col("survivor").alias(key)), key, "left_semi"
    ).drop(key)


def _build_sketches(
    docs: DataFrame, similarity: MinHashSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Materialize a table of per-row sketches and a table with one node per distinct `set`."""
    texts = docs.select(document_key(), sanitize_text())
    sketch_schema = "n_shingles long, digest binary, signature binary"
    # Include the document key for empty sets so that they do not match each other.
    set_key = struct("digest", when(col("n_shingles") == 0, col("key")).alias("owner"))
    sketches = store_uncompressed(
        texts.mapInArrow(
            similarity.sketch, _schema_replacing_text(texts, sketch_schema)
        )
        .withColumns({"set": set_key, "row": monotonically_increasing_id()})
        .drop("digest")
    )
    first = F.min(struct(*_doc_id_sort_key(), "row", "n_shingles", "signature")).alias(
        "first"
    )
    nodes = sketches.groupBy("set").agg(first, count("*").alias("n_rows"))
    return sketches, store_uncompressed(nodes.select("set", "n_rows", "first.*"))


def _label_components(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashSimilarity, tile_side: int
) -> DataFrame:
    """Return the materialized component labels from `_find_components`.

    Shingles are recomputed only for nodes that appear in enough shared posting lists.
    """
    texts = docs.select(document_key(), sanitize_text())
    prefixes = compute_prefixes(
        nodes, similarity.n_coordinates, similarity.min_collisions
    )
    # Sort by descending typicality so that a group's most typical member becomes its leader.
    node = struct((-col("typicality")).alias("rank"), "row").alias("node")
    candidates = prefixes.join(nodes, "row").select(
        "row", node, "prefix", "key", "n_shingles"
    )
    # The candidate table grows with the corpus, so use a sort-merge join and never broadcast it.
    node_texts = (
        texts.join(candidates.hint("merge"), "key").drop("key").dropDuplicates(["row"])
    )
    schema = _schema_replacing_text(
        node_texts, "shingles binary, coordinates binary, parity binary"
    )
    profiles = store(node_texts.mapInArrow(similarity.profile, schema))
    labels = _find_components(profiles, similarity, tile_side)
    release_materialized(prefixes, profiles)
    return labels


def _select_representatives(sets: DataFrame) -> DataFrame:
    """Materialize each component's representative (`survivor`) and `component_size`."""
    return store(
        sets.groupBy("component").agg(
            F.min(struct(*_doc_id_sort_key()))["key"].alias("survivor"),
            F.sum("n_rows").alias("component_size"),
        )
    )


def _doc_id_sort_key() -> list[Column]:
    return [isnull("key.doc_id").alias("no_id"), col("key")]


def _schema_replacing_text(df: DataFrame, columns: str) -> str:
    fields = [f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"]
    return ", ".join([*fields, columns])


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(
        labels.selectExpr("node.row", "component.row AS label"), "row", "left"
    )
    return labelled.withColumn("component", coalesce("label", "row")).drop("label")


def _find_components(
    profiles: DataFrame, similarity: MinHashSimilarity, tile_side: int
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    postings = profiles.select("row", "node", explode("prefix").alias("list"))
    leader = F.min("node")["row"].alias("partner")
    length = count("*").alias("length")
    leaders = store(
        postings.groupBy("list").agg(leader, length).filter(col("length") > 1)
    )
    pairs = skew_aware_join(postings, leaders, "list", "length").select(
        "row", "partner"
    )
    pairs = store(pairs.filter("row != partner").distinct())
    edges = _verify_candidate_pairs(pairs.hint("merge"), profiles, similarity)
    labels = connected_components(edges)
    release_materialized(leaders, pairs, edges)

    tiles = _build_tiles(profiles, labels, tile_side)
    quota, pending_tiles = FIRST_QUOTA, tiles
    while not (
        pairs := _generate_candidate_pairs(
            pending_tiles, profiles, labels, similarity, quota
        )
    ).isEmpty():
        edges = _verify_candidate_pairs(pairs, profiles, similarity)
        labels = _merge_components(labels, edges)
        pending_rows = _unfinished_rows(pairs, edges, quota)
        release_materialized(pairs, edges)
        if pending_rows.isEmpty():
            break
        quota = quota * QUOTA_GROWTH
        pending_tiles = _filter_tiles_by_probe(tiles, pending_rows)
    release_materialized(tiles)
    return labels


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by new edges, releasing `labels` if it is replaced."""
    if edges.isEmpty():
        return labels
    for endpoint in ("source", "target"):
        labelled = edges.join(
            labels.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = labelled.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    merged = connected_components(edges)
    relabelled = labels.join(merged.toDF("component", "into"), "component", "left")
    relabelled = relabelled.select(
        "node", coalesce("into", "component").alias("component")
    )
    updated_labels = store(
        relabelled.unionByName(merged.join(labels, "node", "left_anti"))
    )
    release_materialized(labels, merged)
    return updated_labels


def _unfinished_rows(pairs: DataFrame, edges: DataFrame, quota: int) -> DataFrame:
    """Return each `row` that needs another pass.

    These rows either hit the overall candidate limit, or hit the per-component quota without
    matching their last candidate in that component.
    """
    last_candidates = pairs.filter(col("rank") == quota)
    matched = edges.selectExpr("source.row", "target.row AS partner")
    unmatched = last_candidates.join(matched, ["row", "partner"], "left_anti")
    exhausted = pairs.filter(col("overall_rank") == quota**2)
    return store(unmatched.unionByName(exhausted).select("row").distinct())


def _build_tiles(profiles: DataFrame, labels: DataFrame, tile_side: int) -> DataFrame:
    """Assign each `row` to tiles, for the posting lists that span several components.

    Lists with the same leader and a similar length overlap heavily, so they are merged into a
    `bundle`. Its members outside the largest component are hash-partitioned into bands, and all its
    members into columns. Each (band, column) pair is a tile, in which a row is flagged `is_probe`,
    `is_partner` or both.
    """
    labelled = _with_component(profiles.select("row", "node", "prefix"), labels)
    postings = labelled.select(
        "row", "node", "component", explode("prefix").alias("list")
    )
    bundle_window = Window.partitionBy("bundle")
    unresolved_lists = store(
        postings.groupBy("list", "component")
        .agg(count("*").alias("n"), F.min("node").alias("node"))
        .groupBy("list")
        .agg(
            F.sum("n").alias("length"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            max_by("component", "n").alias("largest"),
            xxhash64(F.min("node"), floor(log(4.0, F.sum("n")))).alias("bundle"),
        )
        .filter(col("n_outsiders") > 0)
        .withColumn(
            "n_bands", ceil(F.max("n_outsiders").over(bundle_window) / tile_side)
        )
        .withColumn("n_columns", ceil(F.max("length").over(bundle_window) / tile_side))
    )
    n_bands = col("n_bands")
    n_columns = col("n_columns")
    is_outsider = col("is_outsider")
    band, column = (pmod(xxhash64("row"), n) for n in (n_bands, n_columns))
    band_start = band * n_columns
    band_end = (band + 1) * n_columns - 1
    column_tiles = sequence(column, n_bands * n_columns - 1, n_columns)
    tile_ids = when(
        is_outsider, array_union(column_tiles, sequence(band_start, band_end))
    ).otherwise(column_tiles)
    tiles = store(
        skew_aware_join(postings.drop("node"), unresolved_lists, "list", "length")
        .groupBy("bundle", "n_bands", "n_columns", "row")
        .agg(bool_or(col("component") != col("largest")).alias("is_outsider"))
        .withColumn("tile", explode(tile_ids))
        .select(
            *TILE_KEY,
            "row",
            (is_outsider & col("tile").between(band_start, band_end)).alias("is_probe"),
            (col("tile") % n_columns == column).alias("is_partner"),
        )
    )
    release_materialized(unresolved_lists)
    return tiles


def _filter_tiles_by_probe(tiles: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the tiles in which any of `rows` is a probe, and drop all other probes."""
    probes = tiles.filter("is_probe").join(rows, "row", "left_semi")
    partners = tiles.filter("is_partner").join(
        probes.select(*TILE_KEY), list(TILE_KEY), "left_semi"
    )
    probes = probes.withColumn("is_partner", lit(False))
    return probes.unionByName(partners.withColumn("is_probe", lit(False)))


def _generate_candidate_pairs(
    tiles: DataFrame,
    profiles: DataFrame,
    labels: DataFrame,
    similarity: MinHashSimilarity,
    quota: int,
) -> DataFrame:
    """Run `MinHashSimilarity.propose` on all tiles and add each candidate's per-component `rank`."""

    def rank_within(*keys: str) -> Column:
        return row_number().over(
            Window.partitionBy(*keys).orderBy("distance", "partner")
        )

    features = profiles.select("row", "n_shingles", "coordinates", "parity")
    generate_candidates = partial(similarity.propose, quota=quota)
    return store(
        _with_component(tiles, labels)
        .join(features, "row")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(
            generate_candidates, "row long, partner long, component long, distance long"
        )
        .repartition("row")
        .distinct()
        .withColumn("rank", rank_within("row", "component"))
        .filter(col("rank") <= quota)
        .withColumn("overall_rank", rank_within("row"))
        .filter(col("overall_rank") <= quota**2)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return an edge for each (`row`, `partner`) pair that meets the similarity threshold.

    A single leader can be the partner of a third of all rows. To handle this skew, the join is
    salted and each partner's shingle set is replicated once per salt in use.
    """
    features = profiles.select("row", struct("node", "coordinates", "shingles"))
    salt = pmod(xxhash64("row"), lit(get_shuffle_partitions(pairs.sparkSession)))
    salted = pairs.select("row", "partner", salt.alias("salt"))
    replicated = (
        salted.drop("row").distinct().join(features.toDF("partner", "other"), "partner")
    )
    joined = salted.join(features.toDF("row", "one"), "row").join(
        replicated, ["partner", "salt"]
    )
    node_type = dict(profiles.dtypes)["node"]
    schema = f"source {node_type}, target {node_type}"
    return store(joined.select("one", "other").mapInArrow(similarity.confirm, schema))
