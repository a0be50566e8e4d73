"""Exact Jaccard self-join on word shingles using a token-group matrix.

Similar documents are assigned to groups of bounded size, and each group's union of shingles (tokens) is stored. A
document's overlap with that union is an upper bound on its overlap with any member, so it is compared with the members
only if the bound meets the threshold. Based on Li, Yu and Koudas, "LES3" (VLDB 2021).

Identical sets are deduplicated before comparison. Each group comparison emits one row per linked document rather than
one per pair, so counting the links of m distinct near-duplicates costs about (m / group_size)^2 / 2 small matrix
products, distributed across the cluster. When only components are needed, a dense cluster of near-duplicates (a
`crowd`) is first connected in linear time, and its groups are then paired only with groups outside it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.components import connected_components
from fleetloom.llm.frames import column, remove_staged, stage, unique_column_name
from fleetloom.llm.texts import (
    apply_text_kernel,
    split_words,
    sanitize_text,
    window_hashes,
)
from fleetloom.operators.keyed import join_salted, union_by_name
from fleetloom.session import shuffle_partitions

TOKENS_PER_SEAT = 512
"""Tokens per unit of group capacity; long documents consume several units."""

CROWD_GROUPS = 8
"""Above this many groups, connecting similar sets up front is cheaper than comparing their groups pairwise."""

_PRODUCT_COLUMNS = 4096


def jaccard_join(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_size: int = 512,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, n_shingles, component_id and n_links.

    Each document is represented by its set of `shingle_words`-word shingles, ASCII-lowercased and compared by 64-bit
    hash; a shorter text is a single shingle. Two documents are linked when their Jaccard similarity is at least
    `min_percent` percent. component_id is the smallest id in the connected component. n_links counts directly linked
    documents and is omitted if `count_links` is false. `group_size` only affects how work is partitioned.

    Null or blank text has no shingles and no links. Long texts are not truncated. Rows with the same id are
    deduplicated to the one with the longest text, and rows with a null id are dropped. Other columns are ignored.
    Empty input produces an empty result.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1 or group_size < 1:
        raise ValueError(
            "min_percent must lie in 1..100, and shingle_words and group_size must be positive."
        )
    texts = documents.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.where("id IS NOT NULL").withColumn(
        "pick", _longest_first(F.col("text"))
    )

    profiles = stage(
        _shingle_sets(texts, shingle_words, _prefilter_fraction(min_percent)),
        "profiles",
    )
    sets, unique_sets = _deduplicate_sets(profiles)
    candidates = _prefilter_sets(unique_sets, profiles, min_percent)
    remove_staged(profiles)

    # Force a sort-merge join: candidates has a row per document, so never broadcast it, however well its ids compress.
    candidate_texts = texts.join(candidates.hint("merge"), ["id", "pick"], "left_semi")
    ranked = _rank_tokens(
        _shingle_sets(candidate_texts, shingle_words), unique_sets, min_percent
    )
    clusters = (
        None if count_links else _link_dense_sets(ranked, group_size, min_percent)
    )
    marked = (
        ranked
        if clusters is None
        else _mark_large_components(ranked, clusters, group_size)
    )
    members = _assign_groups(marked, group_size).drop("parts")
    matrix = _token_group_matrix(members)
    group_pairs = (
        _groups_sharing_probes(matrix)
        if clusters is None
        else _groups_across_components(matrix, members)
    )
    queries = _filter_candidate_queries(members, matrix, group_pairs, min_percent)
    links = _open_groups(members, queries, min_percent)
    components = _components_by_fingerprint(
        unique_sets, links if clusters is None else union_by_name(links, clusters)
    )
    remove_staged(unique_sets, candidates, ranked, matrix, queries, links)

    joined = sets.join(components, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns.

    If several rows share a retained id, the one with the longest text is kept. Rows with a null id and documents
    with no words have no links and are retained.
    """
    doc_id = column(id_column)
    text = column(text_column)
    joined = jaccard_join(
        documents,
        count_links=False,
        id_column=id_column,
        text_column=text_column,
        **options,
    )
    dup_id_col = unique_column_name(documents, "gone")
    rank_col = unique_column_name(documents, "place")
    duplicates = stage(
        joined.where(doc_id != F.col("component_id")).select(doc_id.alias(dup_id_col)),
        "duplicates",
    )
    deduped = documents.where(doc_id.isNotNull()).join(
        duplicates, doc_id == F.col(dup_id_col), "left_anti"
    )
    ranked = deduped.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(doc_id).orderBy(_longest_first(text))),
    )
    return (
        ranked.where(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(documents.where(doc_id.isNull()))
    )


def _longest_first(text: Column) -> Column:
    return F.struct(
        (-F.zeroifnull(F.octet_length(text))).alias("shortness"),
        F.xxhash64(text).alias("hash"),
    )


def _meets_threshold(
    overlap: Column | np.ndarray, size: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return overlap * 100 >= size * percent


def _shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace `text` with its shingle set's size, fingerprint and `tokens` in the lowest `share` of the hash range."""
    max_hash = np.uint64(int(share * 2**64) - 1)

    def compute_shingles(chunk: pa.Array) -> pa.Array:
        sets = []
        for hashes in window_hashes(split_words(pc.ascii_lower(chunk)), width):
            sorted_hashes = np.sort(hashes)
            sets.append(
                np.delete(
                    sorted_hashes,
                    np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]),
                )
            )
        sampled = [tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets]
        return arrays.struct_array(
            size=np.array([len(tokens) for tokens in sets], np.int64),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(tokens) for tokens in sets], pa.binary()
            ),
            tokens=arrays.list_array(
                np.concatenate(sampled).view(np.int64),
                arrays.bounds_of(list(map(len, sampled))),
            ),
        )

    shingles = apply_text_kernel(
        compute_shingles,
        "size long, fingerprint binary, tokens array<long>",
        F.col("text"),
    )
    return texts.select("id", "pick", shingles.alias("set")).select(
        "id", "pick", "set.*"
    )


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and fingerprint, and each distinct set's first document and copy count."""
    first = F.min(F.struct("pick", "size", "fingerprint")).alias("first")
    sets = stage(
        profiles.groupBy("id")
        .agg(first, F.count("*").alias("rows"))
        .select("id", "rows", "first.*"),
        "sets",
    )
    grouped = sets.where("size > 0").groupBy("fingerprint", "size")
    unique_sets = grouped.agg(
        F.min(F.struct("id", "pick", "rows")).alias("first"),
        F.count("*").alias("copies"),
    )
    return sets, stage(
        unique_sets.select("fingerprint", "size", "copies", "first.*"), "equal-sets"
    )


def _prefilter_fraction(percent: int) -> float:
    """Return a token sampling fraction large enough to prove that a mostly unique text has no links."""
    return min(1.0, 1.4 * (100 - percent) / 100 + 0.04)


def _prefilter_sets(
    unique_sets: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Return the sets whose overlap bound against the rest of the corpus, treated as one group, meets the threshold.

    A token is exclusive to a set (`own`) if it occurs only in copies of that set. Tokens not sampled in `profiles`
    are assumed to be shared, and an id with multiple rows always passes, so there are no false negatives.
    """
    postings = profiles.select("id", F.explode("tokens").alias("token"))
    doc_freq = postings.groupBy("token").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    counts = unique_sets.join(
        doc_freq.groupBy("id", "copies").agg(F.count("*").alias("own")),
        ["id", "copies"],
        "left",
    )
    is_candidate = _meets_threshold(
        F.col("size") - F.zeroifnull("own"), F.col("size"), percent
    ) | (F.col("rows") > 1)
    return stage(counts.where(is_candidate).select("id", "pick"), "candidates")


def _rank_tokens(sets: DataFrame, unique_sets: DataFrame, percent: int) -> DataFrame:
    """Return each distinct candidate set with the tokens it shares with other sets, ordered rarest first.

    Prefix filtering: linked sets must share one of their first n_probes tokens. Both anchors are min-hashes over tokens
    about as frequent as the last probe, so near-duplicates tend to share anchors despite edits and boilerplate.
    """
    sets = stage(sets.select("id", "tokens"), "shingles")
    postings = sets.select("id", F.explode("tokens").alias("token"))
    shared = postings.groupBy("token").count().where("count > 1").hint("rebalance")
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "token")))
    ranked = (
        postings.join(shared, "token")
        .groupBy("id")
        .agg(rarest_first.alias("ranked"))
        .join(unique_sets, "id")
    )
    ranked = ranked.withColumn(
        "n_probes", F.expr(f"int(size(ranked) - (size * {percent} + 99) div 100 + 1)")
    )
    probe_freq = F.element_at("ranked", F.col("n_probes"))["count"]
    freq_band = F.filter(
        "ranked", lambda entry: entry["count"].between(probe_freq / 2, probe_freq * 2)
    )
    anchors = F.array_min(freq_band["token"]).alias("anchor"), F.array_max(
        freq_band["token"]
    ).alias("second_anchor")
    tokens = F.col("ranked.token").alias("tokens")
    ranked = stage(
        ranked.where("n_probes > 0").select(
            "id", "size", "copies", "n_probes", *anchors, tokens
        ),
        "ranked",
    )
    remove_staged(sets)
    return ranked


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Add `group` by hash-partitioning each anchor's sets into as many groups (`parts`) as they require."""
    total_weight = F.sum(F.ceil(F.col("size") / TOKENS_PER_SEAT))
    hot_anchors = (
        sets.groupBy("anchor")
        .agg(F.ceil(total_weight / group_size).alias("parts"))
        .where("parts > 1")
    )
    group_id = F.xxhash64("anchor", F.pmod(F.xxhash64("anchor", "id"), "parts"))
    grouped = sets.join(stage(hot_anchors, "anchors"), "anchor", "left").withColumn(
        "group", group_id
    )
    return grouped.drop("anchor", "second_anchor")


def _link_dense_sets(
    sets: DataFrame, group_size: int, percent: int
) -> DataFrame | None:
    """Return (id, root) components from verified within-group links in dense clusters, or None if there are none.

    Sets are partitioned once per anchor, so a group in one partitioning overlaps many groups in the other.
    """
    anchors = (F.xxhash64(F.lit(name), name) for name in ("anchor", "second_anchor"))
    grouped = union_by_name(
        *(
            _assign_groups(sets.withColumn("anchor", anchor), group_size)
            for anchor in anchors
        )
    )
    links = _compute_links(
        _with_self_join_roles(grouped.where(F.col("parts") > CROWD_GROUPS)), percent
    )
    return (
        None
        if links.isEmpty()
        else connected_components(links.select("id", "root")).withColumnRenamed(
            "node", "id"
        )
    )


def _mark_large_components(
    sets: DataFrame, components: DataFrame, group_size: int
) -> DataFrame:
    """Add `crowd`: the set's component root if the component is large enough to fill its own groups, else null."""
    large_components = (
        components.groupBy("root")
        .count()
        .where(F.col("count") >= group_size)
        .hint("rebalance")
    )
    clusters = components.join(large_components, "root").select(
        "id", F.col("root").alias("crowd")
    )
    return stage(
        sets.join(clusters, "id", "left").withColumn(
            "anchor", F.xxhash64("anchor", "crowd")
        ),
        "crowds",
    )


def _token_group_matrix(members: DataFrame) -> DataFrame:
    """Return each group's token union, probe union, and minimum and maximum set size."""

    def collect_union(tokens: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(tokens)))

    matrix = members.groupBy("group").agg(
        collect_union(F.col("tokens")).alias("union"),
        collect_union(F.slice("tokens", 1, F.col("n_probes"))).alias("probes"),
        F.struct(F.min("size").alias("least"), F.max("size").alias("most")).alias(
            "sizes"
        ),
    )
    return stage(matrix, "token-groups")


def _groups_sharing_probes(matrix: DataFrame) -> DataFrame:
    """Return candidate group pairs (`home`, `group`) with their set size ranges, one row per shared probe token."""
    probes = matrix.select("group", "sizes", F.explode("probes").alias("token"))
    left_probes = probes.withColumnsRenamed({"group": "home", "sizes": "home_sizes"})
    return join_salted(left_probes, probes, ["token"]).where(
        F.col("home") < F.col("group")
    )


def _groups_across_components(matrix: DataFrame, members: DataFrame) -> DataFrame:
    """Return group pairs like `_groups_sharing_probes`, without generating pairs within a dense cluster.

    A `side` is either a dense cluster or a single group outside any cluster. Probes are joined to the other sides
    first, then expanded to those sides' groups.
    """
    side = F.struct(
        "crowd", F.when(F.col("crowd").isNull(), F.col("group")).alias("group")
    ).alias("side")
    with_clusters = matrix.join(members.select("group", "crowd").distinct(), "group")
    probes = stage(
        with_clusters.select(
            "group", "sizes", side, F.explode("probes").alias("token")
        ),
        "probes",
    )
    left_probes = probes.withColumnsRenamed(
        {"group": "home", "sizes": "home_sizes", "side": "home_side"}
    )
    matches = join_salted(
        left_probes, probes.select("token", "side").distinct(), ["token"]
    ).where("home_side < side")
    return join_salted(stage(matches, "outward-probes"), probes, ["token", "side"])


def _filter_candidate_queries(
    members: DataFrame, matrix: DataFrame, group_pairs: DataFrame, percent: int
) -> DataFrame:
    """Return one row per set and `group` paired with its `home` group, if the overlap bound meets the threshold."""
    neighbours = group_pairs.where(
        _meets_threshold(F.col("home_sizes.most"), F.col("sizes.least"), percent)
        & _meets_threshold(F.col("sizes.most"), F.col("home_sizes.least"), percent)
    )
    neighbours = stage(neighbours.select("home", "group").distinct(), "neighbours")
    queries = members.withColumnRenamed("group", "home").join(neighbours, "home")
    unions = matrix.select("group", "union").join(neighbours, "group", "left_semi")
    overlap_bound = F.size(F.array_intersect("union", "tokens")).cast("long")
    candidates = queries.join(unions, "group").where(
        _meets_threshold(overlap_bound, F.col("size"), percent)
    )
    return stage(candidates.drop("union"), "queries")


def _open_groups(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Compare each group with itself and its candidate queries, returning (id, root, links) rows per group pair."""
    targets = members.join(
        stage(queries.select("home", "group").distinct(), "opened-groups"), "group"
    )
    pair_rows = (
        _with_self_join_roles(members)
        .unionByName(queries.withColumns({"asks": F.lit(True), "hosts": F.lit(False)}))
        .unionByName(targets.withColumns({"asks": F.lit(False), "hosts": F.lit(True)}))
    )
    return _compute_links(pair_rows, percent)


def _with_self_join_roles(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"home": F.col("group"), "asks": F.lit(True), "hosts": F.lit(True)}
    )


def _compute_links(df: DataFrame, percent: int) -> DataFrame:
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    grouped = df.repartition(
        shuffle_partitions(df.sparkSession), "home", "group"
    ).groupBy("home", "group")
    links = grouped.applyInArrow(
        lambda table: _compare_group(table, percent), "id long, root long, links long"
    )
    return stage(links, "links")


def _components_by_fingerprint(unique_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component root and per-document link count for each fingerprint."""
    roots = connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = unique_sets.join(degrees, "id", "left").join(roots, "id", "left")
    total_links = F.zeroifnull("links") + F.col("copies") - 1
    root = F.coalesce("root", "id").alias("root")
    return stage(
        joined.select("fingerprint", root, total_links.alias("links")), "components"
    )


def _compare_group(table: pa.Table, percent: int) -> pa.Table:
    """Return the local component root and link count for each linked set in one group pair."""
    ids, sizes, copies, is_query, is_target = (
        table[c].to_numpy() for c in ("id", "size", "copies", "asks", "hosts")
    )
    overlap = _intersection_sizes(table["tokens"].combine_chunks(), is_query, is_target)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(is_query, is_target)] = _meets_threshold(
        overlap, sizes[is_query, None] + sizes[is_target] - overlap, percent
    )
    adjacency |= adjacency.T | np.eye(len(ids), dtype=bool)
    roots = ids
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = new_roots
    links = adjacency @ copies - copies
    return pa.table(
        {"id": ids[links > 0], "root": roots[links > 0], "links": links[links > 0]}
    )


def _intersection_sizes(
    sets: pa.ListArray, asks: np.ndarray, hosts: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the query sets (`asks` mask) and target sets (`hosts` mask)."""
    tokens, offsets = arrays.flatten_lists(sets)
    order = tokens.argsort()
    rows = arrays.row_numbers(offsets)[order]
    cols = arrays.bounds_of(np.diff(tokens[order]) != 0)
    overlap = np.zeros((asks.sum(), hosts.sum()), np.int64)
    n_cols = cols[-1] + 1
    for start in range(0, n_cols, _PRODUCT_COLUMNS):
        block = slice(*cols.searchsorted([start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_PRODUCT_COLUMNS, n_cols - start)), np.float32
        )
        incidence[rows[block], cols[block] - start] = 1
        overlap += (incidence[asks] @ incidence[hosts].T).astype(np.int64)
    return overlap
