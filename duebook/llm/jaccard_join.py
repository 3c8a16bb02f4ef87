"""Cluster near-duplicate documents using a grouped prefix join on word shingles.

The method follows GroupJoin (Bouros, Ge and Mamoulis, PVLDB 2012):

1. Documents with identical shingle sets are deduplicated into one *member*.
2. Shingles are ordered rarest first. Those unique to one document cannot match, so only their
   count is kept. Most members have only unique shingles in their prefix and are pruned here.
3. Members with the same size and prefix form one *group*. Group pairs go through the prefix,
   length and positional filters before they are expanded to member pairs and verified.

A cluster of near-duplicates would produce a quadratic number of pairs, so each group is first
compared only with its most central candidate. Members that match the same *hub* are already in one
cluster, so their pairs are skipped. All other candidates are verified, so the clusters are exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.documents import doc_id_from_key, join_by_row_key, row_key
from duebook.llm.shingles import HASH_BITS, summarize_shingle_sets, shared_shingles
from duebook.llm.similarity import JaccardThreshold
from duebook.operators.components import connected_components
from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `jaccard_join`.

    Attributes:
        classes: Cluster assignment for each input row: its `key`, `doc_id` and `n_shingles`;
            `component_id`, the smallest id in its cluster; and `is_first`, which flags one
            distinct row per cluster.
        links: Verified pairs of distinct shingle sets, at least enough to connect each cluster:
            `left_id` and `right_id`, the first document with each set, and their `similarity`.
    """

    classes: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    all_links: bool = False,
) -> NearDuplicates:
    """Link and cluster documents whose shingle sets meet the Jaccard `similarity` threshold.

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than `shingle_words`
    words forms a single shingle. Text that is null or blank has no shingles and is never linked.
    Rows are compared by text even if their ids are null or duplicated; a cluster with only null
    ids has a null `component_id`.

    Args:
        all_links: Also return links that are not needed to connect the clusters. A set of n
            distinct, mutually similar documents then produces n * (n - 1) / 2 links.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    threshold = JaccardThreshold(similarity)
    texts = docs.select(row_key(), "text")
    with scratch_scope(docs.sparkSession) as persist:
        summaries = materialize(
            summarize_shingle_sets(texts, shingle_words), "shingle-sets"
        )
        member_id = _member_id(summaries)
        first_keys = summaries.groupBy("fingerprint", "size").agg(
            F.min("key").alias("key")
        )
        members = materialize(
            first_keys.where(F.col("size") > 0).select("*", member_id), "members"
        )

        shared = shared_shingles(
            texts.select(member_id, "text"), summaries, shingle_words
        )
        sets = _with_prefixes(
            members, materialize(shared, "shared-shingles"), threshold
        )
        find_links = _find_all_links if all_links else _find_connecting_links
        links = persist(
            find_links(materialize(sets, "prefixed-sets"), threshold), "links"
        )
        clusters = persist(_assign_clusters(summaries, members, links), "classes")
    ids = [
        doc_id_from_key(F.col(f"{side}_key")).alias(f"{side}_id")
        for side in ("left", "right")
    ]
    return NearDuplicates(clusters, links.select(*ids, "similarity"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one copy of the first document in each `jaccard_join` cluster, with all its columns."""
    clusters = jaccard_join(docs, shingle_words, similarity).classes
    key_counts = materialize(
        clusters.where("is_first").groupBy("key").count(), "first-documents"
    )
    unique_keys, dup_keys = (
        key_counts.where(cond) for cond in ("count = 1", "count > 1")
    )
    result = join_by_row_key(docs, unique_keys, "left_semi")
    if not dup_keys.isEmpty():
        result = result.union(
            join_by_row_key(docs, dup_keys, "left_semi").dropDuplicates(["key"])
        )
    return result.select("row.*")


def _member_id(summaries: DataFrame) -> Column:
    """Build a numeric member id for each row `key`.

    Uses the document id, which compresses best, or a hash of the key if distinct texts share an id.
    """
    variants = summaries.groupBy("key.id").agg(
        (F.min("key.variant") != F.max("key.variant")).alias("differ")
    )
    no_id_conflicts = variants.where("differ").isEmpty()
    return (F.col("key.id") if no_id_conflicts else F.xxhash64("key")).alias("member")


def _with_prefixes(
    members: DataFrame, shared: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add `prefix` and `group`, dropping members whose prefix has only `unshared` shingles."""
    shared_prefix_length = (
        threshold.prefix_length(F.col("size")) - F.col("unshared")
    ).cast("int")
    return (
        members.select("member", "key", "size")
        .join(shared, "member")
        .withColumn("unshared", F.col("size") - F.size("shared"))
        .where(shared_prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, shared_prefix_length))
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _find_all_links(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find all similar member pairs. Each member is its own hub, so no pair is skipped."""
    members = sets.drop("key", "shared").withColumn("hub", F.col("member"))
    return _verify_pairs(_find_cross_hub_pairs(members, threshold), sets, threshold)


def _find_connecting_links(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find enough verified member pairs to produce the same clusters as all similar pairs."""
    hub_links = materialize(
        _verify_pairs(_find_hub_pairs(sets, threshold), sets, threshold), "hub-links"
    )
    hubs = hub_links.select(F.col("left").alias("member"), F.col("right").alias("hub"))
    members = sets.drop("key", "shared").join(hubs, "member", "left")
    members = materialize(
        members.withColumn("hub", F.coalesce("hub", "member")), "placed-members"
    )
    return hub_links.union(
        _verify_pairs(_find_cross_hub_pairs(members, threshold), sets, threshold)
    )


def _build_postings(members: DataFrame, *subgroup_cols: str) -> DataFrame:
    """Build an inverted index with one row per prefix `shingle` of each group or subgroup.

    The `entry` struct describes the group. It sorts highest for the most central group: the one
    with the fewest unshared shingles, then the one whose rarest shared shingle is most frequent.
    """
    groups = members.groupBy("group", "size", "unshared", "prefix", *subgroup_cols).agg(
        F.min("member").alias("first")
    )
    entry = F.struct(
        (-F.col("unshared")).alias("closeness"),
        F.shiftright(F.col("prefix")[0], HASH_BITS).alias("lowest_grade"),
        "size",
        "first",
        "group",
        *subgroup_cols,
        (F.col("unshared") + F.col("place")).alias("position"),
    )
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return materialize(exploded.select("shingle", entry.alias("entry")), "postings")


def _with_leader(postings: DataFrame) -> DataFrame:
    """Add each shingle's leader (its most central entry) to the postings as `other`."""
    leaders = materialize(
        postings.groupBy("shingle").agg(F.max("entry").alias("other")), "leaders"
    )
    return postings.join(leaders, "shingle")


def _passes_candidate_filters(threshold: JaccardThreshold) -> Column:
    """Check whether a shingle's `entry` and `other` pass the length and positional filters."""
    entry, other = F.col("entry"), F.col("other")
    return threshold.sizes_fit(entry["size"], other["size"]) & threshold.positions_fit(
        entry["size"], entry["position"], other["size"], other["position"]
    )


def _find_hub_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each member with the first member of its most central candidate group."""
    candidate = F.when(_passes_candidate_filters(threshold), F.col("other")).otherwise(
        F.col("entry")
    )
    hubs = (
        _with_leader(_build_postings(sets))
        .groupBy("entry.group")
        .agg(F.max(candidate).alias("hub"))
    )
    return (
        sets.join(materialize(hubs, "hubs"), "group")
        .select(F.col("member").alias("left"), F.col("hub.first").alias("right"))
        .where(F.col("left") != F.col("right"))
    )


def _find_cross_hub_pairs(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find all pairs of members with different hubs whose groups pass the candidate filters.

    If two postings have different hubs, at least one is outside the hub of the shingle's leader,
    so only the postings outside that hub need to be joined to the full index.
    """
    postings = _build_postings(members, "hub")
    hubs_differ = F.col("entry.hub") != F.col("other.hub")
    off_hub_postings = (
        _with_leader(postings)
        .where(hubs_differ)
        .select("shingle", F.col("entry").alias("other"))
    )
    pair_keys = [
        F.struct(f"{side}.group", f"{side}.hub") for side in ("entry", "other")
    ]
    group_pairs = (
        lookup_join(
            postings, off_hub_postings, ["shingle"], "inner", spread_by=["entry"]
        )
        .where(hubs_differ & _passes_candidate_filters(threshold))
        .select(
            F.least(*pair_keys).alias("left_part"),
            F.greatest(*pair_keys).alias("right_part"),
        )
        .distinct()
    )
    pairs = materialize(group_pairs, "group-pairs")
    for side in ("left", "right"):
        join_key = F.struct("group", "hub").alias(f"{side}_part")
        pairs = pairs.join(
            members.select(join_key, F.col("member").alias(side)), f"{side}_part"
        )
    return pairs.select("left", "right")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the (`left`, `right`) pairs that meet the threshold; add row keys and `similarity`."""
    for side in ("left", "right"):
        side_cols = [
            F.col(name).alias(f"{side}_{name}") for name in ("key", "size", "shared")
        ]
        pairs = pairs.join(sets.select(F.col("member").alias(side), *side_cols), side)
    overlap = F.size(F.array_intersect("left_shared", "right_shared"))
    left_size = F.col("left_size")
    right_size = F.col("right_size")
    similarity = (overlap / (left_size + right_size - overlap)).alias("similarity")
    return pairs.where(threshold.is_reached(overlap, left_size, right_size)).select(
        "left", "right", "left_key", "right_key", similarity
    )


def _assign_clusters(
    summaries: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each row to a cluster, identified by the smallest key in its connected component."""
    nodes = members.select(F.col("member").alias("node"), "fingerprint", "key")
    components = connected_components(nodes, links.select("left", "right"))
    roots = materialize(
        components.groupBy("component").agg(F.min("key").alias("head")), "heads"
    )
    root_by_fingerprint = components.join(roots, "component").select(
        "fingerprint", "head"
    )
    key = F.col("key")
    root_key = F.coalesce("head", "key")
    return summaries.join(root_by_fingerprint, "fingerprint", "left").select(
        key,
        doc_id_from_key(key).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(root_key).alias("component_id"),
        (key == root_key).alias("is_first"),
    )
