"""Find each company's most similar employers by the Jaccard similarity of their skill sets.

The result is exact. Companies with the same skill set have the same peers, and only the first few of them by
name (the set's representatives) can be selected as a peer, so the search runs on distinct sets.

Two sets are matched using their intersection as the join key. Each set is exploded into the subsets that omit
up to ``depth`` skills, and only the top few companies are kept per subset, which makes a pass linear in the
number of sets. The depth increases for sets whose peers are not yet provably the best.

Sets without close neighbours need two more steps. First, the companies with the smallest sets containing selected
skill pairs give a similarity threshold, again at linear cost. A peer that shares at most two skills must be among
the smallest sets containing them. A peer that shares more is joined on the two rarest shared skills, and only if
enough skills remain on both sides to reach the threshold (prefix and positional filtering). That join has no linear
bound, but compares a small and decreasing fraction of all pairs.
"""

from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skillmarket.operators.job_views import company_skill_sets
from skillmarket.operators.relational import (
    join_lookup,
    salted_join,
    get_shuffle_partitions,
    get_top_n_per_group,
)
from skillmarket.sources.scratch import materialize, materialize_with_metrics
from skillmarket.sources.warehouse import Warehouse

# Cost per generated subset and fixed overhead per pass, measured in set comparisons. These only affect performance.
SUBSET_COST = 30
PASS_COST = 10_000_000

# The similarity threshold is computed from skill pairs at most this many positions apart in a set sorted rarest first.
THRESHOLD_DISTANCE = 2

# Companies that share a skill pair are hashed into blocks of about this size to spread them across tasks.
HOLDERS_PER_BLOCK = 1000


def company_peers(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Return each company's ``n`` most similar peers that share a skill, breaking ties by ascending name."""
    return find_nearest_peers(company_skill_sets(warehouse), n)


def find_nearest_peers(company_skills: DataFrame, n: int) -> DataFrame:
    """Compute ``company_peers`` from a DataFrame of ``company_name`` and distinct, non-empty ``skills``."""
    # Keep one extra candidate, since a company appears among the top matches for its own skill set.
    top_k = n + 1
    companies = materialize(_encode_skill_sets(company_skills), "company-skills")
    representatives = materialize(
        get_top_n_per_group(companies, ["set_id"], top_k, "company_name"), "set-leaders"
    )
    counts_by_size = dict(representatives.groupBy("size").count().collect())

    # ``bar`` is a set's similarity threshold: a known lower bound on the similarity of its k-th best peer.
    skill_sets = representatives.filter(col("place") == 1).select(
        "set_id", "size", "codes"
    )
    unresolved_sets = skill_sets.withColumn("bar", lit(0.0))
    resolved_dfs = []
    depth = 1
    while True:
        # The right-hand side is an upper bound on the similarity of any peer missed at this depth.
        is_resolved = col("bar") > col("size") / (col("size") + depth + 1)
        top_candidates = _select_top_candidates(
            _join_on_subsets(unresolved_sets, representatives, depth, top_k), top_k
        )
        results, metrics = materialize_with_metrics(
            top_candidates, "best-peers", unproven=count_if(~is_resolved)
        )
        resolved_dfs.append(results.filter(is_resolved))
        unresolved_sets = skill_sets.join(
            results.filter(~is_resolved).select("set_id", "bar"), "set_id"
        )
        depth += 1
        if not _worth_another_pass(metrics["unproven"], counts_by_size, depth):
            break
    if metrics["unproven"]:
        resolved_dfs.append(
            _find_distant_peers(unresolved_sets, representatives, top_k)
        )

    peers_excluding_self = F.slice(
        F.filter("best", lambda peer: peer["peer_name"] != col("company_name")), 1, n
    )
    return (
        salted_join(
            companies, reduce(DataFrame.union, resolved_dfs), "set_id", "company_name"
        )
        .select("company_name", posexplode(peers_excluding_self))
        .selectExpr(
            "company_name",
            "pos + 1 AS place",
            "col.peer_name",
            "col.shared_skills",
            "col.similarity",
        )
    )


def _encode_skill_sets(company_skills: DataFrame) -> DataFrame:
    """Hash skills to 64-bit ``codes`` and XOR them into a set ID, so subset IDs can be derived incrementally."""
    return company_skills.withColumn(
        "codes", transform("skills", lambda skill: xxhash64(skill))
    ).selectExpr(
        "company_name",
        "codes",
        "size(codes) AS size",
        "aggregate(codes, 0L, (id, code) -> id ^ code) AS set_id",
    )


def _worth_another_pass(
    num_unresolved: int, counts_by_size: dict[int, int], depth: int
) -> bool:
    """Return whether a subset pass at ``depth`` is cheaper than comparing unresolved sets with all representatives."""
    num_subsets = sum(
        n * comb(size, omitted)
        for size, n in counts_by_size.items()
        for omitted in range(depth + 1)
    )
    num_comparisons = num_unresolved * sum(counts_by_size.values())
    return PASS_COST + SUBSET_COST * num_subsets < num_comparisons and depth < max(
        counts_by_size
    )


def _explode_subsets(skill_sets: DataFrame, depth: int) -> DataFrame:
    """Explode each set into one row per non-empty ``subset`` omitting at most ``depth`` skills, with its size."""
    initial_columns = {
        "subset": col("set_id"),
        "shared_skills": col("size"),
        "at": lit(-1),
    }
    subsets = skill_sets.repartition(
        get_shuffle_partitions(skill_sets), "set_id"
    ).withColumns(initial_columns)
    for _ in range(depth):
        # Remove skills in ascending index order. The index past the end of the array is a no-op.
        subsets = subsets.withColumn(
            "at", expr("explode(sequence(least(at + 1, size), size))")
        ).withColumns(
            {
                "subset": expr("subset ^ coalesce(get(codes, at), 0)"),
                "shared_skills": expr("shared_skills - int(at < size)"),
            }
        )
    return subsets.filter(col("shared_skills") > 0)


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("peer_size") - overlap)


def _join_on_subsets(
    skill_sets: DataFrame, representatives: DataFrame, depth: int, top_k: int
) -> DataFrame:
    """Find peers with at most ``depth`` unshared skills per side. Per subset, the smallest sets are most similar."""
    peers = _explode_subsets(representatives, depth).selectExpr(
        "subset", "size AS peer_size", "company_name AS peer_name"
    )
    overlap = col("shared_skills")
    return (
        _explode_subsets(skill_sets, depth)
        .filter(overlap / col("size") >= col("bar"))
        .join(
            get_top_n_per_group(
                peers, ["subset"], top_k, "peer_size", "peer_name"
            ).hint("merge"),
            "subset",
        )
        .filter(_jaccard_similarity(overlap) >= col("bar"))
        .groupBy("set_id", "size", "peer_name", "peer_size")
        .agg(F.max(overlap).alias("shared_skills"))
    )


def _find_distant_peers(
    unresolved_sets: DataFrame, representatives: DataFrame, top_k: int
) -> DataFrame:
    """Find the ``top_k`` peers of the sets that the subset passes left unresolved."""
    exploded = representatives.select(
        "company_name", "set_id", "size", "place", explode("codes").alias("code")
    )
    with_counts = join_lookup(
        exploded,
        materialize(exploded.groupBy("code").count(), "skill-holders"),
        "code",
        "company_name",
    )
    rarest_first = sort_array(collect_list(struct("count", "code")))["code"].alias(
        "codes"
    )
    sorted_sets = materialize(
        with_counts.groupBy("company_name", "set_id", "size", "place").agg(
            rarest_first
        ),
        "by-rarity",
    )
    renames = {
        "company_name": "peer_name",
        "size": "peer_size",
        "codes": "peer_codes",
        "rest": "peer_rest",
    }
    peer_pairs = (
        _explode_skill_pairs(sorted_sets)
        .select("pair", *renames)
        .withColumnsRenamed(renames)
    )

    def build_probes(thresholds: DataFrame) -> DataFrame:
        return _explode_skill_pairs(
            sorted_sets.filter(col("place") == 1).join(
                thresholds.select("set_id", "bar"), "set_id"
            )
        )

    smallest_peers = materialize(
        get_top_n_per_group(peer_pairs, ["pair"], top_k, "peer_size", "peer_name"),
        "smallest-holders",
    )
    seed_matches = (
        build_probes(unresolved_sets)
        .filter(col("distance") <= THRESHOLD_DISTANCE)
        .join(smallest_peers, "pair")
    )
    lower_bounds = (
        _select_top_candidates(_overlaps(seed_matches), top_k)
        .select("set_id", "bar")
        .union(unresolved_sets.select("set_id", "bar"))
    )
    probes = build_probes(
        materialize(
            lower_bounds.groupBy("set_id").agg(F.max("bar").alias("bar")), "bars"
        )
    )
    low_overlap_probes = probes.filter(
        when(col("rest") < 0, 1).otherwise(2) / col("size") >= col("bar")
    )
    candidates = _overlaps(_join_on_rare_pairs(probes, peer_pairs)).union(
        _overlaps(low_overlap_probes.join(smallest_peers, "pair"))
    )
    return _select_top_candidates(candidates.distinct(), top_k)


def _explode_skill_pairs(skill_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per skill ``pair`` and one row per single skill.

    ``rest`` is the number of skills after the pair, or -1 for a single skill.
    """
    return (
        skill_sets.repartition(get_shuffle_partitions(skill_sets), "set_id")
        .withColumn("first", expr("explode(sequence(0, size - 1))"))
        .withColumn("second", expr("explode(sequence(first + 1, size))"))
        .withColumn("pair", expr("codes[first] ^ coalesce(get(codes, second), 0)"))
        .withColumns(
            {"rest": expr("size - 1 - second"), "distance": expr("second - first")}
        )
        .drop("first", "second", "place")
    )


def _join_on_rare_pairs(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join probes to peers that can meet the threshold if the pair is the rarest two of three or more shared skills.

    On the peer side, the bound depends only on ``peer_size`` and ``peer_rest``, so whole groups are pruned before
    individual peers are joined.
    """
    group_keys = ["pair", "peer_size", "peer_rest"]
    holders = holders.filter(col("peer_rest") > 0)
    num_blocks = ceil(count("*") / HOLDERS_PER_BLOCK).alias("blocks")
    peer_groups = materialize(
        holders.groupBy(*group_keys).agg(num_blocks), "holder-classes"
    ).hint("merge")
    max_overlap = 2 + least("rest", "peer_rest")
    candidates = (
        probes.filter(col("rest") > 0)
        .join(peer_groups, "pair")
        .filter(_jaccard_similarity(max_overlap) >= col("bar"))
    )
    replicated_probes = candidates.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    ).drop("blocks")
    salted_peers = holders.join(peer_groups, group_keys).withColumn(
        "block", pmod(F.hash("peer_name"), "blocks")
    )
    return replicated_probes.join(salted_peers.hint("merge"), [*group_keys, "block"])


def _overlaps(matches: DataFrame) -> DataFrame:
    """Return the distinct matches that meet their set's similarity threshold, with their ``shared_skills`` count."""
    overlap = F.size(array_intersect("codes", "peer_codes"))
    qualifying_matches = matches.filter(
        _jaccard_similarity(overlap) >= col("bar")
    ).withColumn("shared_skills", overlap)
    return qualifying_matches.select(
        "set_id", "size", "peer_name", "peer_size", "shared_skills"
    ).distinct()


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Collect each set's ``top_k`` candidates into ``best``.

    The threshold ``bar`` is the k-th candidate's similarity, or 0 if there are fewer than ``top_k`` candidates.
    """
    scored = candidates.withColumn(
        "similarity", _jaccard_similarity(col("shared_skills"))
    )
    peer_struct = struct("place", "peer_name", "shared_skills", "similarity")
    return (
        get_top_n_per_group(scored, ["set_id"], top_k, desc("similarity"), "peer_name")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(peer_struct)).alias("best"),
            when(count("*") == top_k, F.min("similarity")).otherwise(0.0).alias("bar"),
        )
    )
