"""Group documents by the Jaccard similarity of their word shingles, using an exact size-aware set similarity join.

Prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar sets must overlap. Small
(light) sets are joined on every two-element subset of their prefix, which is selective but quadratic in the prefix
length. Large (heavy) sets are joined through the inverted lists of single shingles. The size boundary minimises the
estimated cost, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).

A bucket (a subset or an inverted list) is never fully self-joined. Its members are first compared with one central
member, which groups near-duplicates in linear time. Then only members of different groups are compared, in tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.llm.components import connected_components, with_component_label
from stratalog.llm.corpus import DOC_KEY, restore_nullable_id, with_findings
from stratalog.llm.scratch import ScratchSpace, Stored, store
from stratalog.llm.shingle_sets import build_shingle_sets

# Writing and shuffling one subset costs about as much as scanning this many inverted list entries in a join.
SUBSET_COST = 512

_SIZE_STEP = 1.25
_TILE_MEMBERS = 1024


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least `threshold`, which must exceed 0.5. Sets smaller than `boundary` are treated as
    light. The boundary defaults to a cost-based estimate and never affects the result.

    A text with fewer than `shingle_words` words forms one shingle. A text that is null or has no words never matches.
    Duplicate rows get identical results. Null ids sort last. Texts are never truncated.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        grouped = _group_similar_documents(
            scratch, docs, shingle_words, threshold, boundary
        )
        columns = (
            restore_nullable_id(),
            "size",
            restore_nullable_id(F.coalesce("leader._id", "_id")),
        )
        return store(
            grouped.select(*columns).toDF("doc_id", "n_shingles", "component_id"),
            "similarity-groups",
        ).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row of each group in `similarity_groups`, unchanged. Rows without words are all kept."""
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        grouped = _group_similar_documents(
            scratch, docs, shingle_words, threshold, None
        ).where("leader IS NOT NULL")
        key_counts = grouped.groupBy(
            *DOC_KEY, (F.struct(*DOC_KEY) == F.col("leader")).alias("leads")
        ).count()
        duplicates = store(
            key_counts.where("NOT leads OR count > 1"),
            "near-duplicates",
            repeated=F.count_if("leads"),
        )
    joined, findings_col = with_findings(docs, duplicates)
    deduplicated = joined.where(F.col(findings_col).isNull())
    if duplicates.totals["repeated"]:
        deduplicated = deduplicated.union(
            joined.where(F.col(findings_col)["leads"]).dropDuplicates([findings_col])
        )
    return deduplicated.drop(findings_col)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct shingle sets that `similarity_groups` links, and a document-to-set mapping.

    The first DataFrame has `one_id`, `other_id` and `similarity`, where a set is identified by its minimum document
    id. The second maps each row's `doc_id` to that `set_id`. The number of pairs is quadratic in the size of a
    near-duplicate group, so use this only when the groups alone are not enough.
    """
    ratio = _to_fraction(threshold)
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        sets = build_shingle_sets(scratch, docs, shingle_words, ratio)
        entries = scratch.write(
            _build_bucket_entries(
                sets.shared.rows, ratio, choose_size_boundary(sets.shared.rows, ratio)
            )
        )
        empty_groups = sets.distinct.where("false").select(
            "node", F.col("node").alias("component")
        )
        candidates = scratch.write(
            _pair_across_groups(scratch, entries.rows, empty_groups, ratio)
        )
        edges = scratch.write(_verified(candidates.rows, sets.shared, ratio)).rows
        for endpoint in ("node", "partner"):
            ids = sets.distinct.select(
                F.col("node").alias(endpoint),
                F.col("first._id").alias(f"{endpoint}_id"),
            )
            edges = ids.join_from(edges, [endpoint], spread_by=["node", "partner"])
        ordered_ids = (
            restore_nullable_id(func("node_id", "partner_id"))
            for func in (F.least, F.greatest)
        )
        members = sets.distinct.select("digest", "first").join_from(
            sets.documents, ["digest"], "left", spread_by=DOC_KEY
        )
        membership = members.select(
            restore_nullable_id(), restore_nullable_id(F.coalesce("first._id", "_id"))
        ).toDF("doc_id", "set_id")
        pairs = edges.select(*ordered_ids, "similarity").toDF(
            "one_id", "other_id", "similarity"
        )
        return store(pairs, "similar-pairs").rows, store(membership, "equal-sets").rows


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the set size from which scanning inverted lists is cheaper overall than enumerating subsets.

    Costs are aggregated into geometrically growing size bins, so fewer than 100 rows are collected to the driver.
    """
    prefix_length = _prefix_length(2, threshold).cast("double")
    scan_cost = F.aggregate(
        F.slice("frequencies", 1, _prefix_length(1, threshold)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    cost_delta = SUBSET_COST * prefix_length * (prefix_length - 1) / 2 - (
        SUBSET_COST * (prefix_length - 1) + scan_cost
    )
    size_bins = sets.groupBy(F.floor(F.log(_SIZE_STEP, "size"))).agg(
        F.max("size"), F.sum(cost_delta)
    )
    candidates = [(0.0, 0)]
    for _, max_size, extra_cost in sorted(size_bins.collect()):
        candidates.append((candidates[-1][0] + extra_cost, max_size + 1))
    return min(candidates)[1]


def _to_fraction(threshold: float) -> Fraction:
    """Validate the threshold and convert it to a fraction, so that pairs exactly at it aren't lost to rounding."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(1, 2) < ratio <= 1:
        raise ValueError("the threshold must be over 0.5 and at most 1")
    return ratio


def _group_similar_documents(
    scratch: ScratchSpace,
    docs: DataFrame,
    width: int,
    similarity: float,
    boundary: int | None,
) -> DataFrame:
    """Return each row's `DOC_KEY`, `size` and the key of its group's `leader`, which is null for known singletons."""
    threshold = _to_fraction(similarity)
    sets = build_shingle_sets(scratch, docs, width, threshold)
    if boundary is None:
        boundary = choose_size_boundary(sets.shared.rows, threshold)
    entries = scratch.write(
        _build_bucket_entries(sets.shared.rows, threshold, boundary)
    ).rows
    centre_pairs = scratch.write(_pair_with_centres(scratch, entries, threshold))
    groups = connected_components(
        scratch, _verified(centre_pairs.rows, sets.shared, threshold).drop("similarity")
    )
    cross_group_pairs = scratch.write(
        _pair_across_groups(scratch, entries, groups, threshold)
    )
    if cross_group_pairs.count:
        edges = _verified(cross_group_pairs.rows, sets.shared, threshold).drop(
            "similarity"
        )
        groups = connected_components(scratch, groups.rows.union(edges))
    members = with_component_label(sets.distinct.rows, groups, "node", "group")
    leaders = scratch.write(
        members.groupBy("group").agg(F.min("first").alias("leader"))
    )
    leader_by_digest = scratch.write(
        leaders.join_from(members, ["group"], spread_by=["node"]).select(
            "digest", "leader"
        )
    )
    return leader_by_digest.join_from(
        sets.documents, ["digest"], "left", spread_by=DOC_KEY
    )


def _prefix_length(n_common: int, threshold: Fraction) -> Column:
    """Return how many leading shared shingles are guaranteed to include the first `n_common` in common with a match."""
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return F.expr(
        f"CAST(least(size(shingles), size(shingles) - {min_overlap} + {n_common}) AS int)"
    )


def _build_bucket_entries(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return one row per set and `bucket`. `reach` bounds the overlap of any pair that first co-occurs in that bucket.

    `hosts` flags entries whose `reach` allows a match with a set of equal or greater size. Every matching pair
    includes at least one such entry.
    """

    def build_entry(last_index: Column, *earlier_indices: Column) -> Column:
        bucket = F.xxhash64(
            *(F.get("shingles", index) for index in (*earlier_indices, last_index))
        )
        return F.struct(
            bucket.alias("bucket"),
            (F.size("shingles") - last_index + len(earlier_indices)).alias("reach"),
        )

    def index_range(count: Column) -> Column:
        return F.slice(F.sequence(F.lit(0), count), 1, count)

    list_entries = F.transform(
        index_range(_prefix_length(1, threshold)), lambda i: build_entry(i)
    )
    subset_entries = F.transform(
        index_range(_prefix_length(2, threshold)),
        lambda j: F.transform(index_range(j), lambda i: build_entry(j, i)),
    )
    # A light set that is large enough to match a heavy set is also added to the inverted lists.
    in_inverted_lists = (
        F.col("size") * threshold.denominator >= boundary * threshold.numerator
    )
    buckets = F.concat(
        F.when(F.col("size") < boundary, F.flatten(subset_entries)).otherwise(
            F.array()
        ),
        F.when(in_inverted_lists, list_entries).otherwise(F.array()),
    )
    entries = sets.select("node", "size", F.inline(buckets))
    return entries.withColumn(
        "hosts",
        _meets_threshold(F.col("reach"), F.col("size"), F.col("size"), threshold),
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    overlap_factor = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * overlap_factor
        >= (size + other_size) * threshold.numerator
    )


def _filter_candidate_pairs(
    joined_entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct node pairs, from each entry and its `other`, whose overlap bound meets the threshold."""
    is_candidate = _meets_threshold(
        F.least("reach", "other.reach"), F.col("size"), F.col("other.size"), threshold
    )
    pairs = joined_entries.where(is_candidate).selectExpr(
        "least(node, other.node) AS node", "greatest(node, other.node) AS partner"
    )
    return pairs.where("node != partner").distinct()


def _pair_with_centres(
    scratch: ScratchSpace, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the lowest share of shingles rarer than the bucket's."""
    centre = F.max(
        F.struct(F.expr("reach / size AS share"), "node", "size", "reach")
    ).alias("other")
    centres = scratch.write(entries.where("hosts").groupBy("bucket").agg(centre))
    return _filter_candidate_pairs(
        centres.join_from(entries, ["bucket"], spread_by=["node"]), threshold
    )


def _pair_across_groups(
    scratch: ScratchSpace, entries: DataFrame, groups: Stored, threshold: Fraction
) -> DataFrame:
    """Pair members of different groups in a bucket. Those outside its largest group probe it, one tile per task."""
    members = with_component_label(entries, groups, "node", "group")
    largest_group = F.max_by("group", F.struct("count", "group")).alias("main")
    n_tiles = F.ceil(F.sum("count") / _TILE_MEMBERS).alias("n_tiles")
    buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest_group, n_tiles, F.count("*").alias("n"))
    )
    multi_group_entries = scratch.write(buckets.where("n > 1").drop("n")).join_from(
        members, ["bucket"], spread_by=["node"]
    )
    tile = F.pmod(F.xxhash64("node"), "n_tiles").alias("tile")
    index_side = multi_group_entries.select(
        "bucket",
        tile,
        "hosts",
        F.struct("node", "size", "reach", "group").alias("other"),
    )
    probe_side = (
        multi_group_entries.where("group != main")
        .withColumn("tile", F.explode(F.expr("sequence(0, n_tiles - 1)")))
        .withColumn(
            "hosts", F.explode(F.expr("if(hosts, array(true, false), array(true))"))
        )
    )
    joined_entries = probe_side.join(index_side, ["bucket", "tile", "hosts"]).where(
        "other.group = main OR other.group < group"
    )
    return _filter_candidate_pairs(joined_entries, threshold)


def _verified(pairs: DataFrame, sets: Stored, threshold: Fraction) -> DataFrame:
    partners = sets.select(
        F.col("node").alias("partner"), F.struct("size", "shingles").alias("other")
    )
    with_node_set = sets.select("node", "size", "shingles").join_from(
        pairs, ["node"], spread_by=["partner"]
    )
    with_both_sets = partners.join_from(with_node_set, ["partner"], spread_by=["node"])
    overlap = F.size(F.array_intersect("shingles", "other.shingles"))
    matches = with_both_sets.where(
        _meets_threshold(overlap, F.col("size"), F.col("other.size"), threshold)
    )
    return matches.select(
        "node",
        "partner",
        (overlap / (F.expr("size + other.size") - overlap)).alias("similarity"),
    )
