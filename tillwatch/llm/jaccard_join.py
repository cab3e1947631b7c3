"""An exact, size-aware Jaccard self-join on word shingles, based on Deng, Tao and Li (SIGMOD 2018).

1. Documents that share too few shingles with the rest of the corpus to match anything are pruned.
   Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering: each remaining set is sorted by ascending document frequency. Similar sets must overlap
   early in that order, so only each set's prefix is indexed. Candidates are always verified on the full sets.
3. *Light* sets, up to a size threshold, enumerate the two-shingle subsets of their prefix and are joined on
   those. *Heavy* sets, which would have too many subsets, probe the posting lists of single shingles.
   The threshold is chosen to minimize estimated cost.
4. For connected components, each set is first compared with an anchor, its most typical candidate. Sets that
   match the same anchor are never compared with each other, so a cluster of near-duplicates takes linear work.

All joins on potentially skewed keys are null-safe, so that Spark shuffles both sides and can split skewed partitions.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.shingles import count_shared_shingles, with_shingles
from tillwatch.operators.clusters import connected_components
from tillwatch.operators.joins import null_safe_join, union_all, with_group_aggregates
from tillwatch.workspace import broadcast_if_small, materialize

# Upper bound on the size threshold: larger sets generate too many subsets relative to their shingle count.
MAX_LIGHT_SIZE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        # Above 50%, distinct matching sets share at least two shingles, which the subset join requires.
        if not 50 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "percent must be above 50 and at most 100, and width at least 1"
            )

    def holds(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether the given intersection and union sizes meet the similarity threshold."""
        return 100 * intersection_size.cast("long") >= self.percent * union_size

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return F.ceil(self.percent * size / 100)

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size`` given ``overlap`` shared shingles."""
        return F.floor(overlap * (100 + self.percent) / self.percent) - size


def _profiles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``signature`` and a ``suspect`` flag, true if it shares enough shingles to match."""
    signatures = materialize(
        with_shingles(docs, config.width, members=False).drop("text")
    )
    (total_shingles,) = signatures.agg(F.sum("signature.size")).first()
    doc_stats = union_all(
        signatures, count_shared_shingles(docs, config.width, total_shingles or 0)
    )
    profiles = doc_stats.groupBy("doc_id").agg(
        F.max("signature").alias("signature"), F.sum("shared").alias("shared")
    )
    is_candidate = F.col("shared").isNotNull() & config.holds(
        F.col("shared"), F.col("signature.size")
    )
    return profiles.select("doc_id", "signature", is_candidate.alias("suspect"))


def _select_prefix_shingles(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the prefix (``leading``) of the ``n_shared`` shared shingles of each set that can still match.

    Each shingle carries its document frequency (``holders``). The prefix is one shingle longer than needed to
    guarantee a common shingle with every match. ``typicality`` is high when a set's shingles all have similar
    frequencies, as in the original of many edited copies.
    """
    postings = sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("key"),
    )
    shared_shingles = (
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    sorted_sets = (
        null_safe_join(postings, shared_shingles, ["key"])
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("ordered"))
        .withColumn("n_shared", F.size("ordered"))
        .filter(config.holds(F.col("n_shared"), F.col("size")))
    )
    median = F.get("ordered", F.shiftright("n_shared", 1)).holders
    n_near_median = F.size(
        F.filter(
            "ordered",
            lambda shingle: shingle.holders.between(0.8 * median, 1.25 * median),
        )
    )
    prefix = F.slice(
        "ordered", 1, F.col("n_shared") - config.least_overlap(F.col("size")) + 2
    )
    typicality = 2 * n_near_median - F.col("size")
    return sorted_sets.select(
        "doc_id",
        "size",
        "n_shared",
        prefix.alias("leading"),
        typicality.alias("typicality"),
    )


def _build_postings(
    exploded: DataFrame, key: Column, max_overlap: Column, config: SimilarityConfig
) -> DataFrame:
    """Build inverted index postings. ``max_overlap`` bounds the overlap of sets whose first common key is ``key``."""
    max_partner_size = config.reach(F.col("size"), max_overlap)
    return exploded.select(
        key.alias("key"),
        "doc_id",
        "size",
        "typicality",
        max_partner_size.alias("reach"),
    )


def _build_subset_postings(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    exploded = prefixes.select(
        "*", F.posexplode("leading.key").alias("place", "second")
    )
    subsets = exploded.withColumn(
        "first", F.explode(F.slice("leading.key", 1, F.col("place")))
    )
    return _build_postings(
        subsets,
        F.xxhash64("first", "second"),
        F.col("n_shared") - F.col("place") + 1,
        config,
    )


def _build_shingle_postings(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    exploded = prefixes.select(
        "*",
        F.posexplode(F.slice("leading.key", 1, F.size("leading") - 1)).alias(
            "place", "only"
        ),
    )
    return _build_postings(
        exploded, F.col("only"), F.col("n_shared") - F.col("place"), config
    )


def _choose_size_threshold(prefixes: DataFrame, config: SimilarityConfig) -> int:
    """Return the light-set size limit with the lowest cost. A set's cost is the total length of its posting lists."""
    small_sets = prefixes.filter(F.col("size") <= MAX_LIGHT_SIZE)
    scan_costs = small_sets.select(
        "size",
        F.explode(F.slice("leading.holders", 1, F.size("leading") - 1)).alias("saving"),
    )
    subset_costs = (
        _build_subset_postings(small_sets, config)
        .groupBy("key", "size")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("length"),
            F.collect_list(F.struct("size", "count")).alias("sizes"),
        )
        .select("length", F.inline("sizes"))
        .select("size", (-F.col("length") * F.col("count")).alias("saving"))
    )
    savings_by_size = dict(
        scan_costs.union(subset_costs)
        .groupBy("size")
        .agg(F.sum(F.col("saving").cast("double")))
        .collect()
    )
    cumulative_savings = accumulate(
        savings_by_size.get(size, 0) for size in range(MAX_LIGHT_SIZE + 1)
    )
    return max((saving, size) for size, saving in enumerate(cumulative_savings))[1]


def _candidates(postings: DataFrame) -> DataFrame:
    """Return distinct candidate pairs in which ``partner`` is in a different ``group`` and is no larger.

    Each posting list is first aggregated into blocks by group and size. This lets a set skip its own
    group, and all sets that fail the size filter, in a few steps regardless of how many there are.
    """
    partner_cols = (
        F.col(name).alias(f"its_{name}") for name in ("group", "size", "reach")
    )
    partners = postings.filter(F.col("reach") >= F.col("size")).select(
        "key", F.col("doc_id").alias("partner"), *partner_cols
    )
    block_keys = ["key", "its_group", "its_size"]
    blocks = partners.groupBy(*block_keys).agg(F.max("its_reach").alias("cell_reach"))
    matched_blocks = null_safe_join(postings.filter("seeks"), blocks, ["key"]).filter(
        (F.col("group") != F.col("its_group"))
        & (F.col("its_size") <= F.least("size", "reach"))
        & (F.col("size") <= F.col("cell_reach"))
    )
    is_ordered = (F.col("its_size") < F.col("size")) | (
        F.col("partner") < F.col("doc_id")
    )
    pairs = null_safe_join(matched_blocks, partners, block_keys).filter(
        is_ordered & (F.col("size") <= F.col("its_reach"))
    )
    return pairs.select("doc_id", "partner").distinct()


def _find_anchor_candidates(postings: DataFrame) -> DataFrame:
    """Pick at most one ``partner`` per set: the most typical size-compatible set ranked first in a shared posting list."""
    anchor = F.min(
        F.struct((-F.col("typicality")).alias("oddity"), "doc_id", "size", "reach")
    ).alias("head")
    is_size_compatible = (F.col("head.size") <= F.col("reach")) & (
        F.col("size") <= F.col("head.reach")
    )
    candidates = with_group_aggregates(postings, ["key"], anchor).filter(
        is_size_compatible
    )
    best_anchors = candidates.groupBy("doc_id").agg(
        F.min("head")["doc_id"].alias("partner")
    )
    return best_anchors.filter(F.col("partner") != F.col("doc_id"))


class JaccardJoin:
    """A Jaccard similarity self-join over ``docs``. The documents are indexed on construction.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle. A null or blank text has an empty set and matches nothing. Rows with a null ``doc_id``
    are dropped, the largest set is used when rows share a ``doc_id``, and other columns are ignored.
    ``size_threshold`` overrides the cost-based light/heavy threshold; it never changes the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig = SimilarityConfig(),
        size_threshold: int | None = None,
    ):
        docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(
            subset=["doc_id"]
        )
        self.similarity = config
        self._profiles = materialize(_profiles(docs, config))
        candidates = self._profiles.filter("suspect")
        self._classes = materialize(
            candidates.groupBy("signature").agg(F.min("doc_id").alias("representative"))
        )

        representative_ids = broadcast_if_small(
            self._classes.select(F.col("representative").alias("doc_id"))
        )
        sets = with_shingles(
            docs.join(representative_ids, "doc_id", "left_semi"),
            config.width,
            members=True,
        )
        self._sets = materialize(
            sets.groupBy("doc_id").agg(
                F.max_by("shingles", "signature").alias("shingles")
            )
        )
        self._ranked = materialize(_select_prefix_shingles(self._sets, config))
        self.boundary = (
            _choose_size_threshold(self._ranked, config)
            if size_threshold is None
            else size_threshold
        )

    def _list_entries(self) -> DataFrame:
        """Return all postings. Light sets are also indexed by single shingle, but only heavy sets probe those lists."""
        is_light = F.col("size") <= self.boundary
        can_match_heavy = F.col("size") >= self.similarity.least_overlap(
            F.lit(self.boundary + 1)
        )
        subsets = _build_subset_postings(
            self._ranked.filter(is_light), self.similarity
        ).withColumn("seeks", F.lit(True))
        shingles = _build_shingle_postings(
            self._ranked.filter(can_match_heavy), self.similarity
        ).withColumn("seeks", ~is_light)
        return subsets.union(shingles)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold, with their ``jaccard`` similarity."""
        partners = self._sets.select(
            F.col("doc_id").alias("partner"), F.col("shingles").alias("its_shingles")
        )
        joined = null_safe_join(
            null_safe_join(pairs, partners, ["partner"]), self._sets, ["doc_id"]
        )
        # Wrap the intersection in a generator so that filter pushdown does not evaluate it a second time.
        overlaps = joined.withColumn(
            "common",
            F.explode(F.array(F.size(F.array_intersect("shingles", "its_shingles")))),
        )
        union_size = (
            F.size("shingles").cast("long") + F.size("its_shingles") - F.col("common")
        )
        matches = overlaps.filter(self.similarity.holds(F.col("common"), union_size))
        return matches.select(
            "doc_id", "partner", (F.col("common") / union_size).alias("jaccard")
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``representative``, the smallest id with the same set."""
        candidates = null_safe_join(
            self._profiles.filter("suspect"), self._classes, ["signature"]
        )
        pruned_docs = self._profiles.filter("NOT suspect").withColumn(
            "representative", F.col("doc_id")
        )
        members = candidates.unionByName(pruned_docs)
        return members.select(
            "doc_id", F.col("signature.size").alias("n_shingles"), "representative"
        )

    def links(self) -> DataFrame:
        """Return each matching pair of representatives once, as ``doc_id``, ``partner`` and ``jaccard``.

        A cluster of distinct near-duplicates yields quadratically many pairs. :meth:`components` avoids listing them.
        """
        return self._verified(
            _candidates(self._list_entries().withColumn("group", F.col("doc_id")))
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its component."""
        postings = self._list_entries()
        anchor_matches = materialize(
            self._verified(_find_anchor_candidates(postings)).drop("jaccard")
        )
        grouped = postings.join(anchor_matches, "doc_id", "left").withColumn(
            "group", F.coalesce("partner", "doc_id")
        )
        matches = anchor_matches.union(
            self._verified(_candidates(grouped.drop("partner"))).drop("jaccard")
        )
        edges = matches.select(
            F.greatest("doc_id", "partner"), F.least("doc_id", "partner")
        ).toDF("node", "parent")
        roots = connected_components(edges.distinct()).withColumnRenamed(
            "node", "representative"
        )
        members = null_safe_join(self.membership(), roots, ["representative"], "left")
        return members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("parent", "representative").alias("component_id"),
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the unchanged rows of the smallest ``doc_id`` per :class:`JaccardJoin` component.

    Rows with no words or a null ``doc_id`` are all kept. Rows that share a ``doc_id`` are kept or dropped together.
    """
    components = JaccardJoin(docs, config).components()
    duplicate_ids = broadcast_if_small(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )
