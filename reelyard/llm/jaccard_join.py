"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

If two sets meet the similarity threshold, their short prefixes share a token under any token ordering. Applying this
filter under several orderings leaves few candidate pairs to verify (Rong et al., 2013).

1. The first ordering sorts shingles by ascending corpus frequency (`shingle_profiles`). A document whose prefix
   contains only shingles unique to it needs no comparisons, which is the common case.
2. Documents with identical sets are deduplicated into one *node*, so exact duplicates are never paired.
3. Each prefix token selects one of its nodes as its *hub*. All tokens with the same hub form one *neighborhood*.
4. Each neighborhood is split into blocks of bounded size. A task takes a pair of blocks (a *tile*), applies every
   ordering's filter, verifies the remaining candidates, and returns a spanning forest instead of pairs
   (`jaccard_tiles`).

A neighborhood that spans multiple blocks is first compared with its hub and a quarter-block sample of its other nodes.
Only nodes still outside its largest component are then compared with all the others. A very large cluster of
near-duplicates therefore takes linear work, and no link that could change a component is missed.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.columns import unwrap_rows, wrap_rows
from reelyard.llm.corpus import DOC_KEY, doc_key_columns
from reelyard.llm.jaccard_tiles import LINKS_SCHEMA, link_tiles
from reelyard.llm.shingle_profiles import SET_DIGEST, shingle_profiles
from reelyard.operators.components import connected_components
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.sizing import find_hot_keys
from reelyard.sources.scratch import materialize, scratch_scope

ORDERS = 3
SHINGLES_PER_BLOCK = 250_000
_NODES_PER_BLOCK = 500


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = ORDERS,
    count_links: bool = False,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard similarity threshold, and find the connected components.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle; a null or blank text has no shingles and no links. Shingles are compared by 64-bit hash. Duplicate
    rows link to each other. Every input row is returned with these additional columns:

    * ``n_shingles``: the size of its shingle set;
    * ``component_id``: the smallest ``doc_id`` in its component, including its own; null if all of them are null;
    * ``is_representative``: true for the component's row with that id (and for exact duplicates of that row);
    * ``n_links``, if ``count_links``: the number of other rows it links to. This verifies every candidate pair, which
      is quadratic within a cluster of distinct near-duplicates, although the work is spread over many tasks.
    """
    results = _JaccardJoin(
        shingle_words, threshold, orders, count_links, shingles_per_block
    ).verdicts(docs)
    output_columns = [
        "n_shingles",
        "component_id",
        "is_representative",
        *(["n_links"] if count_links else []),
    ]
    return unwrap_rows(
        _join_by_doc_key(docs, results, "left"),
        **{name: F.col(name) for name in output_columns},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` component, plus all rows without words.

    Ties between equal ids are broken by a hash of the row.
    """
    results = _JaccardJoin(shingle_words, threshold).verdicts(docs)
    is_duplicated = (F.col("n_rows") > 1) & (F.col("n_shingles") > 0)
    deduped = unwrap_rows(
        _join_by_doc_key(
            docs, results.filter(~F.col("is_representative") | is_duplicated), "anti"
        )
    )
    duplicate_keys = results.filter(F.col("is_representative") & is_duplicated)
    if duplicate_keys.isEmpty():
        return deduped
    first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return deduped.union(
        unwrap_rows(
            _join_by_doc_key(docs, duplicate_keys, "semi")
            .groupBy(*DOC_KEY)
            .agg(first_row)
        )
    )


def _join_by_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Wrap the documents and join them to ``results`` on the digest of their id and text.

    Skew is detected on ``doc_id``: a join key can only be hot if its id is, and ids are much cheaper to sample.
    """
    skewed_side = "neither" if find_hot_keys(docs, ["doc_id"]) is None else "left"
    return skew_aware_join(
        wrap_rows(docs, **doc_key_columns("doc_id", "text")),
        results,
        DOC_KEY,
        how,
        skewed=skewed_side,
    )


class _JaccardJoin:
    """The pipeline that assigns documents to connected components."""

    def __init__(
        self,
        shingle_words: int,
        threshold: float,
        orders: int = ORDERS,
        count_links: bool = False,
        shingles_per_block: int = SHINGLES_PER_BLOCK,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or orders < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingle_words and orders at least 1"
            )
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._orders = orders
        self._count_links = count_links
        self._block_size = shingles_per_block

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return the `jaccard_components` result columns and ``n_rows`` (capped at two) per (id, text) digest."""
        with scratch_scope(docs.sparkSession) as keep:
            rows, nodes = self._rows_and_nodes(docs)
            links, components = self._link(nodes)
            labelled = materialize(
                _with_components(
                    nodes.select(*SET_DIGEST, "node", "leader", "copies"), components
                )
            )
            leaders = materialize(
                labelled.groupBy("component").agg(F.min("leader").alias("leader"))
            )
            sets = skew_aware_join(labelled.drop("leader"), leaders, ["component"])
            sets = sets.withColumn("links", F.col("copies") - 1)
            if self._count_links:
                sets = sets.join(
                    links.groupBy("node").agg(F.sum("links").alias("further")),
                    "node",
                    "left",
                )
                sets = sets.withColumn(
                    "links", F.col("links") + F.zeroifnull("further")
                )

            joined = skew_aware_join(
                rows,
                materialize(sets.select(*SET_DIGEST, "leader", "links")),
                SET_DIGEST,
                "left",
            )
            leader = F.coalesce("leader", _row_sort_key())
            columns = {
                "n_shingles": F.col("size"),
                "component_id": leader["doc_id"],
                "is_representative": (leader["doc"] == F.col("doc"))
                & (leader["tag"] == F.col("tag")),
                "n_links": F.zeroifnull("links"),
            }
            return keep(
                joined.withColumns(columns)
                .groupBy(*DOC_KEY, *columns)
                .agg(F.count("*").alias("n_rows"))
            )

    def _rows_and_nodes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their shingle set digests, and one node per distinct set that could match another."""
        with scratch_scope(docs.sparkSession) as keep:
            profiles = materialize(
                shingle_profiles(docs, self._shingle_words, self._threshold)
            )
            candidates = profiles.filter(F.size("prefix") > 0).withColumn(
                "copies", F.lit(1)
            )
            if self._count_links:
                copies = (
                    wrap_rows(docs, **doc_key_columns("doc_id", "text"))
                    .groupBy(*DOC_KEY)
                    .agg(F.count("*").alias("copies"))
                )
                candidates = (
                    candidates.drop("copies")
                    .dropDuplicates(DOC_KEY)
                    .join(copies, DOC_KEY)
                )
            profile_aggs = [
                F.first(name).alias(name)
                for name in ("size", "private", "prefix", "shingles")
            ]
            leader, copies = F.min(_row_sort_key()).alias("leader"), F.sum(
                "copies"
            ).alias("copies")
            nodes = candidates.groupBy(*SET_DIGEST).agg(leader, copies, *profile_aggs)
            rows = profiles.select(*DOC_KEY, "doc_id", "size", *SET_DIGEST)
            return keep(rows), keep(
                nodes.withColumn("node", F.monotonically_increasing_id())
            )

    def _link(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the tiles' spanning forest edges and the connected components of the linked nodes."""
        members = self._members(nodes).withColumn("component", F.col("node"))
        is_oversized = F.lit(not self._count_links) & (
            F.col("hub_weight") > self._block_size
        )
        is_sampled = (
            F.pmod(F.hash("node"), F.ceil(4 * F.col("hub_weight") / self._block_size))
            == 0
        )
        links = self._compare(
            members,
            nodes,
            is_probe=~is_oversized | is_sampled | (F.col("node") == F.col("hub")),
        )
        components = _components(links)

        oversized = members.filter(is_oversized).drop("component")
        if not oversized.isEmpty():
            oversized = materialize(_with_components(oversized, components))
            weights = oversized.groupBy("hub", "component").agg(
                F.sum("weight").alias("weight")
            )
            largest = weights.groupBy("hub").agg(
                F.max(F.struct("weight", "component"))["component"].alias("bulk")
            )
            oversized = skew_aware_join(oversized, materialize(largest), ["hub"])
            extra_links = self._compare(
                oversized, nodes, is_probe=F.col("component") != F.col("bulk")
            )
            if not extra_links.isEmpty():
                components = _components(links.unionByName(extra_links))
        return links, components

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return one row per node and neighborhood.

        ``here`` holds the node's prefix tokens in this neighborhood, and ``earlier`` those with a smaller hub id.
        """
        postings = nodes.select(
            "node", "size", "private", F.posexplode("prefix").alias("rank", "token")
        )
        # The node with the lowest fraction of shingles unique to it is the most likely to match all the others.
        hub = F.min(
            F.struct((F.col("private") / F.col("size")).alias("novelty"), "node")
        )["node"].alias("hub")
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("nodes"), F.min("size").alias("smallest"), hub
        )
        postings = skew_aware_join(
            postings,
            materialize(token_stats.filter("nodes > 1").drop("nodes")),
            ["token"],
        )

        # Positional filter: from a pair's first shared token on, enough tokens must remain for the required overlap.
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        remaining = F.col("size") - F.col("private") - F.col("rank")
        postings = postings.filter(
            remaining * (numerator + denominator)
            >= numerator * (F.col("size") + F.col("smallest"))
        )
        members = postings.groupBy("node", "size").agg(
            F.collect_list(F.struct("hub", "token")).alias("tokens")
        )
        members = members.withColumn("hub", F.explode(F.array_distinct("tokens.hub")))

        def filter_tokens(predicate) -> Column:
            return F.filter(
                "tokens", lambda token: predicate(token["hub"], F.col("hub"))
            )["token"]

        # A pair can appear in several neighborhoods. When counting links, use only the first to avoid double counting.
        members = members.select(
            "hub",
            "node",
            F.greatest("size", F.lit(self._block_size // _NODES_PER_BLOCK)).alias(
                "weight"
            ),
            filter_tokens(lambda token_hub, row_hub: token_hub == row_hub).alias(
                "here"
            ),
            filter_tokens(
                lambda token_hub, row_hub: (token_hub < row_hub)
                & F.lit(self._count_links)
            ).alias("earlier"),
        )
        members = materialize(members)
        hub_stats = members.groupBy("hub").agg(
            F.sum("weight").alias("hub_weight"), F.count("*").alias("nodes")
        )
        return skew_aware_join(
            members, materialize(hub_stats.filter("nodes > 1").drop("nodes")), ["hub"]
        )

    def _compare(
        self, members: DataFrame, nodes: DataFrame, is_probe: Column
    ) -> DataFrame:
        """Compare each neighborhood's probe nodes with all of its members, one pair of blocks per tile."""
        members = members.withColumn("is_probe", is_probe)

        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("weight")).otherwise(0))
                / self._block_size
            )

        is_probe, n_probe, n_other, block = map(
            F.col, ("is_probe", "probe_blocks", "other_blocks", "block")
        )
        counts = count_blocks(is_probe).alias("probe_blocks"), count_blocks(
            ~is_probe
        ).alias("other_blocks")
        members = skew_aware_join(
            members,
            materialize(members.groupBy("hub").agg(*counts).filter(n_probe > 0)),
            ["hub"],
        )
        node_hash = F.xxhash64("node")
        block_id = F.when(is_probe, F.pmod(node_hash, n_probe)).otherwise(
            n_probe + F.pmod(node_hash, n_other)
        )
        tiles = (
            members.join(nodes.select("node", "copies", "shingles"), "node")
            .withColumn("block", block_id)
            .withColumn(
                "partner",
                F.explode(
                    F.sequence(
                        F.lit(0), n_probe + F.when(is_probe, n_other).otherwise(0) - 1
                    )
                ),
            )
            .withColumns(
                {
                    "left": F.least(block, "partner"),
                    "right": F.greatest(block, "partner"),
                }
            )
            .select(
                "hub",
                "left",
                "right",
                "block",
                "node",
                "component",
                "copies",
                "here",
                "earlier",
                "shingles",
            )
            .repartition("hub", "left", "right")
            .sortWithinPartitions("hub", "left", "right", "node")
        )
        return materialize(
            tiles.mapInArrow(
                partial(link_tiles, self._threshold, self._orders), LINKS_SCHEMA
            )
        )


def _row_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *DOC_KEY)


def _components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
