"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Shingles are ordered rarest first. Two similar sets must share one of their first few shingles, so
only these prefixes are joined. Length, position and suffix filters (Xiao et al., 2008) prune most
candidate pairs, and the rest are verified once each. In the smaller set, the shared shingle must
fall within the even shorter indexing prefix (``in_front``). Templated pages that differ too much
have only unique shingles there, so they never become candidates.

A large cluster of near duplicates is never expanded into all its pairs. For each shingle, one
leader is first compared with the other sets, which links most of the cluster. Pairs that are
already connected are then skipped, and all remaining pairs are compared.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from lanewise.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    run_start_mask,
    sort_segments,
)
from lanewise.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lanewise.llm.carrying import quote_columns
from lanewise.llm.linkage import smallest_reachable, with_component_id
from lanewise.llm.staging import Store, broadcast_if_small, store, temporary_store
from lanewise.llm.tasks import Columns, OutputSchema
from lanewise.llm.words import WHITE_SPACE, TokenizedTexts, build_normalization_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=True)
# A token packs a shingle's frequency bucket above its hash bits, so tokens sort rarest first.
_HASH_BITS = 56
_FREQUENCY_BUCKETS_PER_DOUBLING = 4
# At or below this many unresolved pairs per posting, another leader round is not worth its cost.
_PAIRS_PER_POSTING = 20
_POSTINGS_PER_TILE = 2048

# ``shared`` holds the tokens that also occur in other sets; ``prefix`` is the subset in the prefix.
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, n_private long, prefix array<long>, shared binary"
)


def similar_documents(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_similarity``. Words are split on ASCII whitespace, with A to Z lowercased; shingles are
    compared by 56-bit hashes.

    A text shorter than one shingle is treated as a single shingle. A null or blank text has no
    shingles and no links. A row with a null id has no links and a null component. Rows with the
    same id form one node with the links of all their texts. Other columns are ignored, and empty
    input returns no rows.
    """
    threshold = _as_fraction(min_similarity)
    with temporary_store(documents.sparkSession) as store_temp:
        sets = _build_shingle_sets(
            documents, threshold, shingle_words, block_bytes, store_temp
        )
        distinct_sets, duplicate_links = _deduplicate_sets(sets, store_temp)
        links = _find_verified_links(
            distinct_sets, sets, threshold, store_temp
        ).unionByName(duplicate_links)
        sizes = sets.select("doc_id", col("size").alias("n_shingles"))
        return store(
            with_component_id(sizes, "doc_id", smallest_reachable(links, store_temp))
        )


def find_similar_pairs(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each link of :func:`similar_documents` once, as ids ``a`` < ``b`` and ``is_copy``.

    Documents with identical sets form an equivalence class, represented by its smallest id. A row
    with ``is_copy`` assigns ``b`` to the class of ``a``; any other row links all members of one
    class to all members of another. Exact duplicates therefore take one row each, while near
    duplicates take one row per pair. If only the clusters are needed, :func:`similar_documents` is
    much cheaper.

    Rows with a null id or no words appear in no pair, and an id has the links of all its texts.
    Other columns are ignored, and empty input returns no rows.
    """
    threshold = _as_fraction(min_similarity)
    with temporary_store(documents.sparkSession) as store_temp:
        sets = _build_shingle_sets(
            documents, threshold, shingle_words, block_bytes, store_temp
        )
        distinct_sets, duplicate_links = _deduplicate_sets(sets, store_temp)
        postings = _build_postings(distinct_sets, threshold)
        verifier = _PairVerifier(sets, threshold, store_temp)
        token_stats = store_temp(_multi_component_tokens(postings).drop("n_pairs"))
        verifier.check(
            _unconnected_pairs(
                store_temp(postings.join(broadcast_if_small(token_stats), "token"))
            )
        )
        links = verifier.links.select(least("a", "b"), greatest("a", "b"), lit(False))
        pairs = duplicate_links.withColumn("is_copy", lit(True)).union(links)
        return store(pairs.filter(col("a") != col("b")).distinct())


def count_links(pairs: DataFrame) -> DataFrame:
    """Return the ``class_id`` and link count of each ``doc_id`` from :func:`find_similar_pairs`.

    ``n_links`` counts the other similar documents, including exact duplicates, without enumerating
    them. Documents without links are omitted. The counts assume that no id has two different texts.
    """
    duplicate_links = pairs.filter("is_copy")
    links = pairs.filter(~col("is_copy")).select("a", "b")
    neighbours = links.union(links.select("b", "a")).toDF("class_id", "other")
    classes = (
        neighbours.select("class_id").union(duplicate_links.select("a")).distinct()
    )
    self_links = classes.select("class_id", "class_id")
    with temporary_store(pairs.sparkSession) as store_temp:
        members = store_temp(
            duplicate_links.select("b", "a")
            .toDF("doc_id", "class_id")
            .union(self_links)
        )
        class_sizes = store_temp(
            members.groupBy("class_id").count().toDF("other", "size")
        )
        by_class = (
            neighbours.union(self_links)
            .join(broadcast_if_small(class_sizes), "other")
            .groupBy("class_id")
        )
        link_counts = store_temp(by_class.agg((F.sum("size") - 1).alias("n_links")))
        members_with_counts = members.join(broadcast_if_small(link_counts), "class_id")
        return store(members_with_counts.select("doc_id", "class_id", "n_links"))


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`similar_documents` component.

    All columns are preserved. Rows with the same id are kept or dropped together, and are
    deduplicated on id and text. Rows with a null id or no words are kept.
    """
    groups = (
        similar_documents(documents, **options)
        .dropna()
        .groupBy("doc_id", "component_id")
    )
    is_canonical = col("doc_id") == col("component_id")
    affected_ids = store(groups.count().filter(~is_canonical | (col("count") > 1)))
    unaffected_rows = documents.join(
        broadcast_if_small(affected_ids), "doc_id", "left_anti"
    )
    repeated_id_rows = documents.join(
        broadcast_if_small(affected_ids.filter(is_canonical)), "doc_id", "left_semi"
    )
    deduplicated = unaffected_rows.union(
        repeated_id_rows.dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.select(*quote_columns(documents.columns))


class _Shingles:
    """The distinct shingles of each document in a block, as ``keys`` segmented by ``bounds``."""

    def __init__(self, length: int, documents: pa.Table) -> None:
        hashes, bounds = TokenizedTexts.of(
            documents["text"], _NORMALIZATION_TABLE
        ).shingles(length)
        sort_segments(hashes, bounds)
        is_first = run_start_mask(hashes >> 64 - _HASH_BITS, bounds)
        self.doc_ids = documents["doc_id"]
        self.keys = hashes[is_first]
        self.bounds = lengths_to_offsets(is_first)[bounds]

    def ranked(self, frequencies: np.ndarray, at: Fraction) -> Columns:
        """Return the sets, sorted rarest token first, with prefixes for the threshold ``at``.

        A set with no shared token in its prefix keeps its size but none of its tokens.
        """
        frequency_buckets = (
            np.log2(frequencies) * _FREQUENCY_BUCKETS_PER_DOUBLING
        ).astype(np.int64)
        tokens = frequency_buckets << _HASH_BITS | (self.keys >> 64 - _HASH_BITS).view(
            np.int64
        )
        sort_segments(tokens, self.bounds)
        sizes = np.diff(self.bounds)
        n_private = segment_sums(frequencies == 1, self.bounds)
        min_overlap = np.maximum(-(-sizes * at.numerator // at.denominator), 1)
        n_prefix = np.maximum(sizes - min_overlap + 1 - n_private, 0)
        n_shared = np.where(n_prefix > 0, sizes - n_private, 0)
        shared_starts = self.bounds[:-1] + n_private
        return {
            "doc_id": self.doc_ids,
            "size": sizes,
            "n_private": n_private,
            "prefix": list_column(
                tokens[concat_ranges(shared_starts, n_prefix)],
                lengths_to_offsets(n_prefix),
            ),
            "shared": binary_column(
                tokens[concat_ranges(shared_starts, n_shared)],
                lengths_to_offsets(n_shared),
            ),
        }


def _as_fraction(min_similarity: float) -> Fraction:
    return Fraction(min_similarity).limit_denominator(10_000)


def _build_shingle_sets(
    documents: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    block_bytes: int,
    store_temp: Store,
) -> DataFrame:
    """Materialize each document's shingle set, ordered by corpus-wide document frequency."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "min_similarity must lie in (0, 1] and shingle_words be at least 1"
        )
    with temporary_store(documents.sparkSession) as store_blocks:
        ranked = DocumentBlocks.of(
            documents, (), block_bytes, store_blocks
        ).map_with_counts(
            partial(_Shingles, shingle_words),
            partial(_Shingles.ranked, at=threshold),
            _SHINGLE_SET_SCHEMA,
        )
        return store_temp(_with_set_id_and_digest(ranked.drop("block")))


def _with_set_id_and_digest(sets: DataFrame) -> DataFrame:
    """Add a unique ``set_id`` and, for linkable sets, a ``digest`` shared by identical sets."""
    sets_with_ids = sets.withColumn("set_id", monotonically_increasing_id())
    content_hash = when(col("n_private") == 0, sha2("shared", 256))
    is_linkable = col("doc_id").isNotNull() & (size("prefix") > 0)
    digest = coalesce(content_hash, col("set_id").cast("string"))
    return sets_with_ids.withColumn("digest", when(is_linkable, digest))


def _deduplicate_sets(
    sets: DataFrame, store_temp: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one canonical set per digest, and the links between it and its duplicates."""
    sets = sets.filter(col("digest").isNotNull()).drop("shared")
    canonical_ids = store_temp(
        sets.groupBy("digest").agg(F.min(struct("doc_id", "set_id")).alias("first"))
    )
    members = store_temp(sets.join(canonical_ids, "digest").drop("digest"))
    is_canonical = col("set_id") == col("first.set_id")
    duplicate_links = (
        members.filter(~is_canonical).select("first.doc_id", "doc_id").toDF("a", "b")
    )
    return members.filter(is_canonical).drop("first"), duplicate_links


def _find_verified_links(
    distinct_sets: DataFrame, sets: DataFrame, threshold: Fraction, store_temp: Store
) -> DataFrame:
    """Return enough verified links (a, b) to connect every similar pair in ``distinct_sets``."""
    postings = _build_postings(distinct_sets, threshold)
    pair_budget = _PAIRS_PER_POSTING * postings.count()
    verifier = _PairVerifier(sets, threshold, store_temp)
    n_unresolved = math.inf
    while True:
        non_leaders = _non_leader_postings(postings, store_temp)
        verifier.check(
            non_leaders.select(col("leader").alias("x"), _posting_struct().alias("y"))
        )
        components = smallest_reachable(verifier.links, store_temp)
        relabelled = with_component_id(
            non_leaders.drop("leader", "component_id"), "doc_id", components
        )
        token_stats = store_temp(_multi_component_tokens(relabelled))
        prev_unresolved = n_unresolved
        n_unresolved = token_stats.agg(F.sum("n_pairs")).first()[0]
        if not n_unresolved:
            return verifier.links
        postings = store_temp(
            relabelled.join(broadcast_if_small(token_stats.drop("n_pairs")), "token")
        )
        if n_unresolved <= pair_budget or n_unresolved > prev_unresolved / 2:
            verifier.check(_unconnected_pairs(postings))
            return verifier.links
        postings = postings.select(relabelled.columns)


def _build_postings(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one posting per prefix token, with its id as the initial component."""
    postings = distinct_sets.select(
        "*", posexplode("prefix").alias("step", "token")
    ).select(
        "token",
        (col("n_private") + col("step")).alias("position"),
        "doc_id",
        "set_id",
        "size",
    )
    numerator, denominator = threshold.as_integer_ratio()
    in_indexing_prefix = (denominator + numerator) * (
        col("size") - col("position")
    ) >= 2 * numerator * col("size")
    return postings.withColumns(
        {"component_id": col("doc_id"), "in_front": in_indexing_prefix}
    )


def _posting_struct() -> Column:
    return struct("position", "doc_id", "set_id", "size", "component_id")


def _non_leader_postings(postings: DataFrame, store_temp: Store) -> DataFrame:
    """Return all postings except each token's ``leader``, the one with the lowest position.

    Tokens in no set's indexing prefix are dropped, as they cannot be a link's rarest shared token.
    """
    has_candidates = (count("*") > 1) & bool_or("in_front")
    token_stats = postings.groupBy("token").agg(
        F.min(_posting_struct()), has_candidates
    )
    leaders = store_temp(
        token_stats.toDF("token", "leader", "may_pair")
        .filter("may_pair")
        .drop("may_pair")
    )
    return store_temp(
        postings.join(leaders, "token").filter(col("set_id") != col("leader.set_id"))
    )


def _multi_component_tokens(postings: DataFrame) -> DataFrame:
    """Return the ``largest`` component, posting counts and ``n_pairs`` of each unresolved token."""
    by_component = postings.groupBy("token", "component_id").agg(
        count("*").alias("n"), count_if("in_front").alias("n_front")
    )
    token_stats = by_component.groupBy("token").agg(
        F.max(struct("n", "n_front", "component_id")).alias("top"),
        F.sum("n").alias("n"),
        F.sum("n_front").alias("n_front"),
    )
    n = col("n").cast("double")
    n_front = col("n_front")
    largest = col("top")
    n_pairs = (n_front - largest.n_front) * n + largest.n_front * (n - largest.n)
    pair_counts = token_stats.withColumns(
        {"largest": largest.component_id, "n_pairs": n_pairs}
    )
    return pair_counts.filter(col("n_pairs") > 0).drop("top")


def _unconnected_pairs(postings: DataFrame) -> DataFrame:
    """Self-join postings on token: x from an indexing prefix, y from a set at least as large.

    The largest component is never joined with itself. To limit skew, the join key is salted with
    ``row`` and ``column``, which splits a long posting list's pairs into tiles for different tasks.
    """

    def build_salts(count_col: str) -> tuple[Column, Column]:
        n_salts = ceil(col(count_col) / _POSTINGS_PER_TILE)
        return pmod(xxhash64("set_id"), n_salts), explode(sequence(lit(0), n_salts - 1))

    (row_salt, all_row_salts), (column_salt, all_column_salts) = build_salts(
        "n_front"
    ), build_salts("n")
    outside_largest = col("component_id") != col("largest")
    left = postings.filter("in_front").withColumns(
        {
            "x": _posting_struct(),
            "x_is_stray": outside_largest,
            "row": row_salt,
            "column": all_column_salts,
        }
    )
    right = postings.withColumns(
        {"y": _posting_struct(), "row": all_row_salts, "column": column_salt}
    )
    matching_flags = explode(array_distinct(array(lit(True), ~outside_largest)))
    right = right.withColumn("x_is_stray", matching_flags)
    join_keys = ["token", "x_is_stray", "row", "column"]
    candidates = left.select(*join_keys, "x").join(
        right.select(*join_keys, "y").hint("merge"), join_keys
    )
    return candidates.filter(col("x.size") <= col("y.size"))


class _PairVerifier:
    """Verifies each candidate pair at most once and accumulates the matches in ``links``."""

    def __init__(self, sets: DataFrame, threshold: Fraction, store_temp: Store) -> None:
        self._sets = sets
        self._threshold = threshold
        self._hold = store_temp
        self._compared = sets.select("set_id", "set_id").toDF("x", "y").limit(0)
        self.links = self._compared.toDF("a", "b")

    def check(self, candidates: DataFrame) -> None:
        """Filter and verify candidate pairs of postings ``x`` and ``y`` that share a token."""
        id_cols = ("x.set_id", "y.set_id")
        filtered = candidates.filter(self._may_link()).select(
            least(*id_cols), greatest(*id_cols)
        )
        new_pairs = (
            filtered.toDF("x", "y")
            .distinct()
            .join(self._compared, ["x", "y"], "left_anti")
        )
        pairs = self._hold(new_pairs)
        if pairs.isEmpty():
            return
        self._compared = self._compared.unionByName(pairs)
        self.links = self.links.unionByName(self._hold(self._verified(pairs)))

    def _may_link(self) -> Column:
        """Build the length and position filters. A true match passes on its rarest shared token."""
        x, y = col("x"), col("y")
        numerator, denominator = self._threshold.as_integer_ratio()
        length_filter = denominator * least(x.size, y.size) >= numerator * greatest(
            x.size, y.size
        )
        max_overlap = least(x.size - x.position, y.size - y.position)
        position_filter = (denominator + numerator) * max_overlap >= numerator * (
            x.size + y.size
        )
        return (x.component_id != y.component_id) & length_filter & position_filter

    def _verified(self, pairs: DataFrame) -> DataFrame:
        threshold = self._threshold
        output = OutputSchema(pairs.sparkSession, "a long, b long")

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_pairs = zip(
                    batch["tokens_x"], batch["tokens_y"], batch["sizes"], strict=True
                )
                is_similar = [
                    has_min_overlap(
                        _decode_tokens(x),
                        _decode_tokens(y),
                        _required_overlap(n.as_py(), threshold),
                    )
                    for x, y, n in set_pairs
                ]
                links = batch.select(["a", "b"]).filter(
                    pa.array(is_similar, pa.bool_())
                )
                yield from output.table({"a": links["a"], "b": links["b"]}).to_batches()

        candidate_ids = broadcast_if_small(
            pairs.select(explode(array("x", "y")).alias("set_id")).distinct()
        )
        sets = self._sets.select("set_id", "doc_id", "size", "shared")
        sets = sets.join(candidate_ids, "set_id", "left_semi")
        joined = pairs.join(
            sets.toDF("x", "a", "size_x", "tokens_x").hint("merge"), "x"
        )
        joined = joined.join(
            sets.toDF("y", "b", "size_y", "tokens_y").hint("merge"), "y"
        )
        total_size = (col("size_x") + col("size_y")).alias("sizes")
        return joined.select("a", "b", "tokens_x", "tokens_y", total_size).mapInArrow(
            verify_batches, output.schema
        )


def has_min_overlap(x: np.ndarray, y: np.ndarray, min_overlap: int) -> bool:
    """Return whether two sorted sets share at least ``min_overlap`` tokens.

    The suffixes are only intersected if they pass the suffix filter.
    """
    if min(len(x), len(y)) < min_overlap:
        return False
    prefix_end = min(x[len(x) - min_overlap], y[len(y) - min_overlap])
    i = x.searchsorted(prefix_end, "right")
    j = y.searchsorted(prefix_end, "right")
    min_overlap -= _intersection_size(x[:i], y[:j])
    return (
        _suffix_bound(x[i:].data, y[j:].data) >= min_overlap
        and _intersection_size(x[i:], y[j:]) >= min_overlap
    )


def _suffix_bound(x: memoryview, y: memoryview, depth: int = 3) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both are split recursively at a pivot token. On each side, the shorter part bounds the overlap.
    """
    if not depth or not x or not y:
        return min(len(x), len(y))
    middle = len(y) // 2
    split = bisect_left(x, y[middle])
    found = split < len(x) and x[split] == y[middle]
    left_bound = _suffix_bound(x[:split], y[:middle], depth - 1)
    return (
        left_bound
        + found
        + _suffix_bound(x[split + found :], y[middle + 1 :], depth - 1)
    )


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def _required_overlap(total_size: int, threshold: Fraction) -> int:
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _decode_tokens(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int64)
