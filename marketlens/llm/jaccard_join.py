"""Exact Jaccard similarity join and clustering of documents by their word shingle sets.

Based on Bouros, Ge and Mamoulis, "Spatio-textual Similarity Joins" (2012). Similar sets must
overlap in their prefixes (their rarest shingles). Documents with the same prefix and set size are
grouped and filtered together. Only group pairs that pass are expanded into member pairs, which are
pruned using compact bitmaps and then verified against the full texts.

``find_similar_pairs`` returns every link between distinct sets, so its output is quadratic in the
size of a near-duplicate cluster. ``find_similar_components`` needs far fewer pairs. It first
compares each group with one anchor per prefix shingle, which connects most of a cluster in linear
time. Its full join then skips already connected pairs, since they can't change any component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from marketlens.llm.batches import Batches, map_batches, sizes_to_offsets, split_batches
from marketlens.llm.columns import text_or_empty, wrap_rows
from marketlens.llm.shingles import (
    fewest_differences,
    parity_bitmap,
    build_rare_first_order,
    compute_shingle_sets,
)
from marketlens.operators.components import find_component_roots
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.sources.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in words, and the minimum Jaccard similarity for linking two documents."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and the threshold must be in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set ``size``, ``prefix``, ``bitmap`` and two digests.

    ``content`` hashes the full set, and ``signature`` hashes the prefix and set size.
    """
    width, (numerator, denominator) = similarity.shingle_words, similarity.ratio
    shingle_order = build_rare_first_order(texts, width)

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlaps = -(-sizes * numerator // denominator)
            prefixes = list(map(shingle_order.first, sets, sizes - min_overlaps + 1))
            offsets = sizes_to_offsets([len(prefix) for prefix in prefixes]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "bitmap": list(map(parity_bitmap, sets)),
                    "content": list(map(xxh3_128_digest, sets)),
                    "signature": list(map(xxh3_128_digest, prefixes, sizes.tolist())),
                    "prefix": pa.ListArray.from_arrays(
                        offsets, np.concatenate(prefixes)
                    ),
                }
            )

    columns = (
        "size long, bitmap binary, content binary, signature binary, prefix array<long>"
    )
    return materialize(
        map_batches(texts, compute_batch_signatures, f"doc_id long, {columns}"),
        "prefixes",
    )


def _build_postings(linkable: DataFrame, groups: DataFrame) -> DataFrame:
    """Build each group's postings for shingles found in the prefixes of multiple distinct sets."""
    representatives = linkable.withColumnRenamed("doc_id", "group").join(
        groups, ["signature", "group"]
    )
    prefixes = representatives.dropDuplicates(["signature", "group"])
    entry = posexplode("prefix").alias("position", "shingle")
    entries = prefixes.select("group", "size", "sets", entry)
    set_counts = entries.groupBy("shingle").agg(F.sum("sets").alias("sets"))
    shared_shingles = materialize(
        set_counts.filter(col("sets") > 1).select("shingle"), "shared-shingles"
    )
    join_keys = linkable.select(explode("prefix").alias("shingle"))
    postings = skew_join(
        entries.drop("sets"), shared_shingles, ["shingle"], keys_from=join_keys
    )
    return materialize(postings, "postings")


def _passes_overlap_filters(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check the size and positional filters on the postings of two sets' first common shingle."""
    numerator, denominator = similarity.ratio
    sizes = left["size"], right["size"]
    max_overlap = least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    return (denominator * least(*sizes) >= numerator * greatest(*sizes)) & (
        (denominator + numerator) * max_overlap >= numerator * (sizes[0] + sizes[1])
    )


def _filter_candidate_pairs(
    matches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id`` pairs whose postings, ``one`` and ``other``, pass the overlap filters."""
    candidates = matches.filter(
        _passes_overlap_filters(col("one"), col("other"), similarity)
    )
    return candidates.select(col("one.id").alias("one"), col("other.id").alias("other"))


def _posting_struct(id_col: Column) -> Column:
    return struct("position", id_col.alias("id"), "size")


def _anchor_pairs(
    postings: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each group with the anchors of its prefix shingles, and each member with its group.

    A shingle's anchor is the group that has it at the earliest prefix position.
    """
    posting = _posting_struct(col("group"))
    anchors = materialize(
        postings.groupBy("shingle").agg(F.min(posting).alias("other")), "anchors"
    )
    matches = skew_join(
        postings.select("shingle", posting.alias("one")), anchors, ["shingle"]
    )
    return _filter_candidate_pairs(matches, similarity).union(
        members.select("member", "group")
    )


def _find_cross_component_pairs(
    postings: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all member pairs in different components whose groups pass the overlap filters."""
    labelled = postings.join(members.select("group", "component").distinct(), "group")
    shared_shingles = (
        labelled.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            count("*").alias("components"),
            max_by("component", "count").alias("largest"),
        )
        .filter(col("components") > 1)
    )
    subgroup_key = struct("group", "component")
    entries = skew_join(
        labelled,
        materialize(shared_shingles, "contested"),
        ["shingle"],
        keys_from=postings,
    )
    in_largest = (col("component") == col("largest")).alias("in_largest")
    entries = entries.select(
        "shingle", in_largest, _posting_struct(subgroup_key).alias("one")
    )
    entries = materialize(entries, "contested-postings")

    # Index the smaller set of each pair, which needs a shorter prefix. Postings in the largest
    # component probe only the rest of the index, so pairs within it are never generated.
    left, right = col("one"), col("other")
    is_indexed = _passes_overlap_filters(left, left, similarity)
    index = entries.filter(is_indexed).withColumnRenamed("one", "other")
    probe_keys = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    probes = entries.withColumn("in_largest", explode(probe_keys))
    components = right["id"]["component"], left["id"]["component"]
    is_smaller = (right["size"] < left["size"]) & (components[0] != components[1])
    wins_tiebreak = (right["size"] == left["size"]) & (components[0] < components[1])
    matches = skew_join(probes, index, ["shingle", "in_largest"]).filter(
        is_smaller | wins_tiebreak
    )
    pairs = materialize(
        _filter_candidate_pairs(matches, similarity).distinct(), "group-pairs"
    )

    for side in ("one", "other"):
        expanded = skew_join(
            members.select(subgroup_key.alias(side), "member"), pairs, [side]
        )
        pairs = expanded.drop(side).withColumnRenamed("member", side)
    return pairs


def _join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join an (id, value) lookup table to both sides of the materialized pairs."""
    joined = pairs
    for side in ("one", "other"):
        joined = skew_join(
            joined, lookup.toDF(side, f"{side}_value"), [side], keys_from=pairs
        )
    return joined


def _plausible(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Deduplicate pairs and prune those whose bitmaps differ too much to meet the threshold."""
    numerator, denominator = similarity.ratio

    @arrow_udf("long")
    def min_differences(left_bitmaps: pa.Array, right_bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(
                fewest_differences, left_bitmaps.to_pylist(), right_bitmaps.to_pylist()
            ),
            pa.int64(),
        )

    pairs = materialize(
        pairs.filter(col("one") != col("other")).distinct(), "member-pairs"
    )
    left = col("one_value")
    right = col("other_value")
    scaled_limit = (denominator - numerator) * (left["size"] + right["size"])
    return (
        _join_both_sides(pairs, sets.select("member", "sketch"))
        .filter(
            (denominator + numerator) * min_differences(left["bitmap"], right["bitmap"])
            <= scaled_limit
        )
        .select("one", "other")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs (``one``, ``other``) whose exact ``jaccard`` meets the threshold."""
    width, (numerator, denominator) = similarity.shingle_words, similarity.ratio

    def jaccard_if_similar(left: np.ndarray, right: np.ndarray) -> float | None:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - overlap
        return (
            overlap / union
            if overlap and denominator * overlap >= numerator * union
            else None
        )

    def to_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        encoded = column.dictionary_encode()
        sets = compute_shingle_sets(encoded.dictionary, width)
        return [sets[index] for index in encoded.indices.to_pylist()]

    def verify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "one_value"):
            sides = to_shingle_sets(batch["one_value"]), to_shingle_sets(
                batch["other_value"]
            )
            scores = pa.array(map(jaccard_if_similar, *sides), pa.float64())
            yield batch.select(["one", "other"]).append_column(
                "jaccard", scores
            ).drop_null()

    pairs = materialize(pairs, "candidates")
    if pairs.isEmpty():
        return pairs.withColumn("jaccard", lit(None).cast("double"))
    ids = LookupTable(
        pairs.select(explode(array("one", "other")).alias("doc_id")).distinct()
    )
    candidate_texts = materialize(
        ids.join_to(texts, ["doc_id"], "left_semi").distinct(), "candidate-texts"
    )
    return map_batches(
        _join_both_sides(pairs, candidate_texts),
        verify_batches,
        "one long, other long, jaccard double",
    )


def _is_linkable() -> Column:
    return col("doc_id").isNotNull() & (col("size") > 0)


class _PrefixIndex:
    """An inverted index that deduplicates sets into members and groups members by signature.

    Members and groups are identified by their smallest id. ``copies`` maps documents to members,
    ``members`` maps members to groups, and ``postings`` holds each group's prefix shingles.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        self.described = _compute_signatures(self._texts, similarity)
        linkable = self.described.filter(_is_linkable())
        sets = linkable.groupBy("signature", "content").agg(
            F.min("doc_id").alias("member"),
            first(struct("size", "bitmap")).alias("sketch"),
        )
        self._sets = materialize(sets, "sets")
        groups = self._sets.groupBy("signature").agg(
            F.min("member").alias("group"), count("*").alias("sets")
        )
        groups = materialize(groups, "groups")
        copies = skew_join(
            linkable.select("doc_id", "content"), self._sets, ["content"]
        )
        self.copies = copies.select("doc_id", "member")
        self.members = skew_join(self._sets, groups, ["signature"]).select(
            "group", "member"
        )
        self.postings = _build_postings(linkable, groups)

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the member pairs that meet the threshold, with their ``jaccard`` similarity."""
        candidates = _plausible(pairs, self._sets, self._similarity)
        return _verified(candidates, self._texts, self._similarity)


class SimilarPairs(NamedTuple):
    """The full similarity join result, with identical sets collapsed to one representative.

    ``links`` has one row per pair of similar representatives, with ``one`` < ``other``, and their
    ``jaccard``. ``membership`` has each input row's ``doc_id``, ``representative`` (the smallest id
    with the same set) and ``n_links`` (the number of other rows similar to it).
    """

    links: DataFrame
    membership: DataFrame


def _with_link_counts(copies: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``: the count of other rows with the same member or a linked member."""
    copy_counts = materialize(
        copies.groupBy("member").agg(count("*").alias("rows")), "copy-counts"
    )
    partial_counts = copy_counts.withColumn("rows", col("rows") - 1)
    for side, opposite_side in (("one", "other"), ("other", "one")):
        neighbour_counts = skew_join(
            links, copy_counts.toDF(opposite_side, "rows"), [opposite_side]
        )
        partial_counts = partial_counts.union(neighbour_counts.select(side, "rows"))
    link_counts = partial_counts.groupBy("member").agg(F.sum("rows").alias("n_links"))
    return skew_join(copies, link_counts, ["member"])


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all links between distinct shingle sets, and the documents that have each set.

    Shingling and threshold handling match ``find_similar_components``. A row with no words or a
    null id is its own representative and has no links. Duplicate rows link to each other. Distinct
    sets with the same smallest id are merged, keeping the links of both and the higher ``jaccard``.
    Empty input returns no rows. Other columns are ignored.
    """
    index = _PrefixIndex(docs, similarity)
    members = materialize(
        index.members.withColumn("component", col("group")), "members"
    )
    sides = (
        members.select("group", col("member").alias(side)) for side in ("one", "other")
    )
    intra_group = (
        skew_join(*sides, ["group"]).filter(col("one") < col("other")).drop("group")
    )
    verified = index.links_among(
        _find_cross_component_pairs(index.postings, members, similarity).union(
            intra_group
        )
    )
    ordered_ids = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    links = materialize(
        verified.groupBy(*ordered_ids).agg(F.max("jaccard").alias("jaccard")), "links"
    )

    with_counts = _with_link_counts(materialize(index.copies, "copies"), links)
    linkable = with_counts.select(
        "doc_id", col("member").alias("representative"), "n_links"
    )
    unlinkable = index.described.filter(~_is_linkable()).select(
        "doc_id", "doc_id", lit(0)
    )
    return SimilarPairs(links, linkable.union(unlinkable))


def _with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width becomes a single shingle. The threshold is inclusive.

    A null text, or one with no words, has no shingles and no links. A row with a null id has no
    links and a null component. Rows with the same id share one connected component, built from the
    links of all their texts. Empty input returns no rows. Other columns are ignored.
    """
    index = _PrefixIndex(docs, similarity)
    anchor_links = index.links_among(
        _anchor_pairs(index.postings, index.members, similarity)
    )
    roots = find_component_roots(
        anchor_links.drop("jaccard").union(index.copies), "node"
    )
    members = materialize(_with_component(index.members, "member", roots), "members")
    remaining_links = index.links_among(
        _find_cross_component_pairs(index.postings, members, similarity)
    )
    roots = find_component_roots(roots.union(remaining_links.drop("jaccard")), "node")
    return _with_component(index.described, "doc_id", roots).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``find_similar_components``.

    Rows are returned unchanged. All rows with a null id are kept, and other rows with the same id
    and text are deduplicated.
    """
    keep_flags = (
        find_similar_components(docs, similarity)
        .dropna()
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
    )
    duplicate_ids = LookupTable(
        keep_flags.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    flagged = duplicate_ids.join_to(wrap_rows(docs), ["doc_id"], "left")
    deduplicated = flagged.filter(col("stays").isNull())
    if not duplicate_ids.entries.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("row.*")
