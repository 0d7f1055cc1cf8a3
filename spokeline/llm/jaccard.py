"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share a shingle in their
prefixes. Extending both prefixes by ``k - 1`` shingles guarantees ``k`` matches (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012). Each document uses the ``k`` with the lowest estimated cost.

Identical sets are deduplicated first, and sets with too many unique shingles to reach the threshold are pruned.
Candidate pairs are never materialized as rows. Instead, sets are grouped by their most frequent prefix shingle
into *blocks* of bounded size. Each set is replicated to every block with which it has enough prefix matches.
One task compares each block pair and returns a spanning forest and the link counts.

When link counts are not needed, large groups of near-duplicates are first merged into connected components
(the ``crowd`` column) using a linear number of comparisons. Block pairs within one such component cannot
change the clusters, so they are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.llm.components import find_component_roots
from spokeline.llm.staging import (
    select_id_and_text,
    stage_lookup,
    stage_for_shuffle_join,
    with_join_hint,
    stage,
    staged,
)
from spokeline.llm.texts import (
    TextBuffer,
    to_list_array,
    iter_blocks,
    hash_windows,
    map_blocks,
    map_partitions,
    find_run_bounds,
    align_batches_to_groups,
)

# Witness sample size as a multiple of the prefix length, used to find sets whose entire prefix is unique.
_WITNESS_FACTOR = 1.6
_MATRIX_COLUMNS = 4096
# Assigning each set to two random blocks connects the blocks of a near-duplicate group with high probability.
_BLOCKS_PER_LARGE_COMPONENT_SET = 2


class JoinSettings(NamedTuple):
    """Similarity and partitioning settings. Only ``shingle_words`` and ``threshold`` affect the result.

    Attributes:
        max_matches: Maximum number of prefix matches that a document can require.
        block_documents, block_shingles: Limits on the average number of documents and shingles per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 6
    block_documents: int = 256
    block_shingles: int = 1 << 18

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets meet the Jaccard similarity threshold.

    Text is split on whitespace and A-Z are lowercased. A text shorter than one shingle is treated as a
    single shingle. Shingles are compared by their 64-bit hashes, and the threshold is inclusive.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    connected component) and ``n_links`` (the number of other documents linked to it). Texts that are null or
    contain no words have no shingles or links. Duplicate rows count as one document. If an id has several
    texts, each contributes links to that id. Rows with a null id are not compared and get a null component.

    Args:
        count_links: If false, omit ``n_links``. The clusters are unchanged, but the cost of a group of
            near-duplicates is linear in its size rather than quadratic.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    docs = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS text_hash")
    with staged(_compute_signatures(docs, settings)) as signatures:
        rows = stage(signatures.drop("witnesses"))
        valid_rows = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = stage_for_shuffle_join(
            valid_rows.groupBy("set_hash").agg(
                *exprs(
                    "min(row_number) AS set_id",
                    "min(doc_id) AS first_id",
                    "count(DISTINCT doc_id) AS n_copies",
                )
            )
        )
        candidates = _filter_candidate_sets(
            signatures.withColumnRenamed("row_number", "set_id").join(sets, "set_id"),
            settings,
        )
    find_links = _find_all_links if count_links else _find_spanning_links
    links = find_links(_with_shingles(docs, candidates, settings), settings)

    duplicate_links = valid_rows.join(sets, "set_hash").select("doc_id", "first_id")
    roots = find_component_roots(
        links.select("first_id", "linked_id").union(duplicate_links)
    )
    output_exprs = ["doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"]
    if count_links:
        link_counts = links.groupBy("set_id").agg(*exprs("sum(n_linked) AS n_linked"))
        rows = rows.join(sets, "set_hash", "left").join(
            stage_lookup(link_counts), "set_id", "left"
        )
        output_exprs.append(
            "IF(doc_id IS NULL, 0, coalesce(n_copies - 1, 0) + coalesce(n_linked, 0)) AS n_links"
        )
    return rows.join(
        with_join_hint(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).selectExpr(*output_exprs)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep rows whose id is null or the minimum in its cluster (see :func:`cluster_near_duplicates`)."""
    clusters = cluster_near_duplicates(docs, settings, count_links=False)
    duplicate_ids = stage_for_shuffle_join(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def build_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = TextBuffer(column)
    texts.bytes = texts.bytes | (
        (texts.bytes - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    )
    words, hashes = texts.words()
    shingles = hash_windows(hashes, width)
    bounds = np.searchsorted(words.start, texts.offsets).tolist()
    sets = []
    for start, stop in zip(bounds, bounds[1:]):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(sorted_shingles[find_run_bounds(sorted_shingles)[:-1]])
        else:
            sets.append(hash_windows(hashes[start:stop], max(stop - start, 1)))
    return sets


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        np.array([len(shingles) for shingles in sets]),
    )


def _compute_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle count, 128-bit set hash and ``witnesses`` (shingles below a fixed hash cutoff)."""
    hash_cutoff = np.uint64(
        min(int(_WITNESS_FACTOR * (1 - settings.threshold) * 2**64), 2**64 - 1)
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        sets = build_shingle_sets(batch["text"], settings.shingle_words)
        hashes = [xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets]
        witnesses = _to_list_array(
            [shingles[shingles < hash_cutoff] for shingles in sets]
        )
        return [
            batch["doc_id"],
            batch["text_hash"],
            list(map(len, sets)),
            hashes,
            witnesses,
        ]

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash string, witnesses array<bigint>"
    return map_blocks(docs, compute_batch_signatures, schema).selectExpr(
        "*", "monotonically_increasing_id() AS row_number"
    )


def _filter_candidate_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add the minimum ``overlap`` required for a link, and drop sets with too many unique witnesses to reach it.

    Witnesses are counted across all documents, so there are no false negatives. In a corpus of mostly
    unrelated texts, this avoids counting most shingles.
    """
    unique_counts = (
        sets.selectExpr("set_id", "explode(witnesses) AS shingle")
        .groupBy("shingle")
        .agg(*exprs("count(*) AS n_sets", "min(set_id) AS set_id"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(*exprs("count(*) AS n_unique"))
    )
    numerator, denominator = settings.ratio.as_integer_ratio()
    overlap_expr = (
        f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator} AS overlap"
    )
    return stage_for_shuffle_join(
        sets.selectExpr(
            "set_id",
            "doc_id",
            "text_hash",
            "first_id",
            "n_copies",
            "n_shingles",
            overlap_expr,
        )
        .join(stage_for_shuffle_join(unique_counts), "set_id", "left")
        .filter("n_shingles - coalesce(n_unique, 0) >= overlap")
        .drop("n_unique")
    )


def _with_shingles(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    set_cols = sets.columns

    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(set_cols).columns,
            _to_list_array(build_shingle_sets(batch["text"], settings.shingle_words)),
        ]

    texts = docs.join(sets, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    return stage_for_shuffle_join(
        map_blocks(
            texts, shingle_batch, f"{sets.schema.toDDL()}, shingles array<bigint>"
        )
    )


def _find_all_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find all links by comparing every pair of blocks with matching prefixes."""
    postings = _build_prefix_postings(sets, settings)
    sizes = sets.select("set_id", "text_hash", "n_shingles", "overlap")
    probes = postings.join(
        _assign_blocks(_choose_match_counts(sizes, postings, settings), settings),
        "set_id",
    )
    index = stage_for_shuffle_join(_build_block_index(probes))
    return _find_links_between_blocks(
        sets, probes, _join_block_indexes(index, index), settings
    )


def _find_spanning_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return enough ``(first_id, linked_id)`` pairs to produce the same clusters as :func:`_find_all_links`.

    In each posting list, blocks of the largest known component are only paired with blocks outside it.
    """
    postings = _build_prefix_postings(sets, settings)
    known_roots = find_component_roots(
        _find_links_in_long_postings(sets, postings, settings).select(
            "first_id", "linked_id"
        )
    )
    sizes = sets.join(_find_large_components(known_roots, settings), "first_id", "left")
    plans = _choose_match_counts(
        sizes.select("set_id", "text_hash", "n_shingles", "overlap", "crowd"),
        postings,
        settings,
    )
    plans = plans.selectExpr("* EXCEPT (leader)", "xxhash64(leader, crowd) AS leader")
    probes = postings.join(_assign_blocks(plans, settings), "set_id")

    index = stage(_build_block_index(probes, "crowd"))
    largest_components = (
        index.filter("crowd IS NOT NULL")
        .groupBy("shingle", "crowd")
        .count()
        .groupBy("shingle")
        .agg(*exprs("max(struct(count, crowd)).crowd AS crowd"))
    )
    largest_components = stage_lookup(largest_components)
    component_index = index.join(largest_components, ["shingle", "crowd"], "left_semi")
    remaining_index = stage_for_shuffle_join(
        index.join(largest_components, ["shingle", "crowd"], "left_anti")
    )
    block_matches = _join_block_indexes(index, remaining_index).unionByName(
        _join_block_indexes(remaining_index, component_index)
    )
    return (
        _find_links_between_blocks(sets, probes, block_matches, settings)
        .select("first_id", "linked_id")
        .union(known_roots)
    )


def _find_links_in_long_postings(
    sets: DataFrame, postings: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Block each set by its longest posting lists (of at least block size), and compare within each block."""
    rank_expr = "row_number() OVER (PARTITION BY set_id ORDER BY n_others DESC, shingle) AS rank"
    top_postings = (
        postings.filter(f"n_others >= {settings.block_documents}")
        .selectExpr(
            "set_id", "shingle AS leader", "array(shingle) AS prefix", rank_expr
        )
        .filter(f"rank <= {_BLOCKS_PER_LARGE_COMPONENT_SET}")
        .join(sets.select("set_id", "text_hash", "n_shingles"), "set_id")
        .selectExpr("* EXCEPT (text_hash)", "xxhash64(text_hash, leader) AS text_hash")
    )
    assignments = _assign_blocks(top_postings, settings)
    assignments = assignments.selectExpr(
        "set_id", "prefix", "1 AS matches", "block", "array(block) AS partners"
    )
    return _compare_blocks(sets.join(assignments, "set_id"), settings)


def _find_large_components(roots: DataFrame, settings: JoinSettings) -> DataFrame:
    """Map each ``first_id`` in a component larger than a block to its component root (``crowd``)."""
    large_roots = (
        roots.groupBy("root").count().filter(f"count >= {settings.block_documents}")
    )
    large_roots = stage_lookup(large_roots.select("root"))
    members = (
        roots.join(large_roots, "root")
        .select("node", "root")
        .union(large_roots.select("root", "root"))
    )
    return stage_lookup(members.toDF("first_id", "crowd"))


def _find_links_between_blocks(
    sets: DataFrame, probes: DataFrame, block_matches: DataFrame, settings: JoinSettings
) -> DataFrame:
    prefixes = stage_for_shuffle_join(
        probes.filter("level <= matches")
        .groupBy("set_id", "n_shingles", "overlap", "matches", "block")
        .agg(*exprs("collect_list(shingle) AS prefix"))
    )
    return _compare_blocks(
        sets.join(
            _with_candidate_blocks(prefixes, _aggregate_block_pairs(block_matches)),
            "set_id",
        ),
        settings,
    )


def _build_prefix_postings(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build postings for each set's longest prefix, keeping shingles found in other prefixes (``n_others`` > 0).

    Shingles are ordered by exact set frequency. ``level`` is the smallest match count whose prefix includes the
    shingle. It is computed from the most frequent end, so unique shingles do not affect it.
    """
    occurrences = sets.selectExpr("set_id", "overlap", "explode(shingles) AS shingle")
    shared_shingles = stage_for_shuffle_join(
        occurrences.groupBy("shingle").count().filter("count > 1")
    )
    rank_expr = "row_number() OVER (PARTITION BY set_id ORDER BY count DESC, shingle)"
    postings = stage(
        occurrences.join(shared_shingles, "shingle")
        .selectExpr(
            "shingle", "set_id", f"greatest(overlap + 1 - {rank_expr}, 1) AS level"
        )
        .filter(f"level <= {settings.max_matches}")
    )
    posting_counts = (
        postings.groupBy("shingle")
        .agg(*exprs("count(*) - 1 AS n_others"))
        .filter("n_others > 0")
    )
    return stage(postings.join(stage_for_shuffle_join(posting_counts), "shingle"))


def _build_block_index(probes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per prefix shingle and block, with size bounds for the sets that contain the shingle."""
    return probes.groupBy("shingle", "block", *extra_keys).agg(
        *exprs(
            "min(level) AS level",
            "min(overlap) AS overlap",
            "max(n_shingles) AS n_shingles",
            "count(*) AS n_holders",
        )
    )


def _join_block_indexes(own: DataFrame, partners: DataFrame) -> DataFrame:
    """Join two block indexes on shingle, pairing each row of ``partners`` with each matching ``block`` of ``own``."""
    return partners.withColumnRenamed("block", "partner").join(
        own.select("shingle", "block"), "shingle"
    )


def _aggregate_block_pairs(block_matches: DataFrame) -> DataFrame:
    """Collect the shared prefix shingles and the partner's size bounds for each ``(block, partner)`` pair."""
    return stage_for_shuffle_join(
        block_matches.filter("partner != block OR n_holders > 1")
        .groupBy("block", "partner")
        .agg(
            *exprs(
                "collect_list(struct(shingle, level)) AS shared",
                "min(overlap) AS least_overlap",
                "max(n_shingles) AS most_shingles",
            )
        )
    )


def _with_candidate_blocks(prefixes: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Add the blocks that pass each set's length and prefix filters, keeping only block pairs that match both ways."""
    window = "OVER (PARTITION BY least(block, partner), greatest(block, partner))"
    partners = (
        prefixes.join(block_pairs, "block")
        .filter("least_overlap <= n_shingles AND overlap <= most_shingles")
        .filter(
            "size(array_intersect(filter(shared, one -> one.level <= matches).shingle, prefix)) >= matches"
        )
        .selectExpr(
            "set_id",
            "partner",
            f"block = partner OR min(block) {window} != max(block) {window} AS is_mutual",
        )
        .filter("is_mutual")
        .groupBy("set_id")
        .agg(*exprs("collect_list(partner) AS partners"))
    )
    return partners.join(prefixes.drop("n_shingles", "overlap"), "set_id")


def _choose_match_counts(
    sets: DataFrame, postings: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Choose the number of required prefix ``matches`` that minimizes each set's estimated cost.

    The cost is the total length of the prefix's posting lists, plus the set size for each candidate. With ``k``
    required matches, a candidate must appear in ``k`` of those lists, which bounds the candidate count. Sets
    with fewer than ``k`` shared prefix shingles cannot have links and are dropped.
    """
    agg_exprs, options = [], []
    for k in range(1, settings.max_matches + 1):
        length_expr = f"IF(level <= {k}, n_others, 0)"
        agg_exprs += [
            f"count_if(level <= {k}) AS lists_{k}",
            f"sum({length_expr}) AS all_{k}",
            f"max({length_expr}) AS top_{k}",
        ]
        max_candidates = f"IF(lists_{k} < {k}, 0, least(all_{k} / {k}, try_divide(all_{k} - top_{k}, {k - 1})))"
        option = f"struct(all_{k} + n_shingles * {max_candidates} AS cost, {k} AS matches, lists_{k} AS lists)"
        options.append(f"IF({k} <= overlap, {option}, NULL)")
    return (
        postings.groupBy("set_id")
        .agg(
            *exprs(
                *agg_exprs,
                "max(struct(level = 1, n_others, shingle)).shingle AS leader",
            )
        )
        .join(sets, "set_id")
        .selectExpr(
            *sets.columns, "leader", f"array_min(array({', '.join(options)})) AS best"
        )
        .filter("best.lists >= best.matches")
        .selectExpr("* EXCEPT (best)", "best.matches")
    )


def _assign_blocks(plans: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign sets to blocks by blocking key (``leader``), salting keys that exceed the block size limits."""
    plans = stage(plans)
    n_blocks_expr = f"greatest(count(*) / {settings.block_documents}, sum(n_shingles) / {settings.block_shingles})"
    skewed_keys = (
        plans.groupBy("leader")
        .agg(*exprs(f"ceil({n_blocks_expr}) AS n_blocks"))
        .filter("n_blocks > 1")
    )
    block_expr = "xxhash64(leader, pmod(xxhash64(text_hash), n_blocks)) AS block"
    return stage_for_shuffle_join(
        plans.join(stage_lookup(skewed_keys), "leader", "left").selectExpr(
            "* EXCEPT (leader, n_blocks)", block_expr
        )
    )


def _compare_blocks(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked set's minimum reachable id and link count within each block pair."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in align_batches_to_groups(iter_blocks(batches, "shingles"), "pair"):
            sets, prefixes = (
                [scalar.values.to_numpy() for scalar in column]
                for column in batch.columns[:2]
            )
            set_id, first_id, n_copies, matches, block, partner, pair = (
                c.to_numpy() for c in batch.columns[2:]
            )
            linked_id, n_linked = first_id.copy(), np.zeros(len(batch), np.int64)
            bounds = find_run_bounds(pair)
            for rows in map(slice, bounds, bounds[1:]):
                is_candidate = (block[rows, None] == partner[rows]) & (
                    set_id[rows, None] != set_id[rows]
                )
                is_candidate &= _compute_overlap_matrix(
                    prefixes[rows]
                ) >= np.minimum.outer(matches[rows], matches[rows])
                adjacency = _verify_candidates(is_candidate, sets[rows], settings.ratio)
                linked_id[rows] = _propagate_min_ids(adjacency, first_id[rows])
                n_linked[rows] = adjacency @ n_copies[rows]
            yield [
                column[n_linked > 0]
                for column in (set_id, first_id, linked_id, n_linked)
            ]

    input_cols = [
        "shingles",
        "prefix",
        "set_id",
        "first_id",
        "n_copies",
        "matches",
        "block",
    ]
    pairs = (
        candidates.selectExpr(*input_cols, "explode(partners) AS partner")
        .selectExpr("*", "xxhash64(sort_array(array(block, partner))) AS pair")
        .repartition("pair")
        .sortWithinPartitions("pair")
    )
    return stage(
        map_partitions(
            pairs,
            compare_partition,
            "set_id bigint, first_id bigint, linked_id bigint, n_linked bigint",
        )
    )


def _verify_candidates(
    is_candidate: np.ndarray, sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the candidate pairs that meet the Jaccard threshold."""
    is_similar = np.zeros_like(is_candidate)
    indices = np.flatnonzero(is_candidate.any(axis=1))
    if len(indices):
        sizes = np.array([len(sets[i]) for i in indices])
        intersection = _compute_overlap_matrix([sets[i] for i in indices])
        union = np.add.outer(sizes, sizes) - intersection
        is_similar[np.ix_(indices, indices)] = (
            threshold.denominator * intersection >= threshold.numerator * union
        )
    return is_candidate & is_similar


def _compute_overlap_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary matrices. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    counts = np.diff(find_run_bounds(shingles[order]))
    set_indices = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    chunk, column = np.divmod(
        np.repeat(np.arange(len(counts)), counts), _MATRIX_COLUMNS
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    bounds = find_run_bounds(chunk)
    for start, stop in zip(bounds, bounds[1:]):
        matrix = np.zeros((len(sets), column[stop - 1] + 1), np.float32)
        matrix[set_indices[start:stop], column[start:stop]] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _propagate_min_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(axis=1)
        if np.array_equal(min_ids, ids):
            return ids
        ids = min_ids
