"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH with Bayesian pruning.

1. Texts with the same word sequence are deduplicated into one node with a MinHash signature.
2. Nodes that match in a band of the signature share an LSH bucket. Buckets of any size are split into chunks,
   and each pair of chunks forms a *tile* that fits in one task.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once its
   posterior probability of reaching the threshold falls below the tolerance.
4. Only nodes in a remaining candidate pair are joined to their text, and those pairs are verified exactly.

Candidate pairs are never materialized as rows: each node stores its partners in an array, and each tile
outputs match counts and a union-find forest.

When only clusters are needed, each bucket is first compared against its own first chunk. Remaining pairs
within the bucket's largest cluster so far are then skipped, since they cannot merge any clusters. The cost
of a group of near-duplicates is therefore linear in its size rather than quadratic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    chunk_slices,
    concat_ranges,
)
from tallyhouse.llm.groups import (
    UnionFind,
    resolve_components,
    match_summary_schema,
    drop_flagged_duplicates,
    assign_clusters,
    canonicalize_pairs,
    pairs_schema,
)
from tallyhouse.llm.minhash import (
    NUM_PERMUTATIONS,
    BayesLSHFilter,
    exact_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.tasks import (
    Columns,
    group_offsets,
    map_groups,
    map_texts,
    build_schema,
    whole_text,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.scratch import stage

_NODE_COLUMNS = ["id", "node"]
_TILE_KEYS = ["band", "bucket", "low", "high"]
_CHUNK_BYTES = 2 << 20
_PAIR_BATCH_SIZE = 1 << 16


def _compute_sketches(batch: pa.RecordBatch, width: int) -> Columns:
    texts = pc.utf8_lower(batch["text"])
    normalized_texts = (
        b" ".join(text.split()) for text in texts.cast(pa.binary()).to_pylist()
    )
    return {
        "id": batch["id"],
        "node": batch["node"],
        "digest": [
            hashlib.sha256(text).digest() if text else None for text in normalized_texts
        ],
        "bytes": pc.binary_length(texts).to_numpy(),
        "signature": [
            signature.tobytes() for signature in compute_signatures(texts, width)
        ],
    }


def _chunk_count(rows: Column, size: Column, chunk_size: int) -> Column:
    return F.ceil(F.greatest(rows / chunk_size, size / _CHUNK_BYTES))


def _seats(nodes: DataFrame, screen: BayesLSHFilter, chunk_size: int) -> DataFrame:
    """Assign each node a ``chunk`` in every LSH bucket it shares with another node.

    ``meets`` is the number of chunks, starting from chunk 0, that the node is compared against.
    """
    band_size, num_bands = screen.banding
    band_bytes = 2 * band_size
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(num_bands)
    ]
    bucketed = nodes.select(
        "node", "bytes", F.posexplode(F.array(bucket_keys)).alias("band", "bucket")
    )
    num_chunks = _chunk_count(F.count("*"), F.sum("bytes"), chunk_size)
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.when(F.count("*") > 1, num_chunks).alias("meets"))
        .dropna()
    )
    return lookup_join(bucketed.drop("bytes"), shared_buckets, ["bucket"]).withColumn(
        "chunk", F.pmod("node", "meets")
    )


def _reassign_chunks(
    seats: DataFrame, clustered_nodes: DataFrame, chunk_size: int
) -> DataFrame:
    """Move each bucket's largest cluster to the last chunks, which are compared only against the other chunks."""
    members = seats.select("node", "band", "bucket").join(
        clustered_nodes.select("node", "bytes", "class"), "node"
    )
    cluster_sizes = members.groupBy("bucket", "class").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(F.struct("rows", "bytes", "class"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        largest["class"].alias("largest"),
        _chunk_count(largest["rows"], largest["bytes"], chunk_size).alias("settled"),
        _chunk_count(
            F.sum("rows") - largest["rows"],
            F.sum("bytes") - largest["bytes"],
            chunk_size,
        ).alias("open"),
    )
    is_unresolved = F.col("class") != F.col("largest")
    unresolved_chunks = F.col("open")
    return lookup_join(
        members, buckets.filter(unresolved_chunks > 0), ["bucket"]
    ).select(
        "node",
        "band",
        "bucket",
        F.when(is_unresolved, F.pmod("node", "open"))
        .otherwise(unresolved_chunks + F.pmod("node", "settled"))
        .alias("chunk"),
        F.when(is_unresolved, unresolved_chunks + F.col("settled"))
        .otherwise(unresolved_chunks)
        .alias("meets"),
    )


def _tiles(seats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per tile it belongs to."""
    return (
        seats.join(nodes.select(*_NODE_COLUMNS, "copies", "signature"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .drop("meets", "other")
    )


def _prune_candidates(
    batch: pa.RecordBatch, screen: BayesLSHFilter
) -> Iterator[Columns]:
    """Yield the rows of each tile that belong to a pair passing the BayesLSH filter.

    Each pair is recorded once, in the ``partners`` array of its earlier row.
    """
    signatures = (
        to_byte_buffer(batch["signature"])[0]
        .view(np.uint16)
        .reshape(-1, NUM_PERMUTATIONS)
    )
    tile_ends, chunk_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            group_offsets(batch, k) for k in (_TILE_KEYS, [*_TILE_KEYS, "chunk"])
        )
    )
    rows = np.arange(len(batch))
    bands = batch["band"].to_numpy()
    starts = np.where(
        batch["low"].to_numpy() == batch["high"].to_numpy(), rows + 1, chunk_ends
    )
    counts, candidate_pairs = tile_ends - starts, []
    for part in chunk_slices(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
        left, right = screen.survivors(
            signatures,
            np.repeat(rows[part], counts[part]),
            concat_ranges(starts[part], counts[part]),
        )
        is_first_shared_band = (
            screen.first_shared_band(signatures, left, right) == bands[left]
        )
        candidate_pairs.append(
            (left[is_first_shared_band], right[is_first_shared_band])
        )
    left, right = map(np.concatenate, zip(*candidate_pairs))
    candidate_rows = np.flatnonzero(np.bincount(np.concatenate((left, right))))
    partners = to_list_array(
        batch["node"].to_numpy()[right],
        np.append(np.searchsorted(left, candidate_rows), len(left)),
    )
    yield {
        name: batch[name].take(candidate_rows)
        for name in (*_TILE_KEYS, *_NODE_COLUMNS, "copies")
    } | {"partners": partners}


def _verify_candidates(batch: pa.RecordBatch, width: int, threshold: float):
    """Yield a row index, the row indices of its partners that reach the threshold, and their exact similarities.

    A node that appears in several tiles of the batch is shingled once and identified by its first row.
    """
    nodes, first_rows, node_indices = np.unique(
        batch["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingle_sets, shingle_count = exact_shingle_sets(
        pc.utf8_lower(batch["text"].take(first_rows)), width
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_mask = np.zeros(shingle_count, np.int32)
    partners = np.searchsorted(nodes, batch["partners"].flatten().to_numpy())
    offsets = lengths_to_offsets(pc.list_value_length(batch["partners"]).to_numpy())
    for row in np.flatnonzero(np.diff(offsets)):
        node_idx, candidates = (
            node_indices[row],
            partners[offsets[row] : offsets[row + 1]],
        )
        shingle_mask[shingle_sets[node_idx]] = 1
        hits = shingle_mask.take(
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        )
        shingle_mask[shingle_sets[node_idx]] = 0
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int32
        )
        similarities = intersection_sizes / (
            sizes[node_idx] + sizes[candidates] - intersection_sizes
        )
        if (is_match := similarities >= threshold).any():
            yield first_rows[node_idx], first_rows[candidates[is_match]], similarities[
                is_match
            ]


def _count_matches(
    batch: pa.RecordBatch, width: int, threshold: float
) -> Iterator[Columns]:
    union_find = UnionFind(len(batch))
    match_counts = np.zeros(len(batch), np.int64)
    copies = batch["copies"].to_numpy()
    for row, partner_rows, _ in _verify_candidates(batch, width, threshold):
        union_find.link(np.full(len(partner_rows), row), partner_rows)
        match_counts[row] += copies[partner_rows].sum()
        match_counts[partner_rows] += copies[row]
    matched_rows = np.flatnonzero(match_counts)
    summary = {
        "root": batch["id"].take(union_find.roots[matched_rows]),
        "linked": match_counts[matched_rows],
    }
    yield {name: batch[name].take(matched_rows) for name in _NODE_COLUMNS} | summary


def _emit_pairs(
    batch: pa.RecordBatch, width: int, threshold: float
) -> Iterator[Columns]:
    if matches := list(_verify_candidates(batch, width, threshold)):
        rows, partner_rows, similarities = zip(*matches)
        left_ids = batch["id"].take(np.repeat(rows, list(map(len, partner_rows))))
        right_ids = batch["id"].take(np.concatenate(partner_rows))
        yield {
            "a": left_ids,
            "b": right_ids,
            "similarity": np.concatenate(similarities),
        }


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on ASCII whitespace. Every match is verified on the full texts, so there are
    no false positives. A pair exactly at the threshold is missed with a probability of a few times ``tolerance``,
    and more similar pairs far less often. Neither bucket size nor matches per document are capped; ``chunk_size``
    only partitions the work. Signatures are computed eagerly on construction and reused by all methods.

    A text shorter than ``width`` words is a single shingle. Null or blank texts and rows with a null id never
    match. Texts with the same word sequence match each other, including duplicate rows. Other columns are
    ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        threshold: float = 0.8,
        width: int = 5,
        tolerance: float = 1e-6,
        chunk_size: int = 512,
    ):
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and width >= 1):
            raise ValueError(
                "The threshold and the tolerance must be fractions, and a shingle needs a word."
            )
        self._id_column = id_column
        self._settings = {"width": width, "threshold": threshold}
        texts = docs.select(
            F.col(id_column).alias("id"), whole_text(text_column).alias("text")
        )
        texts = texts.withColumn("node", F.xxhash64("id", "text"))
        schema = build_schema(
            texts, _NODE_COLUMNS, "digest binary, bytes bigint, signature binary"
        )
        sketches = stage(
            map_texts(texts, partial(_compute_sketches, width=width), schema)
        )
        sketches = sketches.withColumn(
            "digest", F.when(F.isnotnull("id"), F.col("digest"))
        )
        nodes = stage(
            sketches.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min(F.struct(*_NODE_COLUMNS, "bytes", "signature")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("digest", "first.*", "copies")
        )
        members = sketches.select(F.col("id").alias("member"), "digest")
        self._members = lookup_join(
            members,
            nodes.select("digest", *_NODE_COLUMNS, "copies"),
            ["digest"],
            "left",
        )
        self._texts, self._nodes = texts, nodes
        self._screen = BayesLSHFilter(threshold, tolerance)
        self._chunk_size = chunk_size
        self._seats = _seats(nodes, self._screen, chunk_size)

    def _candidates(self, seats: DataFrame) -> DataFrame:
        """Return the nodes of each tile that are in a candidate pair after pruning, with their partners and text."""
        tiles = _tiles(seats, self._nodes)
        prune = partial(_prune_candidates, screen=self._screen)
        schema = build_schema(
            tiles, [*_TILE_KEYS, *_NODE_COLUMNS, "copies"], "partners array<bigint>"
        )
        candidates = stage(
            map_groups(tiles, _TILE_KEYS, prune, schema, ["chunk", "node"])
        )
        candidate_nodes = broadcast_if_small(candidates.select("node").distinct())
        return candidates.join(
            self._texts.join(candidate_nodes, "node", "left_semi").distinct(),
            _NODE_COLUMNS,
        )

    @cached_property
    def _all_candidates(self) -> DataFrame:
        return self._candidates(self._seats)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        return map_groups(
            candidates,
            _TILE_KEYS,
            partial(_count_matches, **self._settings),
            match_summary_schema(candidates),
        )

    def classes(self) -> DataFrame:
        """Return one row per document with its id, match count (``n_links``), ``class_id`` and ``kept`` flag.

        ``class_id`` is the minimum id in the document's cluster.
        """
        matches = self._verify(self._all_candidates)
        return assign_clusters(self._members, matches).toDF(
            self._id_column, "n_links", "class_id", "kept"
        )

    def duplicates(self) -> DataFrame:
        """Return the rows of ``classes`` that have at least one match.

        ``n_links`` is omitted, which allows most comparisons within a large cluster to be skipped.
        """
        assignments = stage(self._seats)
        is_first_chunk = F.col("chunk") == 0
        first_pass = assignments.withColumn(
            "meets", F.when(is_first_chunk, F.col("meets")).otherwise(1)
        )
        matches = self._verify(self._candidates(first_pass))
        if not (remaining := assignments.filter(~is_first_chunk)).isEmpty():
            matches = stage(matches)
            clustered_nodes = self._nodes.join(
                resolve_components(matches), "id", "left"
            )
            second_pass = _reassign_chunks(
                remaining,
                clustered_nodes.withColumn("class", F.coalesce("component", "id")),
                self._chunk_size,
            )
            matches = matches.union(self._verify(self._candidates(second_pass)))
        matched_docs = assign_clusters(self._members, matches).filter(
            F.col("n_links") > 0
        )
        return matched_docs.drop("n_links").toDF(self._id_column, "class_id", "kept")

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct normalized texts with its exact ``similarity``.

        Each text is represented by its minimum id, ordered so that ``a`` < ``b``.
        """
        emit_pairs = partial(_emit_pairs, **self._settings)
        return canonicalize_pairs(
            map_groups(
                self._all_candidates,
                _TILE_KEYS,
                emit_pairs,
                pairs_schema(self._all_candidates),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **join_options,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id per cluster. ``join_options`` are passed to ``JaccardJoin``."""
    duplicates = JaccardJoin(docs, id_column, text_column, **join_options).duplicates()
    return drop_flagged_duplicates(docs, duplicates, id_column, text_column)
