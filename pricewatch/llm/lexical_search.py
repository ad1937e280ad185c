"""Exact top-k BM25 retrieval for many queries using Block-Max MaxScore (Turtle and Flood, "Query Evaluation:
Strategies and Optimizations", 1995; Chakrabarti et al., "Interval-Based Pruning for Top-k Processing", 2011).

A query's posting lists are sorted by maximum score contribution. Lists that together cannot reach the heap's
threshold are non-essential, and candidates come only from the other lists. The maxima of the non-essential blocks
covering a candidate give an upper bound on its score, and a block is decompressed only for unpruned candidates.

Queries run in batches of bounded size. Only the compressed posting lists of their terms are shuffled, by shard. Each
task reuses its heaps across shards so that thresholds keep rising, and the heaps of all tasks are then merged.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from pricewatch.llm.arrays import (
    get_data_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from pricewatch.llm.common import lean_scope, sanitize_text
from pricewatch.llm.inverted_index import (
    DOCUMENTS_TERM,
    Bm25,
    InvertedIndex,
    decode_blocks,
    extract_terms,
    rebatch_by_shard,
)
from pricewatch.operators.bloom import bloom_semi_join
from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import materialize

_HIT_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)

# Documents are scanned in windows. After each, the threshold may rise and the essential lists are recomputed.
_INITIAL_WINDOW = 256
_WINDOW_GROWTH = 4


def search(
    index: InvertedIndex, queries: DataFrame, k: int = 50, batch_terms: int = 1 << 18
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has an integer ``item_id`` and a ``text`` of any length; other columns are ignored. Query terms are
    deduplicated, and rows with the same id, including null, form one query. A query returns no rows if its text is
    null or empty, none of its terms are indexed, or the index is empty. Ties are broken by ascending ``doc_id``.
    Each batch has about ``batch_terms`` query terms, which bounds task memory without affecting results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bm25 = index.bm25

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in groupby(
            rebatch_by_shard(batches), lambda shard: shard["batch"][0].as_py()
        ):
            heaps = defaultdict(lambda: TopDocuments(k))
            for shard in shards:
                searcher = ShardSearcher(shard, bm25)
                for item_id, list_ids in _lists_by_query(shard["items"]):
                    searcher.search(list_ids, heaps[item_id])
            for item_id, heap in heaps.items():
                yield pa.record_batch(
                    [[item_id] * len(heap.scores), heap.doc_ids, heap.scores],
                    schema=_HIT_SCHEMA,
                )

    with lean_scope(queries.sparkSession) as keep:
        query_terms = _get_query_terms(index, queries, batch_terms)
        posting_lists = skew_join(
            bloom_semi_join(index.lists, query_terms.select("term")),
            query_terms,
            ["term"],
            row_id="shard",
        ).drop("df")
        by_shard = posting_lists.repartition("batch", "shard").sortWithinPartitions(
            "batch", "shard", "term"
        )
        hits = by_shard.mapInArrow(
            search_shards, "item_id long, doc_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        return keep(
            hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
                col("rank") <= k
            )
        )


class TopDocuments:
    """The top ``k`` documents seen so far, and the minimum score (``threshold``) needed to enter them."""

    def __init__(self, k: int) -> None:
        self.k, self.threshold, self.seen = k, 1, 0
        self.doc_ids = self.scores = np.empty(0, np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            # The threshold is inclusive because a tied score can still win with a lower id.
            self.threshold = self.scores[-1]


class ShardSearcher:
    """Searches one shard, given its document metadata row followed by posting lists, each with a ``weight``.

    Blocks are numbered consecutively across lists, decompressed lazily and cached for later queries. A posting's
    key is ``list index * shard size + document index``, so one sorted array serves all lists.
    """

    def __init__(self, posting_lists: pa.RecordBatch, bm25: Bm25) -> None:
        self._bm25 = bm25
        self._doc_ids = posting_lists["doc_ids"][0].values.to_numpy()
        doc_lengths = posting_lists["doc_lengths"][0].values.to_numpy()
        self._norms = bm25.length_norms(doc_lengths)
        self._data = np.frombuffer(
            get_data_and_offsets(posting_lists["postings"])[0], np.uint8
        )

        self._first, self._last, counts, byte_sizes, peaks = (
            f.to_numpy() for f in posting_lists["blocks"].flatten().flatten()
        )
        block_list_ids = pc.list_parent_indices(posting_lists["blocks"]).to_numpy()
        self._origin = block_list_ids * len(self._doc_ids)
        self._weight = posting_lists["weight"].to_numpy()[block_list_ids]
        self._first_key, self._last_key = (
            self._origin + self._first,
            self._origin + self._last,
        )
        self._posting_at = lengths_to_offsets(counts)
        self._byte_at = lengths_to_offsets(byte_sizes)
        self._block_max = self._weight * bm25.impact_bounds(peaks, doc_lengths)
        self._list_max = np.zeros(len(posting_lists), np.int64)
        np.maximum.at(self._list_max, block_list_ids, self._block_max)

        self.is_decompressed = np.zeros(len(counts), bool)
        self._keys, self._gains = np.repeat(self._last_key, counts), np.zeros(
            self._posting_at[-1], np.int64
        )

    def search(self, list_ids: np.ndarray, top_docs: TopDocuments) -> None:
        """Update ``top_docs`` with the documents whose total score over the given lists reaches its threshold."""
        list_ids = list_ids[np.argsort(self._list_max[list_ids])]
        cumulative_bounds = np.cumsum(self._list_max[list_ids])
        start = 0
        while (
            start < len(self._doc_ids) and cumulative_bounds[-1] >= top_docs.threshold
        ):
            stop = min(
                len(self._doc_ids),
                start + max(_INITIAL_WINDOW, (_WINDOW_GROWTH - 1) * top_docs.seen),
            )
            non_essential, essential = np.split(
                list_ids, [np.searchsorted(cumulative_bounds, top_docs.threshold)]
            )
            docs, scores = self._candidates(essential, start, stop)
            bounds = (
                scores + self._block_bounds(non_essential, start, stop)[docs - start]
            )
            docs, scores = self._completed(
                docs, bounds, non_essential[::-1], top_docs.threshold
            )
            top_docs.add(self._doc_ids[docs], scores)
            top_docs.seen, start = top_docs.seen + stop - start, stop

    def _candidates(
        self, list_ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in a window with a nonzero score from the given lists, and those partial scores."""
        blocks = self._blocks_in(list_ids, start, stop)
        self._decompress(blocks)
        postings = concat_ranges(self._posting_at[blocks], self._posting_at[blocks + 1])
        scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(
            scores, self._keys[postings] % len(self._doc_ids), self._gains[postings]
        )
        docs = start + np.flatnonzero(scores[start:stop])
        return docs, scores[docs]

    def _block_bounds(self, list_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """For each document in a window, sum the maximum scores of the blocks that cover it in the given lists."""
        blocks = self._blocks_in(list_ids, start, stop)
        deltas = np.zeros(stop - start + 1, np.int64)
        np.add.at(
            deltas,
            np.maximum(self._first[blocks], start) - start,
            self._block_max[blocks],
        )
        np.subtract.at(
            deltas,
            np.minimum(self._last[blocks] + 1, stop) - start,
            self._block_max[blocks],
        )
        return np.cumsum(deltas)

    def _completed(
        self, docs: np.ndarray, bounds: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace block maxima with exact scores list by list, returning documents and scores that reach the threshold."""
        docs = docs[bounds >= threshold]
        bounds = bounds[bounds >= threshold]
        for list_id in list_ids:
            if not len(docs):
                break
            keys = list_id * len(self._doc_ids) + docs
            blocks = np.maximum(np.searchsorted(self._first_key, keys, "right") - 1, 0)
            covered = np.flatnonzero(
                (self._first_key[blocks] <= keys) & (keys <= self._last_key[blocks])
            )
            if len(covered):
                keys, blocks = keys[covered], blocks[covered]
                self._decompress(blocks)
                postings = np.searchsorted(self._keys, keys)
                bounds[covered] += (
                    self._gains[postings] * (self._keys[postings] == keys)
                    - self._block_max[blocks]
                )
                docs = docs[bounds >= threshold]
                bounds = bounds[bounds >= threshold]
        return docs, bounds

    def _blocks_in(self, list_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        key_offsets = list_ids * len(self._doc_ids)
        first_blocks = np.searchsorted(self._last_key, key_offsets + start)
        return concat_ranges(
            first_blocks, np.searchsorted(self._first_key, key_offsets + stop)
        )

    def _decompress(self, blocks: np.ndarray) -> None:
        if self.is_decompressed[blocks].all():
            return
        blocks = np.unique(blocks[~self.is_decompressed[blocks]])
        self.is_decompressed[blocks] = True
        data = self._data[
            concat_ranges(self._byte_at[blocks], self._byte_at[blocks + 1])
        ]
        starts = self._posting_at[blocks]
        stops = self._posting_at[blocks + 1]
        docs, frequencies = decode_blocks(data, self._first[blocks], stops - starts)
        postings = concat_ranges(starts, stops)
        posting_blocks = np.repeat(blocks, stops - starts)
        self._keys[postings] = self._origin[posting_blocks] + docs
        self._gains[postings] = self._weight[posting_blocks] * self._bm25.impacts(
            frequencies, self._norms[docs]
        )


def _get_query_terms(
    index: InvertedIndex, queries: DataFrame, batch_terms: int
) -> DataFrame:
    """Return one row per query ``batch`` and indexed ``term``, with its ``weight`` and the queries (``items``) using it."""

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words, counts = extract_terms(texts)
        return list_array(words.view(pa.string()), counts)

    terms_with_sentinel = array_append(tokenize(sanitize_text()), DOCUMENTS_TERM)
    observation = Observation()
    pairs = queries.select(
        col("item_id").cast("long"), explode(terms_with_sentinel).alias("term")
    ).distinct()
    pairs = materialize(pairs.observe(observation, count(lit(1)).alias("pairs")))
    batch = pmod(
        xxhash64("item_id"),
        lit(max(1, math.ceil(observation.get.get("pairs", 0) / batch_terms))),
    )
    query_terms = pairs.groupBy(batch.alias("batch"), "term").agg(
        collect_list(struct("item_id")).alias("items")
    )
    lists_by_term = bloom_semi_join(index.lists, pairs.select("term")).groupBy("term")
    return materialize(
        query_terms.join(
            lists_by_term.agg(index.bm25.weight(F.sum("df")).alias("weight")), "term"
        )
    )


def _lists_by_query(items: pa.ListArray) -> Iterator[tuple[int | None, np.ndarray]]:
    """Return the id and posting list indices of each query that has a term in the shard."""
    query_lists = pa.table(
        {
            "item_id": items.flatten().field("item_id"),
            "place": pc.list_parent_indices(items),
        }
    )
    grouped = (
        query_lists.filter(pc.field("place") > 0)
        .group_by("item_id", use_threads=False)
        .aggregate([("place", "list")])
    )
    return zip(
        grouped["item_id"].to_pylist(),
        (list_ids.values.to_numpy() for list_ids in grouped["place_list"]),
    )
