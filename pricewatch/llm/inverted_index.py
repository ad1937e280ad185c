"""An inverted index for BM25, stored as a Parquet table of compressed posting lists.

The index is partitioned by document: each task converts the documents it scans into shards of bounded size, so
building it requires no shuffle and posting lists stay short. Each list is split into blocks that can be decompressed
independently. Block metadata records the first and last document and the maximum impact.

The maximum impact is computed from shard-local statistics and converted to a corpus-wide upper bound at query time.
Shards are therefore independent: documents are scanned once, and an index can be extended without any rewrites.
Deleting documents rewrites only the affected files, using their postings rather than the source text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.errors import NoInputError
from pricewatch.llm.arrays import (
    binary_array,
    slice_by_bytes,
    get_data_and_offsets,
    list_array,
    lengths_to_offsets,
    split_words,
)
from pricewatch.llm.common import lean_scope, sanitize_text
from pricewatch.runtime.location import Location, OwnedFile
from pricewatch.runtime.scratch import materialize

BLOCK_POSTINGS = 64

# Sentinel term for a shard's header row, which stores its document ids and lengths. Real terms are never empty.
DOCUMENTS_TERM = ""

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BLOCK = pa.struct(
    dict.fromkeys(("first", "last", "postings", "bytes", "peak"), pa.int32())
)
_POSTING_LIST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "blocks": pa.list_(_BLOCK),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)
_MANIFEST_FILE = "index.json"
_MAX_IMPACT = 1_000_000


@dataclass(frozen=True)
class Bm25:
    """BM25 corpus statistics and parameters. Scores are integers so that sums are order-independent."""

    documents: int
    terms: int
    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return floor(1000 * log(lit(2 * self.documents + 2) / (2 * doc_freq + 1)))

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization factor, in percent, relative to an average-length document."""
        scaled_lengths = (
            self.b_percent * length * self.documents // self.terms
            for length in lengths.tolist()
        )
        return (
            100 - self.b_percent + np.fromiter(scaled_lengths, np.int64, len(lengths))
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight, at most ``_MAX_IMPACT``."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1000
            * _MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_norms)
        )

    def norms_within(self, lengths: np.ndarray) -> np.ndarray:
        """Compute ``length_norms`` for a shard's documents using only shard-local statistics."""
        return replace(
            self, documents=len(lengths), terms=int(lengths.sum())
        ).length_norms(lengths)

    def impact_bounds(self, max_impacts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Convert per-block ``max_impacts``, computed with a shard's ``norms_within``, to corpus-wide upper bounds.

        An impact is ``_MAX_IMPACT / (1 + d)``, where the damping d is proportional to the norm. Every damping in a
        block is therefore at least that of its maximum impact times the shard's smallest global-to-local norm ratio.
        """
        local_norms = self.norms_within(lengths)
        global_norms = self.length_norms(lengths)
        min_ratio = (global_norms[local_norms > 0] / local_norms[local_norms > 0]).min()
        dampings = min_ratio * np.maximum(_MAX_IMPACT / (max_impacts + 1) - 1, 0)
        return np.ceil(_MAX_IMPACT / (1 + dampings)).astype(np.int64)


class InvertedIndex(NamedTuple):
    """``lists`` has one row per ``shard`` and ``term``. Documents are numbered from 0 within their shard."""

    lists: DataFrame
    bm25: Bm25


class _IndexManifest(NamedTuple):
    """Index metadata: corpus statistics, posting list directories and files, and the number of writes so far."""

    bm25: Bm25
    paths: list[str]
    writes: int


class _InvertedBatch(NamedTuple):
    """A batch of documents with its vocabulary and postings. Postings use batch-local indexes, sorted by term."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Tokenize texts on non-alphanumeric ASCII characters and return the terms and the term count per text.
    Only A-Z are lowercased."""
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def build_index(
    docs: DataFrame,
    path: str,
    k1_tenths: int = 20,
    b_percent: int = 50,
    shard_postings: int = 1 << 21,
) -> InvertedIndex:
    """Build an index of all terms in ``docs`` in a new directory, and open it.

    Each row is a separate document, so duplicate rows or ids are counted and can match more than once. Rows with a
    null id, null text or no terms are excluded. Other columns are ignored, and empty input produces an empty index.
    Texts are never truncated. A shard is flushed once it reaches ``shard_postings`` postings, which bounds task
    memory without affecting scores.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1 must not be negative, and b must lie between 0 and 100 percent"
        )
    empty_manifest = _IndexManifest(Bm25(0, 0, k1_tenths, b_percent), [], 0)
    return _write_index(
        _prepare_documents(docs), _invert_texts, path, empty_manifest, shard_postings
    )


def extend_index(
    base_path: str, docs: DataFrame, path: str, shard_postings: int = 1 << 21
) -> InvertedIndex:
    """Create a new index that adds ``docs`` to the index at ``base_path``. Input is handled as in ``build_index``.

    Only ``docs`` are indexed, but scores match a full rebuild. An id present in both counts as two documents. The
    base index is not modified and must outlive the new index, which shares its files.
    """
    return _write_index(
        _prepare_documents(docs),
        _invert_texts,
        path,
        _contents(Location(docs.sparkSession, base_path)),
        shard_postings,
    )


def shrink_index(
    base_path: str, ids_to_delete: DataFrame, path: str, shard_postings: int = 1 << 21
) -> InvertedIndex:
    """Create a new index from the one at ``base_path``, excluding every ``doc_id`` in ``ids_to_delete``.

    Scores match a full rebuild without the deleted documents. Null, duplicate and unknown ids have no effect, and
    other columns are ignored. Small shards in the rewritten files are compacted. The base index is not modified and
    must outlive the new index, which shares its unaffected files.
    """
    spark = ids_to_delete.sparkSession
    bm25, paths, num_writes = _contents(Location(spark, base_path))
    posting_lists = _read_posting_lists(spark, *paths)
    with lean_scope(spark):
        indexed_docs = posting_lists.select(
            "shard", "_metadata.file_name", explode("doc_ids").alias("doc_id")
        )
        matched_docs = indexed_docs.join(
            ids_to_delete.select(col("doc_id").cast("long")).distinct(),
            "doc_id",
            "left_semi",
        )
        deletes = materialize(
            matched_docs.groupBy("file_name", "shard").agg(
                collect_set("doc_id").alias("gone")
            )
        )
        affected_names = {
            name for (name,) in deletes.select("file_name").distinct().collect()
        }
        files_by_affected = {False: [], True: []}
        for file in sorted(posting_lists.inputFiles()):
            files_by_affected[file.rpartition("/")[2] in affected_names].append(
                unquote(file)
            )

        affected_lists = (
            _read_posting_lists(spark, *files_by_affected[True])
            if affected_names
            else posting_lists.limit(0)
        )
        is_header = col("term") == DOCUMENTS_TERM
        headers = affected_lists.where(is_header).join(
            deletes.drop("file_name"), "shard", "left"
        )
        rewrite_df = headers.unionByName(
            affected_lists.where(~is_header), allowMissingColumns=True
        )
        sorted_df = rewrite_df.repartition("shard").sortWithinPartitions(
            "shard", "term"
        )
        unaffected_manifest = _IndexManifest(
            _update_corpus_stats(bm25, affected_lists, sign=-1),
            files_by_affected[False],
            num_writes,
        )
        return _write_index(
            sorted_df, _surviving_postings, path, unaffected_manifest, shard_postings
        )


def open_index(spark: SparkSession, path: str) -> InvertedIndex:
    """Open the index at ``path``. Raise ``NoInputError`` if its build failed or is still in progress."""
    bm25, paths, _ = _contents(Location(spark, path))
    return InvertedIndex(_read_posting_lists(spark, *paths), bm25)


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2^31 as unsigned LEB128 varints. Return the bytes and each value's encoded size."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, 31, 7):
        sizes += values >= 1 << bits
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    data = np.empty(sizes.sum(dtype=np.int64), np.uint8)
    while len(values):
        has_more = values >= 128
        data[offsets] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return data, sizes


def decompress(data: np.ndarray) -> np.ndarray:
    """Decode the varints produced by ``compress``."""
    last_offsets = np.flatnonzero(data < 128)
    values = data[last_offsets].astype(np.int64)
    pending = np.arange(len(last_offsets))
    offsets = last_offsets - 1
    # Offset -1 wraps around to the final byte, which is safe because that byte also terminates a varint.
    while (has_more := data[offsets] >= 128).any():
        pending = pending[has_more]
        offsets = offsets[has_more]
        values[pending] = values[pending] << 7 | data[offsets] & 127
        offsets = offsets - 1
    return values


def decode_blocks(
    data: np.ndarray, first_docs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode document indexes and term frequencies, given each block's first document and posting count."""
    values = decompress(data)
    delta_sums = np.cumsum(values[::2])
    return (
        delta_sums
        + np.repeat(first_docs - delta_sums[lengths_to_offsets(counts)[:-1]], counts),
        values[1::2],
    )


def rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted posting lists into one batch per shard. Each shard must start with its header row."""
    buffer = []
    for batch in batches:
        shard_starts = np.flatnonzero(
            batch["doc_ids"].is_valid().to_numpy(zero_copy_only=False)
        ).tolist()
        for i, (start, stop) in enumerate(pairwise([0, *shard_starts, len(batch)])):
            if i and buffer:
                yield pa.concat_batches(buffer)
                buffer = []
            if stop > start:
                buffer.append(batch[start:stop])
    if buffer:
        yield pa.concat_batches(buffer)


def _write_index(
    input_df: DataFrame,
    invert: Callable[[Iterator[pa.RecordBatch]], Iterator[_InvertedBatch]],
    path: str,
    base_manifest: _IndexManifest,
    shard_postings: int,
) -> InvertedIndex:
    """Write an index of the postings ``invert`` extracts from ``input_df``, sharing the files in ``base_manifest``."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, parts = num_writes << 44 | TaskContext.get().partitionId() << 20, []
        for inverted in invert(batches):
            parts.append(inverted)
            if sum(len(part.docs) for part in parts) >= shard_postings:
                yield from _build_shard_batches(shard_id, parts, bm25)
                shard_id, parts = shard_id + 1, []
        if any(len(part.docs) for part in parts):
            yield from _build_shard_batches(shard_id, parts, bm25)

    spark, index_dir, (bm25, paths, num_writes) = (
        input_df.sparkSession,
        Location(input_df.sparkSession, path),
        base_manifest,
    )
    # Disable the per-file record limit: a shard must not be split across files.
    input_df.mapInArrow(
        build_shards, from_arrow_schema(_POSTING_LIST_SCHEMA)
    ).write.options(maxRecordsPerFile=0).parquet((index_dir / "lists").path)
    updated_bm25 = _update_corpus_stats(
        bm25, _read_posting_lists(spark, (index_dir / "lists").path)
    )
    OwnedFile.create(
        index_dir / _MANIFEST_FILE,
        json.dumps(
            {"bm25": asdict(updated_bm25), "shared": paths, "writes": num_writes + 1}
        ),
    )
    return open_index(spark, path)


def _update_corpus_stats(bm25: Bm25, posting_lists: DataFrame, sign: int = 1) -> Bm25:
    """Return ``bm25`` with the document and term counts of ``posting_lists`` added, or subtracted if ``sign`` is -1."""
    lengths = posting_lists.select(explode("doc_lengths").alias("terms"))
    num_docs, num_terms = lengths.agg(count("*"), zeroifnull(F.sum("terms"))).first()
    return replace(
        bm25,
        documents=bm25.documents + sign * num_docs,
        terms=bm25.terms + sign * num_terms,
    )


def _contents(index_dir: Location) -> _IndexManifest:
    if not (index_dir / _MANIFEST_FILE).exists():
        raise NoInputError(f"There is no finished index at {index_dir.path}")
    manifest = json.loads((index_dir / _MANIFEST_FILE).read_text())
    paths = [*manifest["shared"], (index_dir / "lists").uri]
    return _IndexManifest(
        Bm25(**manifest["bm25"]), paths, manifest.get("writes", len(paths))
    )


def _read_posting_lists(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_POSTING_LIST_SCHEMA)).parquet(*paths)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def _invert_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[_InvertedBatch]:
    return (
        _invert(batch[rows])
        for batch in batches
        for rows in slice_by_bytes(batch["text"])
    )


def _surviving_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[_InvertedBatch]:
    """Yield each shard's postings, excluding the deleted documents listed in its header row's ``gone`` column."""
    for shard in rebatch_by_shard(batches):
        doc_ids, lengths = (
            shard[name][0].values.to_numpy() for name in ("doc_ids", "doc_lengths")
        )
        is_live_doc = ~np.isin(
            doc_ids, np.array(shard["gone"][0].as_py() or [], np.int64)
        )
        first_docs, counts = (
            shard["blocks"].flatten().field(name).to_numpy()
            for name in ("first", "postings")
        )
        docs, term_freqs = decode_blocks(
            np.frombuffer(get_data_and_offsets(shard["postings"])[0], np.uint8),
            first_docs,
            counts,
        )
        posting_rows, is_live_posting = (
            np.repeat(pc.list_parent_indices(shard["blocks"]).to_numpy(), counts),
            is_live_doc[docs],
        )
        term_rows, terms = np.unique(posting_rows[is_live_posting], return_inverse=True)
        postings = (
            column.astype(np.int32)
            for column in (
                terms,
                lengths_to_offsets(is_live_doc)[docs[is_live_posting]],
                term_freqs[is_live_posting],
            )
        )
        yield _InvertedBatch(
            doc_ids[is_live_doc],
            lengths[is_live_doc],
            shard["term"].take(term_rows).cast(pa.binary()),
            *postings,
        )


def _invert(batch: pa.RecordBatch) -> _InvertedBatch:
    tokens, lengths = extract_terms(batch["text"])
    encoded = tokens.dictionary_encode()
    has_terms = lengths > 0
    docs = np.repeat(np.arange(np.count_nonzero(has_terms)), lengths[has_terms])
    term_doc_keys, term_freqs = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | docs, return_counts=True
    )
    postings = (
        column.astype(np.int32)
        for column in (term_doc_keys >> 32, term_doc_keys, term_freqs)
    )
    return _InvertedBatch(
        batch["doc_id"].to_numpy()[has_terms],
        lengths[has_terms],
        encoded.dictionary,
        *postings,
    )


def _merged(parts: list[_InvertedBatch]) -> _InvertedBatch:
    encoded = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    term_mappings = np.split(
        encoded.indices.to_numpy(),
        lengths_to_offsets([len(part.vocabulary) for part in parts])[1:],
    )
    doc_offsets = lengths_to_offsets([len(part.doc_ids) for part in parts]).tolist()
    terms = np.concatenate(
        [mapping[part.terms] for part, mapping in zip(parts, term_mappings)]
    )
    term_order = np.argsort(terms, kind="stable")
    return _InvertedBatch(
        np.concatenate([part.doc_ids for part in parts]),
        np.concatenate([part.lengths for part in parts]),
        encoded.dictionary,
        terms[term_order],
        np.concatenate(
            [part.docs + offset for part, offset in zip(parts, doc_offsets)]
        )[term_order],
        np.concatenate([part.frequencies for part in parts])[term_order],
    )


def _build_shard_batches(
    shard_id: int, parts: list[_InvertedBatch], bm25: Bm25
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's header row and posting lists. Each posting is an in-block document delta and a term frequency."""
    doc_ids, lengths, vocabulary, terms, docs, term_freqs = _merged(parts)
    header = {
        "shard": shard_id,
        "term": DOCUMENTS_TERM,
        "df": len(doc_ids),
        "blocks": [],
        "postings": b"",
    }
    yield pa.RecordBatch.from_pylist(
        [header | {"doc_ids": doc_ids, "doc_lengths": lengths}], _POSTING_LIST_SCHEMA
    )

    doc_freqs = np.bincount(terms)
    block_starts = np.flatnonzero(
        (
            np.arange(len(docs))
            - np.repeat(lengths_to_offsets(doc_freqs)[:-1], doc_freqs)
        )
        % BLOCK_POSTINGS
        == 0
    )
    counts = np.diff(block_starts, append=len(docs))
    deltas = np.diff(docs, prepend=docs[:1])
    deltas[block_starts] = 0
    max_impacts = np.maximum.reduceat(
        bm25.impacts(term_freqs, bm25.norms_within(lengths)[docs]), block_starts
    )
    data, sizes = compress(np.column_stack([deltas, term_freqs]).ravel())
    block_bytes = np.add.reduceat(sizes, 2 * block_starts, dtype=np.int32)
    fields = [
        field.astype(np.int32)
        for field in (
            docs[block_starts],
            docs[block_starts + counts - 1],
            counts,
            block_bytes,
            max_impacts,
        )
    ]

    blocks_per_list = -(-doc_freqs // BLOCK_POSTINGS)
    nulls = pa.nulls(len(doc_freqs), pa.list_(pa.int64()))
    blocks = list_array(
        pa.StructArray.from_arrays(fields, type=_BLOCK), blocks_per_list
    )
    postings = binary_array(
        data, lengths_to_offsets(block_bytes)[lengths_to_offsets(blocks_per_list)]
    )
    columns = [
        np.full(len(doc_freqs), shard_id),
        vocabulary.view(pa.string()),
        doc_freqs,
        blocks,
        postings,
        nulls,
        nulls,
    ]
    yield from pa.table(columns, schema=_POSTING_LIST_SCHEMA).to_batches(1 << 15)
