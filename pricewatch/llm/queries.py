"""Queries that apply the corpus operators to a folder of Parquet tables. Each takes ``(spark, data_dir)``.

Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.llm import chat, warc
from pricewatch.llm.arrays import rows_to_batches, iter_rows
from pricewatch.llm.common import sanitize_text
from pricewatch.llm.decontamination import flag_contamination
from pricewatch.llm.embedding_dedup import find_near_duplicate_vectors
from pricewatch.llm.inverted_index import build_index
from pricewatch.llm.jaccard import near_duplicate_components
from pricewatch.llm.lexical_search import search
from pricewatch.llm.licenses import NAMING_PHRASES, scan_licenses
from pricewatch.llm.periodic_runs import find_periodic_runs
from pricewatch.llm.pieces import encode_documents
from pricewatch.llm.quality import RuleEnsemble, fit_rule_ensemble
from pricewatch.llm.sharding import assign_shards
from pricewatch.llm.token_counts import count_tokens
from pricewatch.llm.token_records import read_token_records, write_token_records
from pricewatch.runtime.scratch import create_scratch_folder
from pricewatch.runtime.sizes import repartition_small_input
from pricewatch.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 1024
SHARDS = 24

_PAGE_URN = "urn:page:"
_CHAT_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return one row per record.

    Duplicate payloads are stored as revisits of the highest ``page_id``. A response's digest is computed from the
    bytes read; a revisit uses its declared digest.
    """
    records = read_table(spark, data_dir, "pages").select(
        "page_id",
        concat(lit(_PAGE_URN), "page_id").alias("record_id"),
        sanitize_text("url").alias("target_uri"),
        col("html").cast("binary").alias("payload"),
    )
    chunks = warc.chunk_records(warc.mark_revisits(records, col("page_id")))
    archives = warc.write_archives(chunks, _create_temp_folder(spark, "archives"))

    def parse_page_id(urn_col: str) -> Column:
        return substring_index(urn_col, _PAGE_URN, -1).try_cast("long")

    digest = when(col("record_type") == "revisit", col("payload_digest")).otherwise(
        col("running_digest")
    )
    is_last_chunk = when(col("problem").isNull(), col("is_last")).otherwise(
        raise_error(col("problem"))
    )
    return (
        warc.read_archives(archives)
        .where(is_last_chunk)
        .select(
            parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            digest.alias("payload_digest"),
            "record_type",
            parse_page_id("refers_to").alias("refers_to"),
            (col("chunk_no") + 1).alias("n_chunks"),
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(_read_documents(spark, data_dir), BYTE_LEVEL_TOKENIZER).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The base columns count only phrases that explicitly name a licence."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned_df = scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license_scan.*"
    )
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(NAMING_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(_read_documents(spark, data_dir), PIECE_MODEL).drop("text")


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and hash each one's turns and the text selected by its loss mask.

    An example that holds a whole conversation is hashed before the shuffle. Hashing is sequential, so the texts of
    split conversations are shuffled to one task per conversation, which streams them in order, one at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, is_whole), examples in groupby(
            iter_rows(batches), lambda row: row[:2]
        ):
            if is_whole:
                yield conv_id, *next(examples)[2:]
                continue
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter()
            for (
                *_,
                n_turns,
                turns_text,
                loss_chars,
                loss_text,
                formatted_chars,
            ) in examples:
                turns_hash.update(turns_text.encode())
                loss_hash.update(loss_text.encode())
                counts.update(turns=n_turns, loss=loss_chars, formatted=formatted_chars)
            yield conv_id, counts["turns"], turns_hash.hexdigest(), counts[
                "loss"
            ], loss_hash.hexdigest(), counts["formatted"]

    def hash_if_whole(text: Column) -> Column:
        return when(col("is_whole"), sha2(text, 256)).otherwise(text)

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    audit_cols = {
        "n_turns": size("turns"),
        "spelled": hash_if_whole(array_join(lines, "")),
        "loss_chars": length("loss_text"),
        "loss": hash_if_whole(col("loss_text")),
        "formatted_chars": length("formatted"),
    }
    decoded_df = chat.ChatCodec(turns.sparkSession, BYTE_LEVEL_TOKENIZER).format(
        turns, read_back=True
    )
    sorted_df = (
        decoded_df.withColumns(audit_cols)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    return sorted_df.select("conv_id", "is_whole", *audit_cols).mapInArrow(
        lambda batches: rows_to_batches(
            compute_digests(batches), _CHAT_AUDIT_SCHEMA, "turns_sha256"
        ),
        from_arrow_schema(_CHAT_AUDIT_SCHEMA),
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and connected component at a Jaccard threshold of 0.8."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.8
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards and return each one's shard, slot and text checksum after sharding."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report which items leaked."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether its label was held out from training."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top 50 BM25 matches for each benchmark item."""
    index = build_index(
        _read_documents(spark, data_dir),
        _create_temp_folder(spark, "index"),
        k1_tenths=20,
        b_percent=50,
    )
    return search(index, read_table(spark, data_dir, "benchmark"), k=50)


def audit_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its highest-exponent run, and digests of all runs and the collapsed text.

    The exponent is length / period; ties go to the first run. The top run's four columns are null if there are no runs.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    runs_df = find_periodic_runs(docs).select("doc_id", "repetition.*")
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as a binary record, read it back, and return its offset, length and checksum."""
    folder = _create_temp_folder(spark, "records")
    write_token_records(
        read_table(spark, data_dir, "documents"),
        folder,
        WORD_TOKENIZER,
        END_OF_DOCUMENT,
    )
    records = read_token_records(spark, folder, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train a rule ensemble on the labelled documents, holding out a third to measure accuracy."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that is removed when the application exits, and return its path."""
    folder = create_scratch_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
