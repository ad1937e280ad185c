"""CLI for corpus preparation. Each command reads a table or directory and writes a new one, so they can be chained."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewatch.errors import ConfigurationError, PricewatchError
from pricewatch.llm import warc
from pricewatch.llm.chat import ChatCodec
from pricewatch.llm.decontamination import drop_contaminated
from pricewatch.llm.embedding_dedup import find_near_duplicate_vectors
from pricewatch.llm.inverted_index import (
    build_index,
    extend_index,
    open_index,
    shrink_index,
)
from pricewatch.llm.jaccard import drop_near_duplicates
from pricewatch.llm.lexical_search import search
from pricewatch.llm.licenses import scan_licenses
from pricewatch.llm.periodic_runs import RunRule, collapse_periodic_runs
from pricewatch.llm.pieces import encode_documents
from pricewatch.llm.quality import fit_rule_ensemble
from pricewatch.llm.sharding import write_shards
from pricewatch.llm.token_counts import count_tokens
from pricewatch.llm.token_records import (
    find_corrupt_records,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from pricewatch.runtime.location import Location
from pricewatch.runtime.scratch import scratch_scope
from pricewatch.runtime.session import get_session

log = logging.getLogger(__name__)

OPTIONS = {
    "input": {
        "required": True,
        "help": "the Parquet table to read; or the folder of archives, records or an index",
    },
    "output": {"required": True, "help": "the path to write, which must not exist yet"},
    "labels": {
        "required": True,
        "help": "a Parquet table that gives some doc_id of the input a quality of 0 or 1",
    },
    "benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "tokenizer": {
        "required": True,
        "help": "a tokenizer's path, or its file name within $TOKENIZER_DIR",
    },
    "min-score": {
        "type": float,
        "default": 0.5,
        "help": "the lowest chance of being good that a document may have",
    },
    "shingle-words": {"type": int, "default": 5, "help": "the words in a shingle"},
    "similarity": {
        "type": float,
        "default": 0.8,
        "help": "the Jaccard similarity from which documents link",
    },
    "cosine": {
        "type": float,
        "default": 0.9,
        "help": "the cosine from which vectors link",
    },
    "recall": {
        "type": float,
        "default": 0.99,
        "help": "the chance of finding a pair at exactly that cosine",
    },
    "max-tokens": {
        "type": int,
        "default": 32_768,
        "help": "the length at which a conversation is cut between turns",
    },
    "min-words": {"type": int, "default": 24, "help": "the fewest words of a run"},
    "min-repeats": {"type": int, "default": 3, "help": "the fewest periods of a run"},
    "keep-layout": {
        "action": "store_true",
        "help": "keep the line breaks and indentation of a text that has a run",
    },
    "unwanted": {
        "required": True,
        "help": "a Parquet table with the doc_id of each document to take out",
    },
    "base": {
        "help": "an index to extend; it stays as it is, and the new one shares its files"
    },
    "queries": {"required": True, "help": "a Parquet table of item_id and text"},
    "top": {"type": int, "default": 50, "help": "the documents to find per query"},
    "end-id": {
        "type": int,
        "required": True,
        "help": "the token id that ends each document",
    },
    "seed": {
        "type": int,
        "help": "read in the shuffled order that this number decides",
    },
    "shards": {"type": int, "required": True, "help": "the number of shards"},
}


def run_write_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write rows of record_id, target_uri and payload to WARC files, storing duplicate payloads as revisit records."""
    records = warc.mark_revisits(spark.read.parquet(args.input), col("record_id"))
    warc.write_archives(warc.chunk_records(records), args.output)


def run_read_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a directory of WARC files into a table of payload chunks."""
    return warc.read_archives(warc.list_archives(spark, args.input))


def run_filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a rule ensemble on the labelled documents, log its rules, and filter documents by quality score."""
    docs = spark.read.parquet(args.input)
    model = fit_rule_ensemble(docs, spark.read.parquet(args.labels))
    log.info(
        "Log odds start at %+.2f: %s",
        model.intercept,
        "; ".join(map(str, model.rules)) or "no rule was learned",
    )
    return model.keep_good(docs, args.min_score)


def run_scan_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Annotate each document with the licence notices it contains."""
    return scan_licenses(spark.read.parquet(args.input))


def run_deduplicate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), args.shingle_words, args.similarity
    )


def run_group_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Group rows of vec_id and embedding by cosine similarity, and mark one row per group to keep."""
    return find_near_duplicate_vectors(
        spark.read.parquet(args.input), args.cosine, args.recall
    )


def run_decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark)
    )


def run_count_tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's token count, using a byte-level BPE tokenizer."""
    return count_tokens(spark.read.parquet(args.input), args.tokenizer)


def run_encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids."""
    return encode_documents(spark.read.parquet(args.input), args.tokenizer).drop("text")


def run_format_chats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Encode rows of conv_id, turn, role and text as token ids with loss masks."""
    return ChatCodec(spark, args.tokenizer).format(
        spark.read.parquet(args.input), args.max_tokens
    )


def run_shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the documents into shards of roughly equal byte size, one directory per shard."""
    write_shards(spark.read.parquet(args.input), args.output, args.shards)


def run_collapse_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Collapse consecutive repeats of a word sequence to the first occurrence."""
    rule = RunRule(args.min_words, args.min_repeats)
    return collapse_periodic_runs(
        spark.read.parquet(args.input), rule, args.keep_layout
    )


def run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build an inverted index of the documents, optionally extending an existing index."""
    if args.base:
        extend_index(args.base, spark.read.parquet(args.input), args.output)
    else:
        build_index(spark.read.parquet(args.input), args.output)


def run_shrink_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an index that excludes the given documents and shares unchanged files with the original."""
    shrink_index(args.input, spark.read.parquet(args.unwanted), args.output)


def run_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search an index for the top documents per query, ranked by BM25."""
    return search(
        open_index(spark, args.input), spark.read.parquet(args.queries), args.top
    )


def run_write_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents' token ids as checksummed binary records, with an offset index."""
    write_token_records(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
    )


def run_read_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Verify a directory of binary records and read it into a table of token ids."""
    return (
        read_token_records(spark, args.input)
        if args.seed is None
        else read_shuffled(spark, args.input, args.seed)
    )


def run_audit_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the corrupt or missing binary records in a directory."""
    return find_corrupt_records(spark, args.input)


# Each handler returns a DataFrame to write as Parquet, or None if it writes its own output.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "write-archives": (run_write_archives, ""),
    "read-archives": (run_read_archives, ""),
    "filter-quality": (run_filter_quality, "labels min-score"),
    "scan-licenses": (run_scan_licenses, ""),
    "deduplicate": (run_deduplicate, "shingle-words similarity"),
    "group-vectors": (run_group_vectors, "cosine recall"),
    "decontaminate": (run_decontaminate, "benchmark"),
    "count-tokens": (run_count_tokens, "tokenizer"),
    "encode": (run_encode, "tokenizer"),
    "format-chats": (run_format_chats, "tokenizer max-tokens"),
    "shard": (run_shard, "shards"),
    "collapse-runs": (run_collapse_runs, "min-words min-repeats keep-layout"),
    "index": (run_index, "base"),
    "shrink-index": (run_shrink_index, "unwanted"),
    "search": (run_search, "queries top"),
    "write-records": (run_write_records, "tokenizer end-id"),
    "read-records": (run_read_records, "seed"),
    "audit-records": (run_audit_records, ""),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m pricewatch.llm",
        description="Prepare text corpora for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ["input", "output", *options.split()]:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Fails before doing any work if the output path already exists."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricewatch").setLevel(logging.INFO)
    spark = get_session()
    try:
        if Location(spark, args.output).exists():
            raise ConfigurationError(f"{args.output} exists already; give a new path")
        with scratch_scope():
            if (result_df := args.run(spark, args)) is not None:
                result_df.write.parquet(args.output)
    except PricewatchError as error:
        log.error("%s", error)
        return 1
    return 0
