"""Corpus pipeline: filter out low-quality, near-duplicate and contaminated documents, then tokenize the rest.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage treats null
text as an empty string and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.llm.decontamination import drop_contaminated
from pricewatch.llm.jaccard import drop_near_duplicates
from pricewatch.llm.pieces import encode_documents
from pricewatch.llm.queries import PIECE_MODEL, train_quality_model
from pricewatch.runtime.scratch import make_rolling_materializer
from pricewatch.runtime.sizes import repartition_small_input
from pricewatch.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled ones. Keep all rows if there are no labels."""
    return train_quality_model(spark, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ``doc_id`` per near-duplicate cluster.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, verbatim or with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode correctly)."""
    return encode_documents(repartition_small_input(docs), PIECE_MODEL).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_materializer()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
