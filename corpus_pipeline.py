"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return complete document rows, including any extra columns. Nulls, ties and duplicate
rows are handled as documented by each operator in ``weirline.llm``. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from weirline.llm.bpe import load_default_vocabulary, round_trip
from weirline.llm.corpus import DOCUMENTS
from weirline.llm.exact_dedup import drop_exact_duplicates
from weirline.llm.mixing import resample_sources
from weirline.llm.quality import drop_low_quality
from weirline.llm.simhash import drop_near_duplicates
from weirline.plans.lineage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    Each row is repeated at most once. Rows with a null source are treated as a separate source.
    """
    return resample_sources(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, to token ids with digests of ids and decoded text."""
    return round_trip(docs, load_default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = DOCUMENTS.spread(spark.read.parquet(DOCUMENTS.path(sf_dir)), sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
