"""Pipeline that turns raw documents into token files for a training run.

Each stage takes the previous stage's output and ``sf_dir``, the directory of the text tables. All
stages except the last pass rows through unmodified, including any extra columns. Empty input yields
empty output at every stage. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    quality_model,
    token_files,
)
from tillbook.llm.batches import small_batches
from tillbook.llm.labelled import training_labels
from tillbook.llm.tables import load_table
from tillbook.plans.lineage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are dropped. All other rows, including duplicates and rows with a null id,
    are classified by their text.
    """
    with small_batches(spark):
        model = quality_model.fit_quality_model(
            load_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        )
    return quality_model.remove_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Rows with null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together.
    """
    with small_batches(spark):
        return near_duplicates.remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. All other rows, including duplicates and rows with a null id,
    are evaluated by their text.
    """
    return decontamination.remove_contaminated_documents(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the words.

    A null source is treated as its own source. Null and empty texts do not count toward the word
    budget. Duplicate rows are sampled together, and ties are broken by the lowest id.
    """
    return mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS, mixing.lexical_diversity())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's offset, token count and checksum.

    A null or empty text is encoded as only the end-of-text token. Duplicate rows are all written,
    and null ids sort first.
    """
    with small_batches(spark):
        return token_files.export_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
