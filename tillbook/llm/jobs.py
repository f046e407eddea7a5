"""Text processing jobs. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    to_json,
    transform,
)

from tillbook.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    quotations,
    secret_scan,
    token_files,
    toxicity,
)
from tillbook.llm.labelled import is_held_out, training_labels
from tillbook.llm.tables import load_table
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.sources.store import TableStore

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    report = decontamination.measure_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Label each document with its near-duplicate group's lowest id and whether it is kept."""
    docs = load_table(spark, data_dir, "documents")
    groups = near_duplicates.find_duplicate_groups(docs, shingle_words, threshold)
    return groups.withColumn("kept", expr("doc_id = component_id"))


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages in reply order, with quoted text removed."""
    return quotations.thread_messages(load_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    docs = load_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, mixing.lexical_diversity(), seed=seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as packed token ids and return a manifest of the file contents."""
    docs = load_table(spark, data_dir, "documents")
    return token_files.export_tokens(docs, output_dir, tokenizer_file)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by its nearest labelled neighbours."""
    docs = load_table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(docs, training_labels(spark, data_dir))
    scores = quality_model.score_quality(docs, model)
    return scores.select(*_prediction(quality_model.MIN_SCORE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and include the supporting terms and examples."""
    docs = load_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        *_prediction(toxicity.MIN_TOXIC_SCORE),
        array_join("terms", ",").alias("evidence_terms"),
        to_json("neighbours").alias("evidence_examples"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find credentials in each document. Reuse ``ledger_dir`` to scan incrementally."""
    ledger = TableStore(spark, ledger_dir or new_checkpoint_path(spark, "ledger"))
    scan_results = secret_scan.scan_versions(
        load_table(spark, data_dir, "documents"), ledger
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_results.select(
        "path.doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    return quality_rules.evaluate_quality_rules(
        load_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, trusted_dir: str | None = None
) -> DataFrame:
    """Score each document with a word trigram model of the other documents or a trusted corpus."""
    trusted = load_table(spark, trusted_dir, "documents") if trusted_dir else None
    return language_model.backoff_scores(
        load_table(spark, data_dir, "documents"), trusted=trusted
    )


def _prediction(min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]
