"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as Parquet
to shared storage and read back, so that losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm import jaccard_join, mixing, queries
from kinrank.session import build_session, new_scratch_folder, temporary_scratch
from kinrank.sources.store import AppendOnlyTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Each row is scored on its full text, with null treated as empty, and all columns are preserved. If no document has
    a usable label, all are kept and a warning is issued. Empty input gives empty output.
    """
    model = queries.fit_quality_model(spark, docs, sf_dir)
    if model.n_examples or docs.isEmpty():
        return model.accept(docs, queries.QUALITY_THRESHOLD)
    warnings.warn(
        f"no document has a usable quality label in {sf_dir}, so all are kept",
        stacklevel=2,
    )
    return docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, Jaccard 0.8).

    Full texts are compared, and documents with no words are all kept. Duplicate rows are reduced to one, and all
    columns are preserved. Null ids sort last. Empty input gives empty output.
    """
    return jaccard_join.drop_near_duplicates(docs, n=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    The full text is scanned. No rows are dropped and other columns are unchanged. Null text stays null, and an empty
    text or table stays empty.
    """
    return (
        queries.personal_data_detector(spark)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights, preserving all columns.

    Documents are never truncated. A null source is treated as a separate source, null or empty text adds nothing to a
    source's size, and duplicate rows are each counted. Empty input gives empty output.
    """
    return mixing.mix_corpus(
        docs, mixing.cyclic_source_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids, document pieces and their ``doc_ids``.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the end token,
    and long text spans several sequences. Other columns are dropped. Empty input gives no sequences.
    """
    return queries.build_training_sequences(docs).withColumn(
        "doc_ids", F.col("pieces.doc_id")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the training sequences."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_folder(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Run the pipeline, writing one checkpoint table per stage under ``output_dir``.

    A rerun skips stages already completed for the same documents and labels, and recomputes the rest.
    Raises ``ValueError`` if there are documents but no quality labels.
    """
    docs, labels = (
        queries.read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    if labels.filter(F.col("quality").isin(0, 1)).isEmpty() and not docs.isEmpty():
        raise ValueError(f"{sf_dir} has documents but no quality labels to learn from")
    fingerprints = {
        "documents": _compute_fingerprint(docs),
        "labels": _compute_fingerprint(labels),
    }
    for name, stage in STAGES:
        table = AppendOnlyTable(spark, f"{output_dir}/{name}", settings=fingerprints)
        if not table.exists() or table.settings() != fingerprints:
            with temporary_scratch(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def _compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(20, 0)"))).first()[0])


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    options = parser.parse_args()
    sequences = run_with_checkpoints(build_session(), options.data, options.output)
    sequences.agg(
        F.count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
