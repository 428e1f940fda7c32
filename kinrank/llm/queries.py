"""Run each corpus operator with its production settings on a directory of ``documents`` and related tables.

Each query returns a compact report, with checksums in place of texts and token ids, that can be compared across runs.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm import (
    bloom_lm,
    certified_packing,
    jaccard_join,
    lexical_search,
    line_cleaning,
    mixing,
    nn_descent,
    packing,
    phrases,
    sharding,
    token_files,
)
from kinrank.llm.pii.detector import PiiDetector, fit_detector
from kinrank.llm.pii.practice import generate_synthetic_sentences
from kinrank.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from kinrank.llm.text import text_or_empty
from kinrank.llm.tokens import resolve_tokenizer_path
from kinrank.session import new_scratch_folder
from kinrank.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7

# A document is held out from training when the CRC32 of its id, modulo the model's number of folds, equals this value.
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from a data directory without enforcing a schema."""
    return spark.read.parquet(table_path(sf_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(HELD_OUT_FOLD)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> RuleEnsemble:
    """Fit the quality classifier on the labelled rows of ``docs`` outside the held-out fold."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return fit_rule_ensemble(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


@lru_cache(maxsize=1)
def personal_data_detector(spark: SparkSession) -> PiiDetector:
    """Return the PII detector. It is trained on built-in synthetic sentences, so it can be cached per session."""
    return fit_detector(generate_synthetic_sentences(spark), family="template")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, using id 1 as the end-of-document token."""
    return packing.pack_sequences(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), end_id=1, length=2048
    )


def stored_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC, with end token 0, and return each document's offset and checksum."""
    path = new_scratch_folder(spark, "tokens")
    token_files.write_tokens(
        read_corpus_table(spark, sf_dir),
        path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
    )
    return token_files.build_token_index(token_files.read_tokens(spark, path))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_corpus_table(spark, sf_dir)
    allocated = mixing.allocate_copies(
        docs,
        mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS),
        carry=["doc_id", "source"],
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = fit_quality_model(spark, docs, sf_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's source, position and checksum."""
    return packing.build_piece_index(
        build_training_sequences(read_corpus_table(spark, sf_dir))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under bigram and unigram models trained on six of seven folds."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = bloom_lm.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.shape.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    detections = personal_data_detector(spark).find(
        read_corpus_table(spark, sf_dir).select("doc_id", "text")
    )
    return detections.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its cluster and whether deduplication keeps it."""
    return nn_descent.link_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"),
        nn_descent.Descent(threshold=0.95),
    )


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at Jaccard similarity >= 0.9 over three-word shingles."""
    return jaccard_join.link_documents(
        read_corpus_table(spark, sf_dir), n=3, threshold=0.9, count_links=False
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards. ``grown_shard`` is null, as bin packing cannot add a 17th shard."""
    text_bytes = text_or_empty().cast("binary")
    carry = [
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    ]
    sharded = sharding.assign_slots(
        sharding.assign_shards(read_corpus_table(spark, sf_dir), 16, carry=carry)
    )
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, the share removed by line cleaning and whether it is kept."""
    evaluated = line_cleaning.evaluate_documents(
        read_corpus_table(spark, sf_dir).select("doc_id", "text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "lost_share"
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations among two- and three-word phrases occurring at least ten times."""
    frequent = phrases.mine_frequent_phrases(
        read_corpus_table(spark, sf_dir),
        phrases.PhraseMiningConfig(min_count=10, max_words=3),
    )
    return phrases.rank_collocations(frequent, n=2000, absorbed_percent=50)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten best-matching documents for each ``benchmark`` item, to check for benchmark contamination."""
    docs = read_corpus_table(spark, sf_dir)
    items = read_corpus_table(spark, sf_dir, "benchmark")
    return lexical_search.search(
        docs, items, lexical_search.RankingConfig(n=10, k1_tenths=8, b_percent=90)
    )


def tightly_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin-pack all documents into sequences, with end token 0; return each piece's source, checksum and position."""
    docs = read_corpus_table(spark, sf_dir)
    packed = certified_packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), end_id=0, capacity=2048
    )
    return packed.placed(carry=[F.crc32("ids").alias("ids_crc32")])
