"""Corpus processing jobs. Each takes a SparkSession and the directory of the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from marketlens.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
)
from marketlens.llm.html_extraction import (
    BlockLabeller,
    TrainingConfig,
    extract_main_text,
)
from marketlens.llm.jaccard_join import SimilarityConfig, find_similar_components
from marketlens.llm.line_dedup import LineMatchConfig, deduplicate_lines
from marketlens.llm.mixing import MixConfig, plan_mix
from marketlens.llm.packing import PackingConfig, pack_documents
from marketlens.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from marketlens.llm.recipe import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    STORAGE_END_ID,
    STORAGE_VOCABULARY,
    TRAINING_MIX,
)
from marketlens.llm.secret_scan import OwnershipThresholds, summarize_secrets
from marketlens.llm.tables import read_corpus_table
from marketlens.llm.token_counts import compute_length_histogram
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.tokenizing import token_count, resolve_vocabulary_path
from marketlens.sources.workspace import output_folder


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read back token counts and checksums."""
    output_path = f"{output_folder(spark, output_dir, 'token_files')}/token_files"
    vocabulary = vocabulary or resolve_vocabulary_path(STORAGE_VOCABULARY)
    write_token_files(
        read_corpus_table(spark, data_dir), output_path, vocabulary, STORAGE_END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def main_texts(
    spark: SparkSession, data_dir: str, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a block labeller on a sample of the pages, and extract every page's main text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, BlockLabeller.from_pages(pages, training))


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    search: CosineSearchConfig = CosineSearchConfig(),
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, and flag one per cluster to keep."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), search
    )


def secret_spans(
    spark: SparkSession,
    data_dir: str,
    ownership: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Scan each document for secrets, treating documents as repositories and sources as owners."""
    summary = summarize_secrets(
        read_corpus_table(spark, data_dir), "doc_id", "source", ownership
    )
    digest = sha2("base_spans", 256).alias("base_sha256")
    count_cols = ("n_assign", "n_access", "n_hex")
    return summary.select(
        "doc_id", *count_cols, digest, "spans", "n_owned", "n_example"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    packing: PackingConfig = PackingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's sequence and offset."""
    vocabulary = vocabulary or resolve_vocabulary_path(PACKING_VOCABULARY)
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), vocabulary, PACKING_END_ID, packing
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), matching
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply quality rules based on each document's statistics and the lines repeated in its source."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir), "source", limits
    )
    result_cols = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *STATISTICS, *result_cols)


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Compute the copies of each document needed to bring every source to its target weight."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir), mix)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length, along with the tokens retained at each context limit."""
    vocabulary = vocabulary or resolve_vocabulary_path(STORAGE_VOCABULARY)
    return compute_length_histogram(read_corpus_table(spark, data_dir), vocabulary)


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(4, 0.85),
) -> DataFrame:
    """Label each document with the smallest id in its connected component of similar documents."""
    return find_similar_components(read_corpus_table(spark, data_dir), similarity)
