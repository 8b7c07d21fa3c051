"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet, so losing an
executor recomputes at most part of one stage. All stages except the last preserve the input
schema and keep ``n_chars`` in sync with the text. Every stage returns an empty DataFrame for
empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from marketlens.cli import main
from marketlens.llm.columns import unwrap_rows, wrap_rows
from marketlens.llm.jaccard_join import drop_near_duplicates
from marketlens.llm.line_dedup import deduplicate_lines
from marketlens.llm.mixing import mix_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_rules import apply_quality_rules
from marketlens.llm.recipe import PACKING_END_ID, PACKING_VOCABULARY, TRAINING_MIX
from marketlens.llm.tables import read_corpus_table
from marketlens.llm.tokenizing import resolve_vocabulary_path
from marketlens.sources.workspace import freeing_shuffles, materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. Null ids and sources are treated like any other value, and
    identical rows are either all kept or all dropped.
    """
    evaluated_df = apply_quality_rules(wrap_rows(docs, "source"))
    return unwrap_rows(evaluated_df.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents with no lines left.

    Null and blank texts have no lines to remove and are kept. Rows with a null id are ordered
    first, and identical rows count as one document.
    """
    # Large inputs are shuffled to join the dedup results, so avoid shuffling each text twice.
    wrapped_df = wrap_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = deduplicate_lines(wrapped_df)
    n_removed = col("n_exact_lines") + col("n_near_lines")
    return unwrap_rows(
        deduped_df.filter((n_removed == 0) | (n_removed < col("n_lines")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null id are not grouped and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source contributes its target share of words.

    Copies keep their id. A null source is treated as a separate source, texts with no words are
    kept once, and identical rows get the same number of copies.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning each chunk with its token ids.

    Every row is packed, including copies from upsampling. Null text is treated as empty.
    """
    packed_df = pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir)
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
