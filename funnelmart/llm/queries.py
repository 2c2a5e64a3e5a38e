"""Predefined queries that run the text operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from funnelmart.llm.collocations import mine_collocations
from funnelmart.llm.decontamination import find_contamination
from funnelmart.llm.jaccard_join import cluster_near_duplicates
from funnelmart.llm.line_dedup import dedup_lines
from funnelmart.llm.lm_scoring import score_documents
from funnelmart.llm.minhash_dedup import minhash_classes
from funnelmart.llm.packing import pack_pieces
from funnelmart.llm.quality_rules import evaluate_quality
from funnelmart.llm.source_divergence import audit_sources
from funnelmart.llm.substring_dedup import dedup_fuzzy_passages
from funnelmart.llm.suffix_dedup import dedup_exact_passages
from funnelmart.llm.tokens import tokenize_into_pieces
from funnelmart.llm.toxicity import score_toxicity, train_toxicity
from funnelmart.llm.warc import read_archives, resolve_revisits, write_archives
from funnelmart.operators.frames import derive, project
from funnelmart.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, allowing one edit per 16 characters and at most two edits."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def fuzzy_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are at least 80% similar to a passage in an earlier document."""
    return derive(
        dedup_fuzzy_passages(table(spark, data_dir, "documents")),
        removed_spans="to_json(removed_spans)",
    )


def exact_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that exactly duplicate earlier text in the corpus."""
    return derive(
        dedup_exact_passages(table(spark, data_dir, "documents")),
        removed_spans="to_json(removed_spans)",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    results = evaluate_quality(table(spark, data_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return project(results, *columns, broken_rules="array_join(broken_rules, ',')")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on all documents."""
    return score_documents(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at 85% Jaccard similarity of four-word shingles."""
    return cluster_near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched items."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(items, ','), 256)",
        contaminated="contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A quarter of the labels is held out for evaluation."""
    docs = table(spark, data_dir, "documents")
    is_held_out = "crc32(string(doc_id)) % 4 = 2"
    model = train_toxicity(
        docs, table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    scores = derive(
        score_toxicity(docs, model), held_out=is_held_out, predicted="int(score >= 0.3)"
    )
    return scores.select("doc_id", "held_out", "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's placement."""
    pieces = tokenize_into_pieces(table(spark, data_dir, "documents"), tokenizer_file())
    return pack_pieces(derive(pieces, ids_crc32="crc32(ids)").drop("ids"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(table(spark, data_dir, "documents"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster at 80% Jaccard similarity of two-word shingles, flagging the one to keep."""
    return minhash_classes(
        table(spark, data_dir, "documents"), shingle_words=2, percent=80
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise vocabulary divergences of same-language sources, and each source's ten most distinctive terms."""
    return audit_sources(table(spark, data_dir, "documents"))
