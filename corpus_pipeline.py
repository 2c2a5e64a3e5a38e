"""Convert raw documents into packed training sequences in five stages.

Each stage reads the full output of the previous stage. Its result is checkpointed as Parquet in shared storage, so
losing an executor recomputes at most part of one stage. To run it on a cluster::

    spark-submit --py-files funnelmart.zip --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelmart.llm.decontamination import drop_contaminated
from funnelmart.llm.jaccard_join import drop_near_duplicates
from funnelmart.llm.line_dedup import drop_duplicate_lines
from funnelmart.llm.packing import pack_documents
from funnelmart.llm.quality_rules import filter_by_quality
from funnelmart.llm.queries import table, tokenizer_file
from funnelmart.operators.frames import derive
from funnelmart.session import get_job_session, save

# Minimum word count required by the quality rules. Documents shortened by a later stage must still meet it.
MIN_WORDS = 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Each row is evaluated independently on its full text, without truncation, so duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, then drop documents that become too short.

    The first occurrence is kept, ordered by ``doc_id`` and then position. Texts and lines are never truncated, and null
    and empty texts pass through. In this and later stages, rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the maximum text value.
    """
    return drop_duplicate_lines(docs, min_words_left=MIN_WORDS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of five-word shingles, before or after line deduplication. Texts are
    never truncated, and texts with no words never match.
    """
    return drop_near_duplicates(
        docs, shingle_words=5, percent=80, originals=table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item anywhere in their full text.

    Identical texts get the same result, and texts with no words are kept.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 2,048, splitting only documents that exceed that length into chunks.

    A null or empty text yields only the end-of-text token. Chunks of equal length are packed in ``doc_id`` order.
    """
    return derive(pack_documents(docs, tokenizer_file()), ids_crc32="crc32(ids)")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks of token ids.

    Every stage except the last preserves extra columns, regardless of name. An empty input produces no rows.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_job_session(), arguments.data_dir).write.parquet(arguments.output)
