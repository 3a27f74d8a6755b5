"""From raw documents to training sequences: filter, deduplicate twice, mix and pack.

Each stage reads the previous stage's full output from Parquet, so losing an executor does not
recompute earlier stages. The last stage returns packed sequences; all others return documents.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardtally.llm.corpus import read_documents, read_labels
from wardtally.llm.exact_dedup import drop_exact_duplicates
from wardtally.llm.mixing import mix_sources
from wardtally.llm.near_dedup import drop_near_duplicates
from wardtally.llm.packing import pack_documents
from wardtally.llm.quality import drop_low_quality
from wardtally.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from wardtally.llm.tokenization import tokenizer_path
from wardtally.session import build_session
from wardtally.workspace import stage, working_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train the quality classifier on the labels in ``data_dir`` and drop low-quality documents."""
    return drop_low_quality(docs, read_labels(spark, data_dir))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_alike_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize the mixed documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_alike_texts),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training sequences."""
    *document_stages, (_, pack) = STAGES
    docs = read_documents(spark, data_dir)
    with working_folder(spark) as staging_dir:
        for _, transform in document_stages:
            docs = stage(transform(spark, docs, data_dir), staging_dir)
        # Packing materializes its own output, so the result outlives the staging directory.
        return pack(spark, docs, data_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the sequences, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
