"""Prepare packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return rows of
their input, unchanged and with all their columns. Every stage treats null text as empty, allows null or duplicate ids
and sources, never truncates text, accepts extra columns with any name, and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stridebook import build_session
from stridebook.llm import queries
from stridebook.llm.exact import drop_exact_duplicates
from stridebook.llm.mixing import assign_cyclic_weights, resample_documents
from stridebook.llm.packing import assemble_sequences, pack_pieces
from stridebook.llm.quality import filter_by_quality, train
from stridebook.llm.simhash import drop_near_duplicates
from stridebook.llm.staging import stage, stage_briefly


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus's labelled documents. Without labels, keep all rows."""
    model = train(
        queries.read_table(spark, sf_dir, "documents"),
        queries.training_labels(spark, sf_dir),
    )
    return filter_by_quality(docs, model, queries.MIN_QUALITY)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each row appears zero to three times."""
    return resample_documents(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE),
        queries.SOURCE_MIX,
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, including resampled copies, with its sequence position and token ids."""
    packed = pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*queries.PACKED_COLUMNS, "token_ids")


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet.

    Each intermediate result is released once the next is written, so shared storage holds at most two corpus copies.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = [stage_fn for _, stage_fn in STAGES]
    with ExitStack() as staging_stack:
        for stage_fn in intermediate_stages:
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(
                    stage_briefly(stage_fn(spark, docs, sf_dir))
                )
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training, and write one row per sequence."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
