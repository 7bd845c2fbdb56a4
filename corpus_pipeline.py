"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the input data directory. All but the last preserve
their input columns. Each output is written as Parquet to the shared checkpoint directory and read back, so losing
an executor recomputes at most part of one stage, and losing the application recomputes at most one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.llm import queries
from rowtide.llm.exact_dedup import drop_exact_duplicates
from rowtide.llm.mixing import cyclic_weights, mix_documents
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.toxicity import drop_toxic
from rowtide.session import build_session
from rowtide.workspace import discarding_tables, new_workspace, save


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Null text counts as empty."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Texts with no words share a cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to match its weight. Repeated documents keep their id."""
    return mix_documents(
        docs,
        cyclic_weights(*queries.SOURCE_WEIGHTS),
        queries.MIX_SHARE,
        queries.MAX_REPEATS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including repeats, a position in a sequence. Empty text is a single EOS token."""
    return queries.packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the chunk positions. Empty input gives empty output."""
    return run_or_resume(spark, sf_dir, new_workspace(spark, "corpus"))


def run_or_resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint under ``work`` and skip stages already completed there.

    Each stage writes to a new directory before recording a checkpoint, so partial output is never read. Its
    intermediate tables are released immediately. The input must not change between calls; resuming with a
    different input directory raises ``ValueError``.
    """
    input_dir = FileSystemClient(spark, sf_dir).qualified(sf_dir)
    checkpoints = _get_stage_checkpoints(spark, work)
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if stage_index > checkpoints.last():
            fs = FileSystemClient(spark, work)
            path = fs.qualified(fs.new_folder(work, f"{name}-").path)
            with discarding_tables():
                output_df = save(stage(spark, docs, sf_dir), path)
            output_metadata = {
                "path": path,
                "schema": output_df.schema.jsonValue(),
                "rows": output_df.count(),
            }
            checkpoints.write(
                stage_index, {"stage": name, "data": input_dir, **output_metadata}
            )
        checkpoint = checkpoints.read(stage_index)
        if (checkpoint["stage"], checkpoint["data"]) != (name, input_dir):
            raise ValueError(
                f"{work} holds {checkpoint['stage']} of {checkpoint['data']}, not {name} of {input_dir}"
            )
        docs = spark.read.schema(StructType.fromJson(checkpoint["schema"])).parquet(
            checkpoint["path"]
        )
    return docs


def _get_stage_checkpoints(spark: SparkSession, work: str) -> SequentialJsonLog:
    return SequentialJsonLog(FileSystemClient(spark, work), f"{work}/_finished")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--work",
        required=True,
        help="folder for the results, which every executor can reach",
    )
    options = parser.parse_args(arguments)
    spark = build_session(master=options.master)
    run_or_resume(spark, options.data, options.work)
    for checkpoint in map(
        _get_stage_checkpoints(spark, options.work).read, range(len(STAGES))
    ):
        print(checkpoint["stage"], checkpoint["rows"], checkpoint["path"], sep="\t")


if __name__ == "__main__":
    main()
