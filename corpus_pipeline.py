"""Five-stage pipeline that assigns raw documents to positions in packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the same schema. Null text is treated as empty, empty input
produces empty output, and extra columns pass through regardless of their names.

To publish each stage's table and the final sequences, resuming any interrupted run::

    spark-submit corpus_pipeline.py --inputs /data/in --outputs /data/corpus
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfare.llm import queries
from wayfare.llm.exact_dedup import drop_exact_duplicates
from wayfare.llm.jaccard_join import drop_near_duplicates
from wayfare.llm.mixing import mix_sources
from wayfare.llm.packing import assemble_sequences, pack_pieces
from wayfare.llm.shingles import JaccardSimilarity
from wayfare.llm.toxicity import fit_toxicity_model
from wayfare.scratch import Steps, materialize
from wayfare.session import session_builder
from wayfare.sources.outputs import Outputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    The model is trained on the labelled documents in ``sf_dir``. Empty texts are kept, and
    duplicate rows are either all kept or all dropped.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    return fit_toxicity_model(
        training_docs, queries.read_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using a Jaccard similarity threshold of 0.8 on 5-word shingles.

    Keeps the row with the smallest ID in each connected component. Rows with no words or a null
    ID are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(width=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match source weights cycling through 1, 2, 3.

    Repeated rows keep their ``doc_id``. A null source sorts last, and documents with no words are
    excluded.
    """
    return mix_sources(docs, queries.cycling_weights).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the pieces of every row, including duplicates, to sequences of at most 1024 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each reads the previous stage's Parquet output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Steps(spark) as steps:
        for _, stage in filter_stages:
            docs = steps.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequences planned by :func:`pack`, one row per sequence with its token IDs."""
    return assemble_sequences(pack_pieces(queries.tokenize_documents(docs)))


def publish(sf_dir: str, outputs: Outputs, redo: bool = False) -> list[str]:
    """Publish the intermediate tables, then ``sequences``; return the names of the stages that ran.

    A stage is skipped if its table was built from the same input directory and the current
    revision of its upstream table. Pass ``redo`` if the files in that directory have changed.
    """
    spark, executed_stages = outputs.spark, []
    docs = queries.read_table(spark, sf_dir, "documents")
    lineage = {"inputs": sf_dir}
    for name, stage in [*STAGES[:-1], ("sequences", build_sequences)]:
        table = outputs.table(name)
        if redo or table.current().properties != lineage:
            table.replace(stage(spark, docs, sf_dir), **lineage)
            executed_stages.append(name)
        docs = table.read()
        lineage = {"inputs": sf_dir, "follows": table.current().number}
    return executed_stages


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--inputs", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--outputs", required=True, help="the folder of the published tables"
    )
    parser.add_argument("--redo", action="store_true", help="run finished stages again")
    args = parser.parse_args(argv)
    publish(
        args.inputs, Outputs(session_builder().getOrCreate(), args.outputs), args.redo
    )


if __name__ == "__main__":
    main()
