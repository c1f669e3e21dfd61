import zlib
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import create_docs_df
from tests.llm.test_jaccard_join import brute_force_components
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wayfare.scratch import materialize


def collect_stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            stage(spark, docs, get_sample_data_dir("sf0.01"))
        )
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    docs = spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/documents.parquet")
    *filtered_dfs, packed_df = collect_stage_results(spark, docs).values()
    assert all(df.columns == docs.columns for df in filtered_dfs)
    non_toxic, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in filtered_dfs
    )
    assert 0.8 * docs.count() < len(non_toxic) < 0.95 * docs.count()
    assert (
        len({" ".join(text.split()) for _, text in non_toxic})
        == len(exact_deduped)
        < len(non_toxic)
    )
    assert {n for n, _ in near_deduped} == {
        root for *_, root in brute_force_components(exact_deduped, 5, 80)
    }
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert collect_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n, _ in mixed
    ]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, get_sample_data_dir("sf0.01"))
    ) == collect_sorted_tuples(packed_df)


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        (
            [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A b"), (None, "c")],
            [(None,), (3,)],
        ),
    ],
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, rows, packed):
    docs = create_docs_df(spark, rows).withColumn("source", lit(None).cast("string"))
    results = collect_stage_results(spark, docs)
    assert results["mixing"].columns == docs.columns
    assert collect_sorted_tuples(results["packing"], "doc_id") == packed


def test_interrupted_run_resumes_and_publishes_planned_sequences(
    spark, outputs, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.001")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline, "mix_sources", Mock(side_effect=InterruptedError)
        )
        corpus_pipeline.main(["--inputs", data_dir, "--outputs", outputs.folder])
    assert corpus_pipeline.publish(data_dir, outputs) == ["mixing", "sequences"]
    assert corpus_pipeline.publish(data_dir, outputs) == []

    sequences = dict(
        outputs.table("sequences").read().select("sequence_id", "ids").collect()
    )
    plan = corpus_pipeline.pack(
        spark, outputs.table("mixing").read(), data_dir
    ).collect()
    assert (
        0 < sum(map(len, sequences.values())) == 4 * sum(piece.length for piece in plan)
    )
    for piece in plan:
        token_bytes = sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(token_bytes) == piece.ids_crc32
