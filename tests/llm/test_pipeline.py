from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from rowtide.workspace import materialize, save
from tests.llm import brute
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support.rows import collect_multiset, append_parquet_file

# "grobnik" is a made-up insult.
TOXIC_DOCS = [(200 + i, f"{generate_text(200 + i, 30)} grobnik") for i in range(40)]
CLEAN_DOCS = [(300 + i, generate_text(300 + i, 30)) for i in range(80)]
DOCS = [*make_edge_case_docs(), *TOXIC_DOCS, *CLEAN_DOCS]


def write_input_tables(spark, data_dir, docs) -> str:
    labels = [
        (doc_id, int("grobnik" in text))
        for doc_id, text in TOXIC_DOCS[5:] + CLEAN_DOCS[5:]
    ]
    append_parquet_file(
        data_dir / "labels.parquet",
        labels,
        StructType.fromDDL("doc_id BIGINT, toxic INT"),
    )
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """Return the input rows and the output rows of each stage, keyed by stage name."""
    data_dir = write_input_tables(spark, tmp_path_factory.mktemp("corpus"), DOCS)
    results = {
        "input": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = save(
            stage(spark, docs_df, data_dir), f"{data_dir}/{name}"
        )
    return {name: df.collect() for name, df in results.items()}


def test_intermediate_stages_output_unmodified_input_rows(kept):
    *stages, _ = kept.values()
    for before, after in zip(stages, stages[1:]):
        assert after[0].asDict().keys() == before[0].asDict().keys() and set(
            after
        ) <= set(before)


def test_toxicity_stage_drops_only_toxic_documents_including_unlabelled(kept):
    assert collect_multiset(row[:2] for row in kept["toxicity"]) == collect_multiset(
        DOCS
    ) - collect_multiset(TOXIC_DOCS)


def test_dedup_stages_keep_one_row_per_text_then_per_component(kept):
    texts = [brute.lower(row.text) for row in kept["exact_dedup"]]
    assert sorted(texts) == sorted({brute.lower(row.text) for row in kept["toxicity"]})
    fingerprints = {text: brute.fingerprint(text) for text in texts}
    components = brute.find_connected_components(
        fingerprints.values(), brute.find_hamming_pairs(fingerprints.values(), 2)
    )
    rows_per_component = Counter(
        components[fingerprints[brute.lower(row.text)]]
        for row in kept["simhash_near_dedup"]
    )
    assert rows_per_component == Counter(set(components.values())) and len(
        rows_per_component
    ) < len(texts)


def test_packing_includes_every_upsampled_copy(kept, library_ids):
    assert max(collect_multiset(kept["source_mix"]).values()) == 3
    token_counts = [
        (row.doc_id, len(library_ids(row.text)) + 1) for row in kept["source_mix"]
    ]
    pieces = [
        (doc_id, piece)
        for doc_id, count in token_counts
        for piece in range(math.ceil(count / 1024))
    ]
    assert collect_multiset(row[:2] for row in kept["packing"]) == collect_multiset(
        pieces
    )
    assert len({(row.sequence_id, row.offset) for row in kept["packing"]}) == len(
        pieces
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage_and_cleans_up_temp_tables(
    spark, tmp_path, monkeypatch
):
    started_stages, temp_files = [], []

    def drop_odd_ids(spark, docs_df, data_dir):
        started_stages.append("even")
        even_df = materialize(docs_df.filter("doc_id % 2 = 0"))
        temp_files.extend(Path(urlparse(file).path) for file in even_df.inputFiles())
        return even_df

    def fail_on_first_write(spark, docs_df, data_dir):
        started_stages.append("flaky")
        return docs_df.filter(
            f"assert_true(doc_id <> 300 OR {started_stages.count('flaky')} > 1) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", drop_odd_ids), ("flaky", fail_on_first_write)],
    )
    data_dir = write_input_tables(spark, tmp_path / "data", CLEAN_DOCS)
    work_dir = f"{tmp_path}/work"
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_or_resume(spark, data_dir, work_dir)
    assert collect_multiset(
        corpus_pipeline.run_or_resume(spark, data_dir, work_dir)
    ) == collect_multiset(documents(spark, CLEAN_DOCS[::2]))
    assert started_stages == ["even", "flaky", "flaky"]
    assert temp_files and not any(file.exists() for file in temp_files)
    with pytest.raises(ValueError, match="holds even of"):
        corpus_pipeline.run_or_resume(
            spark, write_input_tables(spark, tmp_path / "other", TOXIC_DOCS), work_dir
        )


def test_cli_reports_row_count_and_output_path_per_stage(spark, kept, tmp_path, capsys):
    corpus_pipeline.main(
        [
            "--data",
            write_input_tables(spark, tmp_path / "data", DOCS),
            "--work",
            f"{tmp_path}/work",
        ]
    )
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _, _ in report] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    for name, row_count, path in report:
        assert int(row_count) == len(kept[name])
        assert collect_multiset(spark.read.parquet(path), "doc_id") == collect_multiset(
            row[:1] for row in kept[name]
        )
