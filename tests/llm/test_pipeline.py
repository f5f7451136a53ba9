"""Test that each stage of the corpus pipeline removes exactly the expected documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

DOC_SCHEMA = "doc_id long, text string, lang string"
# Synthetic benchmark item.
BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(15))


def run_pipeline(spark, table, folder, rows):
    with_conflicting_columns(table(DOC_SCHEMA, *rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    table("item_id long, text string", (1, BENCHMARK_ITEM)).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(folder), str(folder / "out"))


def test_each_stage_outputs_expected_rows(spark, table, piece_model, tmp_path):
    clean = [(n, generate_text(n, 200), "aa") for n in range(1, 9)]
    clean += [
        (None, generate_text(20, 50), None),
        (21, f"{BENCHMARK_ITEM} {generate_text(21, 100_000)}", "aa"),
    ]
    contaminated = [(1, f"{generate_text(30, 40)} {BENCHMARK_ITEM}", "aa")]
    duplicates = [
        clean[0],
        (40, clean[1][1], None),
        (41, clean[2][1] + " and more", "aa"),
    ]
    unidentified = [(50, None, "aa"), (51, "", None), (52, "1 2 3", "aa")]
    encoded = run_pipeline(
        spark, table, tmp_path, clean + contaminated + duplicates + unidentified
    )

    source = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for (stage, _), expected in zip(
        corpus_pipeline.STAGES,
        [clean + contaminated + duplicates, clean + contaminated, clean],
    ):
        stage_output = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_output.dtypes == source.dtypes
        assert_rows_equal(stage_output.select("doc_id", "text", "lang"), expected)
    processor = piece_model.open()
    assert_rows_equal(
        encoded.select("doc_id", "ids"),
        [(n, processor.encode(text)) for n, text, _ in clean],
    )


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    assert run_pipeline(spark, table, tmp_path, []).collect() == []


def test_rejects_corpus_without_language_labels(spark, table, tmp_path):
    with pytest.raises(ValueError, match="no document has a lang"):
        run_pipeline(spark, table, tmp_path, [(1, generate_text(1, 50), None)])
