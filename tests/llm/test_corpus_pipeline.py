"""Test that each pipeline stage correctly processes the output of the previous stage."""

import json
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tillworks.core.scratch import materialize
from tillworks.llm.__main__ import main
from tillworks.llm.training_shards import read_manifest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_sentences(rng, n_words):
    """Generate synthetic prose with the statistics of a high-quality document."""
    syllables = "th er on an re he in ed nd ha at en".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def run_stages_separately(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        assert name == "packing" or result_df.dtypes == docs.dtypes
        docs, results[name] = result_df, result_df.collect()
    return results


def test_each_stage_removes_expected_documents_and_text(spark, sample):
    rng = random.Random(16)
    clean_text, story, footer, passage, *other_texts = (
        generate_sentences(rng, n) for n in (200, 200, 15, 100, 300, 300, 150)
    )
    midpoint = story.index(" ", len(story) // 2)
    texts = {
        1: f"{clean_text}\n{footer}",
        2: clean_text.replace(" ", " | "),
        3: f"{other_texts[2]}\n{footer.upper()}",
        4: f"{clean_text}\n{footer}",
        5: story,
        6: f"{story[:midpoint]}\n{story[midpoint + 1 :]}",
        7: f"{other_texts[0]}1 {passage}",
        8: f"{other_texts[1]}2 {passage}",
        9: None,
    }
    docs = spark.createDataFrame(
        [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in texts.items()
        ],
        DOCUMENT_SCHEMA,
    )
    results = run_stages_separately(
        spark, with_clashing_columns(docs), sample("sf0.01")
    )
    assert {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    } == {
        "quality_rules": [1, 3, 4, 5, 6, 7, 8],
        "line_dedup": [1, 3, 5, 6, 7, 8],
        "near_dedup": [1, 3, 5, 7, 8],
        "passage_dedup": [1, 3, 5, 7, 8],
        "packing": [1, 3, 5, 7, 8],
    }
    expected_texts = {
        1: texts[1],
        3: other_texts[2],
        5: story,
        7: f"{other_texts[0]}1",
        8: f"{other_texts[1]}2",
    }
    actual = {
        row.doc_id: (row.text, row.n_chars, row.repeats, row.n_lines)
        for row in results["passage_dedup"]
    }
    assert actual == {
        doc_id: (text, len(text), "mine", "mine")
        for doc_id, text in expected_texts.items()
    }


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(
    spark, sample
):
    rng = random.Random(19)
    short_words = " ".join(rng.choices("abcdefgh", k=51))
    fifty_words = " ".join(f"word{i}" for i in range(50))
    long_words = " ".join(f"{i:020}" for i in range(20))
    texts = {
        i: f"{i} {passage} {i}"
        for i, passage in enumerate(
            [short_words, short_words, fifty_words, fifty_words, long_words, long_words]
        )
    }
    docs = spark.createDataFrame(
        [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()],
        DOCUMENT_SCHEMA,
    )
    rows = (
        corpus_pipeline.deduplicate_passages(spark, docs, sample("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(rows) == {
        0: "0  0",
        1: "1  1",
        2: texts[2],
        3: texts[3],
        4: "44",
        5: "55",
    }


def test_document_ingested_twice_is_packed_once(spark, sample):
    rng = random.Random(18)
    texts = {doc_id: generate_sentences(rng, 200) for doc_id in (1, 2, None)}
    rows = [
        (doc_id, text, None, source, len(text))
        for doc_id, text in texts.items()
        for source in ("web", "books")
    ]
    results = run_stages_separately(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), sample("sf0.01")
    )
    assert {row.doc_id: row.text for row in results["passage_dedup"]} == texts
    assert sorted((row.doc_id for row in results["packing"]), key=str) == [1, 2, None]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, stage):
    clean_text = generate_sentences(random.Random(17), 40_000)
    texts = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (99, clean_text)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert stage(spark, docs, sample("sf0.001")).where("doc_id = 99").count() >= 1
    assert stage(spark, docs.limit(0), sample("sf0.001")).collect() == []


def test_full_pipeline_packs_most_sample_documents(spark, sample, sample_texts):
    pieces = corpus_pipeline.run(spark, sample("sf0.001")).collect()
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert 0.6 * len(sample_texts) < len(packed_doc_ids) < 0.9 * len(sample_texts)
    assert len({sample_texts[doc_id] for doc_id in packed_doc_ids}) == len(
        packed_doc_ids
    )


def test_cli_accepts_job_specific_options(spark, sample, tmp_path, capsys):
    path_args = (
        f"--data-dir={sample('sf0.001')}",
        f"--output={tmp_path / 'list'}",
        f"--folder={tmp_path / 'shards'}",
    )
    main(["training_order_shards", *path_args, "--key=second"])
    manifest = read_manifest(str(tmp_path / "shards"))
    assert json.loads(capsys.readouterr().out) == {
        "training_order_shards": manifest.n_sequences
    }
    assert manifest.key == "second"


def test_pipeline_cli_writes_assembled_sequences_and_refuses_to_overwrite(
    spark, sample, tmp_path, capsys
):
    argv = [f"--data-dir={sample('sf0.001')}", f"--output={tmp_path / 'packed'}"]
    corpus_pipeline.main(argv)
    lengths = [
        len(row.ids) // 4
        for row in spark.read.parquet(str(tmp_path / "packed")).collect()
    ]
    assert json.loads(capsys.readouterr().out) == {
        "sequences": len(lengths),
        "tokens": sum(lengths),
    }
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) / 2048 + 2
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
