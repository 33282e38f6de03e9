"""Stage-by-stage tests for the corpus pipeline. The toxic text is synthetic."""

import random

import corpus_pipeline
from fleetlens.llm.corpus import CORPUS_SCHEMAS
from fleetlens.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 60, 2000) + " you numpty" * 3 * (n % 5 == 0)
        for n in range(150)
    ]
    rows = [(n, text, "en", f"source {n % 3}") for n, text in enumerate(texts)]
    rows += [
        (200, texts[1], "en", None),
        (201, texts[2].upper(), None, "source 0"),
        rows[3],
    ]
    rows += [(None, generate_text(rng, 20_000)), *enumerate(EDGE_CASE_TEXTS, 300)]
    labels_df = table(
        spark, [(n, 1, int(n % 5 == 0)) for n in range(120)], CORPUS_SCHEMAS["labels"]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = with_conflicting_columns(
        documents(spark, rows), "digest", "score", "size", "token_ids"
    )
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()

    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }
    assert {row[0] for row in rows} - ids["toxicity"] == set(range(0, 150, 5))
    assert ids["toxicity"] - ids["exact_dedup"] == {1, 300}
    assert ids["exact_dedup"] - ids["near_dedup"] == {201, 302}
    assert len(outputs["near_dedup"]) == len(ids["near_dedup"])
    deduped_words, mixed_words = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert deduped_words - 4 < mixed_words <= deduped_words and len(
        outputs["mixing"]
    ) > len(ids["mixing"])
    assert [row.round_trips for row in outputs["bpe"]] == [True] * len(
        outputs["mixing"]
    )


def test_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], CORPUS_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
        )
        == []
    )
