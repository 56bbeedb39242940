"""Per-stage and end-to-end tests for the corpus pipeline."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from playledger.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def make_documents_with_metadata(spark, rows):
    null_col = lit(None).cast("string")
    return documents(spark, rows).withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    first = prose(1, 120)
    second = prose(2, 80)
    third = prose(3, 70)
    banner = prose(4, 12)
    rows = [
        (1, f"{banner}\n{first}"),
        (2, f"{banner}\n{first}"),
        (3, f"{second}\n{banner} today"),
        (4, f"{banner} {first[:300]}\n{first[300:]}"),
        # A fake credential, followed by synthetic low-quality text.
        (5, f'{third} token = "9f3b1c7e5a2d4806bd1e7c3f59a0842e6b7d1c35"'),
        (6, prose(5, 90).replace(" ", "$$$ ")),
        (7, "too short"),
        (8, None),
    ]
    make_documents_with_metadata(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = {1: f"{banner}\n{first}", 3: second, 5: f'{third} token = "[SECRET]"'}
    token_ids = {
        doc_id: np.frombuffer(ids, "<u4").tolist()
        for doc_id, ids in collect_sorted_rows(packed_df, "doc_id", "ids")
    }
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }
    assert packed_df.select("sequence_id").distinct().count() == 1


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 20, 20, 21]),
        ("line_dedup", [None, *range(8), 20, 20, 21]),
        ("near_dedup", [None, *range(8), 20, 21]),
        ("secret_scan", [None, *range(8), 20, 20, 21]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 60)),
        *[(20, prose(2, 60))] * 2,
        (21, prose(3, 100_000)),
    ]
    docs_df = with_conflicting_columns(make_documents_with_metadata(spark, rows))
    stage = dict(corpus_pipeline.STAGES)[name]

    result_df = materialize(stage(spark, docs_df, ""), name)

    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df.drop("text", "lang", "source", "n_chars")) == [
        (doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in ids
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_documents_with_metadata(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
