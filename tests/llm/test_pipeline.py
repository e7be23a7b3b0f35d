"""Test that each pipeline stage removes its injected defects and preserves clean documents."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, random_text

PASSAGE = random_text("passage", 60)
ITEM = random_text("item", 30)
CLEAN_DOCUMENTS = {doc_id: random_text(doc_id, 60 + doc_id) for doc_id in range(100)}
# Synthetic low-quality text, duplicates, a shared passage and a leaked benchmark item.
INJECTED_DOCUMENTS = {
    **{
        doc_id: random_text(doc_id, 80).upper().replace(" ", "!! ")
        for doc_id in range(100, 125)
    },
    200: CLEAN_DOCUMENTS[50],
    201: CLEAN_DOCUMENTS[90] + " end",
    300: f"{random_text(300, 80)}\n{PASSAGE}",
    301: f"{random_text(301, 80)} {PASSAGE}",
    400: f"{random_text(400, 80)} {ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCUMENTS | INJECTED_DOCUMENTS
    tables = {
        "documents": [
            dict(doc_id=n, text=text, n_chars=len(text)) for n, text in texts.items()
        ],
        "labels": [{"doc_id": n, "quality": 1} for n in CLEAN_DOCUMENTS if n % 4],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_only_clean_text_is_encoded(spark, corpus_dir):
    expected = CLEAN_DOCUMENTS | {
        300: INJECTED_DOCUMENTS[300],
        301: INJECTED_DOCUMENTS[301].removesuffix(PASSAGE),
    }

    encoded_df = corpus_pipeline.run(spark, corpus_dir)

    assert sorted(encoded_df.select("doc_id", "decoded_sha256").collect()) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, corpus_dir, name, is_empty
):
    rows = [
        (1, None),
        (2, ""),
        (None, CLEAN_DOCUMENTS[3]),
        *[(4, CLEAN_DOCUMENTS[4])] * 2,
        (5, random_text(-5, 50_000)),
    ]
    input_df = documents(spark, [] if is_empty else rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, input_df, corpus_dir)

    if name == corpus_pipeline.STAGES[-1][0]:
        result = result.select("doc_id")
        input_df = input_df.select("doc_id")
    elif name == "ngram_jaccard_join":
        input_df = input_df.distinct()
    assert result.dtypes == input_df.dtypes
    assert sorted(result.collect(), key=repr) == sorted(input_df.collect(), key=repr)
