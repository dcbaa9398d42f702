from collections import Counter

import pytest

import corpus_pipeline
from tableferry.llm import queries
from tableferry.llm.tasks import settle
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    read_documents,
    split_words,
)


@pytest.fixture(scope="module")
def classifier(spark, small_dir):
    return queries.labelled_classifier(spark, small_dir)


@pytest.fixture(autouse=True)
def train_once(monkeypatch, classifier):
    monkeypatch.setattr(queries, "labelled_classifier", lambda *_: classifier)


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    base_docs = read_documents(small_dir)
    high_quality = (
        queries.read_table(spark, small_dir, "labels").where("quality = 1").collect()
    )
    english_texts = [
        base_docs[row.doc_id].text
        for row in sorted(high_quality)
        if base_docs[row.doc_id].lang == "en"
    ]
    clean_text, other_text = (
        " ".join(text[:300] for text in english_texts[n : n + 8]) for n in (0, 8)
    )
    # The low-quality text and the credential are synthetic test data.
    injected_docs = [
        Document(1000, clean_text),
        Document(1001, clean_text.upper(), source="books"),
        Document(1002, f"{clean_text} and the"),
        Document(1003, other_text.replace(" ", "### ")),
        Document(1004, f"{other_text} api_key = q8Zr2LmX9vTb", n_chars=-1),
    ]
    corpus_df = create_corpus_df(spark, [*base_docs, *injected_docs])
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(settle(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", materialize_and_capture)
    packed = corpus_pipeline.run(spark, tmp_path).collect()

    assert all(df.dtypes == corpus_df.dtypes for df in stage_outputs[:-1])
    high_quality, deduplicated, masked, mixed = (
        sorted(df.collect()) for df in stage_outputs[:-1]
    )
    assert [row.doc_id for row in high_quality[-4:]] == [1000, 1001, 1002, 1004]
    assert [row.doc_id for row in deduplicated[-2:]] == [1000, 1004]
    assert len(masked) == len(deduplicated) > 0.7 * len(base_docs)
    text = f"{other_text} api_key = [SECRET]"
    assert (masked[-2], masked[-1].text, masked[-1].n_chars) == (
        deduplicated[-2],
        text,
        len(text),
    )
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    ]
    assert set(mixed) <= set(masked) and 1.45 < word_counts[1] / word_counts[0] <= 1.5
    assert Counter(x.doc_id for x in packed if x.piece == 0) == Counter(
        x.doc_id for x in mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    corpus_df = create_corpus_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = stage(spark, corpus_df, small_dir)
    input_ids = Counter(row.doc_id for row in EDGE_CASE_DOCUMENTS)
    output_ids = Counter(row.doc_id for row in result_df.collect())
    if name == "sequence_packing":
        assert (
            Counter(row.doc_id for row in result_df.where("piece = 0").collect())
            == input_ids
        )
    else:
        assert (
            result_df.dtypes == corpus_df.dtypes and output_ids <= input_ids + input_ids
        )
    if name == "quality_classifier":
        assert not {None, 1, 2, 3} & set(output_ids)
    if name == "jaccard_join":
        assert output_ids == Counter(set(input_ids) - {None, 10})
    if name == "secret_scan":
        assert output_ids == input_ids
    assert stage(spark, create_corpus_df(spark, []), small_dir).collect() == []
