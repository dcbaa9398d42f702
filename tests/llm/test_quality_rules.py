import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tableferry.llm import Rule, judge_by_rules, queries
from tableferry.llm.quality_rules import fit_label_model, compute_text_metrics
from tests.helpers import to_multiset, create_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    generate_text,
    read_documents,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_measures(row):
    text = row.text or ""
    words = split_words(row.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(words) < max(
        50, 2 * n_repeat_words
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        row.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_brute_force_on_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c x a b\nc",
        "a\n\n \n \na\na \na\r\na",
        "<#*$%&|>😀",
        generate_text(1, 400, 9),
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *(Document(20 + n, text) for n, text in enumerate(texts)),
    ]
    scored_df = judge_by_rules(create_corpus_df(spark, documents))
    assert to_multiset(scored_df.select("doc_id", *METRIC_COLUMNS)) == Counter(
        map(brute_measures, documents)
    )
    assert scored_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_label_model_recovers_accuracies_unsupervised_and_beats_all_must_pass_baseline(
    spark,
):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]

    def sample_vote(label, accuracy):
        return 0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label

    labels = [1 if rng.random() < 0.7 else -1 for _ in range(10_000)]
    rows = [
        (label, [sample_vote(label, accuracy) for accuracy in accuracies])
        for label in labels
    ]
    votes_df = create_df(spark, "truth INT, votes ARRAY<INT>", rows)
    rules = [Rule(f"rule {n}", f"votes[{n}] < 0", f"votes[{n}] > 0") for n in range(5)]
    model = fit_label_model(votes_df, rules)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    n_errors = votes_df.where((model.quality() >= 0.5) != (votes_df.truth > 0)).count()
    assert 5 * n_errors < sum((min(votes) >= 0) != (label > 0) for label, votes in rows)


def test_single_failed_rule_does_not_reject_document(spark, small_dir):
    documents = read_documents(small_dir)
    text = "\n".join(
        [f"The ferry of the {a}{b} line is late." for a in "pqr" for b in "aeiou"]
    )
    text = re.sub(
        r"\b(ferry|line|late)\b",
        lambda match: match[0] + "x" * (match.start() % 7),
        text,
    )
    scored_df = judge_by_rules(
        create_corpus_df(spark, [*documents, Document(-1, text + "\nYes." * 9)])
    )
    result = scored_df.where("doc_id = -1").first()
    assert result.n_dup_lines > 0.3 * result.n_lines and result.quality > 0.9


def test_empty_input_returns_no_rows_and_metrics_use_no_python_udf_or_shuffle(
    spark, small_dir
):
    assert judge_by_rules(create_corpus_df(spark, [])).collect() == []
    plan = get_physical_plan(
        compute_text_metrics(queries.read_table(spark, small_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_job_predictions_match_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    results_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, data_dir).collect()
    }
    expected = [brute_measures(row) for row in read_documents(data_dir)]
    assert [results_by_id[doc_id][:7] for doc_id in sorted(results_by_id)] == expected
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labeled_results = [(results_by_id[row["doc_id"]], row["quality"]) for row in labels]
    correct = [
        result.kept == quality
        for result, quality in labeled_results
        if not result.base_failed
    ]
    assert sum(correct) / len(correct) > 0.99
