import hashlib
import random
import re
from collections import Counter

from tableferry.llm import attach_findings, find_secrets, mask_secrets, queries
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    read_documents,
)

# All credentials in this file are synthetic test data.
ACCESS_KEY = "AKIA" + "Q7ZP3M9XW2LT5RVB"
VENDOR_TOKEN = "ghp" + "_k8Jd2LmQ9xTz4VbN7cRw1YsE5uHa3G"
HEX = "3f9a61c07be45d28" * 2

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def brute_digest(row):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in pattern.finditer(row.text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind, *_ in BASE_RULES]
    return row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_job_matches_reference_regexes_on_edge_cases(spark, small_dir, tmp_path):
    fragments = [
        *"😀é \n\"':=",
        "ToKeN",
        "to\u212aen",
        "ſecret",
        "api_key",
        "passwd",
        "short",
        " = ",
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:15],
        HEX,
        HEX[:31],
        "token: secret: ",
        "password=",
    ]
    rng = random.Random(1)
    random_docs = [
        Document(1000 + n, "".join(rng.choices(fragments, k=25))) for n in range(200)
    ]
    trailing_secret_doc = Document(999, f"{'é ' * 100_000}secret={HEX}")
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *read_documents(small_dir),
        *random_docs,
        random_docs[0],
        trailing_secret_doc,
    ]
    documents += [Document(None, HEX), Document(1000, f" {HEX}", None, None)]
    create_corpus_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    results = queries.secret_scan(spark, tmp_path).collect()
    assert Counter(row[:5] for row in results) == Counter(map(brute_digest, documents))
    spans = {row.doc_id: row.spans for row in results}
    assert (spans[999], spans[-(2**63)]) == (
        "assign:200000:200039,hex:200007:200039",
        "",
    )


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    texts = [
        f'😀 "Token" : "{HEX}"',
        f"api_key={HEX} secret=short",
        "db://me:passwd=t9Xq-2LmZ7@host",
    ]
    base_spans = ["assign:3:45,hex:13:45", "assign:0:40,hex:8:40", "assign:8:25"]
    documents_df = create_corpus_df(spark, texts)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = sorted(queries.secret_scan(spark, tmp_path).collect())
    assert [row.spans for row in results] == [
        *base_spans[:2],
        "assign:8:25,url_password:8:25",
    ]
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in base_spans
    ]
    assert [row.base_sha256 for row in results] == digests

    assignments_df = queries.find_secrets_by_source(documents_df).where(
        "kind = 'assign'"
    )
    assert to_multiset(assignments_df.select("doc_id", "repositories")) == {
        (0, 2): 1,
        (1, 2): 1,
        (2, 1): 1,
    }
    masked_df = mask_secrets(documents_df, assignments_df, "#").where("doc_id = 0")
    assert masked_df.first().text == '😀 "Token" : "#"'


def test_owner_count_distinguishes_examples_from_leaks(spark):
    example_token = VENDOR_TOKEN.replace("k8J", "p2W")
    documents_df = create_corpus_df(
        spark,
        [
            *(
                Document(n, f"{ACCESS_KEY} {example_token}", source=f"o{n % 5}")
                for n in range(10)
            ),
            *(
                Document(n, f"é token='{HEX}' and {HEX}!", source=None)
                for n in range(10, 40)
            ),
            *[Document(40, f"use {VENDOR_TOKEN}")] * 12,
            Document(41, "password = aaaaaaaa, at db://me:your_password@host"),
            Document(42, None),
        ],
    )
    findings_df = find_secrets(documents_df, owner="source", repository="doc_id")
    assert to_multiset(
        findings_df.select("kind", "owners", "repositories", "verdict")
    ) == {
        ("access", 5, 10, "example"): 10,
        ("assign", 1, 30, "live"): 30,
        ("hex", 1, 30, "live"): 60,
        ("vendor", 1, 1, "live"): 1,
        ("assign", 1, 1, "weak"): 1,
    }
    masked_df = mask_secrets(documents_df, findings_df, "#")
    assert masked_df.columns == documents_df.columns
    assert to_multiset(masked_df.select("text", "findings")) == {
        (f"{ACCESS_KEY} {example_token}", "extra"): 10,
        ("é token='#' and #!", "extra"): 30,
        ("use #", "extra"): 12,
        ("password = #, at db://me:your_password@host", "extra"): 1,
        (None, "extra"): 1,
    }


def test_detects_additional_secret_kinds_once_and_ignores_long_words(spark):
    body = VENDOR_TOKEN[4:]
    texts_by_kind = {
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{body}\n{body}\n-----END PRIVATE KEY-----",
        "web_token": f"Bearer eyJ{body}.eyJ{body}.{body}",
        "url_password": "db://me:t9Xq-2LmZ7@host",
        "random": f"x {body} y",
        None: "Donaudampfschifffahrtsgesellschaft",
    }
    findings_df = queries.find_secrets_by_source(
        create_corpus_df(spark, texts_by_kind.values())
    )
    assert (
        sorted(findings_df.select("doc_id", "kind").collect())
        == list(enumerate(texts_by_kind))[:-1]
    )


def test_masks_nested_adjacent_and_text_boundary_findings(spark):
    expected = {
        HEX: "#",
        f"{HEX}{ACCESS_KEY}": "##",
        f"😀 token=x{HEX}x{HEX}x 中": "😀 token=# 中",
        f"{HEX} é\n{ACCESS_KEY}": "# é\n#",
        "": "",
    }
    documents_df = create_corpus_df(spark, expected)
    masked_df = mask_secrets(
        documents_df, queries.find_secrets_by_source(documents_df).where("certain"), "#"
    )
    assert sorted(masked_df.select("doc_id", "text").collect()) == list(
        enumerate(expected.values())
    )


def test_masks_every_checksum_in_large_document(spark):
    line_numbers = range(50_000)
    documents_df = create_corpus_df(
        spark, ["".join(f"{n:032x} é{n}\n" for n in line_numbers)]
    )
    masked_df = mask_secrets(
        documents_df, queries.find_secrets_by_source(documents_df), "#"
    )
    assert masked_df.first().text.splitlines() == [f"# é{n}" for n in line_numbers]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_corpus_df(spark, [])
    assert (
        attach_findings(empty_df, queries.find_secrets_by_source(empty_df)).collect()
        == []
    )
