import re
from collections import Counter
from datetime import date, timedelta
from ipaddress import IPv6Address

import pytest

from tableferry.errors import OptionError
from tableferry.llm import pseudonymise, queries
from tableferry.llm.feistel import FeistelPermutation
from tableferry.llm.pseudonyms import rewrite_text
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    read_documents,
)

# The key and all PII in this file are synthetic test data.
KEY = b"sixteen byte key"
VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (415) 555-0123": "phone",
    "415.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "+14155550123": "phone",
    "10.0.255.7": "ip_address",
    "2001:db8::8a2e:370:7334": "ip_address",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ip_address",
    "Renée.77@mail3.example.com": "email",
    "2000-02-29": "date",
    "12/31/1999": "date",
    "31.12.1999": "date",
    "31/12/1999": "date",
    "12-31-1999": "date",
    "31-12-1999": "date",
}


def pseudonymize_value(value, key=KEY):
    return rewrite_text(value, key)[0]


def shape(text):
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_valid_card_number(number):
    digits = [int(digit) for digit in number]
    checksum = sum(digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[::2]
    )
    return 2 <= digits[0] <= 6 and checksum % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 257, 1000])
def test_feistel_permutation_is_bijective(size):
    permutation = FeistelPermutation(KEY, "test", size)
    values = list(range(size))
    assert sorted(map(permutation.encrypt, values)) == values
    assert [
        permutation.decrypt(permutation.encrypt(value)) for value in values
    ] == values
    assert size == 1 or all(permutation.rotate(value, 1) != value for value in values)


@pytest.mark.parametrize("value, kind", VALUES.items())
def test_pseudonym_is_distinct_format_preserving_and_reversible(value, kind):
    text = f"😀 ({value}), and {'so on ' * 200}{value}."
    rewritten, spans = rewrite_text(text, KEY)
    pseudonym = pseudonymize_value(value)
    assert rewritten == text.replace(value, pseudonym) and shape(pseudonym) == shape(
        value
    )
    assert len({value, pseudonym, pseudonymize_value(value, KEY.upper())}) == 3
    assert [(x["kind"], rewritten[x["start"] : x["end"]]) for x in spans] == [
        (kind, pseudonym)
    ] * 2
    assert rewrite_text(rewritten, KEY, -1) == (text, spans)


def test_pseudonyms_have_valid_check_digits():
    assert is_valid_card_number(pseudonymize_value("4111111111111111"))
    iban = pseudonymize_value("GB82WEST12345698765432")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(
        pseudonymize_value("4111-1111-1111-1111")
    ) == pseudonymize_value("4111111111111111")
    phones = ["+1 (415) 555-0123", "415.555.0123", "+14155550123"]
    assert (
        len({extract_digits(pseudonymize_value(phone))[-10:] for phone in phones}) == 1
    )
    assert pseudonymize_value("Ann@Example.org").lower() == pseudonymize_value(
        "ann@example.org"
    )
    day = date.fromisoformat(pseudonymize_value("1999-12-31T08:00")[:10])
    original = "12/31/1999 or 31 December 1999 or December 31, 1999"
    text, spans = rewrite_text(original, KEY)
    expected = [
        f"{day:%m/%d/%Y}",
        f"{day.day} {day:%B %Y}",
        f"{day:%B} {day.day}, {day.year}",
    ]
    assert (
        text.split(" or ") == [text[x["start"] : x["end"]] for x in spans] == expected
    )


def test_ipv6_pseudonyms_are_consistent_across_notations():
    address = IPv6Address("2001:db8::8a2e:370:7334")
    notations = [address.compressed, address.exploded, address.exploded.upper()]
    (pseudonym,) = {IPv6Address(pseudonymize_value(notation)) for notation in notations}
    assert pseudonym != address
    text = "2024:12:31 2001:db8::1::2 2001:0::0 abc::def 12:30:45"
    assert rewrite_text(text, KEY) == (text, [])


@pytest.mark.parametrize("layout", ["%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y"])
def test_day_first_and_month_first_dates_change_and_round_trip(layout):
    days = [f"{date(2000, 1, 1) + timedelta(n):{layout}}" for n in range(366)]
    pseudonyms = [pseudonymize_value(day) for day in days]
    assert all(new != old for new, old in zip(pseudonyms, days))
    assert [rewrite_text(day, KEY, -1)[0] for day in pseudonyms] == days


def test_day_first_date_pseudonym_is_consistent_with_iso_format():
    assert (
        pseudonymize_value("31/12/1999")
        == f"{date.fromisoformat(pseudonymize_value('1999-12-31')):%d/%m/%Y}"
    )


def test_invalid_values_are_skipped_without_missing_valid_matches():
    text = "4111111111111112 DE00370400440532013000 666-45-6789 10.0.256.7 1.2.3.4.5 1900-02-29"
    assert rewrite_text(text, KEY) == (text, [])
    assert pseudonymize_value(
        "1234 4111 1111 1111 1111"
    ) == "1234 " + pseudonymize_value("4111 1111 1111 1111")


def test_edge_case_rows_preserve_columns_and_round_trip(spark):
    pii_docs = [
        Document(None, " ".join(VALUES)),
        Document(9, "é " * 100_000 + "10.0.255.7"),
    ]
    documents_df = create_corpus_df(spark, [*EDGE_CASE_DOCUMENTS, *pii_docs])
    result_df = pseudonymise(documents_df, KEY)
    assert (
        result_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(result_df)
    )
    span_counts = Counter(len(row.spans) for row in result_df.collect())
    assert span_counts == {0: len(EDGE_CASE_DOCUMENTS), len(VALUES): 1, 1: 1}
    restored_df = pseudonymise(result_df, KEY, reverse=True)
    assert to_multiset(restored_df.drop("spans")) == to_multiset(
        documents_df.drop("spans")
    )
    assert pseudonymise(create_corpus_df(spark, []), KEY).collect() == []
    with pytest.raises(OptionError):
        pseudonymise(documents_df, b"short")


def test_job_replaces_all_pii_and_preserves_other_text(spark, data_root):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+"
    )
    documents = read_documents(data_root / "sf0.01")
    results = sorted(queries.pii_pseudonyms(spark, data_root / "sf0.01").collect())
    for row, result in zip(documents, results, strict=True):
        values = [
            x
            for x in pii_pattern.findall(row.text)
            if not x.isdigit() or is_valid_card_number(x)
        ]
        assert result.n_pseudonyms == len(values) and not any(
            x in result.text for x in values
        )
        assert pii_pattern.sub("", result.text) == pii_pattern.sub("", row.text)
    assert sum(result.n_pseudonyms for result in results) > 20
