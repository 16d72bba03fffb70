"""Tests for format-preserving pseudonymization. All keys, addresses, numbers and dates are synthetic."""

import re

import pytest

from erario.llm import queries
from erario.llm.kernels.feistel import FormatPreservingCipher, Permutation
from erario.llm.kernels.personal_data import PiiReplacer
from erario.llm.pseudonyms import pseudonymize, depseudonymize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)

SECRET_KEY = b"a made-up key for the tests"
VALID_PII = {
    "email": ["Ana.Paz+1@mail.example.com", "x@example.org", "José.Weiß@example.org"],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "BE68 5390 0754 7034 EUR",
    ],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ip_address": ["192.0.2.17", "8.88.188.255"],
    "social_security": ["078-05-1120"],
    "date": [
        "2020-02-29",
        "31.12.1999",
        "03/04/2020",
        "12/25/2020",
        "2021-05-06T07:08:09Z",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+44 20 7946 0958",
        "+351 212 345 678",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "000-12-3456",
]
INVALID_PII += [
    "2021-02-29",
    "1850-01-01",
    "version 2.0",
    "a4111111111111111",
    "0.4111111111111111",
    "user@host",
    "12345",
]


def rewritten(text, key=SECRET_KEY, direction=1):
    content, counts = PiiReplacer(
        FormatPreservingCipher(key, direction), day_first=True
    ).rewrite(text.encode())
    return content.decode(), counts


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-zß-ÿ]", "a", re.sub("[A-Z]", "A", text)))


def is_valid_card_number(number):
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return number[0] in "23456" and sum(map(int, number[::-2] + doubled)) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 10, 156, 1_000])
def test_feistel_network_is_invertible_for_any_domain_size(size):
    permutation = Permutation(SECRET_KEY, "test", size)
    ciphertexts = [permutation.encrypt(number) for number in range(size)]
    assert (
        sorted(ciphertexts)
        == [permutation.decrypt(ciphertext) for ciphertext in ciphertexts]
        == list(range(size))
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALID_PII.items() for value in values],
)
def test_pseudonym_is_valid_reversible_and_preserves_format(kind, value):
    text = f"año\nsee ({value})."
    pseudonym, counts = rewritten(text)
    assert counts == {kind: 1} and pseudonym != text and shape(pseudonym) == shape(text)
    assert rewritten(pseudonym, direction=-1) == (text, counts)
    assert rewritten(text, SECRET_KEY[::-1])[0] != pseudonym


@pytest.mark.parametrize("text", INVALID_PII)
def test_invalid_values_are_unchanged(text):
    assert rewritten(text) == (text, {})


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.findall("[0-9]+", rewritten(text)[0])

    assert (
        "".join(get_pseudonym_digits("4111 1111 1111 1111"))
        == get_pseudonym_digits("4111111111111111")[0]
    )
    assert (
        get_pseudonym_digits("2020-04-03")
        == get_pseudonym_digits("03.04.2020")[::-1]
        == get_pseudonym_digits("03/04/2020")[::-1]
    )
    assert get_pseudonym_digits("+1 (202) 555-0143") == [
        "1",
        *get_pseudonym_digits("202.555.0143"),
    ]
    assert rewritten("ANA@Example.org")[0].lower() == rewritten("ana@example.org")[0]


def test_query_replaces_all_pii_and_is_reversible(spark, corpus_dir, monkeypatch):
    monkeypatch.setenv(queries.KEY_ENV_VAR, SECRET_KEY.decode())
    originals = stored(corpus_dir, "documents", "doc_id", "text")
    result = queries.pseudonymized_texts(spark, corpus_dir)
    pii_pattern = re.compile(
        r"[\w.]+@\w+\.[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for doc_id, text, n_replaced, *_ in collect_rows(result):
        values = [
            value
            for value in pii_pattern.findall(originals[doc_id])
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert n_replaced == len(values) and not any(value in text for value in values)
        assert pii_pattern.sub("", text) == pii_pattern.sub("", originals[doc_id])
    assert_same_rows(
        depseudonymize(result, SECRET_KEY).select("doc_id", "text"), originals.items()
    )


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark):
    long_text = f"{generate_text(100_000, 1)} {'7' * 50_000} 192.0.2.17"
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2])
    )
    result = pseudonymize(
        docs_df.selectExpr("*", "'replaced' AS n_replaced"), SECRET_KEY
    )
    pseudonymized_text = long_text.replace("192.0.2.17", rewritten("192.0.2.17")[0])
    expected = [(n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, pseudonymized_text, 1)
    ] * 2
    assert_same_rows(result.select("doc_id", "text", "n_replaced"), expected)
    assert are_conflicting_columns_preserved(result)
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs_df, b"short")
