import datetime
import ipaddress
import re

import pytest

from loanloom.llm.pseudonyms import pseudonymise
from loanloom.llm.queries import pseudonymised_documents
from loanloom.sources.tables import literal_table
from tests.llm.corpus import (
    collect_by_id,
    make_indexed_df,
    physical_plan,
    uses_python_worker,
    read_texts,
)

# The key and all PII in this file are synthetic test data.
SECRET_KEY = "made-up key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.45": "ip",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "Renée.Doe+78@mail.example.com": "email",
}


def replaced(spark, texts, key=SECRET_KEY, **options):
    result = collect_by_id(pseudonymise(make_indexed_df(spark, texts), key, **options))
    return [result[i].pseudonymised for i in range(len(texts))]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_SAMPLES, replaced(spark, list(PII_SAMPLES)), strict=True))


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(pseudonyms):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in pseudonyms.items()
    )
    assert all(
        passes_luhn(pseudonyms[original])
        for original, kind in PII_SAMPLES.items()
        if kind == "card"
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.45"])
    assert pseudonyms["Renée.Doe+78@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date = datetime.date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{date:%m/%d/%Y}",
        f"{date:%d.%m.%Y}",
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + re.sub(
        r"\D", "", pseudonyms["202-555-0143"]
    )


def test_pseudonyms_in_long_text_match_standalone_pseudonyms(spark, pseudonyms):
    def build_long_text(values):
        return ("\U0001f600 " + "filler " * 500 + ", then (".join(values) + ").\n") * 60

    row = pseudonymise(
        make_indexed_df(spark, [build_long_text(PII_SAMPLES)]), SECRET_KEY
    ).first()
    assert (
        row.pseudonymised == build_long_text(pseudonyms.values())
        and row.replaced == list(PII_SAMPLES.values()) * 60
    )


def test_mapping_is_a_keyed_permutation(spark, pseudonyms):
    values = [*PII_SAMPLES, *(f"10.0.{i}.{j}" for i in range(10) for j in range(10))]
    values += [f"{area:03d}-01-0001" for area in (1, 665, 667, 899)] + [
        "1900-01-01",
        "2079-06-06",
        "1999-12-31T23:59",
    ]
    pseudonymised = replaced(spark, values)
    assert (
        len(set(pseudonymised)) == len(values)
        and replaced(spark, pseudonymised, inverse=True) == values
    )
    assert not set(replaced(spark, list(PII_SAMPLES), "another key")) & set(
        pseudonyms.values()
    )


def test_invalid_values_and_non_pii_numbers_are_unchanged(spark):
    non_pii = [
        "2021-02-30",
        "13/01/2020",
        "0001-01-01",
        "256.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "666-12-3456",
    ]
    non_pii += [
        "1700000000000",
        "4111111111111112",
        "3.4111111111111111",
        "a4111111111111111f",
    ]
    non_pii += ["version 2.0.", "me@home"]
    rows = pseudonymise(make_indexed_df(spark, non_pii), SECRET_KEY).collect()
    assert [
        row.text for row in rows if row.pseudonymised != row.text or row.replaced
    ] == []


def test_replaces_only_selected_pii_kinds(spark, pseudonyms):
    assert replaced(spark, ["192.0.2.45 1984-02-29"], kinds=["date"]) == [
        f"192.0.2.45 {pseudonyms['1984-02-29']}"
    ]
    with pytest.raises(ValueError):
        replaced(spark, [""], kinds=["name"])


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, pseudonyms):
    rows = [(None, 1, 1), ("", None, 1), ("192.0.2.45", 2, 1), ("192.0.2.45", 2, 1)]
    docs = literal_table(spark, rows, "text string, values int, replaced int")
    expected = [
        (None, 1, None, []),
        ("", None, "", []),
        *[("192.0.2.45", 2, pseudonyms["192.0.2.45"], ["ip"])] * 2,
    ]
    assert list(map(tuple, pseudonymise(docs, SECRET_KEY).collect())) == expected
    assert pseudonymise(docs.limit(0), SECRET_KEY).collect() == []


def test_replaces_pii_in_sample_data_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    pseudonymised_df = pseudonymised_documents(spark, data_dir)
    assert not uses_python_worker(pseudonymised_df) and "Exchange" not in physical_plan(
        pseudonymised_df
    )
    result = collect_by_id(pseudonymised_df)
    for doc_id, text in read_texts(data_dir).items():
        row, matches = result[doc_id], pii_pattern.findall(text)
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert all(number in row.text for number in matches if number not in pii_values)
        assert row.n_pii == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(text)
