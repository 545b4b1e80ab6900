"""All numbers, dates and addresses in this module are synthetic test data."""

from __future__ import annotations

import ipaddress
import re
from datetime import date

from pyspark.sql import functions as F

from curbside.llm.pseudonyms import (
    DEMO_KEY,
    feistel,
    pseudonymize,
    pseudonymized_documents,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    rows,
    uses_python_udf,
    stored,
    add_conflicting_columns,
)

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.45": "ip",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "31.12.2099": "date",
    "Jo.Doe_81@mail.example.com": "email",
}
INVALID_PII = [
    "4111111111111112",
    "x4111111111111111",
    "41111111111111111111111",
    "666-12-3456 123-00-4567",
    "192.0.2.256 1.2.3.4.5 192.00.2.1",
    "2021-02-29 13/13/2020 1899-12-31",
    "version 3.14, 1000000 and a@b",
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def test_feistel_network_is_reversible_permutation(spark):
    radices, key = F.lit([7, 10, 26]), F.lit("k")
    plaintext = spark.range(7 * 10 * 26).selectExpr(
        "array(id % 7, id DIV 7 % 10, id DIV 70) AS plain"
    )
    encrypted = plaintext.withColumn("hidden", feistel(F.col("plain"), radices, key))
    actual = collect_sorted_rows(
        encrypted.withColumn(
            "back", feistel(F.col("hidden"), radices, key, reverse=True)
        )
    )
    assert (
        sorted(row[1] for row in actual)
        == [row[0] for row in actual]
        == [row[2] for row in actual]
    )
    assert sum(row[0] == row[1] for row in actual) < 8


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    docs = make_documents(spark, [f"é {value}, or ({value})." for value in VALID_PII])
    result = sorted(pseudonymize(docs, "k").collect())
    pseudonyms = {}
    for (value, kind), row in zip(VALID_PII.items(), result):
        pseudonyms[value] = row.text[2 : 2 + len(value)]
        assert row.text == f"é {pseudonyms[value]}, or ({pseudonyms[value]})."
        assert row.n_pii == row[f"n_{kind}"] == 2
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert kind != "card" or passes_luhn(pseudonyms[value])
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert (
        f"{date.fromisoformat(pseudonyms['2020-02-29']):%m/%d/%Y}"
        == pseudonyms["02/29/2020"]
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.45"])
    restored = pseudonymize(pseudonymize(docs, "k"), "k", reverse=True)
    assert collect_sorted_rows(restored, "doc_id", "text") == collect_sorted_rows(docs)
    assert not set(result) & set(pseudonymize(docs, "another key").collect())


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    docs = rows(
        spark,
        [(None, text) for text in [*INVALID_PII, *EDGE_CASE_TEXTS, "a." * 200_000]] * 2,
    )
    result = pseudonymize(add_conflicting_columns(docs, "found", "n_pii"), "k")
    assert collect_sorted_rows(
        result, "doc_id", "text", "found"
    ) == collect_sorted_rows(add_conflicting_columns(docs, "found"))
    assert result.filter("n_pii > 0").isEmpty()
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)
    assert pseudonymize(make_documents(spark, []), "k").isEmpty()


def test_detects_pii_at_end_of_long_text(spark):
    docs = make_documents(spark, ["word " * 500_000 + "at 2001-02-03T04:05"])
    (row,) = pseudonymize(docs, "k").collect()
    assert (
        row.n_date == 1 and row.text.endswith("T04:05") and "2001-02-03" not in row.text
    )


def test_sample_corpus_pii_is_replaced_reversibly(spark, medium_dir):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\S+@\S+"
    )
    texts = stored(medium_dir)
    result = pseudonymized_documents(spark, medium_dir)
    for doc_id, text, count in collect_sorted_rows(result, "doc_id", "text", "n_pii"):
        candidates = pii_pattern.findall(texts[doc_id])
        pii_values = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        assert all(value in text for value in {*candidates} - {*pii_values})
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
    assert (
        dict(
            collect_sorted_rows(
                pseudonymize(result, DEMO_KEY, reverse=True), "doc_id", "text"
            )
        )
        == texts
    )
