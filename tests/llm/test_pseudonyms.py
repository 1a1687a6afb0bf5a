"""Test that pseudonyms are format-preserving, consistent and reversible with the key. All PII here is fake."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from outlay.llm.feistel import FeistelCipher
from outlay.llm.pseudonyms import (
    iban_remainder,
    luhn_remainder,
    pseudonymize,
    depseudonymize,
    rewrite,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    with_conflicting_columns,
)

KEY = b"a key made up for the tests"
FORWARDS = FeistelCipher(KEY)
BACKWARDS = FeistelCipher(KEY, inverse=True)
VALUES = [
    ("email", "Ann.Lee+7@mail3.example.com", lambda value: value.endswith(".com")),
    ("iban", "GB82 WEST 1234 5698 7654 32", lambda value: iban_remainder(value) == 1),
    ("iban", "BE68 5390 0754 7034", lambda value: iban_remainder(value) == 1),
    ("iban", "DE89370400440532013000", lambda value: iban_remainder(value) == 1),
    (
        "card",
        "4111 1111 1111 1111",
        lambda value: luhn_remainder(value) == 0 and value[0] == "4",
    ),
    ("card", "378282246310005", lambda value: luhn_remainder(value) == 0),
    ("card", "4111111111111112", lambda value: luhn_remainder(value) == 1),
    ("ssn", "123-45-6789", lambda value: "001" <= value[:3] < "900"),
    ("date", "2016-02-29", date.fromisoformat),
    ("date", "03.07.2015", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("date", "12/25/1999", lambda value: datetime.strptime(value, "%m/%d/%Y").day > 12),
    ("date", "3/7/1985", lambda value: datetime.strptime(value, "%d/%m/%Y")),
    ("date", "3/25/1985", lambda value: datetime.strptime(value, "%m/%d/%Y").day > 12),
    ("date", "1985/3/25", lambda value: datetime.strptime(value, "%Y/%m/%d")),
    ("date", "3 March 1985", lambda value: datetime.strptime(value, "%d %B %Y")),
    ("date", "29-FEB-2016", lambda value: datetime.strptime(value, "%d-%b-%Y")),
    ("date", "November 30, 2001", lambda value: datetime.strptime(value, "%B %d, %Y")),
    ("date", "Sept. 2nd, 1970", lambda value: re.search("1st|2nd|3rd|[4-9]th", value)),
    ("ipv4", "192.0.2.44", IPv4Address),
    ("phone", "+1 (017) 555-7713", lambda value: value.startswith("+1 (")),
    ("phone", "+44 20 7946 0000", lambda value: value.startswith("+44 ")),
]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def pseudonym(value):
    return rewrite(value, FORWARDS)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_permutation_without_fixed_points(size):
    ciphertexts = [FORWARDS.derange(value, size, "test") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        BACKWARDS.derange(ciphertext, size, "test") for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(("kind", "value", "is_valid"), VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value, is_valid):
    for _ in range(25):
        text, spans = rewrite(f"é😀 ({value}), it said.", FORWARDS)
        assert spans == [(kind, 4, 4 + len(value))]
        assert rewrite(text, BACKWARDS)[0] == f"é😀 ({value}), it said."
        replacement = text[4 : 4 + len(value)]
        assert (
            replacement != value
            and shape(replacement) == shape(value)
            and is_valid(replacement)
        )
        value = replacement


@pytest.mark.parametrize(
    "text",
    [
        "2015-02-29 31/31/2016 999.1.1.1 1.2.3.4.5 01.2.3.4 000-12-3456 GB00WEST12345698765432",
        "version 2.0, 3.1415926535897932, 1234567890123, x4111111111111111, a@b, 12:30",
        "30 February 2016, June 31, 1990, 3th May 1985, March 1985, 3 Junk 1985, build 10.1.2.2016",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite(text, FORWARDS) == (text, [])


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("03.07.2015").split(".")[::-1] == pseudonym("2015-07-03").split(
        "-"
    )
    parsed_date = datetime.strptime(pseudonym("03 Jul 2015"), "%d %b %Y")
    assert f"{parsed_date:%Y-%m-%d}" == pseudonym("2015-07-03")
    assert pseudonym("ANN@EXAMPLE.COM").lower() == pseudonym("ann@example.com")
    assert pseudonym("+1 202-555-0143")[3:] == pseudonym("202-555-0143")
    assert rewrite("2015-07-03", FeistelCipher(KEY[::-1]))[0] != pseudonym("2015-07-03")


@pytest.mark.parametrize("layout", ["{0.month}/{0.day}/{0.year}", "{0.day} {0:%B %Y}"])
def test_dates_in_same_year_get_unique_pseudonyms(layout):
    dates = [
        layout.format(date(2016, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    pseudonyms = list(map(pseudonym, dates))
    assert len(set(pseudonyms)) == 366 and all(map(str.__ne__, dates, pseudonyms))
    assert [rewrite(replacement, BACKWARDS)[0] for replacement in pseudonyms] == dates


def test_card_number_after_month_and_day_is_not_parsed_as_year():
    assert rewrite("paid May 5 4111 1111 1111 1111", FORWARDS)[1] == [("card", 11, 30)]


def test_adjacent_values_are_pseudonymized_and_restored():
    rng = random.Random(11)
    for _ in range(300):
        values = [value for _, value, _ in rng.choices(VALUES, k=4)]
        text, spans = rewrite(" ".join(values), FORWARDS)
        assert [text[start:end] for _, start, end in spans] == list(
            map(pseudonym, values)
        )
        assert rewrite(text, BACKWARDS)[0] == " ".join(values)


def test_dataframe_pseudonymization_preserves_columns_and_round_trips(spark):
    long_text = f"{random_text(random.Random(12), 50_000)} {'x' * 200_000} {'1' * 200_000} 192.0.2.44"
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, long_text]) + [(None, "at 192.0.2.44")] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    pseudonymized_df = pseudonymize(docs_df, KEY)
    assert pseudonymized_df.columns == docs_df.columns
    replacement = pseudonym("192.0.2.44")
    assert pseudonymized_df.select("doc_id", "text").collect() == [
        (doc_id, text and text.replace("192.0.2.44", replacement))
        for doc_id, text in rows
    ]
    assert (
        depseudonymize(pseudonymized_df, KEY).select("doc_id", "text").collect() == rows
    )
    assert (
        pseudonymize(docs_df, KEY, kinds=["card"]).select("doc_id", "text").collect()
        == rows
    )


def test_cipher_rejects_short_key_and_omits_key_from_repr():
    with pytest.raises(ValueError, match="at least"):
        FeistelCipher(b"short")
    assert "made up" not in repr(FORWARDS)
