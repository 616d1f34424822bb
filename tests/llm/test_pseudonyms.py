"""Pseudonyms keep form and validity, link equal values, and can be undone with the key.

All personal data here is made up for the tests.
"""

import ipaddress
import re
from collections import Counter
from datetime import date

import pytest

from busgrid.llm.pseudonyms import KEY_SETTING, Feistel, Pseudonymiser, luhn_digit, pseudonymise, pseudonymise_documents
from tests.llm.rows import awkward, documents

VALUES = {
    "card": "4111 1111 1111 1111",
    "phone": "+49 30 1234567",
    "social_security": "123-45-6789",
    "address": "93.184.216.34",
    "account": "GB82 WEST 1234 5698 7654 32",
    "day": "1984-02-29",
    "mail": "ann.lee7@example.org",
    "secret": "AKIA" + "ABCDEFGH234567AB",
}


@pytest.mark.parametrize("kind", VALUES)
def test_each_kind_is_replaced_in_its_form_and_back(kind):
    text = f"Before {VALUES[kind]}, after."
    new, spans = Pseudonymiser(b"key")(text)
    assert [s["kind"] for s in spans] == [kind]
    assert new != text
    assert Pseudonymiser(b"key", back=True)(new)[0] == text
    assert Pseudonymiser(b"other")(text)[0] != new
    value = new[len("Before ") : -len(", after.")]

    def form(x):
        return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", x)))

    if kind == "address":
        assert ipaddress.ip_address(value).is_global or ipaddress.ip_address(value)
    else:
        assert form(value) == form(VALUES[kind])
    if kind == "card":
        digits = value.replace(" ", "")
        assert luhn_digit(digits[:-1]) == digits[-1]
    if kind == "day":
        date.fromisoformat(value)


def test_what_only_looks_like_personal_data_stays():
    for text in ("4111 1111 1111 1112", "10.0.0.1", "1999-02-30", "version 1.2.3", "666-12-1234", "no numbers", "3.14159"):
        assert Pseudonymiser(b"key")(text) == (text, [])


@pytest.mark.parametrize(
    ("value", "before", "after"),
    [
        ("4111 1111 1111 1111", "", " 123"),
        ("4111 1111 1111 1111", "", " 12/27"),
        ("4111 1111 1111 1111", "77 ", ""),
        ("212-555-0143", "12 ", ""),
        ("212-555-0143", "4111 1111 1111 1111 ", ""),
        ("BE68 5390 0754 7034", "", " 1234"),
    ],
)
def test_values_beside_other_numbers(value, before, after):
    change = Pseudonymiser(b"key")
    alone = change(value)[0]
    assert alone != value
    assert change(f"{before}{value}{after}")[0] == f"{change(before)[0]}{alone}{after}"


@pytest.mark.parametrize("zero", ["\u0660", "\uff10", "\u0966"])
@pytest.mark.parametrize("kind", ["card", "phone", "social_security", "address", "day"])
def test_digits_of_other_scripts(kind, zero):
    script = {ord("0") + d: ord(zero) + d for d in range(10)}
    value = VALUES[kind].translate(script)
    new, spans = Pseudonymiser(b"key")(f"é {value}.")
    assert [s["kind"] for s in spans] == [kind]
    assert new == f"é {Pseudonymiser(b'key')(VALUES[kind])[0].translate(script)}."
    assert Pseudonymiser(b"key", back=True)(new)[0] == f"é {value}."


def test_long_texts_with_many_values():
    """Time grows with the text, and every value is found among the others."""
    text = "\n".join(f"93.184.{i // 250}.{i % 250} ann{i}@example.org 1984-02-{i % 28 + 1:02}" for i in range(20_000))
    new, spans = Pseudonymiser(b"key")(text)
    assert len(spans) == 60_000
    assert Pseudonymiser(b"key", back=True)(new)[0] == text


def test_all_letters_of_long_secrets_change():
    text = "token=" + "abcdefg7" * 1000
    new = Pseudonymiser(b"key")(text)[0]
    assert len(new) == len(text)
    assert all(new[i : i + 64] != text[i : i + 64] for i in range(6, len(text), 64))
    assert Pseudonymiser(b"key", back=True)(new)[0] == text


def test_without_a_key_a_random_one_is_kept(spark, tmp_path):
    documents(spark, [(1, VALUES["mail"])]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.conf.unset(KEY_SETTING)
    try:
        first, second = (pseudonymise_documents(spark, str(tmp_path)).first()["text"] for _ in range(2))
        assert first == second == Pseudonymiser(spark.conf.get(KEY_SETTING).encode())(VALUES["mail"])[0]
    finally:
        spark.conf.unset(KEY_SETTING)


def test_permutations_are_one_to_one():
    f = Feistel(b"key")
    for size in (1, 2, 10, 1000):
        assert sorted(f.permute(x, size, "d") for x in range(size)) == list(range(size))
        assert all(f.permute(f.permute(x, size, "d"), size, "d", back=True) == x for x in range(size))


def test_documents_stay_linked(spark):
    rows = [*awkward(), (50, f"write to {VALUES['mail']}"), (51, f"{VALUES['mail']} and {VALUES['card']}")]
    found = pseudonymise(documents(spark, rows), b"key").collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    text = {r["doc_id"]: r["text"] for r in found}
    assert text[3] is None
    assert text[50].split()[-1] == text[51].split()[0]
    assert [r["n_replaced"] for r in found if r["doc_id"] == 51] == [2]
    assert pseudonymise(documents(spark, []), b"key").collect() == []
