"""Tests that surrogates preserve entity type, format, uniqueness and coreference. All PII here is synthetic."""

import re
import unicodedata
from itertools import product

import pytest

from lanecast.llm.entities import GIVEN_NAMES
from lanecast.llm.surrogates import (
    SECRET_CONF_KEY,
    assign_surrogates,
    replace_personal_data,
    surrogate_texts,
)
from lanecast.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    documents,
    prose,
    write_corpus,
)

PII_MENTIONS = {
    "jérôme.34@mail7.example.com": "email",
    "+1 (017) 555-7713": "phone",
    "017.555.7713": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "9807915762804491": "card",
    "078-05-1120": "social_security",
    "203.0.113.25": "ip_address",
}
TEXTS = {
    1: "<" + "> and <".join(PII_MENTIONS) + ">.",
    2: f"{prose(0, 200_000)} JÉRÔME.34@MAIL7.EXAMPLE.COM###",
    3: "Dr. Anna Meyer met John Meyerhof. Later Meyer thanked John, not Johnson.",
    4: "Анна Петрова и Иван Соколов",
    5: "Version 2.0 of 1.2.3.4.5, in 2018 for 1,250.00 at 999.1.1.1 with id ab4111111111111111 @home",
    None: "203.0.113.25",
    **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
}


def shape(text):
    return [unicodedata.category(char) if char.isalnum() else char for char in text]


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(number.replace(" ", ""))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def results(spark):
    replaced_df = replace_personal_data(
        documents(spark, [*TEXTS.items(), (1, TEXTS[1])]), "test key"
    )
    assert_jvm_only_plan(replaced_df)
    rows = replaced_df.collect()
    assert len(rows) == len(TEXTS) + 1
    return {row.doc_id: row for row in rows}


@pytest.fixture(scope="module")
def surrogates(results):
    return dict(zip(PII_MENTIONS, re.findall("<(.*?)>", results[1].text), strict=True))


def test_replaces_every_mention_preserving_type_and_format(results, surrogates):
    assert results[1].replacements == [
        (kind, surrogates[mention]) for mention, kind in PII_MENTIONS.items()
    ]
    assert shape(results[1].text) == shape(TEXTS[1])
    assert not set(surrogates) & set(surrogates.values())
    assert surrogates["+44 20 7946 0958"].startswith("+44 ")
    assert surrogates["jérôme.34@mail7.example.com"].endswith(".com")
    assert max(map(int, surrogates["203.0.113.25"].split("."))) <= 255
    for card in ("4111111111111111", "9807915762804491"):
        assert (surrogates[card][0], luhn_checksum(surrogates[card])) == (
            card[0],
            luhn_checksum(card),
        )


def test_entity_variants_get_consistent_surrogates_within_and_across_documents(
    results, surrogates
):
    assert (
        surrogates["4111 1111 1111 1111"].replace(" ", "")
        == surrogates["4111111111111111"]
    )
    assert re.sub(r"\D", "", surrogates["+1 (017) 555-7713"]) == "1" + surrogates[
        "017.555.7713"
    ].replace(".", "")
    assert (
        results[2].text
        == f"{prose(0, 200_000)} {surrogates['jérôme.34@mail7.example.com'].upper()}###"
    )
    assert results[None].text == surrogates["203.0.113.25"]


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    pattern = (
        r"Dr\. (\w+) (\w{5}) met (\w+) (\w{8})\. Later \2 thanked \3, not Johnson\."
    )
    female_name, surname, male_name, _ = re.fullmatch(pattern, results[3].text).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Anna"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
    assert surname != "Meyer" and surname.istitle()
    pattern = r"(\w+) (?!Петр)[А-Я][а-я]{3}ова и (\w+) (?!Сокол)[А-Я][а-я]{4}ов"
    female_name, male_name = re.fullmatch(pattern, results[4].text).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"].split()
        and male_name in GIVEN_NAMES["Cyrillic", "male"].split()
    )


def test_texts_without_pii_are_unchanged(results):
    for doc_id in (5, *range(10, 10 + len(EDGE_CASE_TEXTS))):
        assert results[doc_id][1:] == (TEXTS[doc_id], 0, [])


def test_surrogates_remain_unique_when_same_format_candidates_are_exhausted(spark):
    names = ["".join(letters) for letters in product("BCDFGHKLMNPRSTVZ", "aeio")]
    records = [{"kind": "surname", "value": name} for name in names]
    mentions_df = create_small_dataframe(
        spark, records * 2, "kind string, value string"
    )
    surrogate_names = [
        row.surrogate for row in assign_surrogates(mentions_df, "test key").collect()
    ]
    assert len(surrogate_names) == len(set(surrogate_names) - set(names)) == len(names)
    assert {len(name) for name in surrogate_names} == {2, 3}


@pytest.mark.parametrize(
    ("key", "is_same"), [("test key", True), ("another key", False)]
)
def test_secret_key_determines_surrogate(
    spark, with_settings, tmp_path, surrogates, key, is_same
):
    spark.conf.set(SECRET_CONF_KEY, "")
    with_settings({SECRET_CONF_KEY: key})
    replaced_row = surrogate_texts(
        spark, write_corpus(tmp_path, documents=[(1, "078-05-1120")])
    ).first()
    assert (replaced_row.text == surrogates["078-05-1120"]) == is_same


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "test key").collect() == []
