"""Tests that surrogates preserve type, format and entity identity. All PII here is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
import regex

from rostermill.llm import jobs, surrogates
from rostermill.llm.names import GIVEN_NAMES
from rostermill.llm.pii import replace_personal_data
from rostermill.llm.surrogates import build_given_name_mapping, build_surrogate_table
from tests.llm.corpus import make_df, make_documents_df, read_table_rows
from tests.support import assert_same_rows, assert_scalable

PII_TEXTS = {
    "email": "Write to <Jo.Doe7@mail.example.com>, or JO.DOE7@MAIL.EXAMPLE.COM.",
    "email again": "jo.doe7@mail.example.com",
    "cyrillic email": "иван@пример.рф",
    "phones": "+1 (415) 555-0142 | 415.555.0142 | +14155550142 | +44 20 7946 0958",
    "cards": "4111 1111 1111 1111 | 4111111111111111 | 3782-822463-10005",
    "numbers": "ssn 078-05-1120 from 192.0.2.17.",
    "people": "Dear Anna Voltner, Mr. Voltner and Dr. Peter J. O'Brack met Anna; VOLTNER signed.",
    "russian": "Ольга Зубрецова и Игорь Зубрецов",
    "greek": "Νίκος Ζαρπάκης",
    "introduced": "My name is Zorblat Quennick. Ask for Zorblat.",
    "accounts": "DE89 3704 0044 0532 0130 00 | DE89370400440532013000 | GB82WEST12345698765432",
    "devices": "2001:db8:85a3::8a2e:370:7334 | fe80:0:0:0:1:2b:3:4 | mac:00:1A:2B:3C:4D:5E",
    "street": "She lives at 221 Old Brackwater Road.",
    "national phones": "Tel.: 020 7946 0958 | phone 1-415-555-0142",
    "births": "DOB: 1984-03-25 | born on 03/25/1984 | born 25/03/1984 | geboren am 25.03.1984",
    "impossible birth": "born 1984-13-45",
    "long": "word " * 200_000 + "192.0.2.17",
}
PII_FREE_TEXTS = [
    None,
    "",
    "Version 2.0 of 2024-01-15 costs 1,299.50; see 1.2.3.4.5 or 999.1.1.1 @ noon.",
    "The Apache License. Anna went home. Pi is 3.1415926535897932.",
    "Ask Herr Prof.",
    "At 12:30:45 call face::add on Wall Street, room DE12, hotel 1234567; stubborn 2024-01-15.",
    "key 00:1a:2b:3c:4d:5e:6f:70 of 30 1234567",
    "digest 04db1234567890123456ab85687d33",
]


def shape(text):
    return regex.sub(
        r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", re.sub(r"\d", "9", text))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def pseudonymize_texts(spark, key):
    docs_df = make_df(spark, PII_TEXTS.items(), "name string, text string")
    return dict(replace_personal_data(docs_df, key).select("name", "text").collect())


@pytest.fixture(scope="module")
def replaced(spark):
    return pseudonymize_texts(spark, "a key for the tests")


def test_preserves_formats_and_surrounding_text(replaced):
    for name in PII_TEXTS.keys() - {"people", "russian", "greek"}:
        assert replaced[name] != PII_TEXTS[name] and shape(replaced[name]) == shape(
            PII_TEXTS[name]
        )
    assert re.fullmatch(r"Write to <\S+@\S+\.com>, or \S+\.COM\.", replaced["email"])
    assert regex.fullmatch(
        r"\p{Cyrillic}+@\p{Cyrillic}+\.рф", replaced["cyrillic email"]
    )
    _, ssn, _, address = replaced["numbers"][:-1].split()
    assert ssn != "078-05-1120" and str(ipaddress.ip_address(address)) != "192.0.2.17"
    assert replaced["long"] == "word " * 200_000 + address


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    assert replaced["email"].lower().count(replaced["email again"]) == 2
    us_formatted, us_national, us_e164, uk_phone = (
        re.sub(r"\D", "", n) for n in replaced["phones"].split("|")
    )
    assert us_formatted == f"1{us_national}" == us_e164 != "14155550142"
    assert uk_phone.startswith("44") and uk_phone != "442079460958"
    visa_spaced, visa, amex = replaced["cards"].split(" | ")
    assert visa_spaced.replace(" ", "") == visa != "4111111111111111"
    assert passes_luhn(visa) and passes_luhn(amex) and (visa[0], amex[0]) == ("4", "3")


def test_ibans_preserve_country_code_and_have_valid_check_digits(replaced):
    de_spaced, de_iban, gb_iban = replaced["accounts"].split(" | ")
    assert de_spaced.replace(" ", "") == de_iban and (de_iban[:2], gb_iban[:2]) == (
        "DE",
        "GB",
    )
    for iban in (de_iban, gb_iban):
        assert iban not in PII_TEXTS["accounts"]
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_addresses_stay_well_formed(replaced):
    public_ip, link_local_ip, mac_address = addresses = replaced["devices"].split(" | ")
    assert not any(address in PII_TEXTS["devices"] for address in addresses)
    assert ipaddress.ip_address(public_ip).version == 6 and ipaddress.ip_address(
        link_local_ip
    )
    assert re.fullmatch("mac(:[0-9A-F]{2}){6}", mac_address)
    assert re.fullmatch(
        r"She lives at [1-9]\d\d \w+ (?!Brackwater)\w+ Road\.", replaced["street"]
    )


def test_entities_detected_by_context_share_surrogates_with_other_mentions(replaced):
    pattern = r"My name is (?!Zorblat)(\w+) (?!Quennick)\w+\. Ask for \1\."
    assert re.fullmatch(pattern, replaced["introduced"])
    numbers = f"{replaced['phones']}|{replaced['national phones']}".split("|")
    us_phone, _, _, uk_phone, uk_national, us_national = (
        re.sub(r"\D", "", number) for number in numbers
    )
    assert uk_national == f"0{uk_phone[2:]}" and us_national == us_phone


def test_birth_date_surrogate_is_consistent_across_formats(replaced):
    date_formats = (
        "DOB: %Y-%m-%d",
        "born on %m/%d/%Y",
        "born %d/%m/%Y",
        "geboren am %d.%m.%Y",
    )
    [day] = set(map(datetime.strptime, replaced["births"].split(" | "), date_formats))
    assert day.year == 1984 and day != datetime(1984, 3, 25)


def test_birth_date_mapping_is_bijective_within_each_year(spark):
    days = [str(date(1984, 1, 1) + timedelta(offset)) for offset in range(366 + 365)]
    entities_df = make_df(
        spark, [("birth_date", day) for day in days], "kind string, value string"
    )
    mapping = dict(
        build_surrogate_table(entities_df, "key").select("value", "surrogate").collect()
    )
    assert sorted(mapping.values()) == days
    assert all(
        day != surrogate and day[:4] == surrogate[:4]
        for day, surrogate in mapping.items()
    )


def test_names_preserve_gender_script_and_coreference(replaced):
    pattern = (
        r"Dear (\w+) (\w+), Mr\. \2 and Dr\. (\w+) J\. (\w'\w+) met \1; (\w+) signed\."
    )
    female_name, surname, male_name, other_surname, upper_surname = re.fullmatch(
        pattern, replaced["people"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert upper_surname == surname.upper()
    assert not {female_name, surname, male_name, other_surname} & {
        "Anna",
        "Voltner",
        "Peter",
        "O'Brack",
    }

    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+ов)а и (\w+) \2", replaced["russian"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert regex.fullmatch(r"\p{Cyrillic}+", surname) and surname != "Зубрецов"
    assert regex.fullmatch(
        r"(?!Νίκος)\p{Greek}+ (?!Ζαρπάκ)\p{Greek}+ης", replaced["greek"]
    )


def test_surrogates_depend_only_on_key(spark, replaced, many_partitions):
    assert pseudonymize_texts(spark, "a key for the tests") == replaced
    assert not set(pseudonymize_texts(spark, "another key").values()) & set(
        replaced.values()
    )


def test_preserves_pii_free_text_rows_and_other_columns(spark):
    rows = [
        (None, text, "r", "m", "old")
        for text in [*PII_FREE_TEXTS, "a@example.org", "a@example.org"]
    ]
    schema = (
        "row_id long, text string, row string, mentions string, entity_kinds string"
    )
    result_df = replace_personal_data(make_df(spark, rows, schema), "key")
    first, second = result_df.filter("size(entity_kinds) > 0").collect()
    assert (
        first == second
        and first[2:] == ("r", "m", ["email"])
        and first.text != "a@example.org"
    )
    pii_free_rows = [(None, text, "r", "m", []) for text in PII_FREE_TEXTS]
    assert_same_rows(result_df.filter("size(entity_kinds) = 0"), pii_free_rows)
    assert replace_personal_data(make_documents_df(spark, []), "key").collect() == []


def test_surrogates_avoid_collisions_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "ATTEMPTS_PER_WIDTH", 2)
    names = [vowel + consonant for vowel in "aeiou" for consonant in "bcdfghjklmnp"]
    entities_df = make_df(
        spark, [("surname", name) for name in names * 2], "kind string, value string"
    )
    mapping = dict(
        build_surrogate_table(entities_df, "key").select("value", "surrogate").collect()
    )
    assert sorted(mapping) == names and len(set(mapping.values()) - set(names)) == len(
        names
    )
    assert min(map(len, mapping.values())) == 2 < max(map(len, mapping.values()))


def test_given_name_mapping_is_bijective():
    mapping = build_given_name_mapping("key")
    assert sorted(mapping) == sorted(mapping.values()) and all(
        a != b for a, b in mapping.items()
    )


def test_pseudonymization_job_replaces_pii_without_python_udfs(
    spark, sample_data, plans
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    rows_by_id = {
        row.doc_id: row
        for row in jobs.pseudonymous_documents(spark, sample_data).collect()
    }
    assert_scalable(plans)
    for doc in read_table_rows(sample_data, "documents"):
        row, matches = rows_by_id[doc["doc_id"]], pii_pattern.findall(doc["text"])
        assert row.n_replaced == len(matches) and not any(
            value in row.text for value in matches
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(doc["text"])
