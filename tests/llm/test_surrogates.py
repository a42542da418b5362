"""Tests that PII surrogates are unique and preserve entity type, format and coreference.

All names, addresses and numbers in this module are synthetic.
"""

import hmac
import re

import pytest

from quadrel.frames import create_literal_df
from quadrel.llm import surrogates
from quadrel.llm.personal_data import SCRIPTS
from quadrel.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_rows, get_physical_plan

TEXTS = {
    "emails": "é Jo.Doe7@Mail.example.com, jo.doe7@mail.example.com; ann@mail.example.com or иван@почта.example.",
    "phones": "+1 (202) 555-0143 192.0.2.44 or 202-555-0143 or +49 30 5550123",
    "numbers": "4111 1111 1111 1111, 4111111111111111 and 078-05-1120",
    "names": "Anna Berg met Dr. Quill. Then BERG and Anna left. Peter J. Berg-Quill stayed.",
    "scripts": "Ольга Петрова и Иван Петров, Νίκος Παππάς.",
    "elsewhere": "Mrs Berg wrote to ann@mail.example.com",
    "titles": "Frau Prof. Dr. Wendel Ostrak, Mr Mika Tolv and Господин Никита Волков. My name is Zelda Orm.",
    "untitled": "Dr Wendel Ostrak agreed, and so did Wendel.",
    "particles": "Anna von Holt, Mr O'Keel and Dr. J. Varn. Von hier.",
    "accounts": "DE89 3704 0044 0532 0130 00 BIC, DE89370400440532013000, GB82WEST12345698765432, NO0086011117947",
    "harmless": "Berg is a hill. Anna. Order 4111111111111112, version 1.2.3.4.5, 300.1.1.1, on 2024-01-02.",
    "long": " ".join(
        f"{generate_text(i, 30)} user{i % 300}@example.org" for i in range(1_000)
    ),
}
CYRILLIC, GREEK, LATIN = (
    [names.split() for names in script.given_names] for script in SCRIPTS
)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def apply_surrogates(spark, key: str) -> dict:
    rows = replace_personal_data(
        documents(spark, list(enumerate(TEXTS.values()))), key
    ).collect()
    return {list(TEXTS)[row.doc_id]: row for row in rows}


def written(row) -> list[str]:
    return [row.text[entity.start : entity.end] for entity in row.entities]


@pytest.fixture(scope="module")
def replaced(spark):
    return apply_surrogates(spark, "first key")


def test_emails_preserve_format_case_script_and_domain_identity(replaced):
    mixed_case, lowercase, same_domain, cyrillic = written(replaced["emails"])
    assert (
        replaced["emails"].text
        == f"é {mixed_case}, {lowercase}; {same_domain} or {cyrillic}."
    )
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com", mixed_case
    )
    assert mixed_case.lower() == lowercase != "jo.doe7@mail.example.com"
    assert lowercase.split("@")[1] == same_domain.split("@")[1] != "mail.example.com"
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.example", cyrillic)


def test_numbers_preserve_format_and_coreference_across_formats(replaced):
    international, ip_address, national, german = written(replaced["phones"])
    assert re.fullmatch(
        r"\+1 \((\d{3})\) (\d{3})-(\d{4})", international
    ).groups() == tuple(national.split("-"))
    assert re.fullmatch(r"\+49 \d\d \d{7}", german) and re.fullmatch(
        r"[12]\d\d\.\d\.\d\.\d\d", ip_address
    )
    grouped, compact, ssn = written(replaced["numbers"])
    assert (
        re.fullmatch(r"4\d{3}( \d{4}){3}", grouped)
        and grouped.replace(" ", "") == compact
        and passes_luhn(compact)
    )
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn)
    assert not any(
        surrogate in TEXTS[name]
        for name in ("phones", "numbers")
        for surrogate in written(replaced[name])
    )


def test_names_preserve_gender_and_coreference_within_and_across_documents(replaced):
    anna, berg, quill, _, _, peter, *_ = written(replaced["names"])
    expected = f"{anna} {berg} met Dr. {quill}. Then {berg.upper()} and {anna} left. {peter} J. {berg}-{quill} stayed."
    assert replaced["names"].text == expected
    assert set(anna.lower().split("-")) <= set(LATIN[0]) and set(
        peter.lower().split("-")
    ) <= set(LATIN[1])
    assert len({anna, berg, quill, peter, "Anna", "Berg", "Quill", "Peter"}) == 8
    assert (
        replaced["elsewhere"].text
        == f"Mrs {berg} wrote to {written(replaced['emails'])[2]}"
    )


def test_names_preserve_script_and_gendered_suffixes(replaced):
    olga, petrova, ivan, petrov, nikos, pappas = (
        name.split("-")[0] for name in written(replaced["scripts"])
    )
    assert (
        olga.lower() in CYRILLIC[0]
        and ivan.lower() in CYRILLIC[1]
        and nikos.lower() in GREEK[1]
    )
    assert re.fullmatch("[А-Я][а-я]+[ая]", petrova) and re.fullmatch(
        "[А-Я][а-я]+[внй]", petrov
    )
    assert re.fullmatch("[Α-Ω][ά-ώ]+ς", pappas)


def test_gender_of_unknown_given_names_is_inferred_from_titles_across_corpus(replaced):
    wendel, ostrak, mika, _, nikita, _, zelda, _ = written(replaced["titles"])
    assert [entity.kind for entity in replaced["titles"].entities] == [
        "given_name",
        "family_name",
    ] * 4
    for name, known_names in [
        (wendel, LATIN[0]),
        (mika, LATIN[1]),
        (nikita, CYRILLIC[1]),
        (zelda, LATIN[0]),
    ]:
        assert set(name.lower().split("-")) <= set(known_names)
    assert replaced["titles"].text.startswith(f"Frau Prof. Dr. {wendel} {ostrak}, Mr ")
    assert (
        replaced["untitled"].text
        == f"Dr {wendel} {ostrak} agreed, and so did {wendel}."
    )


def test_family_names_are_detected_after_particles_and_initials(replaced):
    anna, holt, keel, varn = written(replaced["particles"])
    assert (
        replaced["particles"].text
        == f"{anna} von {holt}, Mr O'{keel} and Dr. J. {varn}. Von hier."
    )
    assert not {anna, holt, keel, varn} & {"Anna", "Holt", "Keel", "Varn"}


def test_ibans_preserve_country_and_format_and_have_valid_checksums(replaced):
    grouped, compact, alphanumeric = written(replaced["accounts"])
    assert (
        replaced["accounts"].text
        == f"{grouped} BIC, {compact}, {alphanumeric}, NO0086011117947"
    )
    assert (
        re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", grouped)
        and grouped.replace(" ", "") == compact
    )
    assert re.fullmatch(r"GB\d\d[A-Z]{4}\d{14}", alphanumeric)
    for iban in (compact, alphanumeric):
        assert iban not in TEXTS["accounts"]
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_non_pii_near_matches_are_unchanged(replaced):
    assert (replaced["harmless"].text, replaced["harmless"].entities) == (
        TEXTS["harmless"],
        [],
    )


def test_all_entities_in_long_document_are_replaced(replaced):
    addresses = written(replaced["long"])
    assert (
        len(addresses) == 1_000
        and len(set(addresses)) == 300
        and addresses[300:] == addresses[:700]
    )
    assert "example.org" not in replaced["long"].text


def test_result_depends_on_key_but_not_on_query_plan(spark, replaced, nothing_is_small):
    assert apply_surrogates(spark, "first key") == replaced
    assert not set(written(apply_surrogates(spark, "second key")["emails"])) & set(
        written(replaced["emails"])
    )


def test_surrogates_are_unique_in_dense_value_space(spark):
    values = [
        ("ip_address", f"1.{i // 100}.{i // 10 % 10}.{i % 10}") for i in range(1_000)
    ]
    values += [("given_name", name) for name in LATIN[0]] + [
        ("email", f"{digit}@a.org") for digit in range(10)
    ]
    assigned = assign_surrogates(
        create_literal_df(spark, values * 2, "kind string, value string"), "key"
    ).collect()
    assert sorted((row.kind, row.value) for row in assigned) == sorted(values)
    assert len({(row.kind, row.surrogate) for row in assigned} - set(values)) == len(
        values
    )


def test_edge_case_rows_pass_through_and_plan_has_no_python_udfs(spark):
    rows = make_edge_case_documents() + [(None, "a@b.org")] * 2
    docs_df = documents(spark, rows)
    result_df = replace_personal_data(docs_df, "key")
    assert result_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_rows(
        result_df.where("size(entities) = 0").select("doc_id", "text"),
        make_edge_case_documents(),
    )
    first, second = result_df.where("size(entities) = 1").collect()
    assert first == second and (first.doc_id, first.row, len(first.text)) == (
        None,
        "row",
        7,
    )


@pytest.mark.parametrize("key", ["short", "long" * 20])
def test_hmac_matches_standard_library(spark, key):
    computed = spark.sql(f"SELECT {surrogates._hmac(key, repr('é'))}").first()[0]
    assert computed == hmac.digest(key.encode(), "é".encode(), "sha256").hex()
