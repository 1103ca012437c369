"""Tests for format-preserving pseudonymization. All numbers, addresses and credentials are synthetic."""

import random
import re
from datetime import date, datetime

import pytest

from citeflow.llm import jobs
from citeflow.llm.columns import word_count
from citeflow.llm.pii import PiiScope, pseudonymize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    sha256,
    with_clashing_columns,
)

KEY = "made-up key"

PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "2221 0000 0000 0009": "card",
    "3056 930902 5904": "card",
    "3782-822463-10005": "card",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "212 555 0142": "phone",
    "+44 20 7946 0958": "phone",
    "+4930123456": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "1984-12-25": "date",
    "25/12/1984": "date",
    "3/4/1984": "date",
    "Jane.Doe7@mail.example.com": "email",
    "zoë.иван@example.org": "email",
    'token = "0123456789abcdef0123456789abcdef01234567': "secret",
    "API_KEY: sk-Made_Up-0123456789": "secret",
    "password: hunter2hunter2": "secret",
    "passwd='made up of words'": "secret",
}
NON_PII_TEXT = (
    "Version 1.2.3.4.5 of 2023-02-30 costs 1,299.00; see 999.1.1.1, 000-12-3456 or 666-12-3456 "
    "at 10:30 @home, token = short, pi is 3.14159265358979323 and 13/13/2020 is no day. "
    "ISBN 9780306406157 came at 1700000000000 under 4111111111111112, not on 1900-02-29."
)


def collect_pseudonymized(spark, texts, key=KEY, **options):
    return (
        pseudonymize(documents(spark, list(enumerate(texts))), key, **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = collect_pseudonymized(
        spark, [f"Ask ({value}), please." for value in PII_VALUES]
    )
    assert [[finding.kind for finding in row.findings] for row in rows] == [
        [kind] for kind in PII_VALUES.values()
    ]
    assert all(
        row.text == f"Ask ({row.findings[0].pseudonym}), please." for row in rows
    )
    return {value: row.findings[0].pseudonym for value, row in zip(PII_VALUES, rows)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(extract_digits(number)))
        )
        % 10
        == 0
    )


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    def get_format_mask(text):
        return [
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
            for c in text
        ]

    assert all(
        old != new and get_format_mask(old) == get_format_mask(new)
        for old, new in pseudonyms.items()
    )


def test_pseudonyms_preserve_validity(pseudonyms):
    assert all(
        passes_luhn(new) == passes_luhn(old)
        for old, new in pseudonyms.items()
        if PII_VALUES[old] == "card"
    )
    assert max(map(int, pseudonyms["192.0.2.17"].split("."))) <= 255
    assert pseudonyms["Jane.Doe7@mail.example.com"].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212.555.0142"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        pseudonyms["25/12/1984"].split("/") == pseudonyms["1984-12-25"].split("-")[::-1]
    )


def test_pii_adjacent_to_punctuation_does_not_leak(spark):
    parts_by_text = {
        "4111111111111111/12/25": ["4111111111111111"],
        "212-555-0142/212-555-0143": ["555-0142", "555-0143"],
        "10.1.2.3/24 10.1.2.4-10.1.2.9": ["10.1.2.3", "10.1.2.4", "10.1.2.9"],
        "2020-01-01/2020-02-01": ["2020-01-01", "2020-02-01"],
        "token=madeUpHeader.madeUpPayload.madeUpSignature": [
            "Header",
            "Payload",
            "Signature",
        ],
        "password=1234567g secret=a!b@c#d$e%tail": ["1234567", "tail"],
    }
    pseudonymized = [row.text for row in collect_pseudonymized(spark, parts_by_text)]
    assert [
        part
        for text, parts in zip(pseudonymized, parts_by_text.values())
        for part in parts
        if part in text
    ] == []
    assert [
        row.text for row in collect_pseudonymized(spark, pseudonymized, reverse=True)
    ] == list(parts_by_text)


def test_detects_card_after_year_or_expiry_and_ignores_year_lists(spark, pseudonyms):
    cards = ("4111 1111 1111 1111", "2221 0000 0000 0009")
    years = "2001 2002 2003 2008"
    assert passes_luhn(years)
    templates = [
        "In 2024 {} paid",
        "03/2026 {} 1225",
        "exp 1225 {}",
        "0930 7788 {0} {0}",
        years + " {}",
    ]
    texts = [template.format(card) for template in templates for card in cards]
    pseudonymized = [row.text for row in collect_pseudonymized(spark, texts)]
    assert pseudonymized == [
        template.format(pseudonyms[card]) for template in templates for card in cards
    ]
    assert [
        row.text for row in collect_pseudonymized(spark, pseudonymized, reverse=True)
    ] == texts


def test_wider_scope_detects_short_secrets_and_cards_failing_luhn(spark):
    scope = PiiScope(min_secret_chars=4, unchecked_cards=True)
    text = "4111111111111112 token = short"
    (result,) = collect_pseudonymized(spark, [text], scope=scope)
    number, secret = (finding.pseudonym for finding in result.findings)
    assert number not in text and secret not in text and not passes_luhn(number)
    assert (
        collect_pseudonymized(spark, [result.text], scope=scope, reverse=True)[0].text
        == text
    )


def test_date_pseudonyms_are_a_permutation_of_the_date_range(spark):
    days = [
        str(date.fromordinal(n))
        for n in range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
    ]
    pseudonymized = collect_pseudonymized(
        spark, [" ".join(days[start::8]) for start in range(8)]
    )
    assert sorted(day for row in pseudonymized for day in row.text.split()) == days


def reference_feistel(values, radices, key):
    values = list(values)
    for round_index in range(10):
        digest = sha256(
            f"{key}|{round_index}|{radices}|{values[1 - round_index % 2 :: 2]}"
        )
        for index in range(round_index % 2, len(values), 2):
            values[index] = (
                values[index] + int(sha256(f"{digest}{index}")[:15], 16)
            ) % radices[index]
    return values


def reference_pseudonym(word, key):
    """Return the expected pseudonym for a card number, phone number or IPv4 address, or else the word unchanged."""

    def permute_digits(number, kind):
        return "".join(
            map(
                str,
                reference_feistel(
                    map(int, number), [10] * len(number), f"{key} {kind}"
                ),
            )
        )

    octets = word.split(".")
    if (
        word.isdigit()
        and 13 <= len(word) <= 19
        and ("22" <= word < "28" or word[0] in "3456")
        and passes_luhn(word)
    ):
        prefix_length = 2 if word[0] == "2" else 1
        payload = word[:prefix_length] + permute_digits(word[prefix_length:-1], "card")
        return next(
            filter(passes_luhn, (payload + check_digit for check_digit in "0123456789"))
        )
    if re.sub(r"\d", "9", word) == "999-999-9999":
        return "{}{}{}-{}{}{}-{}{}{}{}".format(
            *permute_digits(extract_digits(word), "phone")
        )
    if len(octets) == 4 and all(
        octet.isdigit() and int(octet) < 256 for octet in octets
    ):
        domains = [
            [str(n) for n in range(256) if len(str(n)) == len(octet)]
            for octet in octets
        ]
        indices = reference_feistel(
            map(list.index, domains, octets), list(map(len, domains)), f"{key} ipv4"
        )
        return ".".join(domain[index] for domain, index in zip(domains, indices))
    return word


def test_job_matches_reference_detector_and_feistel_network(spark, tmp_path):
    rng = random.Random(8)

    def generate_word():
        template = rng.choice(
            ["#" * rng.randint(12, 20)] * 6 + ["###-###-####", "1#.#.2##.1##", "word"]
        )
        return re.sub("#", lambda _: rng.choice("0123456789"), template)

    rows = [
        *edge_case_rows(),
        *(
            (n, " ".join(generate_word() for _ in range(30)), "a")
            for n in range(20, 60)
        ),
    ]
    expected, key = [], jobs.get_pii_key(spark)
    for doc_id, text, _ in rows:
        words = (text or "").split(" ")
        expected_words = [reference_pseudonym(word, key) for word in words]
        expected.append(
            (
                doc_id,
                text and " ".join(expected_words),
                sum(map(str.__ne__, words, expected_words)),
            )
        )
    result_df = jobs.pseudonymized_documents(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    )
    assert_same_rows(result_df.drop("findings").collect(), expected)


def test_pseudonyms_are_key_dependent_and_reversible(spark, pseudonyms):
    text = f"{'; '.join(PII_VALUES)}\n{NON_PII_TEXT} 1984-02-29T10:00:00"
    (result,), (other_key_result,) = collect_pseudonymized(
        spark, [text]
    ), collect_pseudonymized(spark, [text], "another made-up key")
    assert [finding.pseudonym for finding in result.findings] == [
        *pseudonyms.values(),
        pseudonyms["1984-02-29"],
    ]
    assert not set(result.findings) & set(other_key_result.findings)
    assert collect_pseudonymized(spark, [result.text], reverse=True)[0].text == text


def test_ipv4_pseudonyms_are_a_permutation_of_same_format_addresses(spark):
    addresses = [f"{n // 100}.{n // 10 % 10}.{n % 10}.0" for n in range(1000)]
    addresses = [
        f"{address[:-1]}{last_octet}"
        for address in addresses
        for last_octet in range(10)
    ]
    assert (
        sorted(collect_pseudonymized(spark, [" ".join(addresses)])[0].text.split())
        == addresses
    )


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *edge_case_rows(),
        (20, NON_PII_TEXT, "a"),
        (21, "a" * 300_000 + "@ " + "1" * 300_000, "a"),
    ]
    result_df = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    assert_same_rows(
        result_df.select("doc_id", "text", "source", "findings").collect(),
        [(*row, []) for row in rows],
    )
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_output_can_be_passed_directly_to_python_udf(spark):
    result_df = pseudonymize(documents(spark, [(1, "Call 212-555-0142 today.")]), KEY)
    assert result_df.select(word_count("text")).collect() == [(3,)]


def test_sample_data_round_trips_without_python_workers(spark, medium_dir):
    pseudonymized_df = jobs.pseudonymized_documents(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymized_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert pseudonymized_df.where("n_findings > 0").count() > 20
    restored_df = pseudonymize(
        pseudonymized_df, jobs.get_pii_key(spark), reverse=True
    ).select("doc_id", "text")
    assert sorted(restored_df.collect()) == sorted(
        jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
