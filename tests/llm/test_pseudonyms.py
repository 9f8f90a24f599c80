import hashlib
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from shelfline.llm import jobs
from shelfline.llm.pseudonyms import feistel_permute, pseudonymize, restore
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

# The key and all personal data here are synthetic.
KEY = "made-up key"
VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4222222222222",
        "3782-822463-10005",
    ],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001", "667-01-0001"],
    "ip": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "date": [
        *("1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"),
        *("25/12/1990", "1/2/1990", "1990/1/2"),
    ],
    "email": [
        *("jo.doe42@mail.example.com", "JO.DOE42@MAIL.EXAMPLE.COM"),
        *("aéb_c1@example.org", "иван@example.com"),
    ],
    "key": ["0123456789abcdef0123456789abcdef01234567"],
}
INVALID = (
    "1983-02-29 1899-12-31 99.99.2000 256.1.1.1 1.2.3.4.5 666-12-3456 v4.0 12345 x4111111111111111"
    " and 4111111111111112"
)
DOCS = [
    *(document(0, f"See {value}.") for values in VALUES.values() for value in values),
    document(1, INVALID),
    document(
        2, f"{prose(1, 20_000)} é😀 192.0.2.1,(4111111111111111)\n1984-02-29T10:00"
    ),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def hidden(spark):
    return collect_rows(
        pseudonymize(
            with_conflicting_columns(frame(spark, DOCS), "pseudonyms", "value"), KEY
        )
    )


@pytest.fixture(scope="module")
def alias(hidden):
    pairs = ((doc, row) for doc, row in zip(DOCS, hidden) if doc["doc_id"] == 0)
    return {doc["text"][4:-1]: row["text"][4:-1] for doc, row in pairs}


def luhn_remainder(number: str) -> int:
    digits = map(int, reversed(re.findall("[0-9]", number)))
    return sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10


def test_pseudonyms_change_values_and_preserve_format(alias, hidden):
    def to_mask(text: str) -> str:
        return re.sub(
            "[A-Z]", "A", re.sub("[a-zа-яё]", "a", re.sub("[0-9]", "0", text))
        )

    expected = [
        [{"kind": kind, "pseudonym": alias[old]}]
        for kind in VALUES
        for old in VALUES[kind]
    ]
    assert [row["pseudonyms"] for row in hidden[: len(expected)]] == expected
    assert all(old != new for old, new in alias.items())
    assert all(
        to_mask(old) == to_mask(new)
        for old, new in alias.items()
        if old not in VALUES["ip"]
    )
    assert all(str(IPv4Address(alias[old])) == alias[old] for old in VALUES["ip"])
    assert [luhn_remainder(alias[old]) for old in VALUES["card"]] == [0, 0, 0, 0]
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", alias[old]) for old in VALUES["ssn"]
    )
    assert alias["+44 20 7946 0958"].startswith("+44 ")
    assert alias["jo.doe42@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_documents_and_formats(alias, hidden):
    for variants in (VALUES["card"][:2], VALUES["phone"][:3]):
        assert len({re.sub("[^0-9]", "", alias[old])[-10:] for old in variants}) == 1
    assert alias[VALUES["email"][0]].upper() == alias[VALUES["email"][1]]
    new_date = date.fromisoformat(alias["1984-02-29"])
    assert datetime.strptime(alias["29.02.1984"], "%d.%m.%Y").date() == new_date
    assert datetime.strptime(alias["02/29/1984"], "%m/%d/%Y").date() == new_date
    (long_text,) = (row["text"] for row in hidden if row["doc_id"] == 2)
    assert long_text.endswith(
        f" é😀 {alias['192.0.2.1']},({alias['4111111111111111']})\n{new_date}T10:00"
    )


def test_documents_without_pii_are_unchanged(hidden):
    for doc, row in zip(DOCS, hidden, strict=True):
        if doc["doc_id"] not in (0, 2):
            assert (row["text"], row["pseudonyms"], row["value"]) == (
                doc["text"],
                [],
                "extra",
            )


def test_restore_requires_correct_key(spark, hidden):
    original = count_rows_by(DOCS, "doc_id", "text")
    assert (
        count_rows_by(
            collect_rows(restore(frame(spark, hidden), KEY)), "doc_id", "text"
        )
        == original
    )
    wrong_key_result = count_rows_by(
        collect_rows(restore(frame(spark, hidden), f"{KEY}!")), "doc_id", "text"
    )
    assert not any(doc_id in (0, 2) for doc_id, _ in wrong_key_result & original)


def test_feistel_network_is_bijective(spark):
    digit_specs = [(1, 7), (7, 10), (70, 26)]
    symbols = F.array(
        *(
            F.expr(f"named_struct('value', int(id div {n} % {r}), 'radix', {r})")
            for n, r in digit_specs
        )
    )
    rows = (
        spark.range(1820)
        .select(symbols["value"], feistel_permute(symbols, F.lit(KEY)))
        .collect()
    )
    assert Counter(tuple(old) for old, _ in rows) == Counter(
        tuple(new) for _, new in rows
    )
    assert sum(old == new for old, new in rows) < 8


def reference_permute(kind: str, values: list[int], radices: list[int]) -> list[int]:
    secret = hashlib.sha256(KEY.encode()).hexdigest() + kind
    values = list(values)
    for round_idx in range(10):
        message = ",".join(
            map(str, [secret, round_idx, *radices, *values[1 - round_idx % 2 :: 2]])
        )
        digest = hashlib.sha512(message.encode()).digest()
        for n, pos in enumerate(range(round_idx % 2, len(values), 2)):
            values[pos] = (values[pos] + int.from_bytes(digest[2 * n :][:2])) % radices[
                pos
            ]
    return values


def reference_pseudonymize(words: list[str]) -> list[str]:
    """Pseudonymize IPv4 addresses and card numbers in four-digit groups; keep other words as is."""
    result = []
    while len(result) < len(words):
        groups = words[len(result) :][:4]
        if re.fullmatch("[0-9]{16}", "".join(groups)) and not luhn_remainder(
            "".join(groups)
        ):
            payload = [int(digit) for group in groups for digit in group[:3]]
            permuted = "".join(
                map(str, reference_permute("card", payload[::-1], [10] * 12))
            )[::-1]
            for old, prefix in zip(groups, re.findall("...", permuted)):
                candidates = (prefix + digit for digit in "0123456789")
                result += [
                    new
                    for new in candidates
                    if luhn_remainder(new) == luhn_remainder(old)
                ]
        elif (
            "." in groups[0]
            and max(octets := list(map(int, groups[0].split(".")))) < 256
        ):
            result.append(
                ".".join(map(str, reference_permute("ip", octets, [256] * 4)))
            )
        else:
            result.append(groups[0])
    return result


def test_adjacent_values_match_reference_and_round_trip(spark):
    rng = random.Random(0)

    def generate_token() -> str:
        address = ".".join(str(rng.randrange(280)) for _ in range(4))
        # The end of an IP address directly followed by four digits would match as a phone number.
        return rng.choices([f"{rng.randrange(10_000):04d}", f"{address} é"], [12, 1])[0]

    texts = [
        " ".join(generate_token() for _ in range(size)) for size in [*range(60), 3000]
    ]
    texts.append("in 2024 4111 1111 1111 1111 paid")
    days = [date(1992, 1, 1) + timedelta(offset) for offset in range(366)]
    dates_text = " ".join(
        f"{d.day}/{d.month}/{d.year} {d.month}/{d.day}/{d.year}" for d in days
    )
    docs = [document(*id_and_text) for id_and_text in enumerate([*texts, dates_text])]
    *rows, dates_row = pseudonymized = collect_rows(
        pseudonymize(frame(spark, docs), KEY)
    )
    assert [row["text"].split() for row in rows] == [
        reference_pseudonymize(t.split()) for t in texts
    ]
    assert rows[-1]["text"].startswith("in 2024 ") and "1111" not in rows[-1]["text"]
    assert len(dates_row["pseudonyms"]) == 2 * len(days)
    restored = collect_rows(restore(frame(spark, pseudonymized), KEY))
    assert count_rows_by(restored, "doc_id", "text") == count_rows_by(
        docs, "doc_id", "text"
    )


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert not pseudonymize(frame(spark, []), KEY).count()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(frame(spark, []), "")


def test_job_replaces_all_pii_in_sample(spark, sample, settings):
    settings({jobs.SECRET_CONFIG_KEY: KEY})
    result = {
        row["doc_id"]: row
        for row in collect_rows(jobs.pseudonymize_documents(spark, sample))
    }
    pii_pattern = re.compile(
        r"\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\S+@\S+|[0-9a-fA-F]{40}"
    )
    for doc in stored(sample, "documents"):
        text, matches = result[doc["doc_id"]]["text"], pii_pattern.findall(doc["text"])
        pii_values = [
            value
            for value in matches
            if not (value.isdigit() and luhn_remainder(value))
        ]
        assert not any(value in text for value in pii_values)
        assert pii_values or text == doc["text"]
