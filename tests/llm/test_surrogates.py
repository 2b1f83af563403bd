"""All names, addresses, numbers and credentials in this module are synthetic test data."""

from __future__ import annotations

import ipaddress
import random
import re
import unicodedata
from collections import Counter

import pytest

from formgrid.errors import LimitError
from formgrid.llm import surrogates
from formgrid.llm.entities import find_mentions, luhn_sum
from formgrid.llm.inventions import NAME_SUFFIXES, generate_surrogate, format_surrogate
from formgrid.llm.phrases import FEMALE, MALE
from formgrid.llm.queries import pseudonymised_documents, read
from formgrid.llm.surrogates import replace_personal_data
from formgrid.storage.files import list_names
from formgrid.storage.scratch import get_scratch_root
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows

KEY = b"a key for the tests"

PII_EXAMPLES = {
    "Jo.Doe+1@mail.example.org": "email",
    "ира@пример.рф": "email",
    "(212) 555-0187": "phone",
    "٢١٢-٥٥٥-٠١٨٧": "phone",
    "55 1234 5678": "phone",
    "020 7946 0958": "phone",
    "01 99 00 12 34": "phone",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "078-05-1120": "ssn",
    "203.0.113.25": "ip",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
}


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [(text[start:end], kind) for start, end, kind, _ in find_mentions(text)]


def get_character_pattern(text: str) -> list:
    def classify_char(char):
        return unicodedata.category(char), unicodedata.name(char).split()[0]

    return [classify_char(char) if char.isalnum() else char for char in text]


def collect_replacements(spark, texts: list[str], key: bytes = KEY) -> list[list[str]]:
    rows = collect_sorted_rows(replace_personal_data(documents(spark, texts), key))
    return [[text[start:end] for start, end, _ in spans] for _, text, spans in rows]


@pytest.mark.parametrize("written", PII_EXAMPLES)
def test_surrogate_preserves_mention_format(written):
    ((start, end, kind, entity),) = find_mentions(f"see {written}.!! Thanks")
    assert (start, end, kind) == (4, 4 + len(written), PII_EXAMPLES[written])
    surrogate = format_surrogate(
        kind, written, generate_surrogate(KEY, kind, entity, 0)
    )
    assert surrogate != written and get_character_pattern(
        surrogate
    ) == get_character_pattern(written)
    assert extract_mentions(surrogate) == [(surrogate, kind)]
    assert kind != "card" or luhn_sum(re.sub(r"\D", "", surrogate)) % 10 == 0


def test_detects_pii_without_false_positives():
    assert extract_mentions(
        'TOKEN = "00FF00FF00FF"!! +44 20 7946 0958, +1 (212) 555-0187 10.0.0.1'
    ) == [
        ("00FF00FF00FF", "secret"),
        ("20 7946 0958", "phone"),
        ("(212) 555-0187", "phone"),
        ("10.0.0.1", "ip"),
    ]
    assert extract_mentions(
        "+1!! (212)!! 555-0187!! or (212) | 555-0187 or 555-0187"
    ) == [
        ("(212)!! 555-0187", "phone"),
        ("(212) | 555-0187", "phone"),
    ]
    unformatted_pii = (
        "2125550187, password: hunter2!x. Card 1234567890123456 at 2001:db8::8a2e:370"
    )
    assert extract_mentions(unformatted_pii) == [
        ("2125550187", "phone"),
        ("hunter2!x", "secret"),
        ("1234567890123456", "card"),
        ("2001:db8::8a2e:370", "ipv6"),
    ]
    non_pii = "In 1999-2024, v1.2.3.4.5 cost 3.141592653589793 or 300.1.1.1. A token: something."
    non_pii += " order 1234567890123456 at 1700000000123456 or 1700000000, 12 1999 2000, 2024:10:30"
    assert extract_mentions(non_pii + " face::add, order 2125550187") == []


def test_compressed_and_expanded_ipv6_map_to_same_surrogate():
    compressed = "2001:db8::8a2e:370"
    expanded = "2001:0DB8:0000:0000:0000:0000:8A2E:0370"
    (entity,) = {
        mention.entity for mention in find_mentions(f"{compressed} {expanded}")
    }
    replacements = [
        format_surrogate("ipv6", address, generate_surrogate(KEY, "ipv6", entity, 0))
        for address in (compressed, expanded)
    ]
    assert (
        list(map(len, replacements)) == [len(compressed), len(expanded)]
        and replacements[1].isupper()
    )
    assert (
        ipaddress.ip_address(replacements[0])
        == ipaddress.ip_address(replacements[1])
        != ipaddress.ip_address(compressed)
    )


def replace_mention(text: str) -> str:
    ((start, end, kind, entity),) = find_mentions(text)
    return (
        text[:start]
        + format_surrogate(
            kind, text[start:end], generate_surrogate(KEY, kind, entity, 0)
        )
        + text[end:]
    )


def test_iban_boundary_uses_checksum_and_surrogate_ignores_spacing():
    spaced_iban = "ES91 2100 0418 4502 0005 1332"
    assert (
        extract_mentions(f"{spaced_iban} 100 EUR, {spaced_iban} BIC")
        == [(spaced_iban, "iban")] * 2
    )
    assert extract_mentions("GB83WEST12345698765432") == []
    assert replace_mention(spaced_iban).replace(" ", "") == replace_mention(
        spaced_iban.replace(" ", "")
    )


def test_mac_address_surrogate_preserves_flags_and_notation():
    surrogate = replace_mention("00:00:5e:00:53:af")
    assert (
        re.fullmatch("00(:[0-9a-f]{2}){5}", surrogate)
        and surrogate != "00:00:5e:00:53:af"
    )
    assert replace_mention(
        "MAC:00-00-5E-00-53-AF"
    ) == "MAC:" + surrogate.upper().replace(":", "-")
    assert extract_mentions("00:11:22:33:44:55:66:77 at 10:30:00") == []


@pytest.mark.parametrize(
    ("text", "shape"),
    [
        ("at 221B Quillon Street.", r"at [1-9]\d\dB [A-Z][a-z]+ Street\."),
        ("at 4 Old Quillon Rd, left", r"at [1-9]( [A-Z][a-z]+){2} Rd, left"),
        ("en Calle de la Quillon 15.", r"en Calle de la [A-Z][a-z]+ [1-9]\d\."),
        ("au 12, rue du Quillon", r"au [1-9]\d, rue du [A-Z][a-z]+"),
        ("in der Quillonstraße 7a", r"in der [A-Z][a-z]+straße [1-9]a"),
    ],
)
def test_replaces_street_name_and_preserves_street_type(text, shape):
    assert re.fullmatch(
        shape, replace_mention(text)
    ) and "Quillon" not in replace_mention(text)


def test_years_and_counts_are_not_detected_as_house_numbers():
    assert (
        extract_mentions(
            "In 1929 Wall Street fell. 3 Wall Street Journal readers, 2.5 Main Street"
        )
        == []
    )


def test_replaces_tokens_and_private_keys_excluding_their_markers():
    key_body = "QUJDREVGR0hJSktMTU5PUFFS\nU1RVVldYWVo=\n"
    web_token = "hbGciOiJub25lIn0.eyJzdWIiOiJ0ZXN0In0.bWFkZS11cC1zaWc"
    for text, secret in [
        (
            f"-----BEGIN TEST PRIVATE KEY-----\n{key_body}-----END TEST PRIVATE KEY-----\nmore words",
            key_body,
        ),
        (f"Authorization: Bearer eyJ{web_token}", web_token),
        ("Bearer made0up0for0the0test", "made0up0for0the0test"),
    ]:
        assert extract_mentions(text) == [
            (secret, "secret")
        ] and secret not in replace_mention(text)
    assert extract_mentions("Bearer responsibilities") == []


def changes(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    """Pseudonymise each text and return an (original, output) pair for every word in it."""
    output_rows = collect_sorted_rows(
        replace_personal_data(documents(spark, texts), KEY), "doc_id", "text"
    )
    assert [re.split(r"\w+", new) for _, new in output_rows] == [
        re.split(r"\w+", old) for old in texts
    ]
    tokenise = re.compile(r"\w+").findall
    return [
        list(zip(tokenise(old), tokenise(new)))
        for old, (_, new) in zip(texts, output_rows)
    ]


def has_gender(name: str, gender: int, script: str = "LATIN") -> bool:
    return name.endswith(tuple(NAME_SUFFIXES[script][gender].split()))


# Square brackets mark the words that must be replaced.
ANNOTATED_TEXTS = [
    "[Laura] [Smith] met [Susan].",
    "[Laura] wrote again.",
    "Ms [Rachel] [Green] and Mr [Kevin] [Green] like green tea, green beans and green hills.",
    "Green is a colour.",
    "[Dwayne] [Johnson]",
    "[JOHN] [MILLER]",
    "WHY DID [JOHN] [MILLER] WRITE? Do write.",
    "[John] [F]. [Kennedy]",
    "[Baker], [John]",
    "Sadly, [John] left.",
    "Mr. van der [Berg] and Dr. [Okafor]-[Jones]. [Okafor] left.",
    "[María] [Guadalupe] [Hernández] [López]",
    "Thanks [Paul] The end. The cat sat.",
    "She trusts in [Rachel] [Ito]'s plan.",
    "It is under the Apache License in New York. Buy Buy Buy",
    "[Ольга] [Петрова] и [Иван] [Петров]",
    "[Νίκος] [Παπαδόπουλος]",
    "[John] [Smith] " * 20_000,
]


def test_replaces_full_names_preserving_gender_script_and_coreference(spark):
    pairs_by_doc = changes(
        spark, [re.sub(r"[][]", "", text) for text in ANNOTATED_TEXTS]
    )
    replaced_words = [
        [old for old, new in doc_pairs if old != new] for doc_pairs in pairs_by_doc
    ]
    assert replaced_words == [re.findall(r"\[(\w+)]", text) for text in ANNOTATED_TEXTS]

    pairs = {
        pair for doc_pairs in pairs_by_doc for pair in doc_pairs if pair[0] != pair[1]
    }
    mapping = dict(pairs)
    assert (
        len(pairs) == len(mapping) == len(set(mapping.values()))
        and mapping["JOHN"] == mapping["John"].upper()
    )
    assert all(
        has_gender(mapping[name], FEMALE)
        for name in ("Laura", "Susan", "Rachel", "María")
    )
    assert all(has_gender(mapping[name], MALE) for name in ("John", "Kevin", "Paul"))
    assert has_gender(mapping["Ольга"], FEMALE, "CYRILLIC") and has_gender(
        mapping["Νίκος"], MALE, "GREEK"
    )
    assert mapping["Петрова"] == mapping["Петров"] + "а" and mapping["Петров"].endswith(
        "ов"
    )


def test_replaces_full_name_in_lowercase_text_handles_and_urls(spark):
    template = "{0} {1} signs {2} {3}, is @{2}_{3} or {0}{1} at /u/{2}-{3}, and likes green tea."
    docs = documents(spark, [template.format("Laura", "Green", "laura", "green")])
    ((text,),) = collect_sorted_rows(replace_personal_data(docs, KEY), "text")
    given, surname = text.split()[:2]
    assert given != "Laura" and surname != "Green"
    assert text == template.format(given, surname, given.lower(), surname.lower())


def test_surrogate_does_not_collide_with_unchanged_words(spark):
    first_candidate = generate_surrogate(KEY, "given_name", "laura", 0, FEMALE)
    ((name_pair, _, word_pair),) = changes(spark, [f"Laura sells {first_candidate}."])
    assert word_pair == (first_candidate, first_candidate) and name_pair[
        1
    ].lower() not in ("laura", first_candidate)


def test_learns_out_of_vocabulary_names(spark, no_broadcast):
    rng = random.Random(8)
    synthetic_words = sorted(
        set(generate_text(rng, 3000, "qua xe zil wo mek yth obb").title().split())
    )
    words = iter(rng.sample(synthetic_words, 700))
    people = [
        (next(words), next(words), rng.choice([FEMALE, MALE])) for _ in range(300)
    ]
    non_person_entities = [f"{next(words)} {next(words)}" for _ in range(50)]
    full_name_templates = [
        "The board thanked {title} {given} {surname} for the report.",
        "Yesterday {given} {surname} said that {pronoun} would move to the {thing} office.",
        "Apparently {given} {surname} lives in {thing}, where {pronoun} teaches.",
        "{given} {surname} signed the form. Then {pronoun} left.",
        "Tickets were sold by {given} {surname} near {thing}.",
    ]
    partial_name_templates = [
        "{given} wrote again.",
        "Nobody told {surname}.",
        "Index: {surname}, {given}",
    ]
    texts = [f"Shares of {entity} fell." for entity in non_person_entities]
    for given, surname, gender in people:
        title, pronoun = ("Ms", "she") if gender == FEMALE else ("Mr.", "he")
        fields = dict(given=given, surname=surname, title=title, pronoun=pronoun)
        for templates in (full_name_templates, partial_name_templates):
            texts.append(
                rng.choice(templates).format(
                    **fields, thing=rng.choice(non_person_entities)
                )
            )

    pairs = [pair for doc_pairs in changes(spark, texts) for pair in doc_pairs]
    names = {name for *name_parts, _ in people for name in name_parts}
    confusion_matrix = Counter((old in names, old != new) for old, new in pairs)
    recall = confusion_matrix[True, True] / (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    precision = confusion_matrix[True, True] / (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    mapping = dict(pairs)
    gender_accuracy = sum(
        has_gender(mapping[given], gender) for given, _, gender in people
    ) / len(people)
    assert recall >= 0.95 and precision >= 0.95 and gender_accuracy >= 0.75
    # The mapping is one-to-one across all words, including unchanged ones.
    assert len(set(pairs)) == len(mapping) == len(set(mapping.values()))


@pytest.mark.usefixtures("own_scratch")
def test_scratch_retains_only_edits_without_original_pii(spark):
    root = get_scratch_root(spark)
    existing_entries = list_names(spark, root)
    replace_personal_data(documents(spark, ["Ms Okafor is at 203.0.113.25"]), KEY)
    (new_entry,) = set(list_names(spark, root)).difference(existing_entries)
    stored = str(spark.read.parquet(f"{root}/{new_entry}").collect()).lower()
    assert (
        "surname" in stored and "okafor" not in stored and "203.0.113.25" not in stored
    )


def test_surrogate_is_deterministic_per_entity_and_key(spark):
    texts = ["a.b@example.com (212) 555-0187", "A.B@EXAMPLE.COM 212.555.0187"]
    (email, phone), (uppercase_email, dotted_phone) = collect_replacements(spark, texts)
    assert uppercase_email == email.upper() and re.findall(
        r"\d+", phone
    ) == dotted_phone.split(".")
    assert collect_replacements(spark, texts[:1]) == [[email, phone]]
    assert {email, phone}.isdisjoint(
        collect_replacements(spark, texts[:1], b"another key")[0]
    )


def test_surrogates_in_dense_value_space_are_unique_and_avoid_originals(
    spark, no_broadcast
):
    original_ips = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    replacements = collect_replacements(
        spark, [f"{address} and 1.1.1.1" for address in original_ips]
    )
    surrogate_ips = {surrogate for surrogate, _ in replacements}
    assert len(surrogate_ips) == len(original_ips) and surrogate_ips.isdisjoint(
        original_ips
    )
    assert {shared_ip for _, shared_ip in replacements} == {replacements[0][0]}
    assert all(map(ipaddress.ip_address, surrogate_ips))


def test_raises_instead_of_merging_entities_after_max_attempts(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 1)
    with pytest.raises(LimitError, match="email"):
        collect_replacements(spark, [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"])


def test_handles_edge_case_rows(spark):
    filler = "é" * 200_000 + " 1" * 50_000 + " " + "a." * 50_000
    non_pii_rows = [
        (1, None),
        (2, ""),
        (3, "Nothing here @ all, 12."),
        (4, filler + " @"),
    ]
    pii_rows = [
        (None, "to 10.0.0.1"),
        (5, "to 10.0.0.1"),
        (5, "to 10.0.0.1"),
        (6, f"{filler} 10.0.0.1"),
    ]
    result = replace_personal_data(
        with_conflicting_columns(documents(spark, non_pii_rows + pii_rows)), KEY
    )
    surrogate = generate_surrogate(KEY, "ip", "10.0.0.1", 0)
    expected = non_pii_rows + [
        (doc_id, text.replace("10.0.0.1", surrogate)) for doc_id, text in pii_rows
    ]
    assert to_multiset(result.select("doc_id", "text")) == Counter(expected)
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), KEY).collect() == []


def test_query_replaces_all_pii_values(spark, medium_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}-\d{4}|\d{16}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    original_texts = dict(
        collect_sorted_rows(read(spark, medium_dir), "doc_id", "text")
    )
    output_rows = collect_sorted_rows(
        pseudonymised_documents(spark, medium_dir), "doc_id", "text", "n_replaced"
    )
    assert len(output_rows) == len(original_texts) and any(
        n_replaced for *_, n_replaced in output_rows
    )
    for doc_id, text, n_replaced in output_rows:
        matches = pii_pattern.findall(original_texts[doc_id])
        pii_values = [
            match
            for match in matches
            if not match.isdigit() or luhn_sum(match) % 10 == 0
        ]
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_values or text == original_texts[doc_id]
