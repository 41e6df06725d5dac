"""All addresses, numbers and names in this module are synthetic test data."""

import random
import re

from scorebook.llm.pii import find_personal_data, sanitise
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *(
        "a@b.example",
        "192.0.2.1",
        "0.00255.0.9",
        "256",
        "4111 1111-1111 1111",
        "0" * 14,
    ),
    *(
        "+1 (202) 555-0100",
        "+44",
        "@",
        ".",
        "-",
        "_",
        " ",
        " ",
        "\n",
        "7",
        "x",
        "é",
        "\U0001f600",
    ),
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def direct_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(df):
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in collect_rows(find_personal_data(df).orderBy("doc_id"))
    ]


def test_direct_identifiers_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        *texts[:5],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
    ]
    # The reference regexes would take minutes or overflow the stack on these inputs.
    long_texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    all_spans = collect_pii_spans(
        with_conflicting_columns(documents(spark, texts + long_texts))
    )
    identifier_spans = [
        [span for span in spans if span[0] != "term"] for spans in all_spans
    ]
    assert identifier_spans == [
        *map(direct_spans, texts),
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_terms(
    spark, as_if_huge
):
    # The email's information content is ln(1009 / 3) = 5.82. Quillon discloses all but ln(5 / 3), or 91%.
    # Many words share a prefix with Quillon, but none with Zyxwort. "writes" is a common word.
    background = [f"{random_text(seed, 8)} writes quite often" for seed in range(1000)]
    topics = ("this", "that", "it")
    email_texts = [
        f"Quillon Zyxwort writes {topic}: qz@mail.example" for topic in topics
    ]
    duplicate_texts = ["Wendeline uses 192.0.2.7"] * 5
    df = documents(
        spark, email_texts + duplicate_texts + background + ["Quillon alone"]
    )
    sanitised = [text for _, text in sorted(collect_rows(sanitise(df)))]
    assert sanitised[:3] == [
        f"Qui* [REMOVED] writes {topic}: [EMAIL]" for topic in topics
    ]
    assert sanitised[3:] == ["[REMOVED] [REMOVED] [IP]"] * 5 + background + [
        "Quillon alone"
    ]


def test_redacts_quasi_identifiers_of_rare_entities(spark):
    # The names and addresses are synthetic.
    cases = [
        ("Zyxwort writes: qz@mail.example", "[REMOVED] writes: [EMAIL]"),
        ("Zyxwort often writes: qz@mail.example", "[REMOVED] often writes: [EMAIL]"),
        *[("Wendeline writes: 192.0.2.7", "[REMOVED] writes: [IP]")] * 40,
        ("Yarrowby writes: 192.0.2.8", "[REMOVED] writes: [IP]"),
        ("192.0.2.9ab writes: Vuxley", "[IP]ab writes: [REMOVED]"),
    ]
    background = [f"{random_text(seed, 8)} writes often" for seed in range(1200)]
    texts, masked = zip(*cases)
    sanitised_df = sanitise(documents(spark, [*texts, *background]))
    assert_rows(sanitised_df, enumerate([*masked, *background]))


def test_redacts_long_texts_with_many_quasi_identifiers(spark):
    num_terms = 20_000
    body = " ".join(f"zyx{i} é\U0001f600" for i in range(num_terms))
    topics = ("this", "that", "it", "more")
    background = [f"é plain {i}" for i in range(3000)]
    df = documents(
        spark, [f"{topic} a@b.example {body}" for topic in topics] + background
    )
    masked = " ".join(["[REMOVED] é\U0001f600"] * num_terms)
    sanitised = [text for _, text in sorted(collect_rows(sanitise(df)))]
    assert sanitised == [f"{topic} [EMAIL] {masked}" for topic in topics] + background


def test_masks_overlapping_spans_once_and_preserves_edge_case_rows(spark):
    masked_by_text = {
        "é\U0001f600 +00000000000000 and a@b.example": "é\U0001f600 [PHONE] and [EMAIL]",
        "192.0.2.1@b.example!": "[EMAIL]!",
        "\ufeffa@b.example\ufeff\ufffe": "\ufeff[EMAIL]\ufeff\ufffe",
        "0000 0000 0000 00.1.2.3": "[CARD][IP]",
    }
    texts = [*masked_by_text, *masked_by_text, *EDGE_CASE_TEXTS]
    df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    sanitised_df = sanitise(df)
    assert sanitised_df.dtypes == df.dtypes
    expected = [(masked_by_text.get(text, text), "extra") for text in texts]
    assert_rows(sanitised_df.select("text", "spans"), expected)


def test_empty_input(spark):
    assert collect_pii_spans(documents(spark, [])) == []
