"""Tests for PII detection against Python regexes and held-out sentences. All PII values are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.llm import queries
from kinrank.llm.pii.candidates import CONTEXT_CHARS, propose
from kinrank.llm.pii.detector import find_min_cost_threshold, fit_detector
from kinrank.llm.pii.practice import (
    Template,
    inject_synthetic_sentences,
    generate_synthetic_sentences,
    iter_builtin_templates,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

FRAGMENTS = [
    *" .-@+_()\n😀é",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555 0100 ",
]

# Per PII kind: positive prefixes, hard-negative prefixes and value formats. None appear in the training data.
UNSEEN_TEMPLATE_PARTS = {
    "phone": (
        ("Telephone no. ", "You may call us on ", "His cell is now "),
        ("The cell total is ", "Fax pages sent: ", "The tally stood at "),
        ("0#.##.##.##.##", "0### ### ####", "########"),
    ),
    "secret": (
        ("my passphrase is ", "DB_PASSWD=", "The password for root was "),
        ("The key lesson: ", "Its key feature is ", "The model is "),
        ("~~~~~~~##", "~~#~~#~~#~", "~~~~####"),
    ),
    "birthdate": (
        ("She was born ", "Birthday: ", "Born at home on "),
        ("Birth records close ", "The fair opens on "),
        ("2# August 19##", "Dec. 1#, 200#", "0#/1#/200#"),
    ),
    "card": (
        ("Debit card no. ", "Charge her Amex "),
        ("Card sales rose to ", "The grid shows "),
        ("####-######-#####",),
    ),
    "ssn": (
        ("Taxpayer ID: ", "His SSN was "),
        ("Taxpayer money spent: ",),
        ("### ######",),
    ),
}


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_rule_spans(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *m.span())
            for kind, m in matches
            if REFERENCE_DETECTORS[kind][1](m[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return queries.personal_data_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fuzz_texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)),
    ]
    rows = [
        *edge_case_documents(),
        *((doc_id, text, None) for doc_id, text in enumerate(fuzz_texts)),
    ]
    actual = detector.find(
        create_documents_df(spark, rows, clashing=True).withColumn(
            "spans", F.lit("theirs")
        )
    ).collect()

    assert sort_rows(row[:3] for row in actual) == sort_rows(
        rows
    ) and preserves_conflicting_columns(actual)
    assert all(
        [span[:3] for span in row.spans if span.certain]
        == expected_rule_spans(row.text)
        for row in actual
    )
    assert {span.kind for row in actual for span in row.spans if span.certain} == set(
        REFERENCE_DETECTORS
    )


def test_redaction_depends_on_context(spark, detector):
    filler = generate_text(1, 300)
    positive_cases = {
        f"😀{filler} kim@mail.example {filler} 192.0.2.7": f"😀{filler} [EMAIL] {filler} [IP]",
        "+1 (202) 555-0142 or 4111-1111-1111-1111.": "[PHONE] or [CARD].",
        "4111111111111111@mail.example!": "[EMAIL]!",
        "Ring twice, then try (202) 555-0187 again.": "Ring twice, then try [PHONE] again.",
        "Her debit card is 1234 5678 9012 3456 now.": "Her debit card is [CARD] now.",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "Born 1984-02-29, kim [at] mail [dot] example": "Born [BIRTHDATE], [EMAIL]",
        "Seen from 2001:db8::7 with 000-12-3456 on file": "Seen from [IP] with [SSN] on file",
    }
    negative_cases = [
        "The counter reached 1234567890123456 today.",
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567 on 2020-02-29.",
        "Tracking 202-555-0187, due at 12:30:45 with 1.2.300.4",
        filler,
        "",
        None,
    ]
    expected = positive_cases | {text: text for text in negative_cases}
    redacted = detector.redact(
        create_documents_df(spark, list(enumerate(expected)), clashing=True)
    )
    assert [row.text for row in sorted(redacted.collect())] == list(expected.values())
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        redacted._jdf.queryExecution().executedPlan().toString(),
    )


def test_cue_words_in_non_pii_context_do_not_trigger_redaction(spark, detector):
    positive_cases = {
        "the password is hunter22": "the password is [SECRET]",
        "Our wifi password was 'blue42sky'.": "Our wifi password was '[SECRET]'.",
        "Password: sunshine": "Password: [SECRET]",
        "Tel: 01 23 45 67 89": "Tel: [PHONE]",
        "I was born on 3 March 1984": "I was born on [BIRTHDATE]",
        "Kim (born July 4th, 1990) sings.": "Kim (born [BIRTHDATE]) sings.",
    }
    negative_cases = [
        "The key point: simplicity matters",
        "The cell count was 1234567",
        "A password is required.",
        "The secret ingredient: cinnamon.",
        "The treaty was signed on 3 March 1984.",
        "The draw gave 01 23 45 67 89",
    ]
    expected = positive_cases | {text: text for text in negative_cases}
    redacted = detector.redact(
        create_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert [row.text for row in sorted(redacted)] == list(expected.values())


def unseen_templates():
    for kind, (
        positive_prefixes,
        negative_prefixes,
        formats,
    ) in UNSEEN_TEMPLATE_PARTS.items():
        yield from (
            Template(prefix, fmt, kind)
            for prefix in positive_prefixes
            for fmt in formats
        )
        yield from (
            Template(prefix, fmt, None)
            for prefix in negative_prefixes
            for fmt in formats
        )


def test_precision_and_recall_on_unseen_templates_in_sample_data(
    spark, detector, sample_folder
):
    unseen = list(unseen_templates())
    seen = {part for template in iter_builtin_templates() for part in template[:2]}
    assert not seen & {part for template in unseen for part in template[:2]}
    clean_docs = queries.read_corpus_table(spark, sample_folder).where(
        ~F.col("text").rlike("[0-9@=]")
    )
    metrics = detector.evaluate(
        inject_synthetic_sentences(clean_docs, unseen)
    ).collect()
    n_true = sum(row.n_true for row in metrics)
    n_found = sum(row.n_found for row in metrics)
    true_positives = sum(row.n_true * (row.recall or 0) for row in metrics)
    assert (
        n_true > 50
        and true_positives >= 0.9 * n_true
        and true_positives >= 0.9 * n_found
    )


def test_injection_and_evaluation_on_edge_case_documents(spark, detector):
    docs = create_documents_df(
        spark,
        [(1, "Één. Two. Three"), (2, None), (None, "no end, a@b.c")],
        clashing=True,
    )
    injected = inject_synthetic_sentences(
        docs, [Template("SSN: ", "000-12-3456", "ssn")]
    )
    assert sorted(row.spans[0].start for row in injected.collect()) == [5, 5, 10]
    assert sort_rows(detector.evaluate(injected)) == [
        ("email", 0, 1, 0.0, None),
        ("ssn", 3, 3, 1.0, 1.0),
    ]


def test_earlier_match_does_not_mask_cue_word(spark, detector):
    # The numbers and the password are synthetic.
    expected = {
        "Phone: 202 555 0187, 202 555 0188": "Phone: [PHONE], [PHONE]",
        "Note: password: hunter22": "Note: password: [SECRET]",
        "SSN: 000123456, 000123457": "SSN: [SSN], [SSN]",
        "Invoice 2025550100, (202) 555-0187": "Invoice 2025550100, [PHONE]",
        "It read 202 555 0187, 202 555 0188": "It read 202 555 0187, 202 555 0188",
    }
    redacted = detector.redact(
        create_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert [row.text for row in sorted(redacted)] == list(expected.values())


def test_span_context_matches_surrounding_text_across_page_boundaries(spark):
    # The numbers and the password are synthetic.
    texts = [
        "😀" * offset + "202 555 0187,\n202 555 0188 é: password: hunter22"
        for offset in (0, 5, *range(440, 560))
    ]
    actual = (
        create_documents_df(spark, list(enumerate(texts)))
        .select("text", propose(F.col("text")).alias("spans"))
        .collect()
    )
    for text, spans in actual:
        expected = [
            (text[: span.start][-CONTEXT_CHARS:], text[span.end :][:CONTEXT_CHARS])
            for span in spans
        ]
        assert (
            len(spans) >= 4
            and [(span.before, span.after) for span in spans] == expected
        )


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    rows = detector.find(
        generate_synthetic_sentences(spark, variants=1, seed=9).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    predicted = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.certain
    }
    rule_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if span.certain
    }
    expected = {(row.text, *span) for row in rows for span in row.truth} - rule_spans
    assert len(predicted & expected) >= 0.97 * len(expected) and len(
        predicted & expected
    ) >= 0.9 * len(predicted)


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    runs = ["1" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" + "(" * 200_000]
    expected = {text: text for text in runs}
    expected |= {
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "é a@b.c " * 9999: "é [EMAIL] " * 9999,
    }
    redacted = detector.redact(
        create_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert [row.text for row in sorted(redacted)] == list(expected.values())


def test_threshold_depends_on_false_negative_cost():
    probabilities = np.array([0.1, 0.3, 0.5, 0.5, 0.9])
    labels = np.array([0, 1, 0, 0, 1])
    assert find_min_cost_threshold(probabilities, labels, miss_cost=4) == pytest.approx(
        0.2
    )
    assert find_min_cost_threshold(probabilities, labels, miss_cost=1) == pytest.approx(
        0.7
    )


def test_untrained_detector_redacts_only_rule_based_spans(spark):
    untrained = fit_detector(generate_synthetic_sentences(spark, variants=0))
    assert (
        untrained.redact(create_documents_df(spark, [(1, "a@b.c, SSN 000-12-3456")]))
        .first()
        .text
        == "[EMAIL], SSN 000-12-3456"
    )
    assert untrained.find(create_documents_df(spark, [])).isEmpty()


def test_personal_data_spans_on_sample_data(spark, sample_folder):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_folder).collect()
    }
    for doc_id, text, _ in read_stored_rows(sample_folder):
        spans, row = expected_rule_spans(text), rows_by_id.pop(doc_id)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not rows_by_id
