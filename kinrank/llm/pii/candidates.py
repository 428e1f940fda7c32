"""Candidate span generators, and the features that distinguish PII from false positives.

All candidates for a text are kept in a single array in its row. Offsets are in code points, and ends are exclusive. The
patterns use possessive quantifiers and match only at the start of a run, to avoid catastrophic backtracking and deep
recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinrank.llm.text import let

CONTEXT_CHARS = 32
MIN_SPAN_CHARS = 5

# Taking a substring scans the text from the start, so the text is first split into pages of this many characters.
PAGE_CHARS = 512

PASSWORD_CUES = "password|passwd|pwd|passphrase|passcode"

# PII kinds in tie-breaking order, each with the cue words that typically precede it.
CUES = {
    "email": "e-?mail|mail|write to|contact",
    "ip": "ip|ipv6|address|host|client",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|tel|call|mobile|cell|fax",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": f"token|key|apikey|secret|bearer|{PASSWORD_CUES}",
    "birthdate": "born|birth|birthday|dob",
}
PII_KINDS = tuple(CUES)

# Cue words indicating that the following number or code is not PII.
NON_PII_CUES = "order|invoice|isbn|serial|tracking|version|build|commit|checksum|sha|part|item|ticket|published|updated"

# Words that can link a cue to its value. Any other word suggests an unrelated use, as in "key point" or "cell count".
LINKING_WORDS = (
    "numbers?|no|nr|id|code|is|was|are|were|has|been|will|be|reads|now|set|changed|"
    "to|on|at|of|in|for|from|me|us|him|her|them|it|my|our|his|their|your|the|this"
)
MONTHS = (
    "Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|"
    "Aug(?:ust)?|Sep(?:t|tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    return (F.regexp_count(value, F.lit(":")) == 7) | (
        value.contains("::") & value.rlike("[0-9]")
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(value)
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates for one PII kind.

    ``hint`` is a prefilter: only texts that match it are searched. ``check`` validates a match's checksum or canonical
    form. If the generator is ``decisive``, a valid match is treated as PII regardless of the model's score.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    decisive: bool = False


DIGIT, ASSIGNMENT = "[0-9]", "[=:]"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DAY = r"[0-9]{1,2}+(?:st|nd|rd|th|\.)?"
_mixes_letters_and_digits = _matches("[A-Za-z][0-9]|[0-9][A-Za-z]")

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _matches("@"),
        decisive=True,
    ),
    CandidateGenerator(
        "ip",
        DIGIT,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        decisive=True,
    ),
    CandidateGenerator(
        "card", DIGIT, r"[0-9](?:[\x20-]?[0-9])++", _is_card, decisive=True
    ),
    CandidateGenerator(
        "phone", DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, decisive=True
    ),
    CandidateGenerator(
        "email",
        r"(?i)dot[\]) ]",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        _matches(r"[\[(]"),
    ),
    CandidateGenerator(
        "ip",
        ASSIGNMENT,
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "phone",
        DIGIT,
        r"(?=[0-9(])(?<![0-9])(?:[0-9]{2,3}(?:[ .-][0-9]{2}){3,4}"
        r"|(?:\([0-9]{2,4}\) ?|[0-9]{2,5}[ ./-]?)?[0-9]{3,4}[ .-]?[0-9]{4})(?![0-9])",
        _matches(r"^(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"),
    ),
    CandidateGenerator(
        "ssn",
        DIGIT,
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _matches("-..-"),
    ),
    CandidateGenerator(
        "iban",
        DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
    ),
    CandidateGenerator(
        "secret",
        DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _matches("^(AKIA|gh[pos]_|sk[_-])"),
    ),
    CandidateGenerator(
        "secret",
        ASSIGNMENT,
        r"""(?<=[=:] ?["']?)[^\s"',;=:/]{6,}+""",
        _mixes_letters_and_digits,
    ),
    CandidateGenerator(
        "birthdate",
        DIGIT,
        r"(?=[0-9A-Z])(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        rf"|(?:{_DAY} (?:of )?(?:{MONTHS})\.?|(?:{MONTHS})\.? {_DAY}),? [0-9]{{4}})(?![0-9])",
        _matches("(19|20)[0-9]{2}"),
    ),
    CandidateGenerator(
        "secret",
        DIGIT,
        r"""(?<=[ "'])(?=[^\s"',;.0-9]*+[0-9])(?<= (?:is|was|to|be|now|reads) ["']?)[^\s"',;.]{6,}+""",
        _mixes_letters_and_digits,
    ),
)


def _pattern_count_feature(pattern: str) -> Callable[[Column], Column]:
    return lambda span: F.regexp_count(span["value"], F.lit(pattern))


def _generator_feature(generator_id: int) -> Callable[[Column], Column]:
    return lambda span: span["generator"] == generator_id


def _whole_word_pattern(alternatives: str) -> str:
    return rf"(?<!\p{{L}})(?i:{alternatives})(?!\p{{L}})"


def _has_cue(left_context: Column, cues: str) -> Column:
    return left_context.rlike(_whole_word_pattern(cues))


def _context_from_last_cue(left_context: Column, cues: str) -> Column:
    """Return the context starting at the last cue, or an empty string if there is no cue."""
    return F.regexp_extract(left_context, f"(?s)^.*({_whole_word_pattern(cues)}.*)", 1)


_NOT_LINKING_WORD = rf"(?!{_whole_word_pattern(LINKING_WORDS)})"

FEATURES: dict[str, Callable[[Column], Column]] = {
    "checked": lambda span: span["checked"],
    "n_chars": lambda span: span["end"] - span["start"],
    "n_digits": _pattern_count_feature("[0-9]"),
    "n_letters": _pattern_count_feature("[A-Za-z]"),
    "n_groups": _pattern_count_feature("[0-9]++"),
    "plain_word": lambda span: span["value"].rlike(r"^\p{L}[\p{Ll}-]*+\p{Punct}?\z"),
    "own_cue": lambda span: span["from_cue"] != "",
    "words_since_cue": lambda span: F.regexp_count(
        span["from_cue"], F.lit(rf"\P{{L}}{_NOT_LINKING_WORD}\p{{L}}")
    ),
    "cue_in_compound": lambda span: span["from_cue"].rlike(
        rf"^(?i:social )?+\p{{L}}++ {_NOT_LINKING_WORD}\p{{Ll}}"
    ),
    "password_cue": lambda span: _has_cue(span["from_cue"], PASSWORD_CUES),
    "other_cue": lambda span: span["other_cue"],
    "assigned": lambda span: span["before"].rlike(r"""[=:] ?["']?\z"""),
    "glued": lambda span: span["before"].rlike(r"(\w|[0-9][./-])\z")
    | span["after"].rlike(r"^(\w|[./-][0-9])"),
    **{
        f"generator_{generator_id}": _generator_feature(generator_id)
        for generator_id in range(len(GENERATORS))
    },
}


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        ),
    )


def split_into_pages(text: Column) -> Column:
    """Split the text into an array of pages for use with ``between``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)


def between(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a paged text. ``end`` may exceed the text length."""
    first_page, last_page = (
        F.floor(offset / PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = F.array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return F.substring(page_text, start % PAGE_CHARS + 1, end - start)


def propose(text: Column) -> Column:
    """Return the matches of all generators in a text, with their offsets and context. Matches may overlap."""

    def search(hint: str) -> Column:
        generator_ids = [
            i for i, generator in enumerate(GENERATORS) if generator.hint == hint
        ]
        matches = let(
            split_into_pages(text),
            lambda pages: F.concat(
                *(_find_matches(text, pages, i) for i in generator_ids)
            ),
        )
        return F.when(text.rlike(hint), matches).otherwise(F.array())

    return F.concat(
        *map(search, dict.fromkeys(generator.hint for generator in GENERATORS))
    )


def featurize_spans(candidates: Column) -> Column:
    """Convert candidate spans to structs of ``kind``, ``start``, ``end``, ``certain`` and nested ``features``."""

    def featurize(span: Column) -> Column:
        features = F.struct(
            *(
                feature(span).cast("double").alias(name)
                for name, feature in FEATURES.items()
            )
        )
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(
            *span_fields,
            (span["decisive"] & span["checked"]).alias("certain"),
            features.alias("features"),
        )

    return F.transform(candidates, featurize)


def _find_matches(text: Column, pages: Column, generator_id: int) -> Column:
    """Find one generator's matches. Spark returns only matches and gaps, so offsets are summed from their lengths."""
    generator = GENERATORS[generator_id]

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(values[i])
            left_context = between(
                pages, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            # A non-PII cue applies only to the match that follows it, so it cannot suppress PII later in the text.
            lookback = F.length(gaps[i]) + F.coalesce(
                F.length(F.get(values, i - 1)), F.lit(0)
            )
            cue_window = F.substring(left_context, -lookback, lookback)
            fields = {
                "generator": F.lit(generator_id),
                "kind": F.lit(generator.kind),
                "decisive": F.lit(generator.decisive),
                "start": start,
                "end": end,
                "value": values[i],
                "before": left_context,
                "after": between(pages, end, end + CONTEXT_CHARS),
                "checked": generator.check(values[i]),
                "from_cue": _context_from_last_cue(left_context, CUES[generator.kind]),
                "other_cue": _has_cue(cue_window, NON_PII_CUES),
            }
            is_long_enough = F.length(values[i]) >= MIN_SPAN_CHARS
            return F.when(
                is_long_enough,
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.filter(
            F.transform(prefix_scan(end_deltas, lambda a, b: a + b), build_span),
            lambda span: span.isNotNull(),
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_if_matched
    )
