"""Synthetic labelled sentences for training the detector, generated from templates. All values are fictitious.

The templates cover four cases: formats that are PII unless the context indicates otherwise, formats that are PII only
after a cue, hard negatives that are not PII even after a cue, and cue words used in an everyday sense that does not
indicate PII.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm.text import text_or_empty

# Each placeholder in a format is replaced with a random character from its alphabet.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}


class Template(NamedTuple):
    """A sentence prefix, a value format, and the PII kind of the value after that prefix (None if it is not PII)."""

    opening: str
    form: str
    kind: str | None


class TemplateSpec(NamedTuple):
    """The cue prefixes, misleading prefixes, unambiguous formats and ambiguous formats for one PII kind."""

    openings: tuple[str, ...]
    decoys: tuple[str, ...]
    evident: tuple[str, ...]
    ambiguous: tuple[str, ...]


TEMPLATE_SPECS = {
    "email": TemplateSpec(
        ("Email: ", "You can write to ", "For details contact ", "Mail Robin: "),
        ("The mail van stopped ", "Contact lenses are "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~##(at)~~~~(dot)org",
            "~~~ [at] ~~~~ [dot] ~~~~~~~~ [dot] net",
        ),
        ("~~~~~~ at ~~~~~ dot com", "~~~ at ~~~~~~~~~~ dot co dot uk"),
    ),
    "ip": TemplateSpec(
        ("client ", "IP address: ", "The host is "),
        (),
        ("2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%", "2001:db8::%%%%:%%%", "fe80::%%%%"),
        (),
    ),
    "card": TemplateSpec(
        (
            "Card number: ",
            "I paid with my Visa ",
            "credit card ",
            "card=",
            "The card on file is ",
        ),
        ("The card game scored ", "Total credit volume: ", "Visa fees came to "),
        (),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    "phone": TemplateSpec(
        (
            "Phone: ",
            "Please call me on ",
            "Tel. ",
            "My mobile is ",
            "Call Robin at ",
            "Fax (office): ",
        ),
        (
            "The cell size was ",
            "Call volume: ",
            "Mobile users grew to ",
            "Phone sales reached ",
        ),
        ("(###) ###-####", "###-###-####", "###.###.####"),
        (
            "### ### ####",
            "0## ########",
            "0#### #######",
            "###-####",
            "#" * 10,
            "#" * 7,
            "0# ## ## ## ##",
        ),
    ),
    "ssn": TemplateSpec(
        ("SSN: ", "social security number ", "My SSN is ", "The SSN of the spouse: "),
        ("Social security paid out ", "Taxpayer losses: "),
        ("###-##-####",),
        ("#########", "### ## ####"),
    ),
    "iban": TemplateSpec(
        (
            "IBAN: ",
            "Please transfer it to ",
            "bank account ",
            "The account for rent is ",
        ),
        ("The bank vault holds ", "Transfer log entry "),
        # Example numbers published in the IBAN registry.
        (
            "GB29 NWBK 6016 1331 9268 19",
            "DE89370400440532013000",
            "NL91 ABNA 0417 1643 00",
            "BE68539007547034",
        ),
        ("DE## #### #### #### #### ##", "ES######################"),
    ),
    "secret": TemplateSpec(
        (
            *(
                'token = "',
                "API_KEY=",
                "password: ",
                "secret = '",
                "Authorization: Bearer ",
                "SECRET_KEY_BASE=",
            ),
            *(
                "The key is ",
                "Her passcode was ",
                "Set the password to ",
                "The token for staging is ",
            ),
        ),
        (
            "The key idea: ",
            "A key factor is ",
            "The token count was ",
            "Secret ballots: ",
            "Password length: ",
        ),
        ("AKIA#" + "*" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 29),
        (
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "#" + "*" * 23,
            "~~~~~~#",
            "~~~~~###",
            "~~#~~**#**!~",
        ),
    ),
    "birthdate": TemplateSpec(
        (
            "Date of birth: ",
            "I was born on ",
            "DOB ",
            "Born in Avon on ",
            "Her birthday is ",
        ),
        ("The birth rate fell on ", "Birthday sale ends "),
        (),
        (
            "19##-0#-1#",
            "1#/0#/19##",
            "2#.1.200#",
            "1# June 19##",
            "October 2#, 19##",
            "4th of Feb 200#",
        ),
    ),
}

NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It read ",
    "That was ",
    "See also (",
    "Note: ",
    'value = "',
    "and so on.\n",
)
NON_PII_PREFIXES = (
    "Order number ",
    "Invoice: ",
    "serial no. ",
    "commit ",
    'checksum = "',
    "Version ",
    "Published ",
)
SUFFIXES = ("", " and more", ", as before", '"', "; then", "\nThe end")

# Times, versions and counts, which are not PII even after a card, phone or birthdate cue.
QUANTITY_FORMATS = ("1#:##:##", "1#.#.###0.4###", "#.##.9##.#", "#####", "######")
HARD_NEGATIVE_FORMATS = {
    "quantities": QUANTITY_FORMATS,
    "amounts": ("## ### ###", "# ## # ## # ## # ##"),
    "years": ("19##-20##", "20## 20## 20##"),
    "identifiers": ("978-#-###-#####-#", "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
}

# A plain word is labelled as a secret only after a password prefix.
WORD_FORMATS = ("~~~~~~~", "~~~~~~~~~~", "~~~~~~~~~~~~")
PASSWORD_PREFIXES = ("password: ", "pwd=", "Passphrase = ")
FIGURATIVE_PREFIXES = (
    "Here is the key: ",
    "Her secret: ",
    "The key to it all: ",
    "The secret of success: ",
)


def iter_builtin_templates() -> Iterator[Template]:
    """Yield the built-in templates."""

    def cross_product(
        prefixes: Iterable[str], formats: Iterable[str], kind: str | None = None
    ) -> Iterator[Template]:
        return (
            Template(prefix, value_format, kind)
            for prefix, value_format in product(prefixes, formats)
        )

    for kind, spec in TEMPLATE_SPECS.items():
        yield from cross_product(spec.openings, spec.evident + spec.ambiguous, kind)
        yield from cross_product(NEUTRAL_PREFIXES + spec.decoys, spec.evident, kind)
        yield from cross_product(NEUTRAL_PREFIXES + spec.decoys, spec.ambiguous)
        yield from cross_product(NON_PII_PREFIXES, spec.evident + spec.ambiguous)
        yield from cross_product(
            spec.decoys if kind == "secret" else spec.openings,
            QUANTITY_FORMATS + WORD_FORMATS,
        )
    for formats in (*HARD_NEGATIVE_FORMATS.values(), WORD_FORMATS):
        yield from cross_product(NEUTRAL_PREFIXES + NON_PII_PREFIXES, formats)
    yield from cross_product(PASSWORD_PREFIXES, (*WORD_FORMATS, "######"), "secret")
    yield from cross_product(FIGURATIVE_PREFIXES, WORD_FORMATS)


def generate_synthetic_sentences(
    spark: SparkSession, variants: int = 4, seed: int = 0
) -> DataFrame:
    """Generate ``variants`` sentences per built-in template, as ``text``, true ``spans`` and ``template`` index."""
    template_array = _to_array_column(iter_builtin_templates())
    df = spark.range(variants, numPartitions=1).select(
        "id", F.posexplode(template_array).alias("template", "parts")
    )
    return _render_templates(
        df, F.xxhash64(F.lit(seed), "id", "template"), F.lit(""), F.lit("")
    )


def inject_synthetic_sentences(
    docs: DataFrame, templates: Iterable[Template], seed: int = 0
) -> DataFrame:
    """Insert one synthetic sentence after the first sentence of each document.

    This produces labelled examples with context from a real corpus, in the schema of ``generate_synthetic_sentences``.
    PII already present in the documents is not labelled. If a text is null or has no sentence boundary, the synthetic
    sentence comes first. Identical texts get the same sentence, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    templates = list(templates)
    if not templates:
        raise ValueError("there must be a template to plant")
    text = text_or_empty()
    row_seed = F.xxhash64(F.lit(seed), text)
    df = docs.select(
        "text", F.pmod(row_seed, F.lit(len(templates))).cast("int").alias("template")
    )
    head = F.regexp_extract(text, r"(?s)^.*?[.!?]\s", 0)
    tail = F.concat(F.lit("\n"), F.substr(text, F.length(head) + 1))
    return _render_templates(
        df.withColumn("parts", _to_array_column(templates)[F.col("template")]),
        row_seed,
        head,
        tail,
    )


def _to_array_column(templates: Iterable[Template]) -> Column:
    return F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")


def _render_templates(
    df: DataFrame, row_seed: Column, head: Column, tail: Column
) -> DataFrame:
    """Render the template in each row's ``parts`` between ``head`` and ``tail``, seeded by ``row_seed``."""
    prefix, value_format, kind = (F.col("parts")[i] for i in range(3))

    def random_index(n_choices: int, position: Column) -> Column:
        return F.pmod(F.xxhash64("lot", position), F.lit(n_choices)).cast("int")

    def fill_placeholder(character: Column, position: Column) -> Column:
        replacements = (
            F.when(
                character == placeholder,
                F.substring(
                    F.lit(alphabet), random_index(len(alphabet), position) + 1, 1
                ),
            )
            for placeholder, alphabet in PLACEHOLDERS.items()
        )
        return F.coalesce(*replacements, character)

    value = F.array_join(F.transform(F.split(value_format, ""), fill_placeholder), "")
    suffix = F.lit(list(SUFFIXES))[random_index(len(SUFFIXES), F.lit(-1))]
    start = F.length(head) + F.length(prefix)
    span = F.struct(
        kind.alias("kind"),
        start.alias("start"),
        (start + F.length(value_format)).alias("end"),
    )
    spans = F.when(kind.isNotNull(), F.array(span)).otherwise(F.array())
    text = F.concat(head, prefix, value, suffix, tail)
    return df.withColumn("lot", row_seed).select(
        text.alias("text"), spans.alias("spans"), "template"
    )
