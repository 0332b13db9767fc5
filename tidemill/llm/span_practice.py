"""Synthetic annotated sentences for training the PII detector when no annotated corpus is available."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm import corpus

ANNOTATED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"

# Each placeholder in a format is replaced with one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# For each PII kind: cue phrases, unambiguous formats, and ambiguous formats that require a cue phrase.
_PII_TEMPLATES = {
    "tel": (
        ["call me on ", "Phone: ", "Tel. ", "my mobile is ", "fax ", "Telefon "],
        ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
        ["##########", "### ####", "0### #######", "### ### ###"],
    ),
    "ssn": (
        ["SSN: ", "social security number ", "my tax id is "],
        ["1##-4#-2###"],
        ["#########", "### ## ####"],
    ),
    "birthdate": (
        ["born on ", "DOB: ", "date of birth ", "geboren am "],
        [],
        ["19##-0#-1#", "1#.0#.19##", "1/2#/##"],
    ),
    "iban": (
        ["IBAN ", "to account ", "bank details: "],
        ["DE00 #### #### #### #### ##", "GB00ABCD" + "#" * 14],
        [],
    ),
    "netaddress": (
        ["client ", "IP address ", "MAC: "],
        ["2001:db8::%%%%", "2001" + ":%%%%" * 7, "0%" + ":%%" * 5],
        [],
    ),
    "mailbox": (
        ["email ", "contact: ", "write to "],
        ["a**** [at] example [dot] org", "b.****(at)example.com"],
        [],
    ),
    "secret": (
        [
            "password=",
            'token = "',
            "my password is ",
            "api_key: ",
            "Bearer ",
            "secret='",
        ],
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
        [
            "a#" + "%" * 14,
            "b#" + "%" * 30,
            "c#" + "%" * 38,
            "x#" + "*" * 8,
            "y#" + "*" * 22,
        ],
    ),
}
_NON_PII_PHRASES = [
    "order ",
    "Invoice no. ",
    "ISBN ",
    "version ",
    "commit ",
    "checksum=",
    "serial: ",
    "published ",
]
_NON_PII_FORMATS = [
    "1#:3#:2#",
    "19##-20##",
    "978-#-###-#####-#",
    "#.#.##",
    "AB## #### ####",
    "XY" + "#" * 16,
    "#" * 16,
    "1##.1#.2#.1##",
    "meet (at) noon",
    "docs/v#/index",
    "model-####x",
]
_FILLER_WORDS = "the a and of we it is was for with from this that see here then after please note our new".split()


def generate_annotated_sentences(
    spark: SparkSession, num_sentences: int = 4000
) -> DataFrame:
    """Generate sentences that each contain either one annotated PII span or a hard negative that resembles PII."""
    rng = random.Random(0)
    return corpus.create_literal_df(
        spark,
        [(doc_id, *_generate_sentence(rng)) for doc_id in range(num_sentences)],
        ANNOTATED_SCHEMA,
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice(list(_PII_TEMPLATES))
    is_pii = rng.random() < 0.5
    cues, unambiguous_formats, ambiguous_formats = _PII_TEMPLATES[kind]
    if is_pii:
        value_format = rng.choice(unambiguous_formats + ambiguous_formats)
        cue = (
            ""
            if value_format in unambiguous_formats and rng.random() < 0.5
            else rng.choice(cues)
        )
    else:
        value_format = rng.choice(
            ambiguous_formats
            if ambiguous_formats and rng.random() < 0.8
            else _NON_PII_FORMATS
        )
        cue = "" if rng.random() < 0.5 else rng.choice(_NON_PII_PHRASES)
        if cue and rng.random() < 0.2:
            cue = f"{rng.choice(cues)}see below, {cue}"
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in value_format
    )
    if is_pii and kind == "iban":
        value = _with_check_digits(value)

    leading_filler, trailing_filler = (
        " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(8))) for _ in range(2)
    )
    prefix = f"{leading_filler} {cue}"
    unit = " items" if not is_pii and rng.random() < 0.1 else ""
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if is_pii
        else []
    )
    return f"{prefix}{value}{unit} {trailing_filler}", spans


def _with_check_digits(iban: str) -> str:
    digits = "".join(
        str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
    )
    return f"{iban[:2]}{98 - int(digits) % 97:02}{iban[4:]}"
