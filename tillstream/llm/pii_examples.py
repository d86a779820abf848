"""Generate labelled examples for the span model: synthetic PII and hard negatives mixed with corpus words.

Corpora do not come with PII annotations, so all values are generated randomly from templates.
"""

import random
import re
import string
from collections.abc import Sequence

from tillstream.llm.pii_patterns import PATTERN_PII_TYPES, extract_digits, passes_luhn
from tillstream.llm.pii_segments import compute_iban_remainder

PII_TYPES = (
    *PATTERN_PII_TYPES,
    "secret",
    "ssn",
    "iban",
    "name",
    "address",
    "birthdate",
)

# Templates per PII type, with hard negatives (non-PII look-alikes) under None. A placeholder is an `_ALPHABETS` key
# plus a length, or one of: word, Word, n (a small number), octet, big (a number above the octet range).
VALUE_TEMPLATES = {
    "email": (
        "{word}@{word}.example",
        "{word}.{word}@{word}.example.org",
        "{word}{d2}@{word}{d1}.example.net",
        "{Word}_{word}+{word}@{word}-{word}.example",
        "{word} [at] {word} [dot] example",
        "{word}.{word} [at] {word}.example",
        "{word}(at){word}.example",
        "{word} (at) {word} (dot) example",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "2001:db8:{x4}:{x4}:{x4}:{x3}:{x4}:{x4}",
        "2001:db8:{x4}::{x4}",
        "fe80::{x4}:{x3}:{x4}",
    ),
    "card": (
        "4{d15}",
        "5{d3} {d4} {d4} {d4}",
        "4{d3}-{d4}-{d4}-{d4}",
        "37{d2} {d6} {d5}",
        "34{d13}",
        "4{d3}.{d4}.{d4}.{d4}",
    ),
    "phone": (
        "+1 ({d3}) {d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d11}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "{d3}.{d3}.{d4}",
        "1-{d3}-{d3}-{d4}",
        "0{d2} {d4} {d4}",
        "0{d1} {d2} {d2} {d2} {d2}",
        "0{d3}/{d7}",
    ),
    "secret": (
        "{x32}",
        "{x40}",
        "{X40}",
        "{x64}",
        "{b32}",
        "AKIA{U15}{d1}",
        "ghp_{b36}",
        "sk-{b40}",
        "xoxb-{d11}-{b24}",
    ),
    "ssn": ("{d3}-{d2}-{d4}",),
    "iban": (
        "DE00{d18}",
        "DE00 {d4} {d4} {d4} {d4} {d2}",
        "GB00 BANK {d4} {d4} {d4} {d2}",
        "FR00{d23}",
        "ES00{d20}",
    ),
    "name": (
        "Mr. {Word} {Word}",
        "Mrs. {Word}",
        "Ms {Word} {Word}",
        "Dr. {Word} {Word}",
        "Herr {Word}",
        "Mme {Word} {Word}",
    ),
    "address": (
        "{n} {Word} Street",
        "{n} {Word} {Word} Road",
        "{n} {Word} Avenue",
        "{n} {Word} Lane",
        "{n} rue {Word}",
    ),
    "birthdate": ("19{d2}-0{d1}-1{d1}", "1{d1}/0{d1}/19{d2}", "2{d1}.0{d1}.19{d2}"),
    None: (
        "{n}",
        "{n} {n} {n}",
        "{n} {Word}",
        "{Word} {n}",
        "{word}{n}",
        "20{d2}",
        "19{d2}-20{d2}",
        "{n}.{d2}",
        "{n},{d3}",
        "{d1}.{d1}",
        "{d1}.{n}.{n}",
        "{big}.{octet}.{big}.{octet}",
        "{octet}.{big}.{octet}.{octet}",
        "{d6}",
        "{d10}",
        "{d16}",
        "{d16}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        " ".join(["{d4}"] * 12),
        " ".join(["{n}"] * 9),
        "978-{d1}-{d3}-{d5}-{d1}",
        "20{d2}-0{d1}-1{d1}",
        "1{d1}/0{d1}/20{d2}",
        "2{d1}.0{d1}.20{d2}",
        "1{d1}:{d2}:{d2}",
        "{U3}-{d4}",
        "{x7}",
        "@{word}",
    ),
}

# Context that may precede a value. A date only counts as PII after a birthdate prefix.
CONTEXT_PREFIXES = {
    "email": ("", "", "email: ", "write to ", "contact "),
    "ip": ("", "", "IP ", "from ", "host "),
    "card": ("", "", "card ", "card number: "),
    "phone": ("", "", "call ", "phone: ", "Tel. "),
    "secret": (
        "",
        'token = "',
        "api_key=",
        "secret: ",
        "password: ",
        "Bearer ",
        "key '",
    ),
    "ssn": ("", "SSN ", "social security number "),
    "iban": ("", "IBAN ", "account: "),
    "name": ("", "Dear ", "by "),
    "address": ("", "lives at ", "address: "),
    "birthdate": ("born ", "born on ", "DOB: ", "date of birth: ", "geboren am "),
    None: (
        "",
        "",
        "",
        "",
        "version ",
        "order ",
        "on ",
        "in ",
        "page ",
        "ISBN ",
        "No. ",
        "$",
        "date: ",
    ),
}
NON_PII_DATE_PREFIXES = ("", "on ", "am ", "date: ")

_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "U": string.ascii_uppercase + string.digits,
    "b": string.ascii_letters + string.digits,
}
_SEPARATORS = (" ", " ", " ", " ", " ", ", ", ". ", ".\n", "\n", " | ", "! ")


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder.lower() == "word":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.title() if placeholder == "Word" else word
    number_ranges = {
        "n": range(1, 10 ** rng.randint(1, 4)),
        "octet": range(256),
        "big": range(256, 1000),
    }
    if placeholder in number_ranges:
        return str(rng.choice(number_ranges[placeholder]))
    return "".join(rng.choices(_ALPHABETS[placeholder[0]], k=int(placeholder[1:])))


def generate_synthetic_value(pii_type: str | None, rng: random.Random) -> str:
    """Generate a value of the given type. Cards and IBANs have valid checksums; long negatives fail the Luhn check."""
    template = rng.choice(VALUE_TEMPLATES[pii_type])
    while True:
        value = re.sub(
            r"\{(\w+)\}", lambda match: _fill_placeholder(match[1], rng), template
        )
        if pii_type == "iban":
            return f"{value[:2]}{98 - compute_iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        digits = extract_digits(value)
        if (
            pii_type not in ("card", None)
            or len(digits) < 13
            or passes_luhn(digits) == (pii_type == "card")
        ):
            return value


def generate_synthetic_passage(
    words: Sequence[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Embed one or two PII values or hard negatives in filler words. Return the text and (type, start, end) PII spans."""

    def generate_filler(word_counts: Sequence[int]) -> str:
        sampled_words = [
            rng.choice(words) if words else _fill_placeholder("word", rng)
            for _ in range(rng.choice(word_counts))
        ]
        return "".join(word + rng.choice(_SEPARATORS) for word in sampled_words)

    text, spans = generate_filler((0, 2, 3, 6)), []
    for word_counts in rng.choice(
        ([(0, 2, 3, 6)], [(0, 2, 3, 6)], [(0, 1, 2), (0, 2)])
    ):
        pii_type = rng.choice((*PII_TYPES, "phone", "secret", "birthdate", *[None] * 8))
        prefix = rng.choice(CONTEXT_PREFIXES[pii_type])
        value = generate_synthetic_value(pii_type, rng)
        if pii_type == "birthdate" and rng.random() < 0.6:
            pii_type = None
            prefix = rng.choice(NON_PII_DATE_PREFIXES)
        text += prefix + value
        if pii_type:
            spans.append((pii_type, len(text) - len(value), len(text)))
        text += (
            (prefix[-1] if prefix.endswith(("'", '"')) else "")
            + rng.choice(_SEPARATORS)
            + generate_filler(word_counts)
        )
    return text, spans
