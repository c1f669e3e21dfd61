"""Synthetic training examples for the PII detector, for teams without annotated documents.

Real PII is unsuitable for a shared training set. These sentences contain synthetic values in common
formats, plus hard negatives that must not be redacted, such as order numbers, timestamps or hashes.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from wayfare.operators.key_ranges import array_literal

# Placeholders: # = digit, N = digit 2-9, H = hex digit, O = octet, W = word, T = top-level domain.
_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W(at)W(dot)W",
        "W.W at W dot T",
        "W at W dot W dot T",
        "W @ W.T",
        "W_##[at]W.W",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH::HHHH",
        "fe80::HHHH:HHH:HHHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37#############",
        "34## ###### #####",
        "4############",
        "4###.####.####.####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+44 ## #### ####",
        "+49 ### #######",
        "+33 # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "(0N#) ### ####",
    ),
}
# Plain numbers that count as phone numbers only when preceded by a phone keyword.
_CONTEXT_DEPENDENT_PHONES = ("N##N######", "0N#########", "N## ### ####")
_HARD_NEGATIVE_FORMATS = (
    "#########",
    "##########",
    "N#########",
    "############",
    "17###########",
    "978##########",
    "###############",
    "################",
    "#### #### #### ####",
    "####-####-####",
    "### ### ###",
    "N## ### ####",
    "## ### ###",
    "20##-0#-1#",
    "1#:N#:##",
    "HH:HH:HH:HH:HH:HH",
    "#.##.N###.###",
    "HHHHHHHHHHHHHHHHHH",
    "Ha##########bH",
    "Hc###############",
    "##########eHHH",
    "#.#",
    "####",
    "W at W.W",
    "W at W.W",
    "W at #.##",
    "W at W dot W",
    "##.###.###",
    "W-###-###-####-##",
)
_PREFIXES = {
    "email": ("email ", "write to ", "E-Mail: ", "contact "),
    "ip": ("host ", "login from ", "IP: ", "server address "),
    "card": ("card ", "paid with Visa ", "Amex: ", "credit card no. "),
    "phone": ("call ", "Tel: ", "phone number is ", "mobile ", "fax "),
    None: (
        "order ",
        "invoice no. ",
        "ISBN ",
        "serial: ",
        "tracking ",
        "version ",
        "id=",
        "total ",
    ),
}
_NEUTRAL_PREFIXES = ("", "W ", "W W ", "W, ", "W: ", 'W = "', "W=", "W.\n", "W ## ")
_SUFFIXES = ("", " W", " W W", ". W", ", W", '" W', "\nW")
_EXAMPLE_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` annotated sentences for ``fit_detector``; about half are negatives."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(count)]
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(examples, _EXAMPLE_TYPE))
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(_FORMATS)) if rng.random() < 0.5 else None
    has_keyword = rng.random() < 0.4
    formats = _FORMATS.get(kind, _HARD_NEGATIVE_FORMATS)
    if kind == "phone" and has_keyword:
        formats += _CONTEXT_DEPENDENT_PHONES
    value = _fill_template(rng.choice(formats), rng)
    if kind == "card":
        value = _append_check_digit(value[:-1])
    prefix = _fill_template(
        rng.choice(_NEUTRAL_PREFIXES), rng
    ) + has_keyword * rng.choice(_PREFIXES[kind])
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {
        "text": prefix + value + _fill_template(rng.choice(_SUFFIXES), rng),
        "spans": spans,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "H": lambda: rng.choice("0123456789abcdef"),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "T": lambda: rng.choice(("com", "org", "net", "edu")),
    }
    return re.sub("[#NHOWT]", lambda match: generators[match[0]](), template)


def _append_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return number + str(-total % 10)
