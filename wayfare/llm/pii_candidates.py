"""Generate candidate PII spans and their features as row-level Spark SQL expressions.

Offsets are zero-based code point positions, and ends are exclusive. The patterns run in linear
time: each can match only at the start of a run of its characters, and no repeated group backtracks.
"""

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT | @ )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
_CONTEXT_CHARACTERS = 32


def _rlike_sql(value: str, pattern: str) -> str:
    return f"({value} RLIKE r'{pattern}')"


# The checks and features below reference a candidate struct ``c`` with the matched ``value``, its
# ``digits``, and the context ``before`` and ``after`` the match.
_HAS_VALID_OCTETS = _rlike_sql("c.value", rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
_PASSES_LUHN = """if(length(c.digits) BETWEEN 2 AND 19,
    aggregate(
        transform(split(reverse(c.digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0,
    false)"""


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost non-overlapping matches of ``pattern``.

    A match that satisfies the SQL predicate ``certain`` counts as PII regardless of model score.
    """

    kind: str
    pattern: str
    certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", "true"
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _HAS_VALID_OCTETS
    ),
    CandidateGenerator(
        "card", "[0-9](?:[ -]?[0-9])++", f"length(c.digits) >= 16 AND {_PASSES_LUHN}"
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(c.digits) BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_OBFUSCATED_AT}{_LABEL}++(?:{_OBFUSCATED_DOT}{_LABEL}++)++",
    ),
    CandidateGenerator("ip", r"(?<![0-9])(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3}+"),
    CandidateGenerator(
        "ip", "(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+"
    ),
    CandidateGenerator("card", "(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|[0-9]{4}(?:\1[0-9]{4}){2})",
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}+"
    ),
    CandidateGenerator("phone", r"(?<![0-9])0[1-9]([ .])[0-9]{2}(?:\1[0-9]{2}){3}"),
    CandidateGenerator("phone", "(?<![0-9])[0-9]{9,12}+(?![0-9])"),
)

# Context keywords that indicate each kind of PII, or a number that is not PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|pay|paid|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "other": "order|invoice|isbn|serial|tracking|ref|id|sku|version|total|time|timestamp|part",
}

FEATURES = {
    "generator": "c.generator",
    "kind": "c.kind",
    "length": "least(length(c.value), 48) div 3",
    "digits": "least(length(c.digits), 24)",
    "first_digit": "coalesce(try_cast(left(c.digits, 1) AS int), 10)",
    "groups": "least(regexp_count(c.value, '[0-9A-Za-z]+'), 10)",
    "luhn": _PASSES_LUHN,
    "octets": _HAS_VALID_OCTETS,
    "bracket": _rlike_sql("c.value", r"[\[(]"),
    "space": "contains(c.value, ' ')",
    "dash": "contains(c.value, '-')",
    "dot": "contains(c.value, '.')",
    "elision": "contains(c.value, '::')",
    "known_domain": _rlike_sql("c.value", r"\W(?:com|org|net|edu|gov|info|io|uk)$"),
    "glued_before": _rlike_sql("c.before", r"[\p{L}\p{N}_+/]\z"),
    "glued_after": _rlike_sql("c.after", r"^(?:[\p{L}\p{N}_@]|[.:/-][0-9])"),
    "number_before": _rlike_sql("c.before", r"[0-9][ .-]\z"),
    **{
        f"{name}_cue": _rlike_sql("lower(c.before)", rf"\b(?:{keywords})\b")
        for name, keywords in _CONTEXT_KEYWORDS.items()
    },
}


def candidates_sql(text: str) -> str:
    """Build SQL for an array of ``kind`` (index), ``start``, ``end``, ``certain``, ``features``."""
    matches_by_guard = {"@": [], "spelled": [], "digit": []}
    for generator_index, generator in enumerate(CANDIDATE_GENERATORS):
        guard_key = (
            "digit"
            if generator.kind != "email"
            else "spelled" if generator_index else "@"
        )
        matches_by_guard[guard_key].append(
            _generator_matches_sql(text, generator_index, generator)
        )
    # For most texts, a cheap prefilter rules out most patterns.
    guards = {
        "@": f"contains({text}, '@')",
        "spelled": _rlike_sql(
            text, rf"(?:at|AT|@)[\]) ] ?{_LABEL}++{_OBFUSCATED_DOT}{_LABEL}"
        ),
        "digit": _rlike_sql(text, "[0-9]"),
    }
    guarded_matches = ", ".join(
        f"if({guards[guard_key]}, concat({', '.join(arrays)}), array())"
        for guard_key, arrays in matches_by_guard.items()
    )
    certain_cases = " ".join(
        f"WHEN {i} THEN {rule.certain}" for i, rule in enumerate(CANDIDATE_GENERATORS)
    )
    features = ", ".join(f"int({feature})" for feature in FEATURES.values())
    return f"""transform(concat({guarded_matches}), c -> named_struct(
        'kind', c.kind, 'start', c.`end` - length(c.value), 'end', c.`end`,
        'certain', CASE c.generator {certain_cases} END, 'features', array({features})))"""


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_expr: str) -> str:
    """Build SQL for an inclusive prefix scan over the non-negative ``values``.

    ``combine_expr`` is an expression in ``x`` and ``y``. Each step doubles the range that an
    element covers, so scanning n values costs O(n log n).
    """
    return f"""aggregate(
        sequence(0, int(log2(size({values}) + 1))), {values},
        (so_far, step) -> zip_with(
            so_far,
            slice(concat(array_repeat(0, shiftleft(1, step)), so_far), 1, size(so_far)),
            (x, y) -> {combine_expr}))"""


def _generator_matches_sql(
    text: str, generator_index: int, generator: CandidateGenerator
) -> str:
    """Build SQL for one generator's matches. Offsets are prefix sums of match and gap lengths."""
    pattern = f"r'{generator.pattern}'"
    candidates = f"""transform(found, (value, i) -> named_struct(
        'generator', {generator_index}, 'kind', {KINDS.index(generator.kind)}, 'end', ends[i],
        'value', value, 'digits', regexp_replace(value, '[^0-9]+', ''),
        'before', right(gaps[i], {_CONTEXT_CHARACTERS}), 'after', left(gaps[i + 1], 2)))"""
    with_ends = let_sql("ends", prefix_scan_sql("strides", "x + y"), candidates)
    strides = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    with_gaps = let_sql(
        "gaps", f"split({text}, {pattern})", let_sql("strides", strides, with_ends)
    )
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    return let_sql("found", matches, f"if(size(found) > 0, {with_gaps}, array())")
