"""PII format definitions: how to match, validate, encode as digits and render each format.

The SQL expressions reference three variables: ``found`` (the matched text), ``figures`` (its
decimal digits as a string) and ``mixed`` (the permuted digit values).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from trailshelf.llm.expressions import let
from trailshelf.llm.feistel import digit


class PiiFormat(NamedTuple):
    """One text format for a ``kind`` of PII. Formats of the same kind share a pseudonym mapping."""

    kind: str
    pattern: str
    is_valid: str
    digits: str
    spelling: str


def _split_characters(text: str) -> str:
    return f"regexp_extract_all({text}, '.', 0)"


def _to_decimal_digits(digits: str) -> str:
    return f"transform({_split_characters(digits)}, figure -> {digit('figure', 10)})"


def _replace_digits(digits: str) -> str:
    """Build SQL that replaces the decimal digits of ``found`` in order, preserving all other characters."""
    ordinal = "regexp_count(left(found, place + 1), '[0-9]')"
    replacement = f"if(symbol BETWEEN '0' AND '9', substr(fresh, {ordinal}, 1), symbol)"
    return let(
        f"array_join(transform({_split_characters('found')}, (symbol, place) -> {replacement}), '')",
        fresh=digits,
    )


def _luhn_remainder(digits: str) -> str:
    weighted_digit = (
        "if(place % 2 = 0, int(figure), int(substr('0246813579', int(figure) + 1, 1)))"
    )
    terms = f"transform({_split_characters(f'reverse({digits})')}, (figure, place) -> {weighted_digit})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _iban_remainder(iban: str) -> str:
    rearranged = _split_characters(
        f"replace(concat(substr({iban}, 5), left({iban}, 4)), ' ')"
    )
    step = "(rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate({rearranged}, 0, (rest, symbol) -> {step})"


_PERMUTED_DIGITS_SQL = "array_join(cast(mixed AS array<string>), '')"

# Preserve the first digit (the major industry identifier) and recompute the Luhn check digit.
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    f"{_luhn_remainder('figures')} = 0",
    _to_decimal_digits("substr(figures, 2, length(figures) - 2)"),
    let(
        _replace_digits(
            f"concat(body, pmod(-({_luhn_remainder("concat(body, '0')")}), 10))"
        ),
        body=f"concat(left(figures, 1), {_PERMUTED_DIGITS_SQL})",
    ),
)

# Preserve the country code and any other letters, and recompute the two check digits.
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?)",
    f"length(figures) >= 8 AND left(figures, 2) BETWEEN '02' AND '98' AND {_iban_remainder('found')} = 1",
    _to_decimal_digits("substr(figures, 3)"),
    let(
        f"overlay(unchecked, lpad(string(98 - {_iban_remainder('unchecked')}), 2, '0'), 3)",
        unchecked=_replace_digits(f"concat('00', {_PERMUTED_DIGITS_SQL})"),
    ),
)

# A valid US SSN has an area number from 1 to 899, excluding 666, and no all-zero segment.
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    "NOT found RLIKE '^(000|666|9)|-00-|0000$'",
    f"""array({digit("int(left(found, 3)) - if(left(found, 3) > '666', 2, 1)", 898)},
        {digit("int(substr(found, 5, 2)) - 1", 99)}, {digit("int(right(found, 4)) - 1", 9999)})""",
    "format_string('%03d-%02d-%04d', mixed[0] + if(mixed[0] >= 665, 2, 1), mixed[1] + 1, mixed[2] + 1)",
)

# Permute at most the last ten digits, so a number maps consistently with or without its country code.
PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
    "length(figures) BETWEEN 8 AND 15",
    _to_decimal_digits(
        "right(figures, if(found LIKE '+%', least(10, length(figures) - 1), 10))"
    ),
    _replace_digits(
        f"concat(left(figures, length(figures) - size(mixed)), {_PERMUTED_DIGITS_SQL})"
    ),
)

# Preserve each octet's width: there are 10 one-digit, 90 two-digit and 156 three-digit values.
_OCTETS = "split(found, '[.]')"
_LOWEST_OCTET = "array(0, 10, 100)[length(octet) - 1]"
IP_ADDRESS = PiiFormat(
    "ip",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    f"forall({_OCTETS}, octet -> int(octet) BETWEEN {_LOWEST_OCTET} AND 255)",
    f"transform({_OCTETS}, octet -> {digit(f'int(octet) - {_LOWEST_OCTET}', 'array(10, 90, 156)[length(octet) - 1]')})",
    f"array_join(transform({_OCTETS}, (octet, place) -> string(mixed[place] + {_LOWEST_OCTET})), '.')",
)

# The years 1900 to 2099 have exactly 17 x 4297 days.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"


def _date_parts(layout: str) -> list[str]:
    return [
        f"substr(found, {layout.index(part) + 1}, {len(part)})"
        for part in ("yyyy", "MM", "dd")
    ]


def _render_date(layout: str, date: str) -> str:
    template = (
        layout.replace("dd", "%3$02d").replace("MM", "%2$02d").replace("yyyy", "%1$d")
    )
    return let(
        f"format_string('{template}', year(moved), month(moved), day(moved))",
        moved=date,
    )


def _date_format(layout: str) -> PiiFormat:
    """Build a date format from ``layout``, which consists of ``yyyy``, ``MM``, ``dd`` and separators."""
    date = f"try_cast(concat_ws('-', {', '.join(_date_parts(layout))}) AS date)"
    high_radix, low_radix = _DAY_RADICES
    pattern = (
        layout.replace(".", r"\.")
        .replace("dd", r"\d\d")
        .replace("MM", r"\d\d")
        .replace("yyyy", _YEAR)
    )
    return PiiFormat(
        "date",
        pattern,
        f"{date} IS NOT NULL",
        let(
            f"array({digit(f'n DIV {low_radix}', high_radix)}, {digit(f'n % {low_radix}', low_radix)})",
            n=f"datediff({date}, {_FIRST_DAY})",
        ),
        _render_date(
            layout, f"date_add({_FIRST_DAY}, int(mixed[0] * {low_radix} + mixed[1]))"
        ),
    )


# The 221 dates in a non-leap year whose day cannot be mistaken for a month, encoded as 100 x month + day.
_UNAMBIGUOUS_DAYS = let(
    "transform(filter(days, each -> day(each) > 12), each -> 100 * month(each) + day(each))",
    days="sequence(DATE '2001-01-01', DATE '2001-12-31')",
)


def _swapped_date_format(layout: str) -> PiiFormat:
    """Build a date format for the less common day/month order, detectable only when the day exceeds 12.

    These dates are permuted among themselves, so the pseudonym parses in the same order. Leap days
    are permuted among the 7 x 7 leap days from 1904 to 2096.
    """
    year, month, day = (f"int({part})" for part in _date_parts(layout))
    leap_day_digits = f"array({digit(f'({year} - 1904) DIV 28', 7)}, {digit(f'({year} - 1904) DIV 4 % 7', 7)})"
    regular_day_digits = (
        f"array({digit(f'{year} - 1900', 200)}, {digit('position - 1', 221)})"
    )
    permuted_date = let(
        f"if({month} = 2 AND {day} = 29, make_date(int(1904 + 28 * mixed[0] + 4 * mixed[1]), 2, 29), "
        "make_date(int(1900 + mixed[0]), int(late DIV 100), late % 100))",
        late=f"{_UNAMBIGUOUS_DAYS}[int(mixed[1])]",
    )
    position = f"array_position({_UNAMBIGUOUS_DAYS}, 100 * {month} + {day})"
    return _date_format(layout)._replace(
        digits=let(
            f"if(position = 0, {leap_day_digits}, {regular_day_digits})",
            position=position,
        ),
        spelling=_render_date(layout, permuted_date),
    )


# Inclusive character ranges for digits and for basic Latin, accented Latin, Greek and Cyrillic letters.
_ALPHABET_RANGES = ("09", "az", "AZ", "ßö", "øÿ", "ÀÖ", "ØÞ", "αω", "ая", "АЯ")
_HEXADECIMAL_RANGES = ("09", "af", "AF")


def _name_format(
    kind: str,
    pattern: str,
    sensitive_pattern: str,
    ranges: Sequence[str] = _ALPHABET_RANGES,
) -> PiiFormat:
    """Build a format that permutes the substring matching ``sensitive_pattern``.

    Each character maps within its own alphabet. Characters outside ``ranges`` are unchanged.
    """
    prefix, sensitive, suffix = (
        f"regexp_extract(found, r'^(.*?)({sensitive_pattern})(.*)$', {group})"
        for group in (1, 2, 3)
    )
    alphabets = [
        "".join(map(chr, range(ord(first), ord(last) + 1))) for first, last in ranges
    ]
    alphabet = f"filter(array({', '.join(map(repr, alphabets))}, symbol), letters -> contains(letters, symbol))[0]"
    encoded_char = digit(f"instr({alphabet}, symbol) - 1", f"length({alphabet})")
    permuted_char = f"substr({alphabet}, int(mixed[place]) + 1, 1)"
    return PiiFormat(
        kind,
        pattern,
        "true",
        f"transform({_split_characters(sensitive)}, symbol -> {encoded_char})",
        f"concat({prefix}, array_join(transform({_split_characters(sensitive)}, (symbol, place) -> {permuted_char}), ''), {suffix})",
    )


_EMAIL_LOCAL_PART = r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+"
EMAIL = _name_format(
    "email",
    rf"{_EMAIL_LOCAL_PART}@(?:[\p{{L}}\d-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    "[^@]+",
)

# Documented prefixes of cloud and code-hosting access keys, and keywords that precede a secret.
_KEY_PREFIXES = "AKIA|ASIA|gh[opsu]_"
_SECRET_WORDS = "password|passwd|secret|token|api[_-]?key"
ACCESS_KEY = _name_format(
    "secret", r"A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}", f"(?<={_KEY_PREFIXES}).+"
)
ASSIGNED_SECRET = _name_format(
    "secret",
    rf"(?i:{_SECRET_WORDS})\x22? ?(?:= ?|: ?(?=\x22|\S{{0,64}}\d))[\x22\x27]?[A-Za-z0-9][A-Za-z0-9_/+-]{{7,}}+",
    r"(?<=[=: \x22\x27])[A-Za-z0-9].*",
)

# Preserve the first group, which identifies the address as global or local.
# A valid address has eight groups, or fewer with a single "::".
_IPV6_PATTERN = r"(?<!\p{XDigit}{4}:)[23fF]\p{XDigit}{3}(?:::?\p{XDigit}{1,4}){2,7}+(?![:.]\p{XDigit})"
IPV6_ADDRESS = _name_format("ip", _IPV6_PATTERN, ":.+", _HEXADECIMAL_RANGES)._replace(
    is_valid="regexp_count(found, '::') = if(regexp_count(found, '[^:]+') = 8, 0, 1)"
)

NAME_FORMATS = (EMAIL, ACCESS_KEY, ASSIGNED_SECRET)
DATE_FORMATS = (
    *map(
        _date_format,
        ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd-MM-yyyy", "MM/dd/yyyy"),
    ),
    *map(_swapped_date_format, ("MM-dd-yyyy", "dd/MM/yyyy")),
)
NUMBER_FORMATS = (
    IBAN,
    CARD,
    SOCIAL_SECURITY,
    *DATE_FORMATS,
    IP_ADDRESS,
    IPV6_ADDRESS,
    PHONE,
)
FORMATS = (*NAME_FORMATS, *NUMBER_FORMATS)

# Every PII match contains one of these, and checking for them is much cheaper than the full patterns.
PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"
