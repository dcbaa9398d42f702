"""Format-preserving pseudonymisation of PII using a secret key.

Each value is validated, ranked among all valid values of its format, mapped through a keyed Feistel
permutation and rendered in its original format. Equal values therefore get the same pseudonym in
every document, regardless of separators, and distinct values never collide. No lookup table or
shuffle is required.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import cache, partial
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.llm.feistel import FeistelPermutation
from tableferry.llm.tasks import prepare_tasks
from tableferry.storage import generate_unique_id

# Takes values and the domain of each, and returns permuted values from the same domains.
Permute = Callable[[Sequence, Sequence[Sequence]], list]

DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()

# Valid area, group and serial numbers of US Social Security numbers.
_SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]

# Major industry identifiers (first digits) of payment cards.
_CARD_INDUSTRIES = "23456"

# Valid IPv4 octet values, keyed by digit count.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    """A PII type with its regex and rewrite function, which returns ``None`` for invalid matches."""

    kind: str
    pattern: str
    rewrite: Callable[[re.Match, Permute], str | None]


@cache
def _get_alphabet(character: str) -> str:
    """Return a character's substitution alphabet: nearby code points of the same Unicode category."""
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char for char in block_chars if unicodedata.category(char) == category
    )


def _permute_characters(text: str, permute: Permute) -> str:
    return "".join(permute(text, [_get_alphabet(character) for character in text]))


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _restore_separators(template: str, stripped: str) -> str:
    characters = iter(stripped)
    return "".join(next(characters) if char.isalnum() else char for char in template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _rewrite_email(match: re.Match, permute: Permute) -> str:
    """Rewrite an email address. ASCII case variants get the same pseudonym, apart from case."""
    upper_mask = ["A" <= character <= "Z" for character in match[1]]
    lowercased = "".join(
        char.lower() if is_upper else char
        for char, is_upper in zip(match[1], upper_mask)
    )
    permuted = zip(_permute_characters(lowercased, permute), upper_mask)
    return (
        "".join(char.upper() if is_upper else char for char, is_upper in permuted)
        + match[2]
    )


def _rewrite_card(match: re.Match, permute: Permute) -> str | None:
    digits = _strip_separators(match[0])
    if (
        digits[0] not in _CARD_INDUSTRIES
        or _luhn_check_digit(digits[:-1]) != digits[-1]
    ):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], permute)
    return _restore_separators(match[0], payload + _luhn_check_digit(payload))


def _rewrite_iban(match: re.Match, permute: Permute) -> str | None:
    iban = _strip_separators(match[0])
    country, account = iban[:2], iban[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != iban[2:4]:
        return None
    account = _permute_characters(account, permute)
    return _restore_separators(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _rewrite_ssn(match: re.Match, permute: Permute) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in domain for part, domain in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permute(parts, _SSN_PARTS))


def _rewrite_phone(match: re.Match, permute: Permute) -> str | None:
    country, number = match[1] or "", match[2]
    if not 8 <= len(_strip_separators(match[0])) <= 15:
        return None
    return country + _restore_separators(
        number, _permute_characters(_strip_separators(number), permute)
    )


def _rewrite_ipv4(match: re.Match, permute: Permute) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    choices = [_OCTETS_BY_LENGTH[len(part)] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, choices)):
        return None
    return ".".join(map(str, permute(octets, choices)))


def _rewrite_ipv6(match: re.Match, permute: Permute) -> str | None:
    """Rewrite an IPv6 address. Leading zeros and case are kept and do not affect the pseudonym."""
    try:
        IPv6Address(match[0])
    except AddressValueError:
        return None
    characters = list(match[0])
    choices = {
        position: _get_hex_alphabet(
            characters[position], leading=position == group.start(1)
        )
        for group in re.finditer(r":0*+(\w+)", match[0])
        for position in range(*group.span(1))
    }
    permuted = permute(
        [characters[position] for position in choices], list(choices.values())
    )
    for position, digit in zip(choices, permuted):
        characters[position] = digit
    return "".join(characters) if choices else None


def _get_hex_alphabet(digit: str, leading: bool) -> str:
    if digit.isdigit():
        return string.digits[1:] if leading else string.digits
    return "ABCDEF" if digit.isupper() else "abcdef"


def _rewrite_date(layout: str, match: re.Match, permute: Permute) -> str | None:
    """Rewrite a date. Days above 12 stay above 12, so day-first dates still parse as day-first."""
    month = (
        MONTHS.index(match["month"]) + 1
        if match["month"].isalpha()
        else int(match["month"])
    )
    try:
        permuted = original = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if original.toordinal() not in DATE_ORDINALS:
        return None
    while True:
        permuted = date.fromordinal(*permute([permuted.toordinal()], [DATE_ORDINALS]))
        if (permuted.day > len(MONTHS)) == (original.day > len(MONTHS)):
            return layout.format(permuted, name=MONTHS[permuted.month - 1])


_YEAR = "(?P<year>[0-9]{4})"
_MONTH = "(?P<month>[0-9]{2})"
_DAY = "(?P<day>[0-9]{2})"
_NAME = f"(?P<month>{'|'.join(MONTHS)})"
_SHORT_DAY = "(?P<day>[1-9][0-9]?)"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"(\w[\w.%+-]{0,127}@[\w-][\w.-]{0,250}\.)([^\W\d_]{2,24})",
        _rewrite_email,
    ),
    PiiFormat(
        "iban", r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?", _rewrite_iban
    ),
    PiiFormat("iban", r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", _rewrite_iban),
    PiiFormat(
        "phone",
        r"(\+1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})",
        _rewrite_phone,
    ),
    PiiFormat(
        "phone",
        r"(\+[1-9][0-9]{0,2})((?:[ -](?:[0-9]{1,8}|\([0-9]{1,4}\))){1,5})",
        _rewrite_phone,
    ),
    PiiFormat("phone", r"(\+(?:[17]|[2-689][0-9]))([0-9]{6,13})", _rewrite_phone),
    PiiFormat("card", r"[0-9]{13,19}", _rewrite_card),
    PiiFormat(
        "card",
        r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        _rewrite_card,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _rewrite_ssn),
    PiiFormat("ip_address", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _rewrite_ipv4),
    PiiFormat(
        "ip_address", r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _rewrite_ipv6
    ),
    PiiFormat(
        "date", rf"{_YEAR}-{_MONTH}-{_DAY}", partial(_rewrite_date, "{0:%Y-%m-%d}")
    ),
    PiiFormat(
        "date", rf"{_YEAR}/{_MONTH}/{_DAY}", partial(_rewrite_date, "{0:%Y/%m/%d}")
    ),
    PiiFormat(
        "date", rf"{_MONTH}/{_DAY}/{_YEAR}", partial(_rewrite_date, "{0:%m/%d/%Y}")
    ),
    PiiFormat(
        "date", rf"{_DAY}/{_MONTH}/{_YEAR}", partial(_rewrite_date, "{0:%d/%m/%Y}")
    ),
    PiiFormat(
        "date", rf"{_MONTH}-{_DAY}-{_YEAR}", partial(_rewrite_date, "{0:%m-%d-%Y}")
    ),
    PiiFormat(
        "date", rf"{_DAY}-{_MONTH}-{_YEAR}", partial(_rewrite_date, "{0:%d-%m-%Y}")
    ),
    PiiFormat(
        "date", rf"{_DAY}\.{_MONTH}\.{_YEAR}", partial(_rewrite_date, "{0:%d.%m.%Y}")
    ),
    PiiFormat(
        "date",
        rf"{_SHORT_DAY} {_NAME} {_YEAR}",
        partial(_rewrite_date, "{0.day} {name} {0.year}"),
    ),
    PiiFormat(
        "date",
        rf"{_NAME} {_SHORT_DAY}, {_YEAR}",
        partial(_rewrite_date, "{name} {0.day}, {0.year}"),
    ),
)

# A match must not be part of a longer word or dotted number, but a time may follow a date.
_PATTERNS = [
    re.compile(
        rf"(?<![^\W_])(?<![0-9]\.)(?:{fmt.pattern})(?:(?=T[0-9])|(?![^\W_]|\.[0-9]))"
    )
    for fmt in PII_FORMATS
]

# Every PII value has a digit or "@" within this many characters of both ends, so only the regions
# around those characters are searched.
_CONTEXT_CHARS = 300
_CANDIDATE_REGION_PATTERN = re.compile(
    rf"[0-9@](?:[^0-9@]{{0,{2 * _CONTEXT_CHARS}}}+[0-9@])*+"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)


def pseudonymise(
    documents: DataFrame, key: bytes, *, reverse: bool = False
) -> DataFrame:
    """Pseudonymise PII throughout ``text`` and add ``spans`` with the offsets in the new text.

    ``PII_FORMATS`` lists the supported formats. A pseudonym is valid and never equals its original.
    It preserves a card's first digit, the country code of an IBAN or phone number, the first group
    of a public IPv6 address, and the top-level domain of an email address. Ambiguous dates such as
    03/04/2020 are parsed month-first. Numbers with an invalid check digit, invalid dates and dates
    outside 1900 to 2099 are left unchanged. When matches overlap, the leftmost valid one is used.
    ``reverse`` with the same key restores the originals, unless a pseudonym happens to make an
    overlapping match valid.

    Rows are processed independently. All rows and other columns are preserved, including null ids
    and duplicates, and an existing ``spans`` column is overwritten. Null and empty texts are
    unchanged and have no spans.
    """
    if len(key) < 16:
        raise OptionError("the key must have at least 16 bytes")

    @F.arrow_udf(_RESULT_SCHEMA)
    def rewrite(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        rewritten, spans = [], [[]] * len(texts)
        for row_index in pc.indices_nonzero(candidate_mask).to_pylist():
            text, spans[row_index] = rewrite_text(
                texts[row_index].as_py(), key, -1 if reverse else 1
            )
            rewritten.append(text)
        texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array(rewritten, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
        )

    prepare_tasks(documents.sparkSession)
    result_col = f"_{generate_unique_id()}"
    rewritten_df = documents.withColumn(result_col, rewrite(F.make_valid_utf8("text")))
    return rewritten_df.withColumns(
        {name: F.col(result_col)[name] for name in ("text", "spans")}
    ).drop(result_col)


def rewrite_text(text: str, key: bytes, steps: int = 1) -> tuple[str, list[dict]]:
    """Return the pseudonymised text with the kind, start and end of each pseudonym."""
    matches = [
        (match.start(), format_index, match)
        for region in _CANDIDATE_REGION_PATTERN.finditer(text)
        for format_index, pattern in enumerate(_PATTERNS)
        for match in _find_overlapping_matches(
            pattern,
            text,
            region.start() - _CONTEXT_CHARS,
            region.end() + _CONTEXT_CHARS,
        )
    ]
    parts, spans, cursor, shift = [], [], 0, 0
    for start, format_index, match in sorted(matches, key=lambda entry: entry[:2]):
        kind, _, rewrite = PII_FORMATS[format_index]
        if start >= cursor and (
            pseudonym := rewrite(match, partial(_permute, key, kind, steps))
        ):
            parts += [text[cursor:start], pseudonym]
            spans.append(
                {
                    "kind": kind,
                    "start": start + shift,
                    "end": start + shift + len(pseudonym),
                }
            )
            cursor = match.end()
            shift = shift + len(pseudonym) - len(match[0])
    return "".join([*parts, text[cursor:]]), spans


def _find_overlapping_matches(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[re.Match]:
    """Yield all matches, including overlapping ones, since an earlier match may fail validation."""
    while match := pattern.search(text, max(start, 0), end):
        yield match
        start = match.start() + 1


def _permute(
    key: bytes, kind: str, steps: int, values: Sequence, choices: Sequence
) -> list:
    rank = 0
    for value, domain in zip(values, choices):
        rank = rank * len(domain) + domain.index(value)
    rank = FeistelPermutation(key, kind, math.prod(map(len, choices))).rotate(
        rank, steps
    )
    permuted = []
    for domain in reversed(choices):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]
