"""Format-preserving pseudonymisation of personal data (PII) in text.

A keyed permutation maps each value that passes its format's validation to a valid value of the
same format. For example, a card number maps to a card number with a valid check digit. Equal values
get equal pseudonyms across documents and runs, so no lookup table has to be stored or shuffled.
Anyone with the key can invert the permutations.
"""

import re
import string
from collections.abc import Callable
from datetime import date
from ipaddress import IPv6Address

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.batches import add_columns
from ratehouse.llm.feistel import FeistelCipher
from ratehouse.llm.written_dates import NAMED_DATE, NUMERIC_DATE, rewrite_date

# Lowercase Latin-1 letters whose uppercase form is also in Latin-1.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = {
    char: alphabet
    for lowercase in (string.digits, string.ascii_lowercase, _ACCENTED)
    for alphabet in (lowercase, lowercase.upper())
    for char in alphabet
}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPAN_SCHEMA = (
    "struct<start:int, end:int, kind:string, source_start:int, source_end:int>"
)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Pseudonymise PII in ``text_col``, adding the replaced ``spans`` and their count ``n_spans``.

    Each span has a ``kind`` and half-open code point offsets: ``start`` and ``end`` in the output
    text, and ``source_start`` and ``source_end`` in the input. Only dates can change length.
    Numbers keep their separators and map consistently regardless of them. Dates map consistently
    across formats; ambiguous numeric dates are parsed day first.

    Values that fail validation are left unchanged, except numbers with a card's issuer prefix and
    length but an invalid check digit. These are one typo away from a real card, so they map to
    other such numbers. When matches overlap, the kind listed first in ``_FORMATS`` takes
    precedence. A null text stays null and has no spans.
    """
    return _permute_values(docs, key, text_col, inverse=False)


def depseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse ``pseudonymise`` using the same ``key``, with the same columns and edge cases.

    A restored date may have different padding or an unabbreviated month name.
    """
    return _permute_values(docs, key, text_col, inverse=True)


def _permute_values(
    docs: DataFrame, key: bytes, text_col: str, inverse: bool
) -> DataFrame:
    formats = [
        (
            kind,
            re.compile(pattern, re.ASCII),
            replace,
            FeistelCipher(key, kind, inverse),
        )
        for kind, pattern, replace in _FORMATS
    ]

    def find_replacements(line: str) -> list[tuple]:
        replaced_mask = bytearray(len(line))
        replacements = []
        for kind, pattern, replace, cipher in formats:
            for match in pattern.finditer(line):
                start, end = match.span(1)
                if not any(replaced_mask[start:end]) and (
                    pseudonym := replace(match[1], cipher)
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    replacements.append((start, end, kind, pseudonym))
        return sorted(replacements)

    def rewrite_text(value: str | None) -> tuple:
        if value is None:
            return None, 0, []
        replacements, offset = [], 0
        for line in value.split("\n"):
            if _may_match(line):
                replacements += [
                    (offset + start, offset + end, *rest)
                    for start, end, *rest in find_replacements(line)
                ]
            offset += len(line) + 1
        rewritten, spans = _apply_replacements(value, replacements)
        return rewritten, len(spans), spans

    schema = f"`{text_col}` string, n_spans int, spans array<{_SPAN_SCHEMA}>"
    return add_columns(docs, [F.make_valid_utf8(text_col)], rewrite_text, schema)


def _apply_replacements(
    text: str, replacements: list[tuple]
) -> tuple[str, list[tuple]]:
    """Apply sorted (start, end, kind, pseudonym) replacements and return the new text and spans."""
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in replacements:
        parts += [text[cursor:start], pseudonym]
        spans.append((start + shift, start + shift + len(pseudonym), kind, start, end))
        cursor = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join(parts) + text[cursor:], spans


def has_luhn_digit(digits: str) -> bool:
    products = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


def has_valid_iban_checksum(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_symbol_replacer(
    is_valid: Callable[[str], object] = bool, kept: int = 0
) -> Callable:
    """Return a replacer that permutes a value's digits and letters, except the first ``kept``.

    Each symbol stays in its alphabet. Cycle walking (repeating the permutation until the result
    is valid) makes this a permutation of the valid values.
    """

    def replace(value: str, cipher: FeistelCipher) -> str | None:
        symbols = "".join(char for char in value if char in _ALPHABETS)
        if not is_valid(symbols):
            return None
        alphabets = [_ALPHABETS[char] for char in symbols[kept:]]
        while True:
            symbols = symbols[:kept] + "".join(
                cipher.permute_fields(symbols[kept:], alphabets)
            )
            if is_valid(symbols):
                permuted = iter(symbols)
                return "".join(
                    next(permuted) if char in _ALPHABETS else char for char in value
                )

    return replace


def _replace_email(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an email address case-insensitively, then restore its original casing."""
    address, _, tld = value.rpartition(".")
    if not (pseudonym := _make_symbol_replacer()(address.lower(), cipher)):
        return None
    chars = (
        new.upper() if old.isupper() else new for old, new in zip(address, pseudonym)
    )
    return f"{''.join(chars)}.{tld}"


def _replace_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    fields = value.split(".")
    octets = list(map(int, fields))
    domains = [_OCTETS_BY_DIGITS[len(field)] for field in fields]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains)))


def _replace_ipv6_address(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv6 address.

    Leading zeros and all-zero groups are preserved so that equivalent notations map consistently.
    """
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return _permute_hex(
        value, cipher, r"[1-9a-f][\da-f]*", lambda n: range(16 ** (n - 1), 16**n)
    )


def _replace_hardware_address(value: str, cipher: FeistelCipher) -> str:
    return _permute_hex(value, cipher, r"[\da-f]+", lambda n: range(16**n))


def _permute_hex(
    value: str,
    cipher: FeistelCipher,
    field_regex: str,
    get_domain: Callable[[int], range],
) -> str:
    """Permute each ``field_regex`` match within the range ``get_domain`` returns for its length."""
    pattern = re.compile(field_regex, re.IGNORECASE)
    hex_format = "X" if value.isupper() else "x"
    fields = pattern.findall(value)
    numbers = [int(digits, 16) for digits in fields]
    domains = map(get_domain, map(len, fields))
    permuted = iter(cipher.permute_fields(numbers, list(domains)))
    return pattern.sub(
        lambda match: f"{next(permuted):0{len(match[0])}{hex_format}}", value
    )


def _replace_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date.

    Days above 12 are permuted among themselves, so a month-first date still parses as month-first.
    """

    def permute_date(original: date) -> date | None:
        ordinal = original.toordinal()
        while ordinal in _DATE_ORDINALS:
            (ordinal,) = cipher.permute_fields([ordinal], [_DATE_ORDINALS])
            if ((permuted := date.fromordinal(ordinal)).day > 12) == (
                original.day > 12
            ):
                return permuted
        return None

    return rewrite_date(value, permute_date)


def _may_match(line: str) -> bool:
    """Cheaply check whether a line could match any of ``_FORMATS``, with no false negatives."""
    data = line.encode()
    return len(data.translate(None, b"0123456789@=:")) < len(data) or b"AKIA" in data


# Each entry is (PII kind, regex whose first group captures the value, replacer).
_FORMATS = (
    (
        "email",
        r"([\wÀ-ÖØ-öø-ÿ.%+-]{1,64}@(?:[A-Za-zÀ-ÖØ-öø-ÿ\d-]{1,63}\.){1,8}[A-Za-z]{2,24})",
        _replace_email,
    ),
    (
        "secret",
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? ?[=:] ?[\"']?([^\s\"']{8,4096})",
        _make_symbol_replacer(),
    ),
    ("access_key", r"\b(AKIA[A-Z\d]{16})\b", _make_symbol_replacer(kept=4)),
    (
        "ipv6_address",
        r"(?i)(?<![\w:])([\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7})(?!:?[\w:])",
        _replace_ipv6_address,
    ),
    (
        "hardware_address",
        r"(?i)(?<![\w:-])([\da-f]{2}([:-])(?:[\da-f]{2}\2){4}[\da-f]{2})(?![:-]?\w)",
        _replace_hardware_address,
    ),
    (
        "iban",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _make_symbol_replacer(
            lambda iban: len(iban) >= 15 and has_valid_iban_checksum(iban), kept=2
        ),
    ),
    (
        "card",
        r"(?<!\d\.)\b(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))\b",
        _make_symbol_replacer(has_luhn_digit, kept=1),
    ),
    (
        "mistyped_card",
        r"(?<!\d\.)\b((?=4|5[1-5]|6011)\d{4}([ -]?)\d{4}\2\d{4}\2\d{4})\b",
        _make_symbol_replacer(lambda digits: not has_luhn_digit(digits), kept=4),
    ),
    (
        "social_security",
        r"\b(\d{3}-\d\d-\d{4})\b",
        _make_symbol_replacer(
            re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}").fullmatch
        ),
    ),
    (
        "phone",
        r"((?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+1)\d{10})\b",
        _make_symbol_replacer(),
    ),
    ("phone", r"(?<!\w)\+([2-9](?:[ -]?\d){7,14})\b", _make_symbol_replacer(kept=2)),
    (
        "ip_address",
        r"(?<!\d\.)\b(\d{1,3}(?:\.\d{1,3}){3})\b(?!\.\d)",
        _replace_ip_address,
    ),
    ("date", NUMERIC_DATE, _replace_date),
    ("date", NAMED_DATE, _replace_date),
)
