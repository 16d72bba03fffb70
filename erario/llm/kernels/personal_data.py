"""Detection, validation and format-preserving pseudonymisation of personally identifiable information (PII).

Replacements are valid values with the same length and separators. They depend on the value rather than its formatting,
so a card number with or without spaces, or a date in two formats, maps to the same replacement value.
"""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import date
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits

from erario.llm.kernels.feistel import FormatPreservingCipher

# Match standalone numbers only, not parts of a word, a decimal or a longer delimited sequence of numbers.
_BEFORE = r"(?<![\w+])(?<!\d[-./])"
_AFTER = r"(?![\w@]|[-./]\d)"
_NUMBER_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5}))",
    "ip_address": r"\d{1,3}(?:\.\d{1,3}){3}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "date": r"\d{4}(?P<dash>[-/])\d\d(?P=dash)\d\d(?:T(?=\d\d:)\d\d)?|\d\d(?P<dot>[-./])\d\d(?P=dot)\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d",
}
# The local part of an email address may also contain UTF-8 encoded Latin-1 letters.
_EMAIL_LOCAL_PART = r"(?:[\w.%+-]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,64}+"
_EMAIL_DOMAIN = r"(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
_EMAIL = rf"(?<![\w.%+-])(?P<email>{_EMAIL_LOCAL_PART}@{_EMAIL_DOMAIN})"
_ANY_NUMBER = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_PATTERNS.items()
)
_PII_REGEX = re.compile(
    f"{_EMAIL}|(?=[\\dA-Z+(]){_BEFORE}(?:{_ANY_NUMBER}){_AFTER}".encode()
)

PII_KINDS = ("email", *_NUMBER_PATTERNS)
# Every PII match contains one of these characters, and no match spans a newline.
PII_PREFILTER_PATTERN = "[0-9@]"

# The last two letters form a separate alphabet because they have no single-character uppercase form in Latin-1.
_LOCAL_PART_ALPHABETS = [
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ßÿ",
]
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_FIELDS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]
# Country calling codes have three digits, except for 1, 7 and these two-digit codes.
_TWO_DIGIT_CALLING_CODES = re.compile(
    r"2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
)


class PiiReplacer:
    """Replaces valid PII values in text. Each PII kind has a handler method that returns None for invalid values."""

    def __init__(self, cipher: FormatPreservingCipher, day_first: bool) -> None:
        self._cipher, self._day_first = cipher, day_first
        self._replacement = lru_cache(2**16)(
            lambda kind, value: getattr(self, f"_{kind}")(value.decode())
        )
        self._telltale = re.compile(PII_PREFILTER_PATTERN.encode())

    def rewrite(self, text: bytes) -> tuple[bytes, Counter]:
        """Return the rewritten text and the number of replacements per PII kind."""
        rewritten = bytearray(text)
        counts = Counter()
        position = 0
        while prefilter_match := self._telltale.search(text, position):
            position = (
                text.rfind(b"\n", position, prefilter_match.start()) + 1 or position
            )
            line_end = text.find(b"\n", prefilter_match.start()) % (len(text) + 1)
            while match := _PII_REGEX.search(text, position, line_end):
                replacement = self._replacement(match.lastgroup, match[0])
                if replacement is None:
                    position = match.start() + 1
                else:
                    rewritten[match.start() : match.end()] = replacement.encode()
                    counts[match.lastgroup] += 1
                    position = match.end()
            position = line_end
        return bytes(rewritten), counts

    def _email(self, value: str) -> str:
        """Replace the letters and digits of the local part, preserving the domain."""
        local_part, _, domain = value.partition("@")
        replaced = self._characters(
            f"email@{domain.lower()}", local_part.lower(), _LOCAL_PART_ALPHABETS
        )
        return (
            "".join(
                new.upper() if old.isupper() else new
                for old, new in zip(local_part, replaced)
            )
            + f"@{domain}"
        )

    def _iban(self, value: str) -> str | None:
        """Replace the account number, preserving the country code and recomputing the check digits."""
        compact = value.replace(" ", "")
        country, account = compact[:2], compact[4:]
        if len(account) < 11:
            return None
        if compact[2:4] != _iban_check_digits(country, account):
            # The regex may have matched the next word as the final group, so retry without it.
            prefix, _, last_group = value.rpartition(" ")
            return (replaced := self._iban(prefix)) and f"{replaced} {last_group}"
        account = self._characters(
            f"iban {country}", account, [digits, ascii_uppercase]
        )
        return _apply_format(
            value, country + _iban_check_digits(country, account) + account
        )

    def _card(self, value: str) -> str | None:
        """Replace a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
        number = _extract_digits(value)
        if number[-1] != _luhn_check_digit(number[:-1]):
            return None
        payload = number[0] + self._characters(
            f"card {number[0]}", number[1:-1], [digits]
        )
        return _apply_format(value, payload + _luhn_check_digit(payload))

    def _ip_address(self, value: str) -> str | None:
        octets = value.split(".")
        domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
        replaced = self._numbers("ip address", octets, domains)
        return replaced and ".".join(map(str, replaced))

    def _social_security(self, value: str) -> str | None:
        replaced = self._numbers(
            "social security", value.split("-"), _SOCIAL_SECURITY_FIELDS
        )
        return replaced and "{:03d}-{:02d}-{:04d}".format(*replaced)

    def _date(self, value: str) -> str | None:
        """Replace a date. One that only parses in the fallback order maps to another such date, so it round-trips."""
        numbers = list(map(int, re.findall(r"\d+", value)))
        preferred, fallback = (
            ("dmy", "mdy") if self._day_first or "." in value else ("mdy", "dmy")
        )
        order = (
            "ymd"
            if value[:4].isdigit()
            else preferred if numbers[preferred.index("m")] <= 12 else fallback
        )
        try:
            date_value = date(*(numbers[order.index(part)] for part in "ymd"))
        except ValueError:
            return None
        if date_value.toordinal() not in _DATE_ORDINALS:
            return None
        while True:
            date_value = date.fromordinal(
                self._cipher.number("date", date_value.toordinal(), _DATE_ORDINALS)
            )
            if order != fallback or date_value.day > 12:
                formatted = {
                    "y": f"{date_value.year}",
                    "m": f"{date_value.month:02d}",
                    "d": f"{date_value.day:02d}",
                }
                return (
                    _apply_format(
                        value[:10], "".join(formatted[part] for part in order)
                    )
                    + value[10:]
                )

    def _phone(self, value: str) -> str | None:
        """Replace a phone number, preserving the calling code. Numbers without one are treated as North American."""
        number = _extract_digits(value)
        if not value.startswith("+") or number[0] in "17":
            code = number[:-10]
            if len(code) != (value.startswith("+") or len(number) > 10):
                return None
        else:
            code = number[: 2 if _TWO_DIGIT_CALLING_CODES.match(number) else 3]
        return _apply_format(
            value,
            code
            + self._characters(f"phone {code or 1}", number[len(code) :], [digits]),
        )

    def _numbers(self, tweak: str, parts: list[str], domains: list) -> list[int] | None:
        numbers = list(map(int, parts))
        is_valid = all(number in domain for number, domain in zip(numbers, domains))
        return self._cipher.fields(tweak, numbers, domains) if is_valid else None

    def _characters(self, tweak: str, value: str, alphabets: list[str]) -> str:
        """Replace each character with one from the same alphabet. Characters outside ``alphabets`` are unchanged."""
        fields = [
            (character, alphabet)
            for character in value
            for alphabet in alphabets
            if character in alphabet
        ]
        return (
            _apply_format(value, self._cipher.fields(tweak, *zip(*fields)))
            if fields
            else value
        )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _apply_format(template: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in ``template`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in template
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"
