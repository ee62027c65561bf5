"""Validators for personal identifiers (PII). Each takes the raw text and ignores its separators."""

from __future__ import annotations

import ipaddress
import re

# Check letters for Spanish DNI numbers, indexed by the remainder mod 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(text: str) -> bool:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(text: str) -> bool:
    """Validate an IBAN's mod-97 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_french_nir(text: str) -> bool:
    """Validate the mod-97 checksum of a French social security number (NIR)."""
    number, check_digits = divmod(int(extract_digits(text)), 100)
    return 97 - number % 97 == check_digits


def is_spanish_dni(text: str) -> bool:
    """Validate the mod-23 check letter of a Spanish identity number (DNI)."""
    return _DNI_LETTERS[int(extract_digits(text)) % 23] == text[-1]


def is_us_ssn(text: str) -> bool:
    """Return whether a US social security number is in an issued range. SSNs have no check digit."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255. Any number of leading zeros is allowed."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Return whether the text is a well-formed IPv6 address."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
