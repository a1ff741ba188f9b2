"""Caesar cipher for masking free text.

This is obfuscation only: `operators.key_recovery` breaks it with a word list.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET_SIZE = len(ascii_lowercase)


def encipher(text: Column, key: Column | int) -> Column:
    """Rotate ASCII letters forward by `key` positions, preserving case and other characters."""
    start = F.pmod(F.lit(key), F.lit(ALPHABET_SIZE)) + 1
    shifted = [
        F.substring(F.lit(alphabet * 2), start, ALPHABET_SIZE)
        for alphabet in (ascii_lowercase, ascii_uppercase)
    ]
    return F.call_function("translate", text, F.lit(ascii_letters), F.concat(*shifted))


def decipher(text: Column, key: Column | int) -> Column:
    """Reverse `encipher` using the same key."""
    return encipher(text, -F.pmod(F.lit(key), F.lit(ALPHABET_SIZE)))


def all_keys() -> Column:
    """Return an array of all distinct keys, 0 to 25."""
    return F.sequence(F.lit(0), F.lit(ALPHABET_SIZE - 1))


def random_key() -> Column:
    """Generate a random key from 1 to 25 per row. Nondeterministic, so store it before use."""
    return (F.floor(F.rand() * (ALPHABET_SIZE - 1)) + 1).cast("int")
