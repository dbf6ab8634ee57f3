"""Lower-case words of UTF-8 texts, at the speed of byte operations."""

from __future__ import annotations

# A-Z become lower case; every other ASCII character but digits and letters is a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; none for a null text."""
    return (text or b"").translate(_PLAIN).split()
