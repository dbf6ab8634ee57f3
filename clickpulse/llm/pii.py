"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers are found wherever they are well formed.  IBANs need a valid mod-97
checksum and end where their country's do, whatever capitals or digits follow.  Social security numbers have no checksum, so they count only where
a word nearby says what they are.  Every span carries its score.

Null and empty texts have no spans.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate, quoted

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an IBAN by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG YE",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA",
        30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# What a well-formed span scores alone; context adds CONTEXT_BONUS.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write to|address)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|call|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|transfer)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"),
}


def luhn_valid(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97_valid(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, starting from each @ so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs from left to right: as long as their country's are, else as long as the characters go on."""
    m = _IBAN.search(text)
    while m:
        start, free = m.start(), m.start() + 1
        places = [i for i in range(start, m.end()) if text[i] != " "]
        for size in (_IBAN_SIZES.get(m[0][:2], len(places)), len(places)):
            end = places[min(size, len(places)) - 1] + 1
            whole = end == m.end() or text[end] == " "
            if whole and mod97_valid(text[start:end].replace(" ", "")):
                free = end
                yield start, end
                break
        m = _IBAN.search(text, free)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Well-formed spans whose checks pass, kind by kind; only an IBAN may end before its pattern does."""
    for start, end in _emails(text):
        yield "email", start, end
    if not re.search("[0-9]", text):
        return
    for m in _IP.finditer(text):
        # Leading zeros go first: int() refuses texts of thousands of digits.
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by start and then kind."""
    found = []
    for kind, start, end in proposals(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = START_SCORE[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near))
        if score >= LEAST_SCORE:
            found.append((kind, start, end, round(min(score, 1.0), 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with a marker such as ``[EMAIL]`` for each span; overlapping spans share the first one's."""
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and ``spans``, an array of (kind, start, end, score), for each row."""

    def make():
        names = ("kind", "start", "end", "score")
        return lambda texts: {
            "spans": [[dict(zip(names, s)) for s in find_spans((t or b"").decode("utf-8", "replace"))] for t in texts]
        }

    return annotate(docs, text_col, make, "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>", keep)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all columns, personal data in the text replaced by markers; null texts stay null."""

    def one(text: bytes | None) -> str | None:
        if text is None:
            return None
        whole = text.decode("utf-8", "replace")
        return redact(whole, find_spans(whole))

    def make():
        return lambda texts: {"__redacted": [one(t) for t in texts]}

    others = [c for c in docs.columns if c != text_col]
    done = annotate(docs, text_col, make, "__redacted string", others)
    return done.select(*[F.col("__redacted" if c == text_col else quoted(c)).alias(c) for c in docs.columns])
