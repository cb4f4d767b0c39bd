"""Find personal data in texts: patterns propose, checksums confirm, context adjusts the score.

All numbers of interest lie in runs of digits and number punctuation, so a text is searched
once for such runs and the patterns only look inside them. E-mail addresses are found from
their @ sign.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.batches import add_columns

KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+(][0-9 ().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Proposals that a checksum or the context must confirm.
_CARD_GROUPS = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])")

# Score of a proposal by itself, and the words before it that raise or lower the score.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3, "local_phone": 0.3}
RAISING = {
    "email": {"mail", "email", "contact"}, "ip": {"ip", "address", "host"}, "card": {"card", "visa", "credit", "payment"},
    "phone": {"phone", "tel", "call", "mobile", "fax"}, "iban": {"iban", "account", "bank"},
    "national_id": {"ssn", "social", "security"},
}
LOWERING = {"version", "example", "isbn", "order", "invoice", "serial"}
CONTEXT = 40
ACCEPTED = 0.5


class Span(NamedTuple):
    start: int
    order: int  # of the kind in KINDS
    end: int
    score: float
    base: bool  # fixed by pattern and checksum alone, whatever the score


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(d) + int(doubled[int(e)]) for d, e in zip(digits[::-2], digits[-2::-2].ljust(len(digits[::-2]), "0"),
                                                              strict=True)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def find(text: str | None) -> list[Span]:
    """All personal data in a text, by start and then kind; null has none.

    E-mail and IP addresses, card numbers and international phone numbers that pass their
    checks always count. Card numbers inside longer runs of digits, bank accounts, national
    ids and local phone numbers are added where their score reaches ACCEPTED and they
    overlap nothing found before.
    """
    if not text:
        return []
    found: list[Span] = []
    proposed: list[tuple[str, int, int]] = []

    def score(kind: str, start: int, weight: str) -> float:
        words = set(re.findall(r"[a-z]+", text[max(0, start - CONTEXT):start].lower()))
        return round(min(1.0, max(0.0, SCORES[weight] + 0.3 * bool(words & RAISING[kind]) - 0.3 * bool(words & LOWERING))), 2)

    def keep(kind: str, start: int, end: int) -> None:
        found.append(Span(start, KINDS.index(kind), end, score(kind, start, kind), True))

    for start, end in _emails(text):
        keep("email", start, end)
    for run in _NUMBERS.finditer(text):
        begin, stop = run.span()
        if begin >= 2 and text[begin - 2:begin].isascii() and text[begin - 2:begin].isupper():
            account = _IBAN.match(text, begin - 2)
            if account and not text[begin - 3:begin - 2].isalnum() and passes_mod_97(account[0].replace(" ", "")):
                proposed.append(("iban", *account.span()))
        if stop - begin < 7:
            continue
        for match in _IP.finditer(text, begin, stop):
            if _is_ip(match[0]):
                keep("ip", *match.span())
        for match in _CARD.finditer(text, begin, stop):
            digits = _digits(match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                keep("card", *match.span())
            elif len(digits) > 12:
                proposed += [("card", *part.span()) for part in _CARD_GROUPS.finditer(text, *match.span())
                             if passes_luhn(_digits(part[0]))]
        for match in _PHONE.finditer(text, begin, stop):
            if 9 <= len(_digits(match[0])) <= 15:
                keep("phone", *match.span())
        proposed += [("national_id", *match.span()) for match in _NATIONAL_ID.finditer(text, begin, stop)]
        proposed += [("local_phone", *match.span()) for match in _LOCAL_PHONE.finditer(text, begin, stop)]
    if proposed:
        taken = sorted((span.start, span.end) for span in found)
        for weight, start, end in sorted(proposed, key=lambda p: (p[1], -p[2], p[0])):
            kind = "phone" if weight == "local_phone" else weight
            worth = score(kind, start, weight)
            near = bisect_left(taken, (end, 0))
            if worth >= ACCEPTED and not (near and taken[near - 1][1] > start):
                insort(taken, (start, end))
                found.append(Span(start, KINDS.index(kind), end, worth, False))
    return sorted(found)


def describe(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.order]}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append `personal_data`: array of (kind, start, end, score, base), in characters with `end` exclusive.

    Null and empty texts give an empty array. Texts are searched whole.
    """
    def start():
        return lambda texts: [[[{"kind": KINDS[s.order], "start": s.start, "end": s.end, "score": s.score, "base": s.base}
                                for s in find(value)] for value in texts.to_pylist()]]

    return add_columns(docs, [text], "personal_data array<struct<kind:string,start:int,end:int,score:double,base:boolean>>",
                       start, keep)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in `text` by its kind in brackets, such as [email]. Null stays null."""
    def masked(value: str | None) -> str | None:
        parts, free = [], 0
        for span in find(value):
            if span.start >= free:
                parts += [value[free:span.start], f"[{KINDS[span.order]}]"]
            free = max(free, span.end)
        return "".join([*parts, value[free:]]) if value else value

    return add_columns(docs, [text], f"`{text}` string", lambda: lambda texts: [[masked(v) for v in texts.to_pylist()]],
                       docs.columns).select(docs.columns)


def count_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, the number of e-mail addresses, IP addresses, cards and phones that always count,
    base_sha256 (a digest of their list) and spans (the list of everything found)."""
    def start():
        def run(texts: pa.Array) -> list:
            found = [find(value) for value in texts.to_pylist()]
            base = [[s for s in spans if s.base] for spans in found]
            counts = [[sum(s.order == kind for s in spans) for spans in base] for kind in range(4)]
            return [*counts, [hashlib.sha256(describe(spans).encode()).hexdigest() for spans in base],
                    [describe(spans) for spans in found]]

        return run

    return add_columns(docs, [text], "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                       "spans string", start, keep=[key])
