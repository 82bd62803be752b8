"""Pseudonyms that keep the format of personal numbers, dates and mail addresses.

A value is read as a number below the count of all values of its format and permuted there by a
keyed Feistel network, so the result is another valid value of the same format, equal values have
equal pseudonyms in every document, and different values stay different. Without the key the
mapping can't be undone.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vectorloom.llm.words import map_texts

ROUNDS = 8
# Longer values are permuted in pieces.
MOST_LETTERS = 64
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)
DIGITS, SMALL, LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permute(value: int, count: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. count - 1.

    The network permutes the next power of four; values outside the range are permuted again,
    which keeps the mapping one-to-one.
    """
    if count < 2:
        return value
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            data = f"{kind}:{count}:{turn}:{right}".encode()
            left, right = right, left ^ int.from_bytes(hashlib.blake2b(data, key=key, digest_size=half // 8 + 1).digest()) & mask
        value = left << half | right
        if value < count:
            return value


def permute_letters(text: str, key: bytes, kind: str) -> str:
    """Permute the digits and plain letters of a string; everything else stays where it is."""
    if len(text) > MOST_LETTERS:
        pieces = (text[at:at + MOST_LETTERS] for at in range(0, len(text), MOST_LETTERS))
        return "".join(permute_letters(piece, key, f"{kind} {i}") for i, piece in enumerate(pieces))
    alphabets = [next((a for a in (DIGITS, SMALL, LARGE) if c in a), c) for c in text]
    value, count = 0, 1
    for c, alphabet in zip(text, alphabets, strict=True):
        value, count = value * len(alphabet) + alphabet.index(c), count * len(alphabet)
    value, out = permute(value, count, key, kind), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def refill(shape: str, digits: str) -> str:
    """Put new digits in the places of the digits of a formatted number."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in shape)


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def card(found: str, key: bytes) -> str | None:
    digits = only_digits(found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = permute_letters(digits[:-1], key, "card")
    return refill(found, payload + luhn_digit(payload))


def address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 2**32, key, "address")
    return ".".join(map(str, value.to_bytes(4)))


def date(found: str, key: bytes) -> str | None:
    """Year first, or day before month; the other order where only that is a date."""
    places = [m.span() for m in regex.finditer(r"\d+", found)]
    parts = [int(found[a:b]) for a, b in places]
    orders = [(0, 1, 2)] if places[0][1] - places[0][0] == 4 else [(2, 1, 0), (2, 0, 1)]
    for year, month, day in orders:
        try:
            known = datetime.date(parts[year], parts[month], parts[day])
        except ValueError:
            continue
        if not FIRST_DAY <= known <= LAST_DAY:
            return None
        days = permute((known - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date")
        new = FIRST_DAY + datetime.timedelta(days)
        digits = {year: f"{new.year:04}", month: f"{new.month:02}", day: f"{new.day:02}"}
        separator = found[places[0][1]]
        return separator.join(digits[i] for i in range(3))
    return None


def phone(found: str, key: bytes) -> str | None:
    """The country code stays, and so does the 0 before an area code; the rest of the number is permuted."""
    code = regex.match(r"\+\d{1,3}(?=\D)(?:[ .-]?\(0\))?|\+\d|", found).group()
    digits = only_digits(found[len(code):])
    if not (8 <= len(only_digits(found)) <= 15 if code else 7 <= len(digits) <= 15):
        return None
    new = permute_letters(digits, key, "phone")
    # Permuting again until the kind of number is the same keeps the mapping one-to-one.
    while not code and with_area(new) != with_area(digits):
        new = permute_letters(new, key, "phone")
    return code + refill(found[len(code):], new)


def with_area(digits: str) -> bool:
    """Whether a number without country code begins with the 0 of an area code."""
    return digits[0] == "0" != digits[1]


def social_security(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial_ = divmod(permute(value, len(areas) * 99 * 9999, key, "social security"), 9999)
    area_, group_ = divmod(value, 99)
    return f"{areas[area_]:03}-{group_ + 1:02}-{serial_ + 1:04}"


def iban(found: str, key: bytes) -> str | None:
    """Other capitals or digits may follow the number, so the longest valid beginning counts."""
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    for end in (len(found), *(m.start() for m in regex.finditer("(?r) ", found))):
        plain = found[:end].replace(" ", "")
        if 15 <= len(plain) <= 34 and number(plain[4:] + plain[:4]) % 97 == 1:
            account = permute_letters(plain[4:], key, "iban" + plain[:2])
            new = iter(f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02}{account}")
            return "".join(c if c == " " else next(new) for c in found[:end])
    return None


def mail(found: str, key: bytes) -> str:
    """The name and the domain are permuted apart, so addresses of one domain stay together."""
    name, _, domain = found.rpartition("@")
    inner, dot, top = domain.rpartition(".")
    return f"{permute_letters(name, key, 'mail name')}@{permute_letters(inner, key, 'mail domain')}{dot}{top}"


# Phone numbers, the first form that fits. Where a country's numbers have a fixed length, digits that follow are left alone.
PHONES = (
    r"\+1[ .-]?\(?\d{3}\)?(?:[ .-]?\d){7}",
    r"\+3[34][ .\u00a0\u202f-]?(?:\(0\)[ .-]?)?\d(?:[ .\u00a0\u202f-]?\d){8}",
    r"\+\d(?:[ ./\u00a0\u202f-]?\(?\d\)?){7,14}",
    r"0[1-9](?:[ .\u00a0\u202f-]\d{2}){4}",
    r"0[1-9]\d[ -]\d{4}[ -]\d{4}",
    r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}",
    r"\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}[ /-])(?:\d{5,8}(?:-\d{1,4})?|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d{2,3}){2,3})",
)
# The usual groups of digits of a card, which may stand among others, as before an expiry date.
CARD_GROUPS = r"(?<![\w.+])(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}([ -]?)\d{6}\2\d{5})(?!\w)"
# Tried in this order at each place of a text; a value that fails its check is left as it is.
FORMATS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("mail", r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", mail),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", iban),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", address),
    ("date", r"(?<![\w./-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w]|[./-]\d)", date),
    ("social_security", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w]|-\d)", social_security),
    ("card", CARD_GROUPS, card),
    ("card", r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)", card),
    ("phone", rf"(?<![\w.+-])(?:{'|'.join(PHONES)})(?![\w]|[.-]\d)", phone),
)
# Only the digits 0 to 9 make numbers.
PATTERNS = [(kind, regex.compile(pattern.replace(r"\d", "[0-9]")), change, pattern is CARD_GROUPS) for kind, pattern, change in FORMATS]
HINTS = regex.compile(r"\d[^\n]{0,3}\d|@")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with its personal values replaced, and the kind, start and end of each in the original."""
    found: list[tuple[int, int, str, str]] = []
    if HINTS.search(text):
        for kind, pattern, change, overlapped in PATTERNS:
            for match in pattern.finditer(text, overlapped=overlapped):
                start, end = match.span()
                if all(end <= a or start >= b for a, b, _, _ in found) and (new := change(match.group(), key)) is not None:
                    # An account number may end before what was found does.
                    found.append((start, start + len(new) if kind == "iban" else end, kind, new))
    parts, at = [], 0
    for start, end, _, new in sorted(found):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), [(kind, start, end) for start, end, kind, _ in sorted(found)]


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in every whole text.

    Returns all columns of ``docs`` with the new ``text``, plus ``replaced``: kind, start and end of
    each replaced value in the original text. A null text stays null. Repeated rows get equal
    results. An existing column ``replaced`` is overwritten.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    docs = docs.drop("replaced")
    entry = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    schema = f"{docs.schema.toDDL()}, `replaced` array<struct<kind: string, start: int, end: int>>"

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            done = [(None, []) if t is None else pseudonymise(t, secret) for t in batch.column("text").to_pylist()]
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for _, found in done]
            columns = [pa.array([t for t, _ in done], pa.string()) if name == "text" else batch.column(name)
                       for name in batch.schema.names]
            return pa.record_batch([*columns, pa.array(spans, pa.list_(entry))], names=[*batch.schema.names, "replaced"])
        return run
    return map_texts(docs, make, schema)
