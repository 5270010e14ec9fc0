"""Personal data and credentials in text, found from anchor characters and cue words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.llm.workers import tidied

# Kinds in the order in which spans with the same start are listed. The first four
# have fixed patterns; the next are expanded from cues; the last two are parts of a run of
# digits that is no card or phone number as a whole.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account", "secret", "card_part", "phone_part")
CUES = {"account": ("account", "acct", "passport", "ssn", "konto", "cuenta", "compte"),
        "secret": ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key")}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|#))?[ ]?[:=#]?[ ]?([0-9][0-9-]{4,}[0-9])(?![0-9A-Za-z])", re.I)
_SECRET = re.compile(r"[ ]?[:=][ ]?([\"']?)([^\s\"']{8,})\1")
_DIGITS = re.compile(r"[0-9]+")
# Digits in the groups in which card numbers are written.
_CARD_GROUPS = ((4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4))
_NOT_DIGITS = str.maketrans("", "", " ().+-")


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        automaton.add_word(anchor, (anchor, 1))
    automaton.add_word("://", ("scheme", 3))
    automaton.add_word("iban", ("iban", 4))
    automaton.add_word("IBAN", ("iban", 4))
    for kind, words in CUES.items():
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                automaton.add_word(form, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card checksum."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether an international account number passes its modulo-97 check."""
    packed = text.replace(" ", "")
    return 15 <= len(packed) <= 34 and int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def cards_within(run: str) -> list[tuple[int, int]]:
    """(start, end) of the card numbers in a run of digit groups, each of whole groups; they do not overlap."""
    groups = [m.span() for m in _DIGITS.finditer(run)]
    sizes = [end - start for start, end in groups]
    found, i = [], 0
    while i < len(groups):
        shapes = [(sizes[i],)] if 14 <= sizes[i] <= 19 else _CARD_GROUPS
        fitting = (len(s) for s in shapes if tuple(sizes[i:i + len(s)]) == s
                   and luhn(run[groups[i][0]:groups[i + len(s) - 1][1]].translate(_NOT_DIGITS)))
        if n := next(fitting, 0):
            found.append((groups[i][0], groups[i + n - 1][1]))
        i += n or 1
    return found


def phone_within(run: str) -> int:
    """End of the phone number that a too long run starts with, 0 if there is none.

    It ends with a group of digits, before any network address or card number, and
    has as many of the groups as 15 digits allow.
    """
    others = [m.start() for m in _ADDRESS.finditer(run) if m.start() > 1 and all(len(p) <= 3 for p in m[0].split("."))]
    limit = min([*others, *(start for start, _ in cards_within(run) if start > 1), len(run)])
    digits = best = 0
    for m in _DIGITS.finditer(run, 0, limit):
        digits += len(m[0])
        if digits > 15:
            break
        best = m.end() if digits >= 10 else 0
    return best


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of all personal data in ``text``, sorted; ends are exclusive.

    One pass over the anchors; each anchor is expanded to its boundaries and
    validated there. Spans of one kind do not overlap. A stretch that fails its
    validation is dropped; where it is a run of too many digits, the card and phone numbers
    inside it are listed as parts.
    """
    if not text:
        return []
    spans: list[tuple[int, int, int]] = []
    free = [0] * len(KINDS)  # where the next span of a kind may start

    def take(kind: int, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((start, kind, end))

    digits_seen = 0  # end of the digit run looked at last
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor.isdigit():
            if at >= free[2] and (m := _CARD.match(text, at)):
                digits = m[0].translate(_NOT_DIGITS)
                whole = 14 <= len(digits) <= 19 and luhn(digits)
                take(2, at, m.end(), whole)
                if not whole and len(digits) > 14:
                    spans += [(at + start, 8, at + end) for start, end in cards_within(m[0])]
            if at >= digits_seen:
                if at >= free[1] and (m := _ADDRESS.match(text, at)):
                    take(1, at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                digits_seen = at + 1
                while digits_seen < len(text) and "0" <= text[digits_seen] <= "9":
                    digits_seen += 1
        elif anchor == "@":
            start = at
            while start > free[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take(0, start, m.end())
        elif anchor == "+":
            if m := _PHONE.match(text, at):
                n_digits = len(m[0].translate(_NOT_DIGITS))
                take(3, at, m.end(), 10 <= n_digits <= 15)
                if n_digits > 15 and (end := phone_within(m[0])):
                    spans.append((at, 9, at + end))
        elif anchor == "scheme":
            if at >= free[4] and (m := _LOGIN.match(text, at)):
                take(4, at + 3, m.end() - 1)
        elif anchor == "iban":
            start = last + 1
            while start < len(text) and start < last + 4 and text[start] in " :=":
                start += 1
            if start >= free[5] and (m := _IBAN.match(text, start)) and valid_iban(m[0]):
                take(5, start, m.end())
        elif not (at and text[at - 1].isalnum()):
            kind, pattern, group = (6, _ACCOUNT, 1) if anchor == "account" else (7, _SECRET, 2)
            if at >= free[kind] and (m := pattern.match(text, last + 1)):
                take(kind, m.start(group), m.end(group))
    return sorted(spans)


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: array of (kind, start, end), in code points, end exclusive.

    Null and empty texts have no spans. An input column named ``personal`` is replaced.
    """
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        yield from tidied(pd.Series([[(KINDS[k], s, e) for s, k, e in find_spans(t, anchors)] for t in texts], dtype=object)
                          for texts in batches)

    found = F.pandas_udf(find, "array<struct<kind:string,start:long,end:long>>")
    return docs.withColumn("personal", found(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, as ``[EMAIL]``.

    Overlapping spans become one mark, named after the first; parts are named like whole
    numbers. Texts without
    personal data, null ones included, stay as they are.
    """
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _anchors()
        yield from tidied(pd.Series([_covered(t, find_spans(t, anchors)) for t in texts], dtype=object) for texts in batches)

    return docs.withColumn(text, F.pandas_udf(cover, "string")(F.col(text)))


def _covered(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].removesuffix('_part').upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
