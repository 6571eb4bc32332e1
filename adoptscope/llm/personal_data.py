"""Personal data in whole texts: emails, IP addresses, payment cards and phone numbers.

Identifiers are looked for twice: in the text as it is, and in a normalised copy in which
look-alike letters, spelled digits and "at"/"dot" disguises are undone. The copy remembers
where each of its characters came from, so every finding is a span of the source text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.texts import texts

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅαονικρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abekmhopctyxijsdABEKMHOPCTYXIJSaovikptuABEZHIKMNOPTYX", strict=True))
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
LOOK_ALIKES |= dict.fromkeys("​‌‍⁠﻿­", "")  # invisible characters
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_DIGIT = f"(?:{'|'.join(DIGITS)})"
_NAME = "[A-Za-z0-9_-]+"
ODD_CHARACTER = re.compile(f"[{''.join(map(re.escape, LOOK_ALIKES))}]")
BRACKETED = re.compile(r"\s?[\[({<]\s?(at|dot)\s?[\])}>]\s?", re.I)
#: "name at host dot com", in any case. Any ending will do, unless "dot" is a noun as in "at the dot on the map".
_KNOWN_ENDING = "(?:com|net|org|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au)"
_BEFORE_NOUN = "(?:an?|the|this|that|each|every|any|one|no|some|another|which|my|your|his|her|its|our|their)"
SPOKEN_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ at (?:(?!{_BEFORE_NOUN} dot ){_NAME}(?: dot {_NAME})* dot [A-Za-z]{{2,}}"
    rf"|{_NAME}(?: dot {_NAME})*? dot {_KNOWN_ENDING})\b", re.I)
SPOKEN = re.compile(" (at|dot) ", re.I)
SPELLED = re.compile(rf"\b(plus )?{_DIGIT}(?:[ -]{_DIGIT})*\b", re.I)
SPELLED_PART = re.compile(rf"plus |{_DIGIT}", re.I)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses; each ``@`` is tried once, so time is linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.fullmatch(text[start - 1]):
            start -= 1
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, free := domain.end()))
        at = text.find("@", free)
    return found


def identifiers(text: str) -> set[tuple[int, int, int]]:
    """(kind's index, start, end) of each identifier; matches that fail their check are dropped."""
    found = {(0, *span) for span in emails(text)} if "@" in text else set()
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.add((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = re.sub("[ -]", "", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.add((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                found.add((3, *match.span()))
    return found


def is_number(text: str, run: re.Match) -> bool:
    """Whether spelled digits are part of a number: many in a row, or some next to written ones."""
    count = len(SPELLED_PART.findall(run[0])) - bool(run[1])
    before = text[max(0, run.start() - 3):run.start()].rstrip(" ().-")[-1:]
    after = text[run.end():run.end() + 3].lstrip(" ().-")[:1]
    follows, goes_on = before == "+" or before.isdecimal(), after.isdecimal()
    return count >= 7 or (follows or goes_on) and count > 1 or (follows or bool(run[1])) and goes_on


def disguises(text: str) -> list[tuple[int, int, str]]:
    """(start, end, plain form) of every disguised piece of the text, in order."""
    found = []
    if not text.isascii():
        found += [(*m.span(), LOOK_ALIKES[m[0]]) for m in ODD_CHARACTER.finditer(text)]
    found += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in BRACKETED.finditer(text)]
    if " dot " in text.lower():
        for address in SPOKEN_ADDRESS.finditer(text):
            found += [(*m.span(), "@" if m[1].lower() == "at" else ".")
                      for m in SPOKEN.finditer(text, *address.span())]
    for run in SPELLED.finditer(text):
        if is_number(text, run):
            found += [(*m.span(), DIGITS.get(m[0].lower(), "+"))
                      for m in SPELLED_PART.finditer(text, *run.span())]
    return sorted(found)


def disguised_identifiers(text: str) -> set[tuple[int, int, int]]:
    """Identifiers that show only once disguises are undone, as spans of ``text``."""
    pieces, plain, source, length, at = [], [0], [0], 0, 0
    for start, end, form in disguises(text):
        if start < at:
            continue
        pieces += [text[at:start], form]
        length += start - at
        plain += [length, length + len(form)]  # positions in the copy ...
        source += [start, end]  # ... and where they lie in the text
        length, at = length + len(form), end
    if not pieces:
        return set()

    def position(i: int, is_end: bool) -> int:
        k = bisect_right(plain, i - is_end) - 1
        if k % 2:  # inside an undone piece: all of it belongs to the finding
            return source[k + 1] if is_end else source[k]
        return source[k] + i - plain[k]

    return {(kind, position(start, False), position(end, True))
            for kind, start, end in identifiers("".join(pieces) + text[at:])}


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find(text: str) -> dict:
    base = sorted(identifiers(text))
    added = {span for span in disguised_identifiers(text)
             if not any(b[0] == span[0] and b[1] <= span[1] and span[2] <= b[2] for b in base)}
    counts = {f"n_{kind}": sum(b[0] == i for b in base) for i, kind in enumerate(KINDS)}
    return counts | {"base_sha256": hashlib.sha256(listed(base).encode()).hexdigest(),
                     "spans": listed(sorted({*base, *added})), "n_disguised": len(added)}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its identifiers as ``kind:start:end`` in code points.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` tell what is written
    plainly; ``spans`` lists these together with the ``n_disguised`` disguised ones.
    A disguised finding inside a plain one is not listed again. Null and empty texts have
    no spans; repeated rows are searched each for itself.
    """
    result = "struct<" + ",".join(f"n_{kind}:long" for kind in KINDS) + \
        ",base_sha256:string,spans:string,n_disguised:long>"

    @F.arrow_udf(result)
    def found(column: pa.Array) -> pa.Array:
        kind = pa.struct([(f"n_{k}", pa.int64()) for k in KINDS] + [
            ("base_sha256", pa.string()), ("spans", pa.string()), ("n_disguised", pa.int64())])
        return pa.array((find(text.as_py()) for text in column), kind)

    return texts(docs).select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
