"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits, URL
schemes and the names of credentials. At each anchor a small parser expands to
both sides, sets the boundaries and validates. Nothing else of a text is
looked at, so the cost is one pass of the automaton.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "credential")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[^\s<>\"']+")
_VALUE = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_\-+/=.]{6,})")
_CREDENTIALS = ("password", "passwd", "token", "api_key", "apikey", "secret")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def anchors():
    """The automaton of all anchors, each with the kind of parser it starts."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue, parser in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(cue, (parser, len(cue)))
    for word in _CREDENTIALS:
        for cue in {word, word.upper(), word.capitalize()}:
            automaton.add_word(cue, ("credential", len(cue)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str, automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every finding, ends exclusive, ordered by start and kind.

    Of one kind, findings never overlap: a match ends where the next may start,
    also if it fails validation.
    """
    found, free = [], dict.fromkeys(KINDS, 0)  # free: where a kind's next match may start
    number_end = 0
    for last, (parser, length) in automaton.iter(text):
        at = last - length + 1
        if parser == "digit":
            if at >= free["card"] and (m := _CARD.match(text, at)):
                free["card"] = m.end()
                if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                    found.append((at, "card", m.end()))
            if at >= free["ip"] and at >= number_end:
                if m := _IP.match(text, at):
                    free["ip"] = m.end()
                    if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split(".")):
                        found.append((at, "ip", m.end()))
                else:
                    number_end = _NUMBER.match(text, at).end()  # no later start in this number can match
        elif parser == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                free["email"] = m.end()
                found.append((start, "email", m.end()))
        elif parser == "phone":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 9 <= len(_digits(m[0])) <= 15:
                    found.append((at, "phone", m.end()))
        elif parser == "url":
            start = at
            while start > free["url"] and text[start - 1] in _LETTERS:
                start -= 1
            if start < at and (m := _ADDRESS.match(text, at + 3)):
                free["url"] = m.end()
                found.append((start, "url", at + 3 + len(m[0].rstrip(".,;:!?)"))))
        elif at >= free["credential"] and (m := _VALUE.match(text, last + 1)):
            free["credential"] = m.end()
            found.append((m.start(1), "credential", m.end(1)))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text, any others).

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, the SHA-256
    of the list of these four kinds' spans, and ``spans``: the list of all spans
    as ``kind:start:end`` in code points, which adds URLs and the values of
    credentials. Null and empty texts hold nothing; repeated rows are returned
    as they are; an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                spans = [personal_spans(t, automaton) if t else [] for t in part.column("text").to_pylist()]
                base = [[s for s in own if s[1] in BASE_KINDS] for own in spans]
                counts = [pa.array([sum(s[1] == kind for s in own) for own in base], pa.int64()) for kind in BASE_KINDS]
                digests = [hashlib.sha256(_listed(own).encode()).hexdigest() for own in base]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array([_listed(own) for own in spans], pa.string())],
                    names=["doc_id", *[f"n_{kind}" for kind in BASE_KINDS], "base_sha256", "spans"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )
