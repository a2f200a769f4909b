"""Passwords, keys and tokens inside texts, found by one combined automaton."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.automaton import DEAD, compile_patterns, either_case
from wattlake.llm.tasks import extended, per_text


class Rule(NamedTuple):
    """What to look for.  A match of ``pattern`` counts only when all of it
    matches ``strict`` too, which may ask for a least length."""

    kind: str
    pattern: str
    strict: str


_NAMED = "(" + "|".join(map(either_case, ("password", "passwd", "secret", "token", "apikey", "api_key"))) + ")"
_ASSIGNED = _NAMED + "[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]"
_KEY_HEADER = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
# The rest of a key file: all up to its last line or, where that is missing,
# fields such as "DEK-Info: ...", long runs of base64 and one shorter run.
_KEY_GAP = r"[\x20\t\r\n\\\"']+"
_KEY_REST = (
    "(([^-]|-{1,4}[^-])*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(\r?\n[A-Za-z-]+:[^\r\n]*)*({_KEY_GAP}[A-Za-z0-9+/=]{{16,}})+({_KEY_GAP}[A-Za-z0-9+/=]+)?)?"
)
_KEY = _KEY_HEADER + _KEY_REST
_WEB_TOKEN = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"

RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),  # a name, a sign and a value of 6 or more
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),  # cloud access key ids
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24,}"),  # long hexadecimal strings
    Rule("private_key", _KEY, _KEY),  # key files, whole or cut off
    Rule("web_token", _WEB_TOKEN, _WEB_TOKEN),  # signed web tokens
)

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


@lru_cache(maxsize=4)
def _scanners(rules: tuple[Rule, ...]):
    """The scan automaton as linked rows, and the one that measures matches."""
    scan = compile_patterns([r.strict.encode() for r in rules], anywhere=True)
    rows = [[] for _ in scan.moves]
    for row, moves in zip(rows, scan.moves.tolist()):
        row.extend(rows[state] for state in moves)
    found = next(row for row, accepts in zip(rows, scan.accepts) if accepts)
    measure = compile_patterns([r.pattern.encode() for r in rules] + [r.strict.encode() for r in rules])
    # the rules that can still match from each state, as bits
    ahead = np.array([sum({1 << rule % len(rules) for rule in a}) for a in measure.accepts], np.int64)
    while True:
        further = ahead | np.bitwise_or.reduce(np.where(measure.moves == DEAD, 0, ahead[measure.moves]), axis=1)
        if (further == ahead).all():
            break
        ahead = further
    return scan.classes, rows[0], found, measure.classes, measure.moves.tolist(), measure.accepts, ahead.tolist()


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and then in rule order.

    Matches of a kind are the leftmost, longest and do not overlap; one that
    is too short is dropped but still uses up its characters.
    """
    if not text:
        return []
    classes, row, found, exact_classes, moves, accepts, ahead = _scanners(rules)
    data = text.encode("utf-8", "surrogatepass")
    for kind in data.translate(classes):
        row = row[kind]
    if row is not found:
        return []
    # the text holds a secret: measure each match from where it may start
    kinds = data.translate(exact_classes)
    free, spans, first = [0] * len(rules), [], moves[0]
    for start, kind in enumerate(kinds):
        state = first[kind]
        if state == DEAD:
            continue
        # a match is followed only while a rule can end it whose last match is over
        open_rules = sum(1 << rule for rule, end in enumerate(free) if start >= end)
        longest, at = {}, start + 1
        while ahead[state] & open_rules:
            for rule in accepts[state]:
                longest[rule] = at
            if at == len(kinds) or (state := moves[state][kinds[at]]) == DEAD:
                break
            at += 1
        for rule in range(len(rules)):
            if start >= free[rule] and rule in longest:
                free[rule] = longest[rule]
                if longest.get(rule + len(rules)) == longest[rule]:
                    spans.append((start, rule, longest[rule]))
    characters, done = {0: 0}, 0
    for at in sorted({at for start, _, end in spans for at in (start, end)}):
        characters[at] = characters[done] + len(data[done:at].decode("utf-8", "surrogatepass"))
        done = at
    return [(rules[rule].kind, characters[start], characters[end]) for start, rule, end in sorted(spans)]


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each secret replaced by its kind in angle brackets."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = end
    return "".join(parts) + text[done:]


def scan_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document row as a struct ``doc`` beside its secrets.

    ``secrets`` lists kind, start and end (characters, end exclusive) and
    ``redacted`` is the text without them.  Null and empty texts have none.
    """

    def compute(text):
        spans = find_secrets(text, rules)
        return [dict(zip(("kind", "start", "end"), s)) for s in spans], redacted(text, spans)

    source = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))
    fields = "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
    return source.mapInArrow(
        per_text(compute, [("secrets", pa.list_(_SPAN)), ("redacted", pa.string())]), extended(source.select("doc"), fields)
    )
