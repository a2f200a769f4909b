"""Regular expressions compiled together into one deterministic byte automaton."""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np

from wattlake.llm.words import mix

DEAD = -1


class Automaton(NamedTuple):
    """Transition arrays: ``moves[state, classes[byte]]`` is the next state or -1.

    ``accepts[state]`` names the patterns that match the bytes read so far.
    """

    classes: bytes
    moves: np.ndarray
    accepts: tuple[frozenset[int], ...]


class _Graph:
    """A nondeterministic automaton under construction."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def read(self, start: int, values) -> int:
        end = self.state()
        self.steps[start].append((frozenset(values), end))
        return end

    def sequence(self, start: int, items) -> int:
        for kind, value in items:
            start = self.item(start, kind, value)
        return start

    def item(self, start: int, kind, value) -> int:
        if kind is op.LITERAL:
            return self.read(start, [value])
        if kind is op.NOT_LITERAL:
            return self.read(start, set(range(256)) - {value})
        if kind is op.ANY:
            return self.read(start, set(range(256)) - {10})
        if kind is op.IN:
            return self.read(start, _members(value))
        if kind is op.SUBPATTERN:
            return self.sequence(start, value[-1])
        if kind is op.BRANCH:
            end = self.state()
            for choice in value[1]:
                self.free[self.sequence(start, choice)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            least, most, inner = value
            for _ in range(least):
                start = self.sequence(start, inner)
            if most is op.MAXREPEAT:
                loop = self.state()
                self.free[start].append(loop)
                self.free[self.sequence(loop, inner)].append(loop)
                return loop
            end = self.state()
            for _ in range(most - least):
                self.free[start].append(end)
                start = self.sequence(start, inner)
            self.free[start].append(end)
            return end
        raise ValueError(f"{kind} has no finite automaton here")

    def reach(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return frozenset(seen)


def _members(parts) -> set[int]:
    found: set[int] = set()
    for kind, value in parts:
        if kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is op.LITERAL:
            found.add(value)
        elif kind is not op.NEGATE:
            raise ValueError(f"{kind} is not supported in a byte class")
    return set(range(256)) - found if parts[0][0] is op.NEGATE else found


def compile_patterns(patterns: list[bytes], anywhere: bool = False) -> Automaton:
    """One minimal automaton for all patterns.

    Patterns may hold literals, classes, groups, choices and greedy repeats.
    With ``anywhere`` a match may start at any byte, and the automaton stays
    in its accepting state after the first one.
    """
    graph = _Graph()
    start = graph.state()
    ends = {graph.sequence(start, parser.parse(p)): k for k, p in enumerate(patterns)}

    groups: dict[tuple, int] = {}
    sets = sorted({values for steps in graph.steps for values, _ in steps}, key=sorted)
    classes = bytes(groups.setdefault(tuple(b in s for s in sets), len(groups)) for b in range(256))
    sample = [classes.index(c) for c in range(len(groups))]

    # for each state, the states that each class of bytes leads to, as bits
    steps: list[list[tuple[int, int]]] = []
    for moves in graph.steps:
        steps.append([
            (kind, sum(1 << s for s in graph.reach([end])))
            for values, end in moves for kind, byte in enumerate(sample) if byte in values
        ])
    first = sum(1 << s for s in graph.reach([start]))
    always = first if anywhere else 0
    number, todo, rows, accepts = {first: 0}, [first], [], []
    for states in todo:
        members = [s for s in range(states.bit_length()) if states >> s & 1]
        found = frozenset(ends[s] for s in members if s in ends)
        accepts.append(found)
        if anywhere and found:
            rows.append([len(rows)] * len(sample))
            continue
        row = [always] * len(sample)
        for state in members:
            for kind, after in steps[state]:
                row[kind] |= after
        for after in row:
            if after and after not in number:
                number[after] = len(number)
                todo.append(after)
        rows.append([number[after] if after else DEAD for after in row])
    if anywhere:
        accepts = [frozenset(a and {0}) for a in accepts]
    return _minimised(classes, np.array(rows, np.int32), accepts)


def _minimised(classes: bytes, moves: np.ndarray, accepts: list[frozenset[int]]) -> Automaton:
    """Merge states that no input tells apart, by refining blocks until they stand."""
    factors = mix(np.arange(1, moves.shape[1] + 2, dtype=np.uint64))
    kinds = {a: k for k, a in enumerate(dict.fromkeys(accepts))}
    block, blocks = np.array([kinds[a] for a in accepts]), len(kinds)
    while True:
        after = np.where(moves >= 0, block[moves], DEAD)
        seen = np.column_stack((block, after)).astype(np.uint64)
        _, first, finer = np.unique(mix(mix(seen) @ factors), return_index=True, return_inverse=True)
        if len(first) == blocks:
            break
        block, blocks = finer, len(first)
    order = np.argsort(first)  # the start state stays first
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    first = first[order]
    merged = np.where(moves[first] >= 0, rank[finer[moves[first]]], DEAD)
    return Automaton(classes, merged.astype(np.int32), tuple(accepts[s] for s in first))


def either_case(word: str) -> str:
    """A pattern for ``word`` with its letters in either case."""
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else re.escape(c) for c in word)
