"""Task-side part of the URL filter: one bit-parallel automaton for all glob rules."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

_PARTS = re.compile(r"\*+|.", re.S)
_SLASH, _OTHER = 1, 0


class Automaton:
    """Shift-And over several 64-bit words; every rule owns a run of neighbouring bits.

    A rule's first bit is its start, and each further bit says that the rule's
    characters up to there have been read.  Reading a character moves every bit
    one place up where the rule allows that character, and keeps a bit where a
    wildcard follows it.  Start bits are never moved into, so the rules stay apart.
    ``*`` stands for any characters but ``/``, ``**`` for any characters, ``?``
    for one character but ``/``.
    """

    def __init__(self, globs: list[str]):
        characters = sorted({c for g in globs for c in g} - set("*?/"))
        self.class_of = np.zeros(0x110000, np.int32)
        self.class_of[ord("/")] = _SLASH
        for i, c in enumerate(characters):
            self.class_of[ord(c)] = i + 2
        n_classes = len(characters) + 2
        moves: list[tuple[int, object]] = []  # bit, classes that may enter it
        stays: list[tuple[int, object]] = []
        not_slash = np.arange(n_classes) != _SLASH
        starts, self.ends, bit = [], [], 0
        for glob in globs:
            starts.append(bit)
            for part in _PARTS.findall(glob):
                if part[0] == "*":
                    stays.append((bit, not_slash if part == "*" else slice(None)))
                    continue
                bit += 1
                moves.append((bit, not_slash if part == "?" else self.class_of[ord(part)]))
            self.ends.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.start = self._packed([(b, slice(None)) for b in starts], 1)[0]
        self.moves, self.stays = self._packed(moves, n_classes), self._packed(stays, n_classes)

    def _packed(self, bits, n_classes: int) -> np.ndarray:
        masks = np.zeros((n_classes, self.words), np.uint64)
        for bit, classes in bits:
            masks[classes, bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def read(self, texts: list[str]) -> np.ndarray:
        """The automaton's bits after each whole text; all texts advance together."""
        lengths = np.array([len(t) for t in texts], np.int64)
        codes = self.class_of[np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")]
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        reading = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(reading):
            now, code = state[:n], codes[first[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.moves[code]) | (now & self.stays[code])
        out = np.empty_like(state)
        out[order] = state
        return out

    def first_match(self, texts: list[str]) -> np.ndarray:
        """The number of the first rule that fits each text as a whole, or -1."""
        state = self.read(texts)
        found = np.full(len(texts), -1)
        open_rows = np.flatnonzero((state & self._packed([(b, slice(None)) for b in self.ends], 1)[0]).any(axis=1))
        for rule, bit in enumerate(self.ends):
            if not len(open_rows):
                break
            fits = (state[open_rows, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)
            found[open_rows[fits]] = rule
            open_rows = open_rows[~fits]
        return found


def judge_batches(rules: list[tuple[str, str, str, bool]], default: str):
    """Adds ``rule``, ``by_site`` and ``verdict`` from (glob, pattern, verdict, site) rules in order of precedence."""

    def run(batches):
        automaton = Automaton([glob for glob, *_ in rules])
        patterns, verdicts, sites = (pa.array([r[i] for r in rules], kind) for i, kind in ((1, pa.string()), (2, pa.string()), (3, pa.bool_())))
        for batch in batches:
            hosts, paths = (batch[c].to_pylist() for c in ("host", "path"))
            found = automaton.first_match([f".{h}{p}" for h, p in zip(hosts, paths, strict=True)])
            at = pa.array(found, pa.int64(), mask=found < 0)
            columns = [patterns.take(at), sites.take(at).fill_null(False), verdicts.take(at).fill_null(default)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "rule", "by_site", "verdict"])

    return run
