"""A finite-state transducer that counts the tokens of a piece BPE vocabulary.

The encoding of a text's prefix ends in one piece, and which one it is follows
from the pieces that end the shorter prefixes: a piece can follow another
exactly when encoding the two together leaves them as they are.  A state holds
just what later characters can depend on: the last piece, and for every start
from which the text read so far is the beginning of some piece, the piece
before that start and how many tokens fewer there were.  States are made when
a text first reaches them; each transition carries the change in the number of
tokens (below 0 where pieces join up).
"""

from __future__ import annotations

import json
import re
import sys
from types import ModuleType

import pyarrow as pa

SPACE = "▁"
#: Words and states that a worker remembers; beyond it the memory starts anew.
KEPT = 400_000
#: Stretches of text that begin in the start state: white space and what follows it.
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")
#: The start state, as chunks name it.
START = '[null, []]'


class Transducer:
    def __init__(self, scores: dict[str, float]):
        """``scores`` ranks the pieces; of two possible joins the higher score comes first, then the left one."""
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("pieces with white space after other characters are not supported")
        self.scores = scores
        self.begun = {p[:n] for p in scores for n in range(1, len(p))}
        self.joins: dict[tuple[str | None, str], bool] = {}
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.start = self.state((None, ()))

    def state(self, key: tuple) -> dict:
        """The transitions of a state: character -> (next state's transitions, tokens)."""
        if key not in self.states:
            self.states[key] = {None: key}
        return self.states[key]

    def merge(self, text: str) -> list[str]:
        """Encode a short text by its definition: join the best-ranked neighbours until none can be."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str | None, piece: str) -> bool:
        key = before, piece
        if key not in self.joins:
            if len(self.joins) > 4 * KEPT:
                self.joins.clear()
            self.joins[key] = self.merge((before or "") + piece) == ([before, piece] if before else [piece])
        return self.joins[key]

    def step(self, state: dict, char: str) -> tuple[dict, int]:
        """Make the transition of ``state`` on ``char``."""
        last, open_starts = state[None]
        grown = [(begun + char, before, count) for begun, before, count in (*open_starts, ("", last, 0))]
        ends = [(piece, count + 1) for piece, before, count in grown if piece in self.scores and self.follows(before, piece)]
        if not ends:  # a character outside the vocabulary becomes its bytes, which join nothing
            state[char] = self.start, len(char.encode())
            return state[char]
        (piece, tokens), = ends
        key = piece, tuple((begun, before, count - tokens) for begun, before, count in grown if begun in self.begun)
        state[char] = self.state(key), tokens
        return state[char]

    def run(self, text: str, state: dict | None = None) -> tuple[dict, int]:
        """The state after a text, read from ``state`` or the start, and its tokens."""
        state, total = state or self.start, 0
        for char in text:
            state, tokens = state.get(char) or self.step(state, char)
            total += tokens
        return state, total

    def stretch(self, text: str) -> int:
        found = self.words.get(text)
        if found is None:
            if len(self.words) > KEPT:
                self.words.clear()
            if len(self.states) > KEPT:
                self.forget()
            found = self.run(text)[1]
            if len(text) < 64:
                self.words[text] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a text that begins with white space."""
        return sum(map(self.stretch, STRETCH.findall(text.replace(" ", SPACE))))

    def through(self, text: str, entry: str) -> tuple[str, int]:
        """The state after a chunk that is entered in the state ``entry``, and the chunk's tokens."""
        text = text.replace(" ", SPACE)
        last, open_starts = json.loads(entry)
        # White space goes on with white space before it, and starts anew after anything else.
        blank = len(text) - len(text.lstrip(SPACE)) if (last or "").endswith(SPACE) else 0
        fresh = text.find(SPACE, blank)
        fresh = len(text) if fresh < 0 else fresh
        state, total = self.run(text[:fresh], self.state((last, tuple(map(tuple, open_starts)))))
        *whole, end = STRETCH.findall(text, fresh) or [""]
        total += sum(map(self.stretch, whole))
        if end:
            state, tokens = self.run(end)
            total += tokens
        return json.dumps(state[None]), total


def load(path: str) -> Transducer:
    """The transducer of a vocabulary file, shared by the tasks of a worker."""
    home = sys.modules.setdefault("_factorkit_worker_state", ModuleType("_factorkit_worker_state"))
    if getattr(home, "pieces_path", None) != path:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        home.pieces = Transducer({model.id_to_piece(i): model.get_score(i) for i in own})
        home.pieces_path = path
    return home.pieces


def counter(path: str):
    """Arrow function: replaces the column ``chunk`` by its number of tokens."""

    def run(batches):
        count = load(path).count
        for batch in batches:
            tokens = [count(chunk) for chunk in batch["chunk"].to_pylist()]
            names = [c for c in batch.schema.names if c != "chunk"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(tokens, pa.int64())], [*names, "n_tokens"])

    return run


def mapper(path: str):
    """Arrow function: where each ``chunk`` leads from its ``entry`` state, and its tokens.

    A chunk without an entry is tried from the state that its ``lead``, the
    text just before it, ends in when read on its own.
    """

    def run(batches):
        through = load(path).through
        for batch in batches:
            entries, ends = [], []
            for lead, chunk, entry in zip(*(batch[c].to_pylist() for c in ("lead", "chunk", "entry")), strict=True):
                entries.append(entry or through(lead, START)[0])
                ends.append(through(chunk, entries[-1]))
            columns = [pa.array(entries, pa.string()), pa.array([e for e, _ in ends], pa.string()), pa.array([n for _, n in ends], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["place"], *columns], ["row", "place", "entry", "exit", "n_tokens"])

    return run
