"""SentencePiece segmentation as a path search that can start anywhere.

A BPE segmentation is the only path through a text's pieces on which every two
neighbours are stable: merging their joint text anew gives just these two.  With
weight 0 for stable neighbours and minus infinity for others it is the best path,
so the last piece before each position follows from earlier ones, and the part of
a path behind a cut depends only on the piece across the cut.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Where a new segment begins.
BORDER = re.compile(f"(?<=[^{SPACE}])(?={SPACE})|(?=\n)|(?<=\n)")
REMEMBERED = 1_000_000
NO_LIMIT = 1 << 40

#: The piece before a cut: its end, relative to the cut, and its id.
State = tuple[int, int]
OUTSIDE: State = (0, NO_LIMIT)


class Pieces:
    """Vocabulary of a BPE model file.  A character without a piece has the id
    -1 - its code point until it is written as bytes."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.raw = [b""] * size
        for i in plain:
            self.raw[i] = self.texts[i].replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        if any(SPACE in x.lstrip(SPACE) or "\n" in x for x in self.ids):
            raise ValueError(f"{model_file} has pieces that go on after a space or a line end")
        # Earlier merges have higher scores; single characters come before all.
        order = sorted((i for i in plain if len(self.texts[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.rank = {i: -1 for i in plain} | {i: n for n, i in enumerate(order)}
        self.halves: dict[int, tuple[int, int]] = {}
        for i in order:
            parts = self._merged(self.texts[i])
            if len(parts) == 2:
                self.halves[i] = parts[0], parts[1]
            else:  # merging never arrives at this piece
                del self.ids[self.texts[i]]
        self.longest = max(map(len, self.ids))
        self.stable = lru_cache(1 << 20)(self._stable)
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[int]:
        """Merge the characters of a piece until two parts are left."""
        parts = [self.ids.get(x, -1 - ord(x)) for x in text]
        while len(parts) > 2:
            best = min(((self.rank[joint], n) for n in range(len(parts) - 1)
                        if (joint := self._joint(parts[n], parts[n + 1])) is not None), default=None)
            if best is None:
                break
            n = best[1]
            parts[n:n + 2] = [self._joint(parts[n], parts[n + 1])]
        return parts

    def _joint(self, left: int, right: int) -> int | None:
        return self.ids.get(self.texts[left] + self.texts[right]) if left >= 0 and right >= 0 else None

    def _stable(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those on both sides.
        Undoes the latest merge at the border, one after another."""
        limit = NO_LIMIT
        while left >= 0 and right >= 0:
            joint = self._joint(left, right)
            if joint is not None and self.rank[joint] < limit:
                return False
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.halves[left][1]
            elif right in self.halves:
                limit, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True
        return True

    def reach(self, text: str, start: int = 0, before: int | None = None,
              stop: int | None = None) -> list[int | None]:
        """For each end position the last piece of the stable path from ``start``
        to there, after the piece ``before``; None if no path ends there."""
        last: list[int | None] = [None] * (len(text) + 1)
        find, stable, longest = self.ids.get, self.stable, self.longest
        for end in range(start + 1, (len(text) if stop is None else stop) + 1):
            for begin in range(max(start, end - longest), end):
                piece = find(text[begin:end])
                if piece is None:
                    if begin < end - 1:
                        continue
                    piece = -1 - ord(text[begin])
                earlier = before if begin == start else last[begin]
                if (begin == start and before is None) or (earlier is not None and stable(earlier, piece)):
                    last[end] = piece
                    break
        return last

    def length(self, piece: int) -> int:
        return 1 if piece < 0 else len(self.texts[piece])

    def trace(self, last: list[int | None], start: int, end: int) -> list[int]:
        """The path that ends at ``end``, from the pieces that ``reach`` found."""
        found = []
        while end > start:
            found.append(last[end])
            end -= self.length(last[end])
        return found[::-1]

    def packed(self, path: list[int]) -> bytes:
        """Ids as 16-bit numbers, characters without a piece as bytes."""
        out = []
        for piece in path:
            if piece >= 0:
                out.append(piece)
            elif self.bytes:
                out.extend(self.bytes[x] for x in chr(-1 - piece).encode())
            else:
                out.append(self.unknown)
        return np.array(out, "<u2").tobytes()

    def segment(self, text: str) -> bytes:
        """Ids of a text without inner borders; pieces never cross those."""
        return self.packed(self.trace(self.reach(text), 0, len(text)))

    def _learn(self, part: str) -> bytes:
        """Ids of a part of a text between single spaces: a word, or a line end and
        the word behind it."""
        text = part if part[0] == "\n" else SPACE + part
        found = self.known[part] = b"".join(self.segment(x) for x in SEGMENT.findall(text.replace(" ", SPACE)))
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as 16-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        spaced = text.replace("\n", " \n")
        if not text or "  " in spaced or spaced[0] == " " or spaced[-1] == " " or SPACE in text:
            return b"".join(self.segment(x) for x in SEGMENT.findall(escaped(text)))
        known, parts = self.known, spaced.split(" ")
        try:
            return b"".join([known[x] for x in parts])
        except KeyError:
            return b"".join([known[x] if x in known else self._learn(x) for x in parts])

    def decode(self, ids: bytes) -> str:
        """The text of ids; undecodable bytes become replacement characters."""
        raw = self.raw
        data = b"".join([raw[i] for i in np.frombuffer(ids, "<u2").tolist()])
        return data.removeprefix(b" ").decode("utf-8", "replace")


def escaped(text: str) -> str:
    """Spaces as the vocabulary writes them, with one before the text."""
    return (SPACE + text).replace(" ", SPACE) if text else ""


class Chunk:
    """text[start:stop] of an escaped text, with a margin of ``longest`` characters
    beyond each inner cut.

    Its transfer matrix says which states at the last cut each state at the first
    one leads to (weight 0; absent pairs have minus infinity).  At both ends of
    the text the only state is ``OUTSIDE``.  Between the first and the last border
    inside the chunk, all paths are the same.
    """

    def __init__(self, pieces: Pieces, text: str, start: int, stop: int):
        self.pieces, self.text, self.start, self.stop = pieces, text, start, stop
        borders = [x.start() for x in BORDER.finditer(text, start, stop) if x.start() < stop]
        self.first, self.last = (borders[0], borders[-1]) if borders else (None, None)

    def states(self, cut: int) -> list[State]:
        """All pieces that begin before the cut and end at it or behind."""
        if not 0 < cut < len(self.text):
            return [OUTSIDE]
        found, find, longest = [], self.pieces.ids.get, self.pieces.longest
        for end in range(cut, min(len(self.text), cut + longest) + 1):
            for begin in range(max(0, end - longest), cut):
                piece = find(self.text[begin:end], -1 - ord(self.text[begin]) if end - begin == 1 else None)
                if piece is not None:
                    found.append((end - cut, piece))
        return found

    def _head(self, state: State, stop: int) -> tuple[int, list[int | None]]:
        begin = self.start + state[0]
        before = None if state == OUTSIDE else state[1]
        return begin, self.pieces.reach(self.text, begin, before, stop)

    def _goals(self, begin: int, last: list[int | None], state: State | None) -> list[State]:
        """States at the last cut to which the paths in ``last`` lead."""
        found = []
        for goal in self.states(self.stop):
            end = self.stop + goal[0]
            if end == begin:
                reached = state is not None and (goal == OUTSIDE or goal[1] == state[1])
            else:
                reached = end > begin and last[end] is not None and goal in (OUTSIDE, (goal[0], last[end]))
            if reached:
                found.append(goal)
        return found

    def matrix(self) -> dict[State, list[State]]:
        far = min(len(self.text), self.stop + self.pieces.longest)
        if self.first is None:
            return {x: goals for x in self.states(self.start) if (goals := self._goals(*self._head(x, far), x))}
        goals = self._goals(self.last, self.pieces.reach(self.text, self.last, None, far), None)
        through = {}
        for state in self.states(self.start):
            begin, last = self._head(state, self.first)
            if begin == self.first or begin < self.first and last[self.first] is not None:
                through[state] = goals
        return through

    def path(self, state: State, goal: State) -> bytes:
        """Ids behind the piece of ``state``, up to and with that of ``goal``."""
        end = self.stop + goal[0]
        begin, last = self._head(state, end if self.first is None else self.first)
        if self.first is None:
            return self.pieces.packed(self.pieces.trace(last, begin, end))
        head = self.pieces.trace(last, begin, self.first)
        middle = b"".join(self.pieces.segment(x) for x in SEGMENT.findall(self.text, self.first, self.last))
        tail = self.pieces.trace(self.pieces.reach(self.text, self.last, None, end), self.last, end)
        return self.pieces.packed(head) + middle + self.pieces.packed(tail)


def combined(one: dict[State, list[State]], two: dict[State, list[State]]) -> dict[State, list[State]]:
    """Max-plus product of two matrices of weights 0 and minus infinity."""
    return {state: goals for state, middle in one.items()
            if (goals := sorted({goal for x in middle for goal in two.get(x, ())}))}


def states_on_path(matrices: list[dict[State, list[State]]]) -> list[State]:
    """The state at every cut on the one path through all chunks, both ends included."""
    before = list(accumulate(matrices, combined))
    behind = list(accumulate(reversed(matrices), lambda later, earlier: combined(earlier, later)))[::-1]
    inner = [next(x for x in left[OUTSIDE] if x in right) for left, right in zip(before, behind[1:])]
    return [OUTSIDE, *inner, OUTSIDE]
