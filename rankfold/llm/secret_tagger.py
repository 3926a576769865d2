"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags every token as the beginning of a secret, inside one or outside.
It knows a token's shape (length, kinds of characters, how often they change),
the words beside it and the look of the whole file, and is trained on the
findings of the patterns in a bounded sample of documents.

Tagging needs no pass over plain words: where "outside" leads by more than any
tags around it could make up for, it is part of every best path.  The Viterbi
algorithm runs on the stretches in between and finds the same tags.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind; only matches (or values, for assignments) of at least so many characters count.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: The kind of spans that only the random field finds.
TAGGED = "tagged"

TOKEN = re.compile(r"[\w+/.\-]+={0,2}")

#: Documents the field is trained on, on average; each gives at most two stretches of so many tokens.
TRAINING_TEXTS = 20_000
STRETCH = 13
TRAINING_STEPS = 80

#: Tokens shorter than this are never secrets on their own.
LEAST_TAGGED = 8

SHAPES, WORDS, FILES = 256, 1024, 8
OUTSIDE, BEGIN, INSIDE = range(3)
KNOWN_TOKENS = 300_000


def pattern_spans(text: str, longest: int | None = None) -> list[tuple[str, int, int, int]]:
    """``kind``, start and end of every match that counts, and where the secret itself begins.

    ``longest``: the length of the longest token, if known; it can rule out long runs.
    """
    spans, lower = [], text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= LEAST["assign"]]
    for kind, pattern, possible in (("access", ACCESS, "AKIA" in text),
                                    ("hex", HEX, longest is None or longest >= LEAST["hex"])):
        if possible:
            spans += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text)
                      if m.end() - m.start() >= LEAST[kind]]
    return spans


def bucket(value: float, *edges: float) -> int:
    return sum(value >= edge for edge in edges)


def shape_cells(token: str) -> list[int]:
    """Cells for length, kinds of characters, changes between them, share of digits and variety of a token."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in token]
    length = bucket(len(token), 6, 12, 18, 28, 36)
    changes = bucket(sum(a != b for a, b in zip(kinds, kinds[1:])), 1, 3, 6, 10)
    digits = bucket(kinds.count("d") / len(kinds), 0.01, 0.2, 0.6, 1)
    variety = 3 if plain(token) else bucket(len(set(token)) / len(kinds), 0.4, 0.7)
    present = sum(1 << k for k, kind in enumerate("duls") if kind in kinds)
    return [length, 8 + present, 24 + changes, 32 + digits, 40 + variety, 48 + 8 * length + changes, 104 + 8 * length + digits]


def plain(token: str) -> bool:
    """Whether a token is a word in small letters, with a capital at most in front; equally long ones look the same."""
    return token.isalpha() and (token.islower() or token[1:].islower())


def word_cell(token: str) -> int:
    """The cell of a word as a neighbour; long tokens share one, and so do numbers."""
    word = token.strip("=.-_/+").lower()
    return 0 if len(word) > 16 else 1 if word.isdigit() else 2 + zlib.crc32(word.encode("utf-8", "surrogatepass")) % (WORDS - 2)


def file_cell(text: str) -> int:
    """Whether a file holds assignments, braces and many digits."""
    head = len(text) or 1
    return ("=" in text) + 2 * ("{" in text) + 4 * (sum(text.count(d) for d in "13579") > 0.02 * head)


class SecretField:
    """Weights of the random field: shapes, words before and after, files, and transitions, for each tag."""

    def __init__(self, shapes, before, after, files, moves):
        self.shapes, self.before, self.after, self.files, self.moves = shapes, before, after, files, moves
        gain = [moves[a, x] + moves[x, b] - moves[a, OUTSIDE] - moves[OUTSIDE, b]
                for a in range(3) for x in (BEGIN, INSIDE) for b in range(3)]
        self.most_gain = max(gain)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.looks: dict[object, int] = {}
        self.own = np.empty((0, 3))

    def look(self, token: str) -> int:
        """The row of ``own`` with the scores of a token's shape."""
        key = (token[0].isupper(), len(token)) if plain(token) else token
        row = self.looks.get(key)
        if row is None:
            row = self.looks[key] = len(self.looks)
            if row >= len(self.own):
                self.own = np.concatenate([self.own, np.empty((1000 + row, 3))])
            self.own[row] = self.shapes[shape_cells(token)].sum(0) + [100.0 * (len(token) < LEAST_TAGGED), 0, 0]
        return row

    def scores(self, tokens: list[str], text: str) -> np.ndarray:
        """A score for each token and tag."""
        if len(self.known) > KNOWN_TOKENS:
            self.forget()
        known = self.known
        for token in set(tokens).difference(known):
            known[token] = self.look(token) * WORDS + word_cell(token)
        at = np.array(list(map(known.__getitem__, tokens)))
        words = at % WORDS
        scores = self.own[at // WORDS] + self.files[file_cell(text)]
        scores[1:] += self.before[words[:-1]]
        scores[:-1] += self.after[words[1:]]
        return scores

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best path through ``scores``; before the first and after the last token all is outside."""
        tags = np.zeros(len(scores), int)
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= self.most_gain)
        for stretch in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            tags[stretch] = best_tags(scores[stretch], self.moves)
        return tags

    def spans(self, text: str, tokens: list[str]) -> list[tuple[int, int]]:
        """Start and end of every tagged secret."""
        if not tokens:
            return []
        tags = self.tags(self.scores(tokens, text))
        if not tags.any():
            return []
        spans = []
        for match, tag in zip(TOKEN.finditer(text), tags):
            if tag == BEGIN or tag == INSIDE and (not spans or spans[-1][2]):
                spans.append([match.start(), match.end(), False])
            elif tag == INSIDE:
                spans[-1][1] = match.end()
            elif spans:
                spans[-1][2] = True
        return [(start, end) for start, end, _ in spans]


def best_tags(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi's algorithm between two tokens that are outside."""
    total, origins = moves[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        paths = total[:, None] + moves
        origins.append(paths.argmax(0))
        total = paths.max(0) + row
    tag = int((total + moves[:, OUTSIDE]).argmax())
    path = [tag]
    for origin in reversed(origins):
        tag = int(origin[tag])
        path.append(tag)
    return path[::-1]


def training_stretches(text: str) -> list[tuple[list[str], list[int], int]]:
    """Tokens, tags and file cell of a stretch around the first secret of ``text`` and of one elsewhere."""
    found = list(TOKEN.finditer(text))
    if not found:
        return []
    starts, ends = np.array([m.start() for m in found]), np.array([m.end() for m in found])
    tags = np.zeros(len(found), int)
    for _, _, end, start in pattern_spans(text):
        inside = np.flatnonzero((ends > start) & (starts < end))
        tags[inside], tags[inside[:1]] = INSIDE, BEGIN
    secrets = np.flatnonzero(tags)
    places = [zlib.crc32(str(len(text)).encode()) % len(found), *secrets[:1]]
    stretches = []
    for place in places:
        first = max(0, int(place) - STRETCH // 2)
        part = slice(first, first + STRETCH)
        stretches.append(([m.group() for m in found[part]], tags[part].tolist(), file_cell(text)))
    return stretches


def fit_field(stretches: list[tuple[list[str], list[int], int]], steps: int = TRAINING_STEPS,
              rate: float = 0.3, decay: float = 1e-3) -> SecretField:
    """Maximizes the conditional likelihood of the stretches' tags, by gradient steps with per-weight rates."""
    sizes = [SHAPES, WORDS, WORDS, FILES]
    offsets = np.cumsum([0, *sizes])
    weights, moves = np.zeros((offsets[-1] + 1, 3)), np.zeros((3, 3))
    stretches = [s for s in stretches if len(s[0]) > 1]
    n, blank = len(stretches), offsets[-1]  # the last cell fills up what a token lacks
    cells = np.full((n, STRETCH, 10), blank)
    tags, real = np.zeros((n, STRETCH), int), np.zeros((n, STRETCH), bool)
    for k, (tokens, own, file) in enumerate(stretches):
        words = [word_cell(token) for token in tokens]
        for t, token in enumerate(tokens):
            cells[k, t, :7] = shape_cells(token)
            cells[k, t, 7] = offsets[1] + words[t - 1] if t else blank
            cells[k, t, 8] = offsets[2] + words[t + 1] if t + 1 < len(tokens) else blank
            cells[k, t, 9] = offsets[3] + file
        tags[k, :len(tokens)], real[k, :len(tokens)] = own, True
    one = np.eye(3)
    wanted = one[tags] * real[..., None]
    wanted_moves = np.einsum("ntb,ntc->bc", wanted[:, :-1], wanted[:, 1:])
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps if n else 0):
        scores = weights[cells].sum(2)
        scores[~real] = [0.0, -1e3, -1e3]
        chain = np.exp(moves)
        local = np.exp(scores - scores.max(2, keepdims=True))
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, STRETCH):
            ahead[:, t] = (ahead[:, t - 1] @ chain) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(STRETCH - 2, -1, -1):
            back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ chain.T
            back[:, t] /= back[:, t].sum(1, keepdims=True)
        expected = ahead * back
        expected /= expected.sum(2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * chain * (local * back)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        both = (real[:, :-1] & real[:, 1:])[..., None, None]
        error = (wanted - expected * real[..., None]) / n
        slope = np.stack([np.bincount(cells.ravel(), np.repeat(error[..., tag].ravel(), 10), len(weights))
                          for tag in range(3)], 1) - decay * weights
        move_slope = (wanted_moves - (pairs * both).sum((0, 1))) / n - decay * moves
        squares, move_squares = squares + slope ** 2, move_squares + move_slope ** 2
        weights, moves = weights + rate * slope / np.sqrt(squares), moves + rate * move_slope / np.sqrt(move_squares)
        weights[blank] = 0
    shapes, before, after, files = np.split(weights[:-1], offsets[1:-1])
    return SecretField(shapes, before, after, files, moves)


def fit_secret_field(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                     training_texts: int = TRAINING_TEXTS) -> SecretField:
    """A field trained on about ``training_texts`` of ``docs``, chosen by a hash of their id; null texts are passed over."""
    part = min(1.0, training_texts / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 40)) < math.ceil(part * (1 << 40)))

    def cut(batches):
        for batch in batches:
            yield pd.DataFrame([s for text in batch["text"] if text for s in training_stretches(text)],
                               columns=["tokens", "tags", "file"])

    rows = chosen.select(F.col(text_column).alias("text")).mapInPandas(
        cut, "tokens array<string>, tags array<int>, file int")
    return fit_field(sorted((row.tokens, row.tags, row.file) for row in rows.collect()))


def secret_spans(field: SecretField, text: Column) -> Column:
    """An array with ``kind``, ``start`` and ``end`` (code points, end exclusive) of every secret in ``text``.

    Sorted by start, then kind: ``assign``, ``access``, ``hex``, and ``tagged`` for what only the field finds.  A null
    text has none.
    """
    order = [*LEAST, TAGGED]

    def find(text: str | None) -> list[dict]:
        tokens = TOKEN.findall(text or "")
        if not tokens:
            return []
        spans = [span[:3] for span in pattern_spans(text, max(map(len, tokens)))]
        spans += [(TAGGED, start, end) for start, end in field.spans(text, tokens)
                  if not any(start < b and a < end for _, a, b in spans)]
        return [{"kind": kind, "start": start, "end": end}
                for kind, start, end in sorted(spans, key=lambda span: (span[1], order.index(span[0])))]

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(find)

    return found(text)
