"""The number of tokens of every beginning of a text, under a byte-level BPE tokenizer.

Truncation and budget questions ("how much of this text fits into 512 tokens?") need
token counts of beginnings.  They come from one pass of dynamic programming, and are
stored with the text, so that no text is encoded again.

Inside a word, the tokens of a beginning are those of a shorter beginning and one more.
That last token is the only one that spells the end of the beginning and doesn't merge
differently with the token before it; so each place in a word is reached from exactly
one earlier place.  Words are cut as the tokenizer cuts them.  Where a beginning is cut
unlike the whole text, in runs of white space and in contractions, it gets its own count.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankfold.llm.frames import TEXT_BATCH, set_batch_rows

#: How byte-level tokenizers cut a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters that WORD takes for letters, digits and spaces just as the tokenizer library does, which may know an older
#: version of Unicode.  Texts with others are cut by the library.
SETTLED = re.compile(r"[\u0000-\u052f\u2000-\u206f\u20a0-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]*")

#: A run of white space whose last character is cut off by what follows.
INNER_SPACE = regex.compile(r"\s{2,}(?=\S)")

#: Parts words from each other; UTF-8 has no such byte.
WORD_END = 0xFF

#: Without its end, such a contraction is an apostrophe and a letter.
CONTRACTIONS = {"'re", "'ve", "'ll"}

#: Characters of the texts whose words are counted together.
TOGETHER = 2_000_000

#: Words whose counts a task keeps at hand, twice as many at most, and their greatest length; pairs of tokens likewise.
KNOWN_WORDS = 200_000
KNOWN_LENGTH = 32
KNOWN_PAIRS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The characters by which tokenizer files write bytes: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class PrefixCounter:
    """Counts tokens of beginnings; ``definition`` is the content of a tokenizer file for the library ``tokenizers``."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        cut = parts["pre_tokenizer"] or {}
        special = parts["added_tokens"]
        if (parts["normalizer"] or parts["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"]
                or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in special)
                or any(a["content"] in b["content"] for a in special for b in special if a is not b)):
            raise ValueError("only byte-level BPE tokenizers with plain added tokens are supported")
        self.special = [token["content"] for token in special]

    def __reduce__(self):
        return PrefixCounter, (self.definition,)  # tasks build their own tables

    @cached_property
    def ranks(self) -> dict[tuple[bytes, bytes], int]:
        """Which neighbours merge; lower ranks first."""
        code = byte_characters()
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in json.loads(self.definition)["model"]["merges"])
        return {(bytes(map(code.get, a)), bytes(map(code.get, b))): rank for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def tokens(self) -> list[bytes]:
        """All tokens by number; the first stands for the start of a word."""
        return [b"", *(bytes([byte]) for byte in range(256)), *dict.fromkeys(a + b for a, b in self.ranks)]

    @cached_property
    def tree(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens as a tree of bytes: the node after each node and byte (0: no token goes on like this), and each node's token."""
        following, tokens = {}, [0, 0]
        for number, token in enumerate(self.tokens[1:], 1):
            node = 1
            for byte in token:
                step = node << 8 | byte
                node = following.setdefault(step, len(tokens))
                if node == len(tokens):
                    tokens.append(0)
            tokens[node] = number
        table = np.zeros((len(tokens), 256), np.int32)
        table.reshape(-1)[list(following)] = list(following.values())
        table[:, WORD_END] = 0
        return table, np.array(tokens)

    @cached_property
    def splitter(self):
        return Tokenizer.from_str(self.definition).pre_tokenizer

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        return re.compile("|".join(map(re.escape, self.special))) if self.special else None

    @cached_property
    def meetings(self) -> Meetings:
        return Meetings(self)

    @cached_property
    def words(self) -> list[dict[str, bytes]]:
        """Counts of words: those used of late, and those before them."""
        return [{}, {}]

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short ``word``, by merging neighbours."""
        tokens, rank, none = [word[k:k + 1] for k in range(len(word))], self.ranks.get, len(self.ranks)
        while len(tokens) > 1:
            ranks = [rank(pair, none) for pair in zip(tokens, tokens[1:])]
            if (lowest := min(ranks)) == none:
                break
            at = ranks.index(lowest)
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def word_counts(self, word: str) -> bytes:
        """The token count after each character of ``word``, as packed 32-bit numbers."""
        text, (following, tokens), stays = word.encode("utf-8", "surrogatepass"), map(memoryview, self.tree), self.meetings
        size = len(text)
        counts, last = [0] * (size + 1), [0] * (size + 1)
        for start in range(size):
            before, node = last[start] << 20, 1
            for end in range(start, size):
                if not (node := following[node, text[end]]):
                    break
                token = tokens[node]
                if token and not last[end + 1] and stays[before | token]:
                    counts[end + 1], last[end + 1] = counts[start] + 1, token
        counts = [0, *(counts[k] for k in range(1, size + 1) if k == size or text[k] & 0xC0 != 0x80)]
        if word in CONTRACTIONS:
            counts[2] = 2
        return array("i", counts[1:]).tobytes()

    def many_word_counts(self, words: list[str]) -> list[bytes]:
        """``word_counts`` of short words other than contractions, going through all of them in step."""
        following, tokens = self.tree
        end_mark = bytes([WORD_END])
        text = np.frombuffer(b"".join(word.encode("utf-8", "surrogatepass") + end_mark for word in words), np.uint8)
        counts, last = np.zeros(len(text), np.int32), np.zeros(len(text), np.int64)
        begins = np.concatenate([[0], np.flatnonzero(text == WORD_END)[:-1] + 1]).astype(np.int64)
        starts = begins
        while len(starts):
            start, end, node = starts, starts, np.ones(len(starts), np.int32)
            while len(end):
                node = following[node, text[end]]
                on = np.flatnonzero(node)
                start, end, node = start[on], end[on] + 1, node[on]
                token = tokens[node]
                open_ends = np.flatnonzero((token > 0) & (last[end] == 0))
                pairs = last[start[open_ends]] << 20 | token[open_ends]
                reached = open_ends[np.fromiter(map(self.meetings.__getitem__, pairs.tolist()), bool, len(pairs))]
                last[end[reached]] = token[reached]
                counts[end[reached]] = counts[start[reached]] + 1
            starts = starts[text[starts] != WORD_END] + 1
        after_character = text & 0xC0 != 0x80
        after_character[begins] = False
        packed, ends = counts[after_character].tobytes(), list(accumulate((4 * len(word) for word in words), initial=0))
        return [packed[start:end] for start, end in zip(ends, ends[1:])]

    def learn(self, words: set[str]) -> None:
        """Makes sure that the counts of all ``words`` are among the recent ones."""
        if len(self.words[0]) > KNOWN_WORDS:
            self.words[:] = {}, {word: counts for word, counts in self.words[0].items() if len(word) <= KNOWN_LENGTH}
        recent, older = self.words
        words = words - recent.keys()
        recent.update((word, older[word]) for word in words & older.keys())
        words -= recent.keys()
        alone = {word for word in words if len(word) > KNOWN_LENGTH} | words & CONTRACTIONS
        recent.update((word, self.word_counts(word)) for word in alone)
        if together := list(words - alone):
            recent.update(zip(together, self.many_word_counts(together)))

    def split(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if SETTLED.fullmatch(text):
            return WORD.findall(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def parts(self, text: str) -> list[tuple[str, list[str], int | None]]:
        """``text`` cut after each added token: the part but for its last character, its words, and where the token starts.

        Until its last character, the beginning of an added token is ordinary text.
        """
        found, start = [], 0
        for token in self.special_pattern.finditer(text) if self.special else ():
            part = text[start:token.end() - 1]
            found.append((part, self.split(part), token.start() - start))
            start = token.end()
        return [*found, (text[start:], self.split(text[start:]), None)]

    def plain_counts(self, text: str, words: list[str]) -> np.ndarray:
        """The token count after each character of a text without added tokens, from its ``words``, which are known."""
        if not text:
            return np.zeros(0, np.int32)
        known = self.words[0]
        counts = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32).copy()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        totals = counts[np.cumsum(sizes) - 1]
        counts += np.repeat((np.cumsum(totals) - totals).astype(np.int32), sizes)
        for run in INNER_SPACE.finditer(text):
            start, end = run.span()
            before = counts[start - 1] if start else 0
            if (space := run.group()) not in known:
                known[space] = self.word_counts(space)
            counts[end - 1] = before + np.frombuffer(known[space], np.int32)[-1]
        return counts

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the token count of every beginning, from the empty one to the whole."""
        cut = [self.parts(text) for text in texts]
        self.learn(set().union(*(words for parts in cut for _, words, _ in parts)))
        found = []
        for parts in cut:
            pieces, before = [np.zeros(1, np.int32)], 0
            for part, words, token_start in parts:
                counts = self.plain_counts(part, words) + before
                pieces.append(counts)
                if token_start is not None:
                    before = (counts[token_start - 1] if token_start else before) + 1
                    pieces.append(np.array([before], np.int32))
            found.append(np.concatenate(pieces, dtype=np.int32, casting="same_kind"))
        return found


class Meetings(dict):
    """Whether two tokens, the first times 2^20 plus the second, stay as they are beside each other; found out when first asked."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, pair: int) -> bool:
        if len(self) > KNOWN_PAIRS:
            self.clear()
        both = [self.counter.tokens[number] for number in (pair >> 20, pair & 0xFFFFF) if number]
        found = self[pair] = tuple(both) not in self.counter.ranks and self.counter.merged(b"".join(both)) == both
        return found


def batches(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in groups of at most ``TOGETHER`` characters or of one text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def prefix_counts(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """An array with the token count of each beginning of ``text``: element ``k`` (from 0) is that of its first ``k`` characters.

    The counts are those of the library ``tokenizers`` for the beginning as a text of its own, without tokens added around
    it; added tokens that the text spells out count as one.  A null text counts as empty and has one element, 0.
    """
    set_batch_rows(spark, TEXT_BATCH)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        found = [counts for group in batches([text or "" for text in texts.to_pylist()]) for counts in counter.counts(group)]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))

    return count(text)


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """How many characters of a text can stay so that they have at most ``budget`` tokens, from its ``prefix_counts``."""
    limit = budget if isinstance(budget, Column) else F.lit(budget)
    return F.size(counts) - F.array_position(F.transform(F.reverse(counts), lambda count: count <= limit), True)
