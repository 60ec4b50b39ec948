"""Byte-level BPE over a rank file: exact encoding of whole texts and decoding back to their bytes.

Texts repeat their words, so the encoder remembers the ids of words and merges only those that are new to it.  The new
ones of many texts are merged side by side in arrays: each step joins the pair of lowest rank in every word.

That takes a step for each merge, so long pieces go another way.  Their bytes are searched as Latin-1 characters, so one
automaton finds the longest token at every position.  The encoder takes longest matches from the left and goes back where
two neighbours would have merged differently.  Whether two tokens can stand side by side is a property of the pair alone;
it is worked out once and remembered, which keeps the work linear in the length of the piece.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.texts import Memo, read_bytes

# The split pattern that belongs to the rank files; white space by its Unicode property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# White space with the word after it, which the pattern splits alike alone and in its text.  Unlike the Unicode property,
# \s holds four control characters.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
GROUP_CHARS = 1_000_000  # of texts whose new words are merged together
BLOCK_BYTES = 1 << 16  # of pieces in one array
LONG_BYTES = 96  # of a piece that is no longer merged step by step


class ByteBPE:
    """An encoder and decoder for ``ranks``: the bytes of each token with its rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.neighbours = Memo(lambda pair: self._stay_apart(*pair))
        self.prefixes = Memo(self._longest_prefix)
        self.pieces = Memo(lambda piece: self._pack(self.encode_piece(piece.encode())))
        self.units = Memo(self.encode)
        self.none = max(ranks.values(), default=-1) + 1  # stands for no token and, as a rank, for no merge
        self.bytes = np.array([ranks.get(bytes([i]), self.none) for i in range(256)])
        merges = {ranks[t[:n]] * (self.none + 1) + ranks[t[n:]]: i for t, i in ranks.items() for n in range(1, len(t))
                  if t[:n] in ranks and t[n:] in ranks}
        self.pairs = np.array(sorted(merges) + [np.iinfo(np.int64).max])
        self.merged = np.array([merges[x] for x in self.pairs[:-1].tolist()] + [self.none])

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _merged(self, data: bytes) -> list[bytes]:
        """Tokens of a few bytes by merging, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves exactly these two tokens; ``left`` is -1 at the start of a piece."""
        expected = [self.tokens[x] for x in (left, right) if x >= 0]
        return self._merged(b"".join(expected)) == expected

    def _longest_prefix(self, i: int) -> int:
        token = self.tokens[i]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        longest = [-1] * len(data)
        for end, (i, n) in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - n] = i
        reachable = bytearray(b"\1") * (len(data) + 1)
        ids: list[int] = []
        at, token = 0, longest[0] if data else -1
        while at < len(data):
            before = ids[-1] if ids else -1
            while token >= 0:
                end = at + len(self.tokens[token])
                if reachable[end] and self.neighbours[before, token]:
                    break
                token = self.prefixes[token]
            if token >= 0:
                ids.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
            elif ids:
                reachable[at] = 0
                token = ids.pop()
                at -= len(self.tokens[token])
            else:
                raise ValueError("the rank file lacks single bytes that the text holds")
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs of tokens merge to."""
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.none)

    def _merge_block(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces of about the same length, merged side by side."""
        # A row for each piece, with an empty place on both sides; places are numbered through all rows.
        lengths = np.array([len(x) for x in pieces])
        width = int(lengths.max()) + 2
        ids = np.full((len(pieces), width), self.none)
        ids[:, 1:-1][np.arange(width - 2) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        flat = ids.reshape(-1)
        before, after = np.arange(-1, flat.size - 1), np.arange(1, flat.size + 1)
        ranks = np.full(ids.shape, self.none)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        first = np.arange(0, flat.size, width)  # places where the rows begin that can still merge
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            going = best < self.none
            if not going.all():
                ranks, first, at, best = ranks[going], first[going], at[going], best[going]
            if not len(at):
                break
            row, here = np.arange(len(at)), first + at
            gone = after[here]
            following, previous = after[gone], before[here]
            flat[here], flat[gone] = best, self.none
            after[here], before[following] = following, here
            ranks[row, gone - first] = self.none
            new = self._rank(np.concatenate([best, flat[previous]]), np.concatenate([flat[following], best]))
            ranks[row, at], ranks[row, previous - first] = new[:len(at)], new[len(at):]
        kept = ids < self.none
        packed, ends = ids[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [packed[i:j] for i, j in zip([0, *ends], ends)]

    def _encode_pieces(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each of these matches of the split pattern with its packed ids."""
        side_by_side = []
        all_bytes = self.none not in self.bytes
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                yield piece, self._pack([self.ranks[data]])
            elif len(data) > LONG_BYTES or not all_bytes:
                yield piece, self.pieces[piece]
            else:
                side_by_side.append((len(data), data, piece))
        side_by_side.sort()
        at = 0
        while at < len(side_by_side):
            block = side_by_side[at:at + BLOCK_BYTES // side_by_side[at][0]]
            yield from zip([x[2] for x in block], self._merge_block([x[1] for x in block]))
            at += len(block)

    def _encode_units(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are cut into units."""
        found = set().union(*texts)
        self.units.make_room(len(found))
        new = {x: self.split(x) for x in found if x not in self.units}
        pieces = dict(self._encode_pieces(set().union(*new.values())))
        made = {x: b"".join([pieces[y] for y in split]) for x, split in new.items()}
        self.units.keep(made)
        return [b"".join([made[x] if x in made else self.units[x] for x in units]) for units in texts]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            if chars + len(text) > GROUP_CHARS:
                out += self._encode_units(group)
                group, chars = [], 0
            units = UNIT.findall(text)
            if len(text) > GROUP_CHARS:
                parts = [units[i:i + GROUP_CHARS // 4] for i in range(0, len(units), GROUP_CHARS // 4)]
                out.append(b"".join([self._encode_units([x])[0] for x in parts]))
            else:
                group.append(units)
                chars += len(text)
        return out + self._encode_units(group)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=1)
def load(content: bytes) -> ByteBPE:
    """The encoder of a rank file's content; a worker process keeps it and all that it remembers."""
    return ByteBPE({base64.b64decode(token): int(i) for token, i in map(bytes.split, content.splitlines())})


def rank_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a rank file (a vocabulary of fixed size, about a megabyte) for all tasks."""
    return spark.sparkContext.broadcast(read_bytes(spark, path))


def encode(text: Column, ranks: Broadcast) -> Column:
    """Ids of each text, packed as little-endian unsigned 32-bit integers.  A null text counts as empty."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(load(ranks.value).encode_all(texts.fillna("")), dtype=object)
    # Spark would encode once more for each further use of a deterministic function's result.
    return ids.asNondeterministic()(text)


def encode_and_decode(text: Column, ranks: Broadcast) -> Column:
    """``ids`` as :func:`encode` gives them and ``decoded``, the bytes that they stand for.

    Both come from one call, so that each task keeps one encoder only.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def both_ways(texts: pd.Series) -> pd.DataFrame:
        encoder = load(ranks.value)
        ids = encoder.encode_all(texts.fillna(""))
        return pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]}, dtype=object)
    return both_ways.asNondeterministic()(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that packed ids stand for; null for null."""
    @F.pandas_udf("binary")
    def content(packed: pd.Series) -> pd.Series:
        return packed.map(load(ranks.value).decode, na_action="ignore")
    return content(ids)
