"""Byte-level BPE by a finite-state transducer that is built while it runs.

A state holds every way in which the bytes read but not yet decided may still
be divided into tokens. Reading a byte leads to one next state, computed when
first needed, and emits the tokens on which all ways agree; a way dies when no
token continues it, so tokens come out after a bounded number of further bytes.
Two tokens may stand side by side if the merges, done in order of rank, would
not have joined bytes across their border first.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.part_cache import PartCache

#: How texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODED_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 500


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file: per line a token in Base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Transducer:
    """Divides bytes into the tokens that merging by rank would give."""

    def __init__(self, ranks: dict[bytes, int], most: int = 300_000):
        self.ranks, self.most = ranks, most
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.borders: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = (None, (((), b""),))
        self.states, self.number, self.steps = [start], {start: 0}, {}

    def _merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, none if merging never makes it."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.bytes_of[token]]
            while len(parts) > 2:
                merges = [(self.ranks.get(a + b, token), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, k = min(merges)
                if rank >= token:
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _may_follow(self, left: int | None, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone."""
        if len(self.bytes_of[right]) > 1 and self._merged_from(right) is None:
            return False
        if left is None:
            return True
        border = left << 32 | right
        if border not in self.borders:
            if len(self.borders) > self.most:
                self.borders.clear()
            self.borders[border] = self._stay_apart(left, right)
        return self.borders[border]

    def _stay_apart(self, left: int, right: int) -> bool:
        # Take back the merges at the border, latest first. Had the two facing
        # parts a merge of lower rank than the one taken back, it came before.
        undone = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], undone) < undone:
                return False
            if len(self.bytes_of[left]) == len(self.bytes_of[right]) == 1:
                return True
            if len(self.bytes_of[right]) == 1 or (len(self.bytes_of[left]) > 1 and left > right):
                undone, left = left, self._merged_from(left)[1]
            else:
                undone, right = right + 1, self._merged_from(right)[0]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        last, ways = self.states[state]
        after, whole = [], None
        for pending, begun in ways:
            grown = begun + bytes((byte,))
            if grown in self.beginnings:
                after.append((pending, grown))
            if whole is None and (token := self.ranks.get(grown)) is not None:
                if self._may_follow(pending[-1] if pending else last, token):
                    whole = ((*pending, token), b"")
        after.append(whole)
        out = whole[0]
        for pending, _ in after:  # what all ways begin with is decided
            while out != pending[:len(out)]:
                out = out[:-1]
        if out:
            last, after = out[-1], [(pending[len(out):], begun) for pending, begun in after]
        if all(pending for pending, _ in after):
            last = None  # no way's next token stands beside it
        new = (last, tuple(after))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        self.steps[state << 8 | byte] = found = self.number[new], out
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) > self.most:
            self._forget()
        out, state, steps = [], 0, self.steps
        for byte in piece:
            state, tokens = steps.get(state << 8 | byte) or self._step(state, byte)
            out += tokens
        out += next(pending for pending, begun in self.states[state][1] if not begun)
        return out


_pieces = regex.compile(SPLIT)
_torn_space = re.compile(r" (?<=\s )(?:\s|\Z)")


def _parts(text: str) -> list[str]:
    """Cut a text before single spaces, where a piece always ends.

    Inside a longer run of white space that doesn't hold; such texts are cut
    into their pieces at once.
    """
    if "\0" in text or text[:2].isspace() or _torn_space.search(text):
        return _pieces.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def encoder(data: bytes) -> PartCache:
    """An encoder for a vocabulary file. Its tables grow to some hundred MB, so drop it after use."""
    transducer = Transducer(read_ranks(data))

    @lru_cache(maxsize=80_000)
    def of_piece(piece: str) -> list[int]:
        return transducer.encode(piece.encode("utf-8", "replace"))

    def encode(parts: list[str]) -> Iterator[Iterable[int]]:
        return (chain.from_iterable(map(of_piece, _pieces.findall(part))) for part in parts)

    return PartCache(_parts, encode, most=80_000)


@lru_cache(maxsize=1)
def _tokens(data: bytes) -> list[bytes]:
    ranks = read_ranks(data)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def decode_stream(chunks: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of each chunk of ids as soon as its characters are complete.

    An incremental UTF-8 decoder keeps the bytes of a character that is split
    between chunks; bytes that are no UTF-8 become replacement characters.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield decoder.decode(b"", final=True)


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids (array<int>); null and empty texts have none.

    ``vocabulary`` is the path of a rank file on the driver's machine. A column
    named like ``ids`` is replaced.
    """
    with open(vocabulary, "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = encoder(data.value)
        for texts in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)):
            found = [cache.ids(x.as_py() or "") for x in texts]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, "<u4")]).astype(np.int32)))

    return docs.withColumn(ids, encode(F.col(text)))


def with_decoded_text(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; null ids give an empty text."""
    with open(vocabulary, "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens, out = _tokens(data.value), []
        for x in lists:
            values = x.values.to_numpy() if x.is_valid else np.empty(0, np.int32)
            chunks = (values[at:at + DECODED_AT_ONCE] for at in range(0, len(values), DECODED_AT_ONCE))
            out.append("".join(decode_stream(chunks, tokens)))
        return pa.array(out, pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
