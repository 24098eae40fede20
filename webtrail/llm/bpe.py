"""Byte-pair encoding as a streaming transducer, and the matching decoder.

The encoder reads a word byte by byte and keeps, for every recent position,
the last token of the encoding of the bytes up to it. That token is unique: it
is the one suffix token whose boundary with the encoding before it survives all
merges. A later token is at most `lookahead` bytes long (the longest token of
the merge list), so it starts at one of the last `lookahead` positions; tokens
on which the encodings of all those positions agree can no longer change and
are emitted. Memory therefore stays constant however long a word is.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from webtrail.llm.batches import add_columns, texts_of

# The published split of byte-level vocabularies: contractions, then runs of
# letters, digits or other signs with one leading blank, then blanks. No
# alternative can start where another does, apart from the blanks, so the most
# frequent one stands first.
SPLIT_PATTERN = (
    r" \p{L}++|\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
# The same split in the terms of the standard library, which is twice as fast. The
# two agree on European letters, but not on the signs below: separators that one
# of them takes for blanks, raised digits and fractions, and other scripts.
LATIN_SPLIT_PATTERN = (
    r" ?[^\W\d_]++|'(?:[stmd]|re|ve|ll)| ?\d++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+"
)
NOT_LATIN = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")
#: Texts are split into words in pieces of at least this many characters.
PIECE_CHARS = 1 << 16
#: Bytes of encoded words remembered per Python process, in each of two generations.
REMEMBERED_BYTES = 48 << 20
#: What an entry takes besides its characters and tokens.
ENTRY_BYTES = 160
#: The encoder's state after this many bytes of a word is remembered too.
HEAD_BYTES, REMEMBERED_HEADS = 9, 80_000
#: Tests of token pairs remembered.
REMEMBERED_PAIRS = 400_000

NEVER = 1 << 60


def _byte_names() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary file: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeList:
    """The vocabulary and merges of a byte-level tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = _byte_names()

        def raw(token: str) -> bytes:
            return bytes(names[c] for c in token)

        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in vocabulary.items() if t not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (ids[raw(left)], ids[raw(right)])
            self.rank[pair] = rank
            made[ids[raw(left) + raw(right)]] = (rank, *pair)
        if len(made) != len(merges):
            raise ValueError("two merges make the same token; this encoder needs one per token")
        # For each token, its parts along the right and the left edge, each with
        # the rank at which the part disappears into the next larger one.
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        for token in ids.values():
            for edges, side in ((self.right_edge, 2), (self.left_edge, 1)):
                part, until, edge = token, NEVER, []
                while True:
                    edge.append((part, until))
                    if part not in made:
                        break
                    until, part = made[part][0], made[part][side]
                edges[token] = edge
        # Only tokens that the merges really produce from their own bytes count.
        self.ids = {
            text: token
            for text, token in ids.items()
            if token not in made or self._formed(token, made)
        }
        # Every suffix of a token, with the token it is itself, or -1.
        self.suffixes = {text[i:]: -1 for text in self.ids for i in range(len(text))} | self.ids
        self.lookahead = max(map(len, self.ids))
        self.apart: dict[tuple[int, int], bool] = {}

    def _formed(self, token: int, made: dict[int, tuple[int, int, int]]) -> bool:
        if token not in made:
            return True
        rank, left, right = made[token]
        return (
            self._first_crossing(left, right) == rank
            and self._formed(left, made)
            and self._formed(right, made)
        )

    def _first_crossing(self, left: int, right: int) -> int:
        """Rank of the first merge across the boundary of two adjacent tokens, or NEVER.

        Both sides merge as if alone until then. Of equal merges the leftmost
        goes first, hence the strict comparison on the left side only.
        """
        first = NEVER
        for a, a_until in self.right_edge[left]:
            for b, b_until in self.left_edge[right]:
                rank = self.rank.get((a, b), NEVER)
                if rank < a_until and rank <= b_until and rank < first:
                    first = rank
        return first

    def separate(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens stay apart under all merges; remembered in `apart`."""
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        known = self.apart[left, right] = self._first_crossing(left, right) == NEVER
        return known


class WordEncoder:
    """Encodes one word given in pieces; emits tokens as soon as they are final."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.recent = b""  # bytes since the last final boundary
        self.last: list[int] = [-1]  # last token of the encoding up to each position
        self.start: list[int] = [0]  # where that token starts

    def push(self, data: bytes) -> list[int]:
        """Take more bytes; return the tokens that became final."""
        out: list[int] = []
        step = 4 * self.merges.lookahead
        for at in range(0, len(data), step):
            self._extend(data[at : at + step])
            if len(self.recent) >= 2 * self.merges.lookahead:
                out += self._settle()
        return out

    def finish(self) -> list[int]:
        """Return the remaining tokens of the word."""
        return self._path(len(self.recent))

    def _extend(self, data: bytes) -> None:
        begin = len(self.recent)
        text = self.recent = self.recent + data
        suffixes, apart, separate = self.merges.suffixes, self.merges.apart, self.merges.separate
        last, start = self.last, self.start
        for end in range(begin + 1, len(text) + 1):
            fits = []
            at = end - 1
            while at >= 0 and (token := suffixes.get(text[at:end])) is not None:
                if token >= 0:
                    fits.append((at, token))
                at -= 1
            while fits:
                at, token = fits.pop()
                before = last[at]
                if before < 0 or (
                    known if (known := apart.get((before, token))) is not None else separate(before, token)
                ):
                    last.append(token)
                    start.append(at)
                    break

    def _path(self, end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(self.last[end])
            end = self.start[end]
        return tokens[::-1]

    def _settle(self) -> list[int]:
        """Emit what the encodings of all positions a later token can start at share."""
        end = len(self.recent)
        open_ends = set(range(end - self.merges.lookahead + 1, end + 1))
        while len(open_ends) > 1:
            top = max(open_ends)
            open_ends.remove(top)
            open_ends.add(self.start[top])
        final = open_ends.pop()
        if final == 0:
            return []
        tokens = self._path(final)
        # The token before the boundary stays, to test boundaries against it.
        self.recent = self.recent[final:]
        self.last = [tokens[-1], *self.last[final + 1 :]]
        self.start = [0, *(s - final for s in self.start[final + 1 :])]
        return tokens


class RememberedWords(dict):
    """Word to packed token ids, computed on first use; keeps the recently used words."""

    def __init__(self, merges: MergeList):
        super().__init__()
        self.merges = merges
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.heads: dict[bytes, tuple[tuple[int, ...], tuple[int, ...]]] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            data = word.encode("utf-8", "replace")
            token = self.merges.ids.get(data)
            if token is None:
                encoder = self._after_head(data[:HEAD_BYTES])
                ids = encoder.push(data[HEAD_BYTES:]) + encoder.finish()
            else:
                ids = [token]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            if self.held >= REMEMBERED_BYTES:
                self.older = dict(self)
                self.clear()
                self.held = 0
            self[word] = packed
            self.held += ENTRY_BYTES + len(word) + len(packed)
        return packed

    def _after_head(self, head: bytes) -> WordEncoder:
        """An encoder that has read `head`, which many words share."""
        encoder = WordEncoder(self.merges)
        state = self.heads.get(head)
        if state is None:
            encoder.push(head)
            if len(self.heads) >= REMEMBERED_HEADS:
                self.heads.clear()
            self.heads[head] = (tuple(encoder.last), tuple(encoder.start))
        else:
            encoder.recent, encoder.last, encoder.start = head, [*state[0]], [*state[1]]
        return encoder


class Tokenizer:
    """Encodes whole texts to packed ids."""

    def __init__(self, tokenizer_json: str):
        self.merges = MergeList(tokenizer_json)
        self.words = RememberedWords(self.merges)
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(LATIN_SPLIT_PATTERN).findall
        self.cut = regex.compile(r"(?<=\S)\s")
        special = self.merges.special
        self.special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
            if special
            else None
        )

    def _pieces(self, text: str) -> Iterator[str]:
        """Cut a long text before blanks that follow a non-blank; no word spans such a place."""
        at = 0
        while len(text) - at > PIECE_CHARS:
            found = self.cut.search(text, at + PIECE_CHARS)
            if not found:
                break
            yield text[at : found.start()]
            at = found.start()
        yield text[at:]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        parts = self.special.split(text) if self.special else [text]
        for n, part in enumerate(parts):
            if n % 2:
                out.append(np.array([self.merges.special[part]], "<u4").tobytes())
            else:
                for piece in self._pieces(part):
                    split = self.split_any if NOT_LATIN.search(piece) else self.split_latin
                    out.append(b"".join(map(self.words.__getitem__, split(piece))))
        return b"".join(out)


class Decoder:
    """Turns packed token ids into text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = _byte_names()
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        texts = {i: bytes(names[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
        texts |= special
        self.bytes_by_id = [texts.get(i, b"") for i in range(1 + max(texts))]

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; bytes that form no character become U+FFFD.

        The decoder carries an incomplete character from one slice to the next.
        """
        ids = np.frombuffer(packed, "<u4")
        state = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for at in range(0, len(ids), PIECE_CHARS):
            chunk = ids[at : at + PIECE_CHARS].tolist()
            out.append(state.decode(b"".join(map(self.bytes_by_id.__getitem__, chunk))))
        out.append(state.decode(b"", True))
        return "".join(out)


@lru_cache(maxsize=2)
def tokenizer(tokenizer_json: str) -> Tokenizer:
    """One tokenizer per Python process and vocabulary."""
    return Tokenizer(tokenizer_json)


@lru_cache(maxsize=2)
def decoder(tokenizer_json: str) -> Decoder:
    """One decoder per Python process and vocabulary."""
    return Decoder(tokenizer_json)


def encode(
    df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Add `ids` (packed little-endian 32-bit token ids) and `n_tokens` to every row.

    A NULL or empty text has no tokens. Strings of special tokens in a text
    become those tokens. Whole texts are encoded, whatever their length.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        packed = list(map(tokenizer(tokenizer_json).encode, texts_of(batch, text)))
        return [
            pa.array(packed, pa.binary()),
            pa.array([len(p) // 4 for p in packed], pa.int64()),
        ]

    return add_columns(df, f"`{ids}` binary, n_tokens bigint", compute)


def decode(
    df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded"
) -> DataFrame:
    """Add the text of packed token ids; NULL ids give the empty text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        decode_one = decoder(tokenizer_json).decode
        return [pa.array([decode_one(p or b"") for p in batch.column(ids).to_pylist()], pa.string())]

    return add_columns(df, f"`{text}` string", compute)


def round_trip(
    df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids", decoded: str | None = "decoded"
) -> DataFrame:
    """Encode every text and decode its tokens again, in one Python step.

    Adds what `encode` adds, the text of the tokens in `decoded`, and `exact`: whether
    that is the text given. With `decoded` None the text stays out of the result.
    A NULL text counts as the empty one.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = texts_of(batch, text)
        packed = list(map(tokenizer(tokenizer_json).encode, texts))
        back = list(map(decoder(tokenizer_json).decode, packed))
        columns = [
            pa.array(packed, pa.binary()),
            pa.array([len(p) // 4 for p in packed], pa.int64()),
            pa.array([a == b for a, b in zip(texts, back, strict=True)], pa.bool_()),
        ]
        return columns + ([pa.array(back, pa.string())] if decoded else [])

    extra = f", `{decoded}` string" if decoded else ""
    return add_columns(df, f"`{ids}` binary, n_tokens bigint, exact boolean{extra}", compute)
