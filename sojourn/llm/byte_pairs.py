"""Byte-pair encoding as a stream, from a public tokenizer's JSON file.

A word's merges are not known to be final until later symbols have been seen.
The merge list itself bounds how many: ``sufficient_lookahead`` finds the longest
way in which an unseen symbol can change tokens to its left. Long words are
therefore encoded through a window of a few times that length, and tokens leave
it as soon as they are that far from its end. Decoding feeds each token's bytes
to a UTF-8 state machine, which holds back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED = 300_000
CACHED_LENGTH = 64
# Characters encoded, and tokens decoded, at once.
PIECE = 10_000
DOCS_AT_ONCE = 200
# A space that another character follows.
CUT = re.compile(r"(?= \S)")
# How byte-level vocabularies split text if the file names no pattern of its own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space by its Unicode property; Python's own class also has U+001C to U+001F.
SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

WHITE_SPACE = re.compile(f"[{SPACE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int:
    """Number of symbols after which no later symbol changes a token.

    An unseen symbol can only change what lies left of it by a merge (left, right)
    across the edge of what is settled, which moves that edge by the length of
    ``left``. A further change needs a later merge whose right part begins with
    that ``left``. The result is the longest such chain. It holds if each token is
    made by one merge, of parts that earlier merges make; other lists are refused.
    """
    def length(token: str) -> int:
        return len(token.removesuffix(end)) if end else len(token)

    made: set[str] = set()
    reach: dict[str, int] = {}
    for left, right in merges:
        if left + right in made or any(length(x) > 1 and x not in made for x in (left, right)):
            raise ValueError(f"merge {left!r} {right!r} is out of order or makes a token twice")
        made.add(left + right)
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + length(left))
    return max(reach.values(), default=0)


def compiled(pattern: str) -> re.Pattern | regex.Pattern:
    """A tokenizer file's pattern, whose white space is that of Unicode."""
    parts = regex.split(r"(\[(?:\\.|[^\]])*\])", pattern)   # every second one is a character class
    inside = [p.replace(r"\s", SPACE) for p in parts[1::2]]
    outside = [p.replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]") for p in parts[::2]]
    pattern = outside[0] + "".join(i + o for i, o in zip(inside, outside[1:], strict=True))
    return (regex if r"\p" in pattern else re).compile(pattern)


def replace_space(text: str, content: str) -> str:
    """``text`` with each run of white space replaced; splitting is faster than a pattern."""
    if SEPARATORS.search(text):
        return WHITE_SPACE.sub(lambda _: content, text)
    inner = content.join(text.split())
    return (content if text[:1].isspace() else "") + inner + (content if inner and text[-1:].isspace() else "")


def normalizer(config: dict | None) -> list[Callable[[str], str]]:
    """The steps of a tokenizer file's ``normalizer`` entry."""
    kind = config and config["type"]
    if config is None:
        return []
    if kind == "Sequence":
        return [step for part in config["normalizers"] for step in normalizer(part)]
    if kind == "NFC":
        return [lambda text: unicodedata.normalize("NFC", text)]
    if kind == "Lowercase":
        # Letter by letter: a final sigma is no special case.
        return [lambda text: text.replace("Σ", "σ").lower()]
    if kind == "Replace" and "Regex" in config["pattern"]:
        content = config["content"]
        if config["pattern"]["Regex"] == r"\s+":
            return [lambda text: replace_space(text, content)]
        found = compiled(config["pattern"]["Regex"])
        return [lambda text: found.sub(lambda _: content, text)]
    raise ValueError(f"normalizer {kind} is not supported")


def word_pattern(config: dict) -> str:
    """The pattern of the words that a tokenizer file's ``pre_tokenizer`` entry keeps."""
    parts = config["pretokenizers"] if config["type"] == "Sequence" else [config]
    if parts[-1]["type"] == "ByteLevel" and not parts[-1]["add_prefix_space"]:
        if len(parts) == 1 and parts[0]["use_regex"]:
            return BYTE_LEVEL_WORDS
        if (len(parts) == 2 and not parts[1]["use_regex"] and parts[0]["type"] == "Split"
                and parts[0]["invert"] and parts[0]["behavior"] == "Removed"):
            return parts[0]["pattern"]["Regex"]
    raise ValueError("only byte-level vocabularies are supported")


class BytePairs:
    """Encoder and decoder of one tokenizer file (byte-level BPE, JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.normalizer = config["normalizer"]
        self.words = word_pattern(config["pre_tokenizer"])
        self.symbols = byte_symbols()
        # Inside the encoder a token is a number: each symbol's, then one for each merge in order.
        names = [*self.symbols.values(), *([s + self.end for s in self.symbols.values()] if self.end else []),
                 *(left + right for left, right in merges)]
        number = {name: k for k, name in enumerate(names)}
        self.merges = {number[left] << 32 | number[right]: number[left + right] for left, right in merges}
        self.never = len(names)
        self.id_of = [self.ids[name] for name in names]
        self.width = [len(name.removesuffix(self.end)) for name in names]
        self.byte_number = [number[self.symbols[b]] for b in range(256)]
        self.last_number = [number[self.symbols[b] + self.end] for b in range(256)]
        tokens = {i: t for t, i in (self.ids | self.added).items()}
        self.bytes = np.full(max(tokens) + 1, None, object)
        if config["decoder"] is None:   # tokens stay as they are in the vocabulary, a space between them
            self.between = b" "
            for i, t in tokens.items():
                self.bytes[i] = t.encode()
        elif config["decoder"]["type"] == "ByteLevel":
            back = {s: b for b, s in self.symbols.items()}
            self.between = b""
            for i, t in tokens.items():
                self.bytes[i] = bytes(back[c] for c in t) if set(t) <= back.keys() else t.encode()
        else:
            raise ValueError(f"decoder {config['decoder']['type']} is not supported")

    def merged(self, parts: list[int]) -> list[int]:
        """``parts`` after all merges, the earliest in the merge list first, then from the left."""
        find, never = self.merges.get, self.never
        new = [find(left << 32 | right, never) for left, right in zip(parts, parts[1:])]
        while new and (token := min(new)) != never:
            i = new.index(token)
            parts[i] = token
            del parts[i + 1], new[i]
            if i:
                new[i - 1] = find(parts[i - 1] << 32 | token, never)
            if i < len(new):
                new[i] = find(token << 32 | parts[i + 1], never)
        return parts

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Token ids of one word, given symbol by symbol; holds two lookaheads of symbols at most."""
        window: list[int] = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) <= 2 * self.lookahead:
                continue
            settled, done = len(window) - self.lookahead, 0
            for token in self.merged(window[:]):
                if done + self.width[token] > settled:
                    break
                done += self.width[token]
                yield self.id_of[token]
            window = window[done:]
        yield from map(self.id_of.__getitem__, self.merged(window))

    def long_word(self, word: str) -> Iterator[int]:
        """Token ids of a word of any length, read in pieces."""
        def symbols() -> Iterator[int]:
            for k in range(0, len(word) - 1, PIECE):
                yield from map(self.byte_number.__getitem__, word[k:min(k + PIECE, len(word) - 1)].encode())
            *first, last = word[-1].encode()
            yield from map(self.byte_number.__getitem__, first)
            yield self.last_number[last]

        return self.stream(symbols())

    def short_word(self, word: str) -> list[int]:
        """Token ids of a word that fits into the window of ``stream``."""
        data = word.encode()
        symbols = list(map(self.byte_number.__getitem__, data))
        symbols[-1] = self.last_number[data[-1]]
        return list(map(self.id_of.__getitem__, self.merged(symbols)))

    def encoder(self) -> Callable[[str], array]:
        """A function from text to token ids that remembers short words and stretches of text."""
        steps, words = normalizer(self.normalizer), compiled(self.words)
        # No word goes on over a space that another character follows, so texts can be cut there.
        cut = CUT.split if " ?" in self.words else lambda text: text.split(" ")
        known: dict[str, array] = {}
        added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None

        def remember(text: str, ids: array) -> array:
            if len(text) <= CACHED_LENGTH:
                if len(known) >= CACHED:
                    known.clear()
                known[text] = ids
            return ids

        def encode_part(part: str) -> array:
            found = words.findall(part) if len(part) <= CACHED_LENGTH else (m[0] for m in words.finditer(part))
            out = array("i")
            for word in found:
                if (ids := known.get(word)) is None:
                    if len(word) > CACHED_LENGTH:
                        out.extend(self.long_word(word))
                        continue
                    ids = array("i", self.short_word(word))
                    if word == part:
                        return ids
                    remember(word, ids)
                out += ids
            return out

        def encode(text: str) -> array:
            out = array("i")
            for piece in added.split(text) if added else [text]:
                if piece in self.added:
                    out.append(self.added[piece])
                    continue
                for step in steps:
                    piece = step(piece)
                for part in cut(piece):
                    if (ids := known.get(part)) is None:
                        ids = remember(part, encode_part(part))
                    out += ids
            return out

        return encode

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of ``ids``, piece by piece; ids outside the vocabulary are passed over."""
        state, left = codecs.getincrementaldecoder("utf-8")("replace"), b""
        ids = ids[(ids >= 0) & (ids < len(self.bytes))]
        for k in range(0, len(ids), PIECE):
            if data := self.between.join(filter(None, self.bytes[ids[k:k + PIECE]])):
                yield state.decode(left + data)
                left = self.between
        yield state.decode(b"", True)


def encode_texts(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """``docs`` with token_ids, the tokens of its ``text``; none for a null or empty text.

    An existing column of that name is replaced.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = tokenizer.encoder()
        for texts in batches:
            yield pd.Series([one(text or "") for text in texts], dtype=object)

    return docs.withColumn("token_ids", F.pandas_udf(encode, "array<int>")("text"))


def decode_tokens(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """``docs`` with decoded_text, the text of its ``token_ids``; empty if there are none.

    An existing column of that name is replaced.
    """
    none = np.empty(0, np.int32)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(["".join(tokenizer.decode(none if ids is None else ids)) for ids in rows], dtype=object)

    return docs.withColumn("decoded_text", F.pandas_udf(decode, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: BytePairs, key: str = "doc_id") -> DataFrame:
    """key, token_ids and decoded_text of each row, as ``encode_texts`` and ``decode_tokens`` give them.

    One pass does both, and hands on a few texts at a time, so a task never holds
    the tokens of a whole batch.
    """
    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer.encoder()
        for batch in batches:
            for k in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[k:k + DOCS_AT_ONCE]
                ids = [np.array(encode(text or ""), np.int32) for text in some["text"]]
                yield pd.DataFrame({key: some[key].to_numpy(), "token_ids": ids,
                                    "decoded_text": ["".join(tokenizer.decode(one)) for one in ids]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(both, f"{key} {kind}, token_ids array<int>, decoded_text string")
