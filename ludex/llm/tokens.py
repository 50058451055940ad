"""BPE token ids by forced-boundary splitting.

A byte pair that occurs inside no token of the vocabulary can never be merged, so every word
may be cut between such bytes. The fragments are encoded one by one and their ids joined. As
fragments are short and repeat, each worker encodes most of them only once.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WHITE = r"\t-\r \x85\xa0  -     　"
SPLIT_LIKE_STR = regex.compile(r"[\x1c-\x1f]")
# Letters and numbers up to Unicode 16 are such for the tokenizer, later ones are not. Python may know version 15 only.
LETTERS_OF_UNICODE_16 = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x116D0, 0x116E3),
    (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16130, 0x16139), (0x16D40, 0x16D6C),
    (0x16D70, 0x16D79), (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5FA))
# Lower case of capitals that came with Unicode 16 and 17.
NEW_LOWER_CASE = {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
                  **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
REMEMBERED = 30_000
LONG_FRAGMENT = 100
TOKENS = "doc_id long, ids binary, n_tokens long"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Memory(dict):
    """A dictionary that computes missing values, and forgets those not in use when it has grown large.

    Once full, its values become the ``older`` ones. They are taken back when they are in use again,
    and the others go when it is full the next time.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder for a lower-casing byte-level BPE vocabulary with word ends.

    ``spec`` is the JSON text of a tokenizer file. Ids are little-endian unsigned 32-bit
    integers. Special tokens named in a text get their own id; none are added.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): i for i, pair in enumerate(model["merges"])}
        self.letters = byte_letters()
        self.inside = {pair for token in self.vocab for symbols in [self.symbols(token)] for pair in zip(symbols, symbols[1:])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"[^\s", f"[^{WHITE}"))
        self.white = regex.compile(f"[{WHITE}]+")
        everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        unassigned = {ord(c) for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn"}
        known = {c for first, last in LETTERS_OF_UNICODE_16 for c in range(first, last + 1)}
        self.newer = dict.fromkeys(unassigned - known, "\u0378")  # read as a code point without a meaning
        self.chunks, self.words, self.fragments = Memory(self._chunk), Memory(self._word), Memory(self._fragment)
        self.spoken = Memory(self._spoken)

    def symbols(self, token: str) -> tuple[str, ...]:
        """Single-byte symbols of a token; the last may carry the word end."""
        if token.endswith(self.end) and len(token) > len(self.end):
            token = token[:-len(self.end)]
            return (*token[:-1], token[-1] + self.end)
        return tuple(token)

    def _fragment(self, symbols: Sequence[str]) -> bytes:
        """Merge neighbours by rank, the leftmost of equals first, until no merge applies."""
        if len(symbols) > LONG_FRAGMENT:
            return self._long_fragment(symbols)
        parts, rank_of, never = list(symbols), self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), never)
        return b"".join(self.vocab[p].to_bytes(4, "little") for p in parts)

    def _long_fragment(self, symbols: Sequence[str]) -> bytes:
        """The same merges from a heap of pairs, in near-linear time."""
        parts: list[str | None] = list(symbols)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        pairs = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(pairs)
        while pairs:
            _, at, pair = heappop(pairs)
            other = after[at]
            if other == len(parts) or (parts[at], parts[other]) != pair:
                continue  # one of the two has been merged since
            parts[at], parts[other], after[at] = "".join(pair), None, after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < len(parts) and (new := (parts[left], parts[right])) in self.ranks:
                    heappush(pairs, (self.ranks[new], left, new))
        return b"".join(self.vocab[p].to_bytes(4, "little") for p in parts if p is not None)

    def _word(self, word: str) -> bytes:
        """Ids of one word, cut at its forced boundaries."""
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.end
        cuts = [i for i, pair in enumerate(zip(letters, letters[1:]), 1) if pair not in self.inside]
        if not cuts:
            return self._fragment(letters)
        return b"".join([self.fragments[tuple(letters[a:b])] for a, b in zip([0, *cuts], [*cuts, len(letters)])])

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a piece without white space."""
        if not chunk.isascii():
            chunk = chunk.translate(NEW_LOWER_CASE)
        known = chunk if chunk.isascii() else chunk.translate(self.newer)
        if known != chunk:
            return b"".join([self.words[chunk[m.start():m.end()]] for m in self.split.finditer(known)])
        words = self.split.findall(chunk)
        if len(words) == 1:  # remembered as a piece already
            return self._word(words[0])
        return b"".join(map(self.words.__getitem__, words))

    def _spoken(self, ids: bytes) -> str:
        return " ".join(self.names[int.from_bytes(ids[i:i + 4], "little")] for i in range(0, len(ids), 4))

    def pieces(self, text: str) -> Iterator[bytes]:
        """Ids of each white-space separated piece."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            part = unicodedata.normalize("NFC", part)
            if not part.isascii():
                part = part.replace("Σ", "σ")  # lower-cased alone, a capital sigma is never a final one
            part = part.lower()
            yield from map(self.chunks.__getitem__, filter(None, self.white.split(part)) if SPLIT_LIKE_STR.search(part) else part.split())

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces(text))

    def decode(self, ids: bytes, pieces: list[bytes] | None = None) -> str:
        """Token strings joined by blanks, as a tokenizer without a decoder gives them."""
        return " ".join(map(self.spoken.__getitem__, filter(None, pieces))) if pieces else self._spoken(ids)


_loaded: dict[str, WordBpe] = {}


def tokenizer(spec: str) -> WordBpe:
    """The worker's own tokenizer for this file's text, built once."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = WordBpe(spec)
    return _loaded[key]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text, as ``doc_id, ids, n_tokens``; null and blank texts have none.

    The driver reads ``tokenizer_file`` and sends its text to the workers.
    """
    return _translated(docs, tokenizer_file, TOKENS, lambda bpe, text: (ids := bpe.encode(text), len(ids) // 4))


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""

    def both(bpe: WordBpe, text: str) -> tuple:
        pieces = list(bpe.pieces(text))
        ids = b"".join(pieces)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids, pieces).encode()).hexdigest()

    return _translated(docs, tokenizer_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", both)


def _translated(docs: DataFrame, tokenizer_file: str, schema: str, function) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[x.split()[1]] for x in schema.split(", ")[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(spec.value)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                rows = [function(bpe, text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
