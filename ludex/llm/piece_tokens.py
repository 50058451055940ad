"""SentencePiece BPE token ids from a table of last tokens.

Every prefix of a word has one encoding, and so one last token. A token that ends there is
the last one exactly if it can follow the last token of the prefix before it, that is, if the
two texts joined are encoded as these two tokens. An automaton finds the tokens that end at
each place, so one pass over the word fills the table. Read backwards, it gives the ids.

Unlike repeated merging, the work grows in proportion to the length of a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from .tokens import Memory

BLANK = "▁"


class PieceBpe:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    ``model`` is the content of a model file. It must leave texts as they are but for a blank
    put before them; other normalisation raises ``ValueError``.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" ①  a ") != f"{BLANK * 2}①{BLANK * 2}a{BLANK}" or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("only models with byte fallback and without normalisation are supported")
        ids = [i for i in range(len(library)) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in ids}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spoken = {i: piece.replace(BLANK, " ").encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.known = {piece for piece in self.ids if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # where no token goes on from one kind of character to the next, texts can be cut
        letter, other = r"[^\W_]", rf"[[\W_]--[{BLANK}]]"
        whole = regex.compile(f"(?V1){BLANK}*({letter}*|{other}*)")
        apart = all(map(whole.fullmatch, self.ids))
        self.word = regex.compile(f"(?V1){BLANK}*(?:{letter}+|{other}+)|{BLANK}+" if apart else r"(?s).+")
        self.fits, self.words, self.written = Memory(self._fits), Memory(self._word), Memory(self._written)

    def merged(self, text: str) -> list[str]:
        """Encode a short text by the definition: merge the best neighbours, the leftmost of equals, until none merge."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        while len(parts) > 1:
            scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second token can follow the first (or, after an empty one, stand alone)."""
        before, token = pair
        return self.merged(token) == [token] if not before else before + token not in self.ids and self.merged(before + token) == [before, token]

    def tokens(self, word: str) -> list[str]:
        """Tokens of a word all of whose characters are tokens."""
        last = [""] + [None] * len(word)
        for end, token in self.automaton.iter(word):
            before = last[end + 1 - len(token)]
            if last[end + 1] is None and before is not None and self.fits[before, token]:
                last[end + 1] = token
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word; characters that are no tokens become their bytes."""
        if self.known.issuperset(word):
            return tuple(map(self.ids.__getitem__, self.tokens(word)))
        ids: list[int] = []
        for known, letters in groupby(word, self.known.__contains__):
            part = "".join(letters)
            ids += map(self.ids.__getitem__, self.tokens(part)) if known else map(self.byte_ids.__getitem__, part.encode())
        return tuple(ids)

    def _written(self, word: str) -> tuple[str, bytes]:
        """Ids of a word in decimals, and the text decoded from them."""
        ids = self._word(word)
        return ",".join(map(str, ids)), b"".join(map(self.spoken.__getitem__, ids))

    def split(self, text: str) -> list[str]:
        """Words that are encoded apart, each with the blanks before it."""
        return self.word.findall(BLANK + text.replace(" ", BLANK)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.words[word]]

    def decode(self, ids: list[int]) -> str:
        """The text of ids that :meth:`encode` gave."""
        return b"".join(map(self.spoken.__getitem__, ids)).decode(errors="replace")[1:]


_loaded: dict[str, PieceBpe] = {}


def tokenizer(model: bytes) -> PieceBpe:
    """The worker's own tokenizer for this model, built once."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceBpe(model)
    return _loaded[key]


def _translated(rows: DataFrame, column: str, model_file: str, schema: str, function: Callable[[PieceBpe, object], tuple]) -> DataFrame:
    """``doc_id`` and what ``function`` makes of each value of ``column``, a few hundred rows at a time."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    names, kinds = zip(*(field.split() for field in schema.split(", ")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(model.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                made = zip(*[function(bpe, value) for value in part[column].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, types[k]) for c, k in zip(made, kinds[1:]))], names)

    return rows.select("doc_id", column).mapInArrow(run, schema)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every whole text, as ``doc_id, ids, n_tokens``; null and empty texts have none.

    The driver reads ``model_file`` and sends it to the workers. Rows are independent, so ids can be
    null or repeated. An empty table gives no rows.
    """
    return _translated(docs, "text", model_file, "doc_id long, ids array<int>, n_tokens long",
                       lambda bpe, text: (ids := bpe.encode(text or ""), len(ids)))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts, as ``doc_id, text``, from the ``ids`` that :func:`encode` gave."""
    return _translated(encoded, "ids", model_file, "doc_id long, text string", lambda bpe, ids: (bpe.decode(ids or []),))


def digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""

    def both(bpe: PieceBpe, text: str | None) -> tuple[int, str, str]:
        words = [bpe.written[word] for word in bpe.split(text or "")]
        numbers, spoken = ",".join([n for n, _ in words]), b"".join([t for _, t in words])[1:]
        return numbers.count(",") + bool(words), hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(spoken).hexdigest()

    return _translated(docs, "text", model_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", both)
