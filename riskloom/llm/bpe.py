"""Byte-pair encoding as a stream: tokens leave as soon as no later text can change them.

Text to the right of a token can only change it through a chain of merges, each of which takes a
piece away that the next one to the left needed. Ranks rise along such a chain, so its width is
bounded; the bound, the *lookahead*, is worked out from the merge list. A token that ends at least
that many symbols before the end of what has been read is final, and encoding can start anew
behind it. Memory is therefore constant however long a word is.

The vocabulary is a `tokenizers` file of the BPE kind that splits text into words by a pattern and
marks word ends; the files are never copied or trained here.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskloom.llm.text_arrays import chunks

# Words whose tokens a task remembers; beyond it the table starts anew.
WORDS_REMEMBERED = 400_000
LONGEST_REMEMBERED = 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length: Callable[[str], int]) -> int:
    """How many symbols behind a token can bear on whether it stands.

    `consumed[p]` is the furthest that a merge of p with its right neighbour looks, `inside[p]`
    the same for the right-hand parts that p was made of, at the time when they were merged.
    Merges are visited by rank, so each sees only those that come before it.
    """
    consumed: dict[str, int] = {}
    inside: dict[str, int] = {}
    for left, right in merges:
        behind = max(inside.get(right, 0), consumed.get(right, 0))
        whole = left + right
        inside[whole] = max(inside.get(whole, 0), behind)
        consumed[left] = max(consumed.get(left, 0), length(right) + behind)
    return max([0, *consumed.values(), *inside.values()])


class PairEncoder:
    """Encodes and decodes by one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str) -> None:
        found = json.loads(definition)
        model = found["model"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.pieces = {i: piece for piece, i in [*self.ids.items(), *self.special.items()]}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self._width)
        self.symbols = byte_symbols()
        self.bytes_of = {symbol: byte for byte, symbol in enumerate(self.symbols)}
        # White space is Unicode's, as in the library that defines the format.
        pattern = found["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.find_words = regex.compile(pattern).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _width(self, piece: str) -> int:
        """Symbols in a piece; a word end belongs to the symbol before it."""
        return len(piece) - (len(self.word_end) if piece.endswith(self.word_end) else 0)

    def words(self, text: str) -> Iterator[str]:
        """The normalised words of a text, and special tokens as they are."""
        parts = self.split_special.split(text) if self.split_special else [text]
        for part in parts:
            if part in self.special:
                yield part
            else:
                # Runs of white space need no folding: they only part words.
                part = unicodedata.normalize("NFC", part)
                # Letters are lowered one by one: a sigma doesn't depend on its place.
                yield from self.find_words(part.replace("Σ", "σ").lower())

    def encode_word(self, word: str) -> Iterator[int]:
        """Token ids of one word, each given out as soon as it is final."""
        if word in self.special:
            yield self.special[word]
            return
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        if not symbols:
            return
        symbols[-1] += self.word_end
        start, room = 0, max(64, 2 * self.lookahead)
        while start < len(symbols):
            end = min(start + room, len(symbols))
            final = end if end == len(symbols) else end - self.lookahead
            at = start
            for piece in self._merge(symbols[start:end]):
                width = self._width(piece)
                if at + width > final:
                    break
                yield self.ids[piece]
                at += width
            # A piece wider than the room left for final ones needs more text in view.
            room = room * 2 if at == start else max(64, 2 * self.lookahead)
            start = at

    def _merge(self, pieces: list[str]) -> list[str]:
        """Merge neighbours until none can be merged, lowest rank first and leftmost of equals."""
        rank_of, never = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, never) for pair in zip(pieces, pieces[1:], strict=False)]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            pieces[at] += pieces.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of((pieces[at], pieces[at + 1]), never)
            if at:
                ranks[at - 1] = rank_of((pieces[at - 1], pieces[at]), never)
        return pieces

    def encode(self, text: str) -> Iterator[int]:
        for word in self.words(text):
            yield from self.encode_word(word)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text of the tokens, one part per token, with a blank after each word.

        Bytes of a character that its token leaves unfinished are held back, three at most;
        bytes that can't become a character come out as U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            piece = self.pieces[i]
            if piece in self.special:
                yield machine.decode(b"", True) + piece
                machine.reset()
                continue
            ends = bool(self.word_end) and piece.endswith(self.word_end)
            body = bytes(self.bytes_of[c] for c in (piece.removesuffix(self.word_end) if ends else piece))
            yield machine.decode(body, ends) + " " * ends
        yield machine.decode(b"", True)

    def decode_pieces(self, ids: Iterable[int]) -> Iterator[str]:
        """The vocabulary's own spelling of the tokens, which the format gives without a decoder."""
        return (self.pieces[i] for i in ids)


class _Remembered(dict):
    """Ids and pieces of each word, as text joined by blanks; worked out when first asked for."""

    def __init__(self, encoder: PairEncoder) -> None:
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[str, str]:
        ids = list(self.encoder.encode_word(word))
        found = " ".join(map(str, ids)), " ".join(self.encoder.decode_pieces(ids))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= WORDS_REMEMBERED:
                self.clear()
            self[word] = found
        return found


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every whole text.

    `definition` is the text of the vocabulary file. Returns doc_id, ids (token ids in decimal,
    joined by blanks), n_tokens, and decoded (the tokens' pieces, joined by blanks). A null text
    counts as empty, and an empty text has no tokens and empty results. Rows keep their number,
    repeated ones included; other columns are not passed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(definition)
        known = _Remembered(encoder)
        for batch in chunks(batches):
            ids, decoded = [], []
            for text in batch["text"].to_pylist():
                words = list(map(known.__getitem__, encoder.words(text or "")))
                ids.append(" ".join([w[0] for w in words]))
                decoded.append(" ".join([w[1] for w in words]))
            counts = [x.count(" ") + 1 if x else 0 for x in ids]
            columns = [batch["doc_id"], pa.array(ids), pa.array(counts, pa.int64()), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids string, n_tokens long, decoded string")
