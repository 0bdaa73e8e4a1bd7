"""Piece ids of texts under a merge-type sentencepiece model, and back.

A text's merge encoding is the one sequence of pieces in which every two
neighbours, joined and merged afresh, fall apart into themselves again.  So
it can be searched for left to right: take the longest piece that matches
(all matches come from one Aho-Corasick pass), check it against the piece
before it, and step back when a position allows no piece, marking that
position so that it is never tried again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.batches import Memo, column, map_texts, texts

SPACE = "▁"


class PieceCodec:
    """Encoder and decoder for one model file with an identity normalizer."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        plain = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) for i in every]
        self.end = model.eos_id()
        self.score = {names[i]: model.get_score(i) for i in every if plain[i]}
        self.bytes = {int(names[i][1:-1], 16): i for i in every if model.is_byte(i)}
        value = {i: b for b, i in self.bytes.items()}
        self.surface = [names[i].replace(SPACE, " ").encode() if plain[i] else
                        bytes([value[i]]) if i in value else b"" for i in every]
        self.ids = {names[i]: [i] for i in every if plain[i]}
        self.matches = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.score:
            if self.merged(piece) == [piece]:  # others never survive the merging
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.reach = max(map(len, self.score))
        self.longest, self.shorter = Memo(self._longest), Memo(self._shorter)
        self.first = Memo(lambda piece: self._edge(piece, 0))
        self.last = Memo(lambda piece: self._edge(piece, 1))
        self.fit = Memo(self._fit)
        self.chunk_ids = Memo(self._chunk_ids)
        # No piece holds a space after another character, so texts split there.
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("the model has pieces that reach across words")
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """The pieces that pairwise merging leaves: best score first, then leftmost."""
        parts, n = list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (both := parts[i] + parts[after[i]]) in self.score:
                heappush(pairs, (-self.score[both], i, both))

        for i in range(n - 1):
            offer(i)
        while pairs:
            _, i, both = heappop(pairs)
            if parts[i] and after[i] < n and parts[i] + parts[after[i]] == both:
                gone = after[i]
                if len(both) == n:
                    self.halves[text] = parts[i], parts[gone]
                parts[i], parts[gone], after[i] = both, "", after[gone]
                if after[i] < n:
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [p for p in parts if p]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one edge while ``piece`` is merged, each with the
        score of the merge that ends it; the whole piece is ended by none."""
        edge = [(piece, -np.inf)]
        while piece in self.halves and len(piece) > 1:
            until, piece = self.score[piece], self.halves[piece][side]
            edge.append((piece, until))
        return edge

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether merging two neighbours afresh leaves them as they are.

        It does unless a merge across the seam comes before the merges that
        end the pieces on both of its sides; of equal scores the leftmost
        comes first.
        """
        return not any((score := self.score.get(a + b)) is not None and until_a < score >= until_b
                       for a, until_a in self.last[pair[0]] for b, until_b in self.first[pair[1]])

    def split(self, text: str) -> list[str]:
        """The pieces of ``text`` by longest match, checked neighbours and stepping back."""
        fit, n = self.fit, len(text)
        longest = [piece for _, piece in self.matches.iter_long(text)]
        if sum(map(len, longest)) == n and all(map(fit.__getitem__, zip(longest, longest[1:]))):
            return longest
        failed, at, pieces = bytearray(n + 1), 0, []
        piece = self.longest[text[:self.reach]]
        while at < n:
            while piece and (failed[at + len(piece)] or pieces and not fit[pieces[-1], piece]):
                piece = self.shorter[piece]
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = self.longest[text[at:at + self.reach]]
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                piece = self.shorter[piece]
        return pieces

    def _longest(self, text: str) -> str:
        """The longest piece that ``text`` starts with; a character without a piece stands for itself."""
        held = text[:self.matches.longest_prefix(text)] if text else ""
        return held if held and held in self.matches else self.shorter[held] or text[:1]

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with, itself left out."""
        return next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.matches), "")

    def _chunk_ids(self, chunk: str) -> bytes:
        # Pieces made of spaces share one score, so their merges depend on
        # what lies further left; such chunks are merged outright.
        pieces = self.merged(chunk) if SPACE * 2 in chunk else self.split(chunk)
        # a character without a piece is spelt by its bytes
        return np.array([i for p in pieces for i in self.ids.get(p) or [self.bytes[b] for b in p.encode()]], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, closed by the end id."""
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.chunk_ids.__getitem__, chunks))
                             + np.array([self.end], "<i4").tobytes(), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of ``path``, kept with what it has learnt while a worker lives."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and decode the ids again.

    ``model`` is the path of a merge-type sentencepiece model.  Returns
    ``doc_id, ids array<int>, decoded string`` per row.  A null or empty text
    has the end id alone and decodes to an empty text; repeated rows stay
    repeated; other columns are ignored.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(model)
        ids = [own.encode(t) for t in texts(batch)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        decoded = pa.array([own.decode(i.tolist()) for i in ids], pa.string())
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), lists, decoded],
                                          names=["doc_id", "ids", "decoded"])

    return map_texts(docs.select("doc_id", "text"), rows, "doc_id long, ids array<int>, decoded string")
