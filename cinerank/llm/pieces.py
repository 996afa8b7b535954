"""SentencePiece encoding and decoding over a lattice of pieces.

Texts are cut into words where no piece of the model reaches across, and every distinct word
of a block is encoded once. The words' substrings up to the longest piece are joined with the
piece table, which gives each word's lattice of edges. A fold over the lattice picks the path:

* for a unigram model, Viterbi: the path with the highest sum of scores;
* for a BPE model, the merges in the order of their scores, which is how such a model is
  defined (its best-scored path would be another one).

The piece table is the only thing that is broadcast; its size is the model's vocabulary.
Documents stay in their partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cinerank.llm.texts import PrefixHashes, mix, read_table, text_blocks

SPACE = "▁"
# Characters of new words whose lattices are built at a time, and words remembered.
LATTICE_CHARS = 400_000
REMEMBERED = 400_000
# Words of a merge model with more characters are merged one by one, with a queue.
LONG_WORD = 1_000
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"  # Latin letters


@dataclass(frozen=True)
class PieceModel:
    """Pieces with their scores; ``byte_ids`` encode what no piece covers."""

    pieces: list[str]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    merges: bool

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file. Models that normalise text by rules of their own are refused."""
        from sentencepiece import sentencepiece_model_pb2 as proto
        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models without text normalisation are supported")
        kinds = np.array([p.type for p in model.pieces])
        pieces = [p.piece for p in model.pieces]
        byte_ids = np.full(256, -1)
        for k in np.flatnonzero(kinds == proto.ModelProto.SentencePiece.BYTE):
            byte_ids[int(pieces[k][3:-1], 16)] = k
        return PieceModel(
            pieces, np.array([p.score for p in model.pieces]),
            kinds == proto.ModelProto.SentencePiece.NORMAL, byte_ids,
            int(np.flatnonzero(kinds == proto.ModelProto.SentencePiece.UNKNOWN)[0]),
            model.trainer_spec.model_type == proto.TrainerSpec.BPE)


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


class Encoder:
    """Encodes texts one block at a time and remembers the words it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        ids = np.flatnonzero(model.usable)
        texts = [model.pieces[k] for k in ids]
        lengths = np.array([len(x) for x in texts])
        ends = np.cumsum(lengths)
        hashes = mix(PrefixHashes(_code_points(texts)).of(ends - lengths, ends) + lengths.astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.ids, self.longest = hashes[order], ids[order], int(lengths.max())
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.hashes >> np.uint64(42)] = True
        self.known: dict[str, list[int]] = {}
        by_score = np.argsort(-model.scores[ids], kind="stable")
        self.merge_order = {texts[k]: (order, int(ids[k])) for order, k in enumerate(by_score)}
        # Cut between letters and other characters only if no piece holds both side by side.
        joined = re.compile(f"{_LETTER}(?!{_LETTER})[^{SPACE}]|(?!{_LETTER})[^{SPACE}]{_LETTER}")
        whole = [x for x in texts if "\n" in x or re.search(f"[^{SPACE}]{SPACE}", x)]
        if whole:
            self.words = re.compile(r"(?s).+")
        elif any(joined.search(x) for x in texts):
            self.words = re.compile(f"{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n")
        else:
            self.words = re.compile(
                f"{SPACE}*{_LETTER}+|{SPACE}*(?:(?!{_LETTER})[^{SPACE}\\n])+|{SPACE}+|\\n")

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text; null and empty texts have none."""
        cut = [self.words.findall(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = [x for x in set(chain.from_iterable(cut)) if x not in known]
        start = size = 0
        for k, word in enumerate(new):
            size += len(word)
            if size > LATTICE_CHARS or k == len(new) - 1:
                known.update(zip(new[start:k + 1], self._encode_words(new[start:k + 1])))
                start, size = k + 1, 0
        return [list(chain.from_iterable(map(known.__getitem__, x))) for x in cut]

    def _lattice(self, points: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """``edges[i, n]``: the piece made of the n characters from i on within a word, or -1."""
        edges = np.full((len(points), self.longest + 1), -1, np.int32)
        prefixes = PrefixHashes(points)
        at = np.arange(len(points))
        for n in range(1, self.longest + 1):
            at = at[at + n <= limits[at]]
            hashes = mix(prefixes.of(at, at + n) + np.uint64(n))
            likely = np.flatnonzero(self.filter[hashes >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            found = self.hashes[place] == hashes[likely]
            edges[at[likely[found]], n] = self.ids[place[found]]
        return edges

    def _merge(self, edges: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Lengths of the symbols that remain when the best-scored merge is made, again and again."""
        lengths = np.ones(len(edges), np.int64)
        rank = np.full(len(self.model.pieces) + 1, np.iinfo(np.int64).max)
        order = np.argsort(-self.model.scores[self.ids], kind="stable")
        rank[self.ids[order]] = np.arange(len(order)) * (1 << 32)
        at = np.arange(len(edges))
        word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(edges)]))
        while len(at):
            after = at + lengths[at]
            inside = after < limits[at]
            total = lengths[at] + np.where(inside, lengths[np.minimum(after, len(edges) - 1)], 0)
            fits = inside & (total <= self.longest)
            value = np.where(fits, rank[edges[at, np.where(fits, total, 0)]], rank[-1])
            value = np.where(value == rank[-1], value, value + at)
            cuts = np.flatnonzero(np.r_[True, word[at][1:] != word[at][:-1]])
            best = np.minimum.reduceat(value, cuts)
            moved = best < rank[-1]
            left = best[moved] & ((1 << 32) - 1)
            right = left + lengths[left]
            lengths[left] += lengths[right]
            lengths[right] = 0
            alive = np.repeat(moved, np.diff(np.r_[cuts, len(at)]))
            at = at[alive & (lengths[at] > 0)]
        return lengths

    def _viterbi(self, edges: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Lengths of the symbols on each word's path with the highest sum of scores."""
        penalty = self.model.scores[self.model.usable].min() - 10
        scores = np.where(edges >= 0, self.model.scores[edges], -np.inf)
        scores[:, 1] = np.where(edges[:, 1] >= 0, scores[:, 1], penalty)
        ends = np.r_[limits[starts], 0][:-1]
        best = np.full(len(edges) + len(starts), -np.inf)  # one place more for each word
        last = np.zeros(len(best), np.int64)
        shift = np.arange(len(starts))
        best[starts + shift] = 0.0
        for k in range(1, int((ends - starts).max(initial=0)) + 1):
            own = np.flatnonzero(starts + k <= ends)
            to = starts[own] + k + shift[own]
            for n in range(1, min(k, self.longest) + 1):
                value = best[to - n] + scores[starts[own] + k - n, n]
                better = value > best[to]
                best[to[better]], last[to[better]] = value[better], n
        lengths = np.zeros(len(edges), np.int64)
        at, own = ends.copy(), np.arange(len(starts))
        while len(own):
            n = last[at[own] + shift[own]]
            at[own] -= n
            lengths[at[own]] = n
            own = own[at[own] > starts[own]]
        return lengths

    def _merge_long(self, word: str) -> list[int]:
        """The same merges as in ``_merge``, in time that grows with the word's length only."""
        order, none = self.merge_order, (len(self.merge_order), -1)
        size = len(word)
        lengths, before = [1] * size, list(range(-1, size - 1))
        queue = []

        def offer(left: int) -> None:
            right = left + lengths[left]
            if right < size:
                end = right + lengths[right]
                if end - left <= self.longest and (found := order.get(word[left:end], none))[1] >= 0:
                    heappush(queue, (found[0], left, end))

        for k in range(size):
            offer(k)
        while queue:
            _, left, end = heappop(queue)
            right = left + lengths[left]
            # An offer is stale if either side was merged with something else meanwhile.
            if not lengths[left] or right >= size or right + lengths[right] != end or right == end:
                continue
            lengths[left], lengths[right] = end - left, 0
            if end < size:
                before[end] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        ids, at = [], 0
        while at < size:
            part = word[at:at + lengths[at]]
            ids.extend([order[part][1]] if part in order else self._fallback(part))
            at += lengths[at]
        return ids

    def _fallback(self, letter: str) -> list[int]:
        """Ids of a character that no piece covers."""
        own = self.model.byte_ids[list(letter.encode("utf-8", "replace"))]
        return own.tolist() if (own >= 0).all() else [self.model.unknown]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if self.model.merges and len(max(words, key=len)) > LONG_WORD:
            short = [x for x in words if len(x) <= LONG_WORD]
            found = dict(zip(short, self._encode_words(short))) if short else {}
            return [found[x] if x in found else self._merge_long(x) for x in words]
        points = _code_points(words)
        sizes = np.array([len(x) for x in words])
        starts = np.cumsum(sizes) - sizes
        limits = np.repeat(starts + sizes, sizes)
        edges = self._lattice(points, limits)
        fold = self._merge if self.model.merges else self._viterbi
        lengths = fold(edges, starts, limits)
        at = np.flatnonzero(lengths)
        ids = edges[at, lengths[at]].tolist()
        for k in np.flatnonzero(edges[at, lengths[at]] < 0):
            ids[k] = self._fallback(chr(points[at[k]]))
        cuts = np.searchsorted(at, np.r_[starts, len(points)])
        return [list(chain.from_iterable(x if isinstance(x, list) else (x,) for x in ids[a:b]))
                for a, b in zip(cuts[:-1], cuts[1:])]


def decoder(model: PieceModel):
    """A function from ids to text; ids that stand for no text give none."""
    parts = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(model.pieces, model.usable)]
    for value, k in enumerate(model.byte_ids):
        if k >= 0:
            parts[k] = bytes([value])

    def decode(ids: list[int]) -> str:
        return b"".join(map(parts.__getitem__, ids))[1:].decode("utf-8", "replace")
    return decode


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` (the pieces), ``n_pieces`` and ``decoded`` (the text they give back).

    ``decoded`` equals the text, but for the space mark U+2581, which comes back as a blank.
    Null and empty texts have no pieces and come back empty. Columns with these names are
    replaced.
    """
    docs = docs.drop("ids", "n_pieces", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decode = Encoder(shared.value), decoder(shared.value)
        for block in text_blocks(batches):
            ids = encoder.encode(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(ids, pa.list_(pa.int32())),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array(map(decode, ids), pa.string())],
                names=[*block.schema.names, "ids", "n_pieces", "decoded"])

    return docs.mapInArrow(add, T.StructType([
        *docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_pieces", T.LongType()), T.StructField("decoded", T.StringType())]))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's pieces, and whether they decode to its text.

    ``model_path`` defaults to the 32k BPE model in the folder named by TOKENIZER_DIR.
    """
    import os
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    same = F.col("decoded") == F.coalesce(F.replace("text", F.lit(SPACE), F.lit(" ")), F.lit(""))
    return encode_texts(docs, model).select("doc_id", "n_pieces", "ids", same.alias("intact"))
