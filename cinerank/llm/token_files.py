"""Token ids in ORC files, in document order.

Each row holds a document's ids. ORC stores them with run-length encoding in stripes that can
be read in parallel; row indexes and a Bloom filter on ``doc_id`` let a reader skip what it
doesn't ask for. Files hold ascending ranges of doc_id, so the ids of all documents form one
sequence in which every document has a place.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cinerank.llm.texts import read_table, text_blocks, utf8, word_bounds
from cinerank.session import work_dir

END = 1
REMEMBERED = 500_000  # words that a Python process keeps, about 150 MB
# Punctuation that the tokenizer cuts from a letter or digit before it: no apostrophe, which may join the two,
# nor brackets that end a special token.
_MARKS = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;=?@\\^_`{|}~', np.uint8))
_PLAIN = np.array([chr(x).isalnum() and x < 128 for x in range(256)])


def encodes_words_apart(tokenizer_json: str) -> bool:
    """Whether a tokenizer's rules ignore letter case and drop the white space between words."""
    rules = json.loads(tokenizer_json)
    normal = {x["type"] for x in (rules["normalizer"] or {}).get("normalizers", ())}
    first = next(iter((rules["pre_tokenizer"] or {}).get("pretokenizers", ())), {})
    return (normal == {"NFC", "Replace", "Lowercase"} and first.get("type") == "Split"
            and first["behavior"] == "Removed" and first["invert"]
            and not regex.search(first["pattern"].get("Regex", " "), " \n"))


class WordEncoder:
    """Encodes texts word by word, each word once; ids are kept as packed 32-bit numbers.

    That takes a tokenizer whose rules allow it. With others, whole texts go to the library.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = encodes_words_apart(tokenizer_json)
        self.known: dict[str, bytes] = {}
        # The symbols that the model has for letters beyond ASCII.
        self.symbols = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0]
                        for x in map(chr, range(128, 256)) if x.isalpha()} if self.by_word else {}

    def _learn(self, parts: list[str]) -> None:
        others, tokenize = [], self.tokenizer.model.tokenize
        for part in parts:
            if part.isalpha() and (part.isascii() or max(part) <= "ÿ"):  # nothing to normalise or split
                word = part.lower() if part.isascii() else part.lower().translate(self.symbols)
                self.known[part] = array("I", [x.id for x in tokenize(word)]).tobytes()
            else:
                others.append(part)
        for at in range(0, len(others), 10_000):
            some = others[at:at + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array, end: int) -> pa.ListArray:
        """The ids of each text with ``end`` behind them."""
        last = array("I", [end]).tobytes()
        if self.by_word:
            parts, ends = _parts(texts)
            # Arrow finds the distinct parts, so that Python handles each of them once.
            parts = parts.dictionary_encode()
            asked = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) > REMEMBERED:  # those in use stay
                self.known = {x: self.known[x] for x in asked if x in self.known}
            self._learn([x for x in asked if x not in self.known])
            packed = [*map(self.known.__getitem__, asked), last]
            order = np.insert(parts.indices.to_numpy(), ends, len(asked))
            ends = ends + np.arange(len(texts))
        else:
            found = self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)
            packed = [array("I", x.ids).tobytes() + last for x in found]
            order = ends = np.arange(len(texts))
        sizes = np.array([len(x) // 4 for x in packed])
        lengths = sizes[order]
        stops = np.cumsum(lengths)
        firsts = (np.cumsum(sizes) - sizes)[order]
        places = np.repeat(firsts - stops + lengths, lengths) + np.arange(stops[-1])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, stops[ends]], pa.int32()),
                                        pa.array(np.frombuffer(b"".join(packed), np.int32)[places]))


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into words and what is behind each (punctuation, white space); and where each text ends."""
    data, offsets = utf8(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    starts, ends = word_bounds(data, offsets)
    cuts, rest = ends.copy(), np.arange(len(ends))
    for _ in range(8):  # longer punctuation stays with its word
        rest = rest[(cuts[rest] > starts[rest]) & _MARKS[data[cuts[rest] - 1]]]
        cuts[rest] -= 1
    before = data[cuts - 1]
    accented = (data[np.maximum(cuts - 2, 0)] == 0xC3) & (before != 0x97) & (before != 0xB7)  # À to ÿ without × and ÷
    cuts = np.where((cuts > starts) & (_PLAIN[before] | (before > 127) & accented), cuts, ends)
    cuts = np.stack([starts, cuts], axis=1).ravel()
    cuts = np.r_[cuts, len(data)].astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return parts, 2 * np.searchsorted(starts, offsets[1:])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which serves one task after another."""
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, stripe_bytes: int = 64 << 20) -> None:
    """Write (part, doc_id, before, ids) for every row, in ascending order of doc_id.

    ``part`` numbers the files' ranges and ``before`` counts the ids ahead of a row in its
    part. Each document's ids end with ``END``; a null text has only that. Null doc_ids come
    first, and rows with one doc_id are ordered by a hash of their text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(shared.value), 0
        for block in text_blocks(batches, max_bytes=16 << 20):
            ids = encoder.encode(block.column("text"), END)
            ends = before + ids.offsets.to_numpy()[1:].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("part"), block.column("doc_id"), pa.array(np.r_[before, ends[:-1]]),
                 ids], names=["part", "doc_id", "before", "ids"])
            before = int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(encode, f"part int, doc_id {kind}, before long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", 1000).option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document's ids and its place in the whole sequence."""
    rows = spark.read.orc(path)
    # One row per written range of documents.
    parts = rows.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("start"), "ids")


def checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(np.r_[0, ids.value_lengths().to_numpy()])
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "ids").mapInArrow(
        measure, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids and report, from the files, where they are.

    ``tokenizer_path`` defaults to the 49k word BPE in the folder named by TOKENIZER_DIR.
    """
    path = work_dir(spark, "tokens", fresh=True)
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return checksums(read_tokens(spark, path))
