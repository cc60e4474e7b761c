"""Token ids of a corpus as flat binary files that readers map into memory.

Documents are range-partitioned and sorted by id. Each task writes its share
as one file of unsigned integers and one of 64-bit numbers (document ids,
then offsets), and reports how many tokens it wrote. Running sums over these
reports, one per file, give every file its place in the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.llm.common import map_batches

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores

# A space between two other characters is always the start of a new piece.
CUT = re.compile(r"(?<=\S) (?=\S)")
MEMO_SIZE = 600_000


class WordMemo:
    """A memo of two generations: when the newer is full, it replaces the older."""

    def __init__(self, size: int = MEMO_SIZE):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class TextEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, each word once.

    A byte-level tokenizer without a normalizer never joins characters across
    a single space between two words, so a text is encoded word by word and
    the ids of frequent words are remembered. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        parts = json.loads(definition)
        pre = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and parts["model"]["type"] == "BPE"
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                                    for t in parts.get("added_tokens", [])))
        self.memo = WordMemo()
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids([text])[0]
        words = text.split(" ")
        found = list(map(self.memo.new.get, words))
        found[0] = None
        if None not in found[1:]:
            return self._ids(words[:1])[0] + b"".join(found[1:]) if words[0] else self._whole(text)
        lost = {w for w, ids in zip(words[1:], found[1:]) if ids is None}
        if not words[0] or any(not w or w[0].isspace() or w[-1].isspace() for w in lost):
            return self._whole(text)
        self._learn(lost)
        return self._ids(words[:1])[0] + b"".join([ids or self.memo.get(w) for w, ids in zip(words[1:], found[1:])])

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words, each with the space before it.

        Letters and the marks after them are separate pieces, so a word before
        a comma or a full stop needs no call of its own if it is known.
        """
        parts = {w: (core, w[len(core):]) for w in words if (core := w.rstrip(".,;:!?")) != w and core.isalpha() and len(w) < len(core) + 8}
        new = [w for w in {*(words - parts.keys()), *(core for core, _ in parts.values())} if self.memo.get(w) is None]
        self.memo.size = max(self.memo.size, 4 * len(words))
        if len(self.memo.new) + 2 * len(words) > self.memo.size:
            self.memo.old, self.memo.new = self.memo.new, {}
        for w, ids in zip(new, self._ids([" " + w for w in new])):
            self.memo.new[w] = ids
        for w, (core, marks) in parts.items():
            if marks not in self.marks:
                self.marks[marks] = self._ids([marks])[0]
            self.memo.new[w] = self.memo.get(core) + self.marks[marks]

    def _whole(self, text: str) -> bytes:
        """A text with other white space beside a space: cut only where it is safe."""
        words = CUT.split(text)
        return b"".join(self._ids([words[0], *[" " + w for w in words[1:]]]))


def id_type(vocabulary: int) -> str:
    """Two bytes an id where they suffice, else four."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """One encoder per tokenizer and Python worker, so that its memo lasts."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


@dataclass(frozen=True)
class TokenFile:
    """A pair of files: ``path``.ids and ``path``.offsets."""

    path: str
    dtype: str
    n_docs: int
    n_tokens: int
    start: int


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> list[TokenFile]:
    """Encode all texts into files under ``folder``, in ascending order of id.

    ``tokenizer`` is the JSON definition of a ``tokenizers`` tokenizer, and
    ``end_id`` is appended to every document. Null texts count as empty. Rows
    that share an id each get an entry; a null id is stored as the smallest
    64-bit number. A task that runs twice writes under two names, and only
    the one whose report arrives is listed.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer)

    def write(batches):
        code = encoder(sent.value)
        end = b"" if end_id is None else np.array([end_id], code.dtype).tobytes()
        width = np.dtype(code.dtype).itemsize
        part = TaskContext.get().partitionId()
        ids, offsets, out = [], [0], None
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        for b in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.ids")
            for doc, text in zip(b["doc"], b["text"]):
                tokens = code.encode(text) + end
                out.write(tokens)
                ids.append(-(1 << 63) if doc is None else doc)
                offsets.append(offsets[-1] + len(tokens) // width)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{root}/{name}.offsets") as index:
                index.write(np.array(ids + offsets, "<i8").tobytes())
            yield {"part": [part], "name": [name], "dtype": [code.dtype], "n_docs": [len(ids)], "n_tokens": [offsets[-1]]}

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
               .repartitionByRange(parts, "doc").sortWithinPartitions("doc"))
    reports = map_batches(ordered, write, "part int, name string, dtype string, n_docs long, n_tokens long").collect()
    files, start = [], 0
    for r in sorted(reports):
        files.append(TokenFile(f"{folder}/{r['name']}", r["dtype"], r["n_docs"], r["n_tokens"], start))
        start += r["n_tokens"]
    return files


class TokenReader:
    """The documents of one token file; local files are mapped into memory."""

    def __init__(self, file: TokenFile):
        store, path = fs.FileSystem.from_uri(file.path)
        local = isinstance(store, fs.LocalFileSystem)
        self.ids = pa.memory_map(f"{path}.ids") if local else store.open_input_file(f"{path}.ids")
        with store.open_input_file(f"{path}.offsets") as index:
            numbers = np.frombuffer(index.read(), "<i8")
        self.doc_ids, self.offsets = numbers[:file.n_docs], numbers[file.n_docs:]
        self.dtype = np.dtype(file.dtype)

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the document at position ``i``."""
        a, b = int(self.offsets[i]), int(self.offsets[i + 1])
        return np.frombuffer(self.ids.read_at((b - a) * self.dtype.itemsize, a * self.dtype.itemsize), self.dtype)


def token_checksums(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids before the document),
    ``n_tokens`` and ``ids_crc32`` (CRC-32 of the ids as 32-bit integers)."""
    def read(batches):
        for b in batches:
            for row in zip(b["path"], b["dtype"], b["n_docs"], b["n_tokens"], b["start"]):
                file = TokenFile(*row)
                reader = TokenReader(file)
                for at in range(0, file.n_docs, 10_000):
                    end = min(at + 10_000, file.n_docs)
                    yield {"doc_id": [None if d == -(1 << 63) else int(d) for d in reader.doc_ids[at:end]],
                           "start": file.start + reader.offsets[at:end], "n_tokens": np.diff(reader.offsets[at:end + 1]),
                           "ids_crc32": [zlib.crc32(reader[i].astype("<u4").tobytes()) for i in range(at, end)]}

    rows = [(f.path, f.dtype, f.n_docs, f.n_tokens, f.start) for f in files]
    listed = spark.createDataFrame(rows, "path string, dtype string, n_docs long, n_tokens long, start long")
    return map_batches(listed.repartition(max(1, len(rows))), read, "doc_id long, start long, n_tokens long, ids_crc32 long")
