"""Token ids as files of equal-length sequences, for random access without copying.

Every file is an Arrow IPC file whose record batches hold ``SEQUENCES`` sequences each
(the last one fewer), in four columns:

* ``ids``: fixed-size lists of token ids, two bytes each where the vocabulary allows it;
* ``mask``: fixed-size lists of bits: true for a token, false behind the file's last one;
* ``ended``: the ids of the documents that end in the sequence, in order;
* ``stops``: how many of the sequence's tokens come before the end of each of them.

Sequence ``i`` of a file is thus row ``i % SEQUENCES`` of batch ``i // SEQUENCES``, and a
training process maps the file into memory and takes views of it (``Sequences``).
Documents follow each other without gaps; only the last sequence of a file is padded.
A Parquet table ``manifest`` beside the files names those that count, so what a lost
or repeated task attempt left behind is never read.

Tasks write to the folder through Arrow's file systems, so the folder must be one that
all executors reach, given as a path or URI.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, blocks, range_hashes, spark_schema, utf8
from lakestar.llm.bpe import SPLIT, byte_letters

#: Sequences in a record batch.
SEQUENCES = 64

#: Bytes of ids that a task hands over at once when it reads documents back, unless one document alone is longer.
READ_BYTES = 1 << 22

#: Pieces of text, words, and ids of pieces that a worker remembers before it starts anew.
REMEMBERED = 500_000, 500_000, 4_000_000

#: A space within other white space, which belongs to a run of white space and parts no words.
INNER_SPACE = re.compile(r"\s \s")


class Words(dict):
    """Ids of words, asked from the tokenizers library when first seen."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenize = Tokenizer.from_str(spec).model.tokenize
        self.table = str.maketrans({chr(byte): letter for letter, byte in byte_letters().items()})

    def __missing__(self, word: str) -> list[int]:
        ids = self[word] = [t.id for t in self.tokenize(word.encode().decode("latin-1").translate(self.table))]
        return ids


class Tokens:
    """Texts to ids with a byte-level BPE tokenizer.

    A single space always starts a new word.  So texts are cut before spaces, and each distinct piece
    is encoded once; all others are looked up together, by 64-bit hashes.
    """

    def __init__(self, spec: str):
        self.words, self.split = Words(spec), regex.compile(SPLIT)
        self.special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None
        # Bytes that can begin white space or a special token: pieces without them are split together.
        self.odd = np.isin(np.arange(256), [*b"\t\n\v\f\r \xc2\xe1\xe2\xe3", *(mark.encode()[0] for mark in self.special)])
        self._forget()

    def _forget(self) -> None:
        self.words.clear()
        self.places: dict[int, int] = {}  # by hash, the number of a piece
        self.ids, self.ends = array("I"), array("q", [0])  # ids of all pieces, and where each piece's end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the n + 1 offsets of the texts; null is empty."""
        flat, at = utf8(texts)
        cut = flat == ord(" ")
        for i, text in enumerate(texts.to_pylist()):
            if text and INNER_SPACE.search(text):
                cut[at[i] : at[i + 1]] = False
        cut[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(cut)
        stops = np.r_[starts[1:], len(flat)][: len(starts)]
        hashes, first, piece = np.unique(range_hashes(flat, starts, stops), return_index=True, return_inverse=True)
        if any(len(own) > most for own, most in zip((self.places, self.words, self.ids), REMEMBERED, strict=True)):
            self._forget()
        places = np.fromiter((self.places.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(places < 0)
        if len(new):
            begin, end = starts[first[new]], stops[first[new]]
            odd = np.r_[0, np.cumsum(self.odd[flat])]
            plain = (flat[begin] == ord(" ")) & (odd[end] - odd[begin] == 1) & (end - begin > 1)
            order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
            places[new[order]] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(hashes[new[order]].tolist(), places[new[order]].tolist(), strict=True))
            data = flat.tobytes()
            pieces = [data[i:j] for i, j in zip(begin[order].tolist(), end[order].tolist(), strict=True)]
            self._add_plain(b"".join(pieces[: plain.sum()]).decode())
            for own in pieces[plain.sum() :]:
                self._add(own.decode())
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends)
        sizes, begins = (ends[places + 1] - ends[places])[piece], ends[places][piece]
        after = np.r_[0, np.cumsum(sizes)]
        found = ids[np.repeat(begins - after[:-1], sizes) + np.arange(after[-1])]
        return found, after[np.searchsorted(starts, at)]

    def _add_plain(self, pieces: str) -> None:
        """Add pieces that have one space each, at their start."""
        words = self.split.findall(pieces)
        end = self.ends[-1]
        for word, ids in zip(words, map(self.words.__getitem__, words), strict=True):
            if word[0] == " " and end > self.ends[-1]:
                self.ends.append(end)
            self.ids.extend(ids)
            end += len(ids)
        if words:
            self.ends.append(end)

    def _add(self, piece: str) -> None:
        for i, part in enumerate(self.marks.split(piece) if self.marks else [piece]):
            if i % 2:
                self.ids.append(self.special[part])
            else:
                for word in self.split.findall(part):
                    self.ids.extend(self.words[word])
        self.ends.append(len(self.ids))


@lru_cache(maxsize=1)
def tokens(spec: str) -> Tokens:
    """The tokenizer of this worker process, which later tasks find with its memory."""
    return Tokens(spec)


def in_order(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and text, sorted by doc_id across partitions and within; null ids come first.

    Rows of one id are ordered by a hash of their text, which also lets Spark part
    an id that has very many rows.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    return own.repartitionByRange(*order).sortWithinPartitions(*order)


def _id_type(tokenizer: str, end_id: int) -> str:
    """Numpy type of the ids in files: two bytes where all ids fit."""
    spec = json.loads(tokenizer)
    largest = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return "<u2" if largest < 1 << 16 else "<u4"


def _file_schema(length: int, dtype: str, doc_id: pa.DataType) -> pa.Schema:
    ids = pa.from_numpy_dtype(np.dtype(dtype))
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("ended", pa.list_(doc_id)), ("stops", pa.list_(pa.int32()))])


class _Writer:
    """Cuts documents into sequences and writes a batch whenever ``SEQUENCES`` of them are full."""

    def __init__(self, sink: pa.NativeFile, schema: pa.Schema):
        ids = schema.field("ids").type
        self.file, self.schema, self.length = pa.ipc.new_file(sink, schema), schema, ids.list_size
        self.ids = np.zeros(SEQUENCES * self.length, ids.value_type.to_pandas_dtype())
        self.tokens = self.sequences = 0
        self._start()

    def _start(self) -> None:
        self.used, self.ended, self.stops = 0, [[] for _ in range(SEQUENCES)], [[] for _ in range(SEQUENCES)]

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.tokens += len(ids)
        while len(ids):
            part = ids[: len(self.ids) - self.used]
            ids = ids[len(part) :]
            self.ids[self.used : self.used + len(part)] = part
            self.used += len(part)
            if not len(ids):
                row, last = divmod(self.used - 1, self.length)
                self.ended[row].append(doc_id)
                self.stops[row].append(last + 1)
            if self.used == len(self.ids):
                self.flush()

    def flush(self) -> None:
        rows = -(-self.used // self.length)
        if rows:
            self.ids[self.used :] = 0
            flat = (self.ids[: rows * self.length], np.arange(rows * self.length) < self.used)
            lists = (pa.array(own[:rows], self.schema.field(name).type) for name, own in (("ended", self.ended), ("stops", self.stops)))
            fixed = (pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in flat)
            self.file.write_batch(pa.record_batch([*fixed, *lists], schema=self.schema))
        self.sequences += rows
        self._start()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, *, length: int = 2048) -> DataFrame:
    """Write documents' token ids to ``folder``, one file per partition, in the rows' order; returns the manifest.

    ``docs`` has doc_id and text, as ``in_order`` gives them.  ``tokenizer`` is the content of a byte-level BPE
    tokenizer's JSON file.  ``end_id`` closes every document, so an empty or null text has one token.
    The manifest has one row per file, in order: file, first_token, tokens, first_sequence, sequences.  Its
    rows are also written to ``folder``/manifest, last of all: a folder without it is unfinished.
    """
    own = docs.select("doc_id", "text")
    file_schema = _file_schema(length, _id_type(tokenizer, end_id), arrow_type(own, "doc_id"))
    schema = pa.schema([("part", pa.int64()), ("file", pa.string()), ("tokens", pa.int64()), ("sequences", pa.int64())])
    spec, end = own.sparkSession.sparkContext.broadcast(tokenizer), np.uint32(end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(rows := blocks(batches, "text"), None)
        if first is None:
            return
        part, encode = TaskContext.get().partitionId(), tokens(spec.value).encode
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        with _store(folder).open_output_stream(name) as sink:
            writer = _Writer(sink, file_schema)
            for batch in chain([first], rows):
                ids, at = encode(batch.column("text"))
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    writer.add(doc_id, np.append(ids[at[i] : at[i + 1]], end))
            writer.flush()
            writer.file.close()
        yield pa.record_batch([[part], [name], [writer.tokens], [writer.sequences]], schema=schema)

    # One small row per file, as in a file listing.
    files = sorted(own.mapInArrow(run, spark_schema(schema)).collect())
    listed, first_token, first_sequence = [], 0, 0
    for _, name, n_tokens, n_sequences in files:
        listed.append((name, first_token, n_tokens, first_sequence, n_sequences))
        first_token, first_sequence = first_token + n_tokens, first_sequence + n_sequences
    manifest = own.sparkSession.createDataFrame(listed, "file string, first_token long, tokens long, first_sequence long, sequences long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def _store(folder: str) -> pa.fs.FileSystem:
    """The folder as a file system of its own; it is made if missing."""
    system, path = pa.fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return pa.fs.SubTreeFileSystem(path, system)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from the files of ``folder``: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` is binary, little-endian unsigned 32-bit integers.  Each file is one partition.
    """
    files = [(r.file, r.first_token) for r in spark.read.parquet(f"{folder}/manifest").sort("first_token").collect()]
    if not files:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    with _store(folder).open_input_file(files[0][0]) as first:
        doc_type = pa.ipc.open_file(first).schema.field("ended").type.value_type
    schema = pa.schema([("doc_id", doc_type), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    named = spark.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                name, start = named.value[i]
                with _store(folder).open_input_file(name) as source:
                    yield from _documents(pa.ipc.open_file(source), start, schema)

    return spark.range(0, len(files), 1, len(files)).mapInArrow(run, spark_schema(schema))


def _documents(file: pa.ipc.RecordBatchFileReader, start: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    open_part: list[np.ndarray] = []  # of the document that the batches so far have not ended
    rows: list[tuple] = []
    size = 0
    for b in range(file.num_record_batches):
        batch = file.get_batch(b)
        ids, used = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().true_count
        length, begin = len(ids) // batch.num_rows, 0
        stops = batch.column(3).flatten().to_numpy() + batch.column(3).value_parent_indices().to_numpy() * length
        for doc_id, stop in zip(batch.column(2).flatten().to_pylist(), stops.tolist(), strict=True):
            own = np.concatenate([*open_part, ids[begin:stop]]).astype("<u4")
            rows.append((doc_id, start, len(own), own.tobytes()))
            start, begin, size, open_part = start + len(own), stop, size + own.nbytes, []
            if size > READ_BYTES:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                rows, size = [], 0
        if begin < used:
            open_part.append(ids[begin:used])
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


class Sequences:
    """Random access to the sequences of a folder, as training needs it.

    ``sequences[i]`` is a pair: ids as a numpy array, and the mask as an Arrow array of bits.  On a
    local or mounted folder both are views of the mapped file: nothing is read before it is used.
    """

    def __init__(self, folder: str):
        system, path = pa.fs.FileSystem.from_uri(folder)
        manifest = pa.parquet.read_table(f"{path}/manifest", filesystem=system).sort_by("first_sequence")
        local = isinstance(system, pa.fs.LocalFileSystem)
        self._open = (lambda name: pa.memory_map(f"{path}/{name}")) if local else (lambda name: system.open_input_file(f"{path}/{name}"))
        self._names = manifest["file"].to_pylist()
        self._first = np.array([*manifest["first_sequence"].to_pylist(), sum(manifest["sequences"].to_pylist())], np.int64)
        self._files: dict[int, pa.ipc.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return int(self._first[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = int(np.searchsorted(self._first, i, "right")) - 1
        if k not in self._files:
            self._files[k] = pa.ipc.open_file(self._open(self._names[k]))
        b, row = divmod(i - int(self._first[k]), SEQUENCES)
        batch = self._files[k].get_batch(b)
        return batch.column(0)[row].values.to_numpy(zero_copy_only=True), batch.column(1)[row].values
