"""Documents as token ids in raw files, with an index that finds a document by its key.

Documents are dealt out in order of doc_id, and each task writes one payload file:
the ids of its documents one after another, each as a little-endian unsigned integer
and nothing between them. An integer takes two bytes where all ids of the tokenizer
fit in, and four elsewhere. The index is dealt out by a hash of the key. Each
part of it is a minimal perfect hash, which gives a key's number, and a table that
holds under that number the key's fingerprint, payload file, place and length. So a
document is found with one look at one part of the index, however many there are.

Tasks name their files anew on each attempt, and the tables beside them list the
files of the attempts that counted. An executor may therefore be lost at any time.
"""

from __future__ import annotations

import io
import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import files
from shelfscope.llm.perfect_hash import PerfectHash
from shelfscope.llm.words import blocks

#: A part of the index holds about this many keys at most.
KEYS_OF_A_PART = 1 << 20
BLOCK_BYTES = 1 << 22
WORDS_AT_ONCE = 1 << 18
PIECES_AT_ONCE = 1 << 13
#: About so many words are remembered, which are the most frequent ones as a rule, and none of more characters.
MOST_KNOWN, LONGEST_KNOWN = 800_000, 40
ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("place", "<u8"), ("n_tokens", "<u8")])


class Encoder:
    """Token ids of texts under a definition in the format of the tokenizers library.

    ``blanks_divide`` states that this tokenizer drops white space and never joins
    what stands on both sides of it. Texts are then encoded word by word, and the ids
    of words are remembered.
    """

    def __init__(self, definition: str, end_id: int, blanks_divide: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id, self.blanks_divide = end_id, blanks_divide
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of some distinct pieces, four bytes each."""
        ids = list(map(self.known.get, pieces))
        new = [i for i, known in enumerate(ids) if known is None]
        for at in range(0, len(new), PIECES_AT_ONCE):
            places = new[at : at + PIECES_AT_ONCE]
            for i, encoding in zip(places, self.tokenizer.encode_batch_fast([pieces[i] for i in places], add_special_tokens=False)):
                ids[i] = array("I", encoding.ids).tobytes()
        if self.blanks_divide and len(self.known) < MOST_KNOWN:
            self.known.update((pieces[i], ids[i]) for i in new if len(pieces[i]) <= LONGEST_KNOWN)
        return ids

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts in turn, with the end id after each text, and where in these ids texts end."""
        if self.blanks_divide:
            pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        else:
            pieces = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        coded = pieces.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        begin = np.cumsum(size) - size
        which = coded.indices.to_numpy()
        text_end = pieces.offsets.to_numpy().astype(np.int64)[1:] - pieces.offsets[0].as_py()
        for at in range(0, len(which), WORDS_AT_ONCE):
            part = which[at : at + WORDS_AT_ONCE]
            limit = np.concatenate([[0], np.cumsum(size[part])])
            source = np.arange(limit[-1]) + np.repeat(begin[part] - limit[:-1], size[part])
            ended = limit[text_end[(text_end > at) & (text_end <= at + len(part))] - at]
            yield np.insert(flat[source], ended, self.end_id), ended + np.arange(1, len(ended) + 1)


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int, blanks_divide: bool) -> Encoder:
    """The encoder of this Python process, which outlives a task. It keeps to the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition, end_id, blanks_divide)


def id_bytes(definition: str, end_id: int) -> int:
    """Bytes that each id takes in the payload."""
    from tokenizers import Tokenizer

    return 2 if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else 4


def _write_payload(folder: str, width: int, encoder: tuple) -> callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*encoder)
        shard = TaskContext.get().partitionId()
        name, out, place = f"ids-{shard:06d}-{uuid.uuid4().hex}", None, 0
        last, copy = object(), 0
        for batch in batches:
            out = out or files.create(f"{folder}/{name}")
            ends = [place]
            for texts in blocks(batch["text"], BLOCK_BYTES):
                for ids, ended in encode(texts):
                    out.write(ids.astype(f"<u{width}").tobytes())
                    ends.extend((ended + place).tolist())
                    place += len(ids)
            copies = []
            for key in batch["doc_id"].to_pylist():
                last, copy = key, copy + 1 if key == last else 0
                copies.append(copy)
            n = len(copies)
            columns = [batch["doc_id"], pa.array(copies, pa.int32()), pa.array([shard] * n), pa.array([name] * n), pa.array(ends[:-1]), pa.array(np.diff(ends))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "shard", "file", "place", "n_tokens"])
        if out:
            out.close()

    return write


def _write_index(folder: str) -> callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        first, second = (table[x].to_numpy().view(np.uint64) for x in ("first", "second"))
        hashed = PerfectHash.build(first, second)
        entries = np.zeros(len(first), ENTRY)
        number = hashed(first, second)
        entries["fingerprint"][number] = first.astype(np.uint32)
        for name in ("shard", "place", "n_tokens"):
            entries[name][number] = table[name].to_numpy()
        name = f"index-{uuid.uuid4().hex}"
        stored = io.BytesIO()
        np.savez(stored, words=hashed.words, sizes=hashed.sizes, entries=entries)
        with files.create(f"{folder}/{name}") as out:
            out.write(stored.getbuffer())
        yield pa.RecordBatch.from_arrays([table["part"][:1].combine_chunks(), pa.array([name])], ["part", "file"])

    return write


def _look_up(folder: str, names: dict[int, str]) -> callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            if not len(batch):
                continue
            if part is None:
                part = batch["part"][0].as_py()
                if part not in names:
                    return
                with files.opened(f"{folder}/{names[part]}") as source:
                    stored = np.load(io.BytesIO(source.read()))
                hashed, entries = PerfectHash(stored["words"], stored["sizes"]), stored["entries"]
            first, second = (batch[x].to_numpy().view(np.uint64) for x in ("first", "second"))
            number = hashed(first, second)
            entry = entries[number]
            known = pa.array((number >= 0) & (entry["fingerprint"] == first.astype(np.uint32)))
            found = [batch["doc_id"], batch["copy"], *(pa.array(entry[x].astype(np.int64)) for x in ("shard", "place", "n_tokens"))]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "copy", "shard", "place", "n_tokens"]).filter(known)

    return find


def _read_payload(folder: str) -> callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            names = batch["file"].to_pylist()
            place, n = batch["place"].to_numpy(), batch["n_tokens"].to_numpy()
            width = batch["width"][0].as_py() if names else 4
            at = 0
            while at < len(names):
                # Neighbours in a file are read at once.
                to, size = at + 1, n[at]
                while to < len(names) and names[to] == names[at] and place[to] == place[at] + size and (size + n[to]) * 4 <= BLOCK_BYTES:
                    size, to = size + n[to], to + 1
                if names[at] != name:
                    name, source = names[at], files.opened(f"{folder}/{names[at]}")
                source.seek(int(place[at]) * width)
                payload = pa.py_buffer(np.frombuffer(source.read(int(size) * width), f"<u{width}").astype("<u4"))
                limits = pa.py_buffer(np.append(place[at:to] - place[at], size).astype(np.int64) * 4)
                ids = pa.Array.from_buffers(pa.large_binary(), to - at, [None, limits, payload]).cast(pa.binary())
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*(part[x] for x in ("doc_id", "copy", "start", "n_tokens")), ids], ["doc_id", "copy", "start", "n_tokens", "ids"])
                at = to

    return read


class TokenStore:
    """A folder written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        #: doc_id and copy of every document in the store.
        self.keys = spark.read.parquet(f"{folder}/documents").select("doc_id", "copy")
        index = spark.read.parquet(f"{folder}/index").collect()  # one row for each part
        self.parts = index[0]["parts"] if index else 1
        self.index_files = {row["part"]: row["file"] for row in index}
        self.key_type = self.keys.schema["doc_id"].dataType.simpleString()

    def locate(self, keys: DataFrame) -> DataFrame:
        """Payload file and place of each key, found through the index: doc_id, copy, shard, place and n_tokens."""
        hashed = _with_part(keys.select("doc_id", "copy"), self.parts)
        found = f"doc_id {self.key_type}, copy int, shard long, place long, n_tokens long"
        return hashed.repartitionById(self.parts, "part").mapInArrow(_look_up(self.folder, self.index_files), found)

    def read(self, keys: DataFrame) -> DataFrame:
        """The documents with the given keys (doc_id and copy); keys that the store does not have give no row.

        Returns doc_id, copy, start (the ids of all documents before this one),
        n_tokens and ids, each of them as a little-endian unsigned 32-bit integer.
        """
        payload = self.spark.read.parquet(f"{self.folder}/payload")
        placed = self.locate(keys).join(F.broadcast(payload), "shard").withColumn("start", F.col("ids_before") + F.col("place"))
        in_order = placed.repartitionByRange("start").sortWithinPartitions("start")
        found = f"doc_id {self.key_type}, copy int, start long, n_tokens long, ids binary"
        return in_order.mapInArrow(_read_payload(self.folder), found)


def _with_part(keys: DataFrame, parts: int) -> DataFrame:
    """``keys`` with two hashes of doc_id and copy, and the part of the index that holds the key."""
    first, second = (F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "copy") for seed in (1, 2))
    return keys.withColumns({"first": first, "second": second, "part": F.pmod(F.xxhash64(second), F.lit(parts)).cast("int")})


def write_token_store(
    documents: DataFrame, folder: str, definition: str, end_id: int, blanks_divide: bool = False, keys_of_a_part: int = KEYS_OF_A_PART
) -> TokenStore:
    """Write the token ids of every whole text to ``folder``, which must be new, and index them.

    Reads doc_id and text; a null text counts as empty. ``definition`` is the text
    of a tokenizer file, and ``end_id`` closes each document. Rows repeated with the
    same doc_id, or without any, are told apart by ``copy``, which counts them from 0
    in the order of a hash of their texts. An empty table gives an empty store.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = f"doc_id {kind}, copy int, shard long, file string, place long, n_tokens long"
    width = id_bytes(definition, end_id)
    in_order.mapInArrow(_write_payload(folder, width, (definition, end_id, blanks_divide)), written).write.parquet(f"{folder}/documents")
    listed = spark.read.parquet(f"{folder}/documents")

    payload = listed.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("documents")).orderBy("shard").collect()
    before, rows = 0, []
    for row in payload:  # one for each payload file
        rows.append((row["shard"], row["file"], before, width))
        before += row["ids"]
    spark.createDataFrame(rows, "shard long, file string, ids_before long, width int").coalesce(1).write.parquet(f"{folder}/payload")

    count = sum(row["documents"] for row in payload)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // keys_of_a_part))
    entries = _with_part(listed, parts).select("first", "second", "part", "shard", "place", "n_tokens")
    index = entries.repartitionById(parts, "part").mapInArrow(_write_index(folder), "part int, file string")
    index.withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/index")
    return TokenStore(spark, folder)
