"""Byte-level BPE encoding and decoding for vocabularies given as ranked byte strings.

The ranks are turned into a sentencepiece BPE model: every byte becomes one
printable character, a piece's score is its negative rank, and the text is
not normalised. The model then merges as the ranks say. It is built in memory
and never trained.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from entitygraph.llm.pieces import PieceTable, gather, slices, sole_model
from entitygraph.llm.token_counts import PRE_TOKENS, byte_characters


#: Ids that are decoded at once.
SLICE_IDS = 250_000


def read_ranks(path: str) -> bytes:
    """The rank file's content: a base64 byte string and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> list[bytes]:
    """The vocabulary's byte strings in the order of their ids, which are their ranks."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece follows them."""
    letters = byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[byte] for byte in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_pb2.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts by one vocabulary; each match of the split pattern is encoded separately."""

    def __init__(self, content: bytes) -> None:
        tokens = parse_ranks(content)
        self.ids = {token: rank for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.characters = dict(enumerate(byte_characters()))
        self.table = PieceTable(self.encode_words)

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """A pre-token that is itself in the vocabulary is that token, whatever merges lead to it."""
        encoded = [pre_token.encode() for pre_token in pre_tokens]
        whole = [self.ids.get(token) for token in encoded]
        rest = [t.decode("latin-1").translate(self.characters) for t, known in zip(encoded, whole) if known is None]
        merged = iter(self.model.encode(rest, num_threads=1) if rest else [])
        return [next(merged) if known is None else [known] for known in whole]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [PRE_TOKENS.findall(word) for word in words]
        distinct = {pre_token: None for parts in split for pre_token in parts}
        known = dict(zip(distinct, self.encode_pre_tokens(list(distinct))))
        encoded = [[i for part in parts for i in known[part]] for parts in split]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return lengths, np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        numbers, words = self.table.number(texts)
        ids, sizes = self.table.ragged(numbers)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(words)])]
        return ids.astype(np.int32), np.diff(ends)


@lru_cache(maxsize=1)
def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each token's begin."""
    tokens = parse_ranks(content)
    offsets = np.concatenate([[0], np.cumsum([len(token) for token in tokens])]).astype(np.int64)
    return offsets, np.frombuffer(b"".join(tokens), np.uint8)


def decode_ids(content: bytes, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text's begin; ``lengths`` has the ids of each text."""
    decoded, sizes = gather(*token_bytes(content), ids.astype(np.int64))
    return decoded, np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]


def check_decoded(content: bytes, texts: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
    """Raises an error unless the ids of each text decode to that text."""
    decoded, ends = decode_ids(content, ids, lengths)
    encoded = [text.encode() for text in texts]
    if np.diff(ends).tolist() != list(map(len, encoded)) or decoded.tobytes() != b"".join(encoded):
        raise ValueError("token ids do not decode to their text")


def encode(text: Column, ranks_path: str, check: bool = False) -> Column:
    """The token ids of each whole text as an array of int; no special tokens.

    Null and empty texts give an empty array. The rank file is read here and
    travels with the plan. With ``check``, all ids are decoded again, and it
    is an error if that does not give the text.
    """
    content = read_ranks(ranks_path)

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sole_model(ByteBpe, content)
        for batch in batches:
            for part in slices(batch):
                ids, lengths = own.encode_texts(part)
                if check:
                    check_decoded(content, part, ids, lengths)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

    return encode_batches(text)


def encode_and_decode(docs: DataFrame, doc_id: Column, text: Column, ranks_path: str) -> DataFrame:
    """Each document's token ids and the bytes that they decode to: doc_id, ids, decoded.

    As `encode` followed by `decode`, but in one worker and a slice of texts at
    a time, so that memory does not follow the length of the texts in a batch.
    """
    content = read_ranks(ranks_path)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sole_model(ByteBpe, content)
        for batch in batches:
            row = 0
            for part in slices(batch.column(1)):
                ids, lengths = own.encode_texts(part)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns = [
                    batch.column(0).slice(row, len(part)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    binary_array(*decode_ids(content, ids, lengths)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                row += len(part)

    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(recode, "doc_id long, ids array<int>, decoded binary")


def binary_array(content: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between consecutive ends, one value each."""
    buffers = [pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, *buffers])


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that each array of token ids stands for; null gives null.

    An id outside the vocabulary, or a null among the ids, is an error.
    """
    content = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, start, offsets = [], 0, batch.offsets.to_numpy()
            while start < len(batch):
                # As many arrays as have SLICE_IDS ids together, one at least.
                stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_IDS, "right")) - 1)
                part = batch.slice(start, stop - start)
                flat = part.flatten()
                if flat.null_count:
                    raise ValueError("token ids must not be null")
                lengths = part.value_lengths().fill_null(0).to_numpy()
                decoded = binary_array(*decode_ids(content, flat.to_numpy(), lengths))
                parts.append(pa.compute.if_else(part.is_valid(), decoded, None))
                start = stop
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode_batches(ids)
