"""Byte-level BPE encoding and decoding of texts.

A vocabulary file lists tokens (base64 of their bytes) with their ranks.  Texts are cut by a
split pattern, and in each piece the pair of neighbours that makes the lowest-ranked token is
merged first.  The ``tokenizers`` library does this over Arrow batches; it works on
characters, so each byte is written as one character of a fixed table.  Decoding reverses the
table.  A character that is split over several tokens is whole again once their bytes are joined.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demandlab.session import ship_code_by_value

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text encoded at once, characters handed to the tokenizer at once, and token ids decoded at once.
# They bound a worker's memory whatever the batch holds.
BYTES_AT_ONCE = 8 << 20
CHARS_AT_ONCE = 100_000
IDS_AT_ONCE = 1 << 20


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is one, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge completes ``token``: merge lower-ranked pairs until two are left."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda j: ranks.get(parts[j] + parts[j + 1], len(ranks)))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_json(ranks: dict[bytes, int], split: str = SPLIT) -> str:
    """Definition of a ``tokenizers`` tokenizer that encodes by ``ranks``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()

    def written(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merged = sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__)
    model = models.BPE(
        vocab={written(t): r for t, r in ranks.items()},
        merges=[tuple(map(written, _last_merge(t, ranks))) for t in merged],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(split), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _token_bytes(definition: str) -> list[bytes]:
    """Bytes of each token id."""
    value = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocab.values(), default=-1) + 1)
    for token, i in vocab.items():
        table[i] = bytes(value[c] for c in token)
    return table


def _parts(rows: pa.Array, sizes: pa.Array, most: int) -> Iterator[pa.Array]:
    """``rows`` in parts of about ``most`` by their ``sizes`` (null: 0); a larger row may be a part of its own."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]):
        yield rows.slice(start, end - start)


def _in_slices(texts: list[str]):
    """``texts`` in runs of at most ``CHARS_AT_ONCE`` characters (a longer text is a run of its own)."""
    cuts, held = [0], 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHARS_AT_ONCE:
            cuts.append(i)
            held = 0
        held += len(text)
    for start, end in pairwise([*cuts, len(texts)]):
        yield texts[start:end]


# A space before any byte but these starts a piece of its own: white space, and the first bytes of
# characters among which Unicode has more white space.
_NO_CUT = np.isin(np.arange(256), [*b"\t\n\v\f\r\x1c\x1d\x1e\x1f ", 0xC2, 0xE1, 0xE2, 0xE3])


def _stretches(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Texts cut where a piece always starts, and the place of each text's first stretch, with the end."""
    _, ends, data = texts.buffers()
    rows = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if rows[-1] > rows[0]:
        data = data.slice(int(rows[0]))
    rows = rows - rows[0]
    values = np.frombuffer(data, np.uint8)[: rows[-1]] if rows[-1] else np.empty(0, np.uint8)
    cut = np.zeros(len(values) + 1, bool)
    cut[: max(len(values) - 1, 0)] = (values[:-1] == 0x20) & ~_NO_CUT[values[1:]]
    cut[rows[rows > 0] - 1] = False
    cut[rows] = True
    bounds = np.flatnonzero(cut)
    stretches = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), data)
    return stretches, np.searchsorted(bounds, rows)


def encode_batch(tokenizer, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text."""
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encode_parts(tokenizer, texts)])


def encode_parts(tokenizer, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Token ids of each text, in parts of about ``BYTES_AT_ONCE`` of text, so that few are held at a time."""
    for part in _parts(texts, pc.binary_length(texts), BYTES_AT_ONCE):
        if len(part):
            yield _encode_part(tokenizer, part)


def _encode_part(tokenizer, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text.

    The split pattern always starts a piece at a space that a visible character follows, so texts
    are cut there, each distinct stretch is encoded once, and its ids are put in every place where
    it stands.
    """
    stretches, place = _stretches(texts.fill_null("").cast(pa.large_string()))
    distinct = stretches.dictionary_encode()
    counts, known = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for run in _parts(distinct.dictionary, pc.binary_length(distinct.dictionary), CHARS_AT_ONCE):
        ids = [e.ids for e in tokenizer.encode_batch_fast(run.to_pylist(), add_special_tokens=False)]
        counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        known.append(np.fromiter(chain.from_iterable(ids), np.int32))
    counts, known = np.concatenate(counts), np.concatenate(known)
    first, which = np.cumsum(counts) - counts, distinct.indices.to_numpy(zero_copy_only=False)
    upto = np.concatenate([[0], np.cumsum(counts[which])])
    ids = known[np.repeat(first[which] - upto[:-1], counts[which]) + np.arange(upto[-1])]
    return pa.ListArray.from_arrays(pa.array(upto[place], pa.int32()), pa.array(ids))


def decode_batch(table: pa.LargeBinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    """Bytes of each list of token ids: those of its tokens in ``table``, one after the other."""
    tokens = table.take(lists.flatten())
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    bounds = np.frombuffer(tokens.buffers()[1], np.int64)[ends] if len(tokens) else ends
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)), tokens.buffers()[2]])


class ByteBPE:
    """Encoder and decoder for one vocabulary, as column functions.

    The vocabulary file is read once, on the driver.  Its definition, of a few megabytes whatever
    the corpus, is sent to the workers as a broadcast value.
    """

    def __init__(self, vocabulary: str, split: str = SPLIT):
        ship_code_by_value()
        context = SparkSession.active().sparkContext
        self._definition = context.broadcast(tokenizer_json(read_ranks(vocabulary), split))

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of a whole text; none for null and empty texts."""
        definition = self._definition

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            for texts in batches:
                yield from encode_parts(tokenizer, texts)

        return encode(text)

    def offsets(self, text: Column) -> Column:
        """For each token the positions (code points, from 0) where its characters start and end."""
        definition = self._definition

        @F.arrow_udf("array<struct<start:int,end:int>>")
        def offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            for texts in batches:
                found = [
                    [{"start": start, "end": end} for start, end in encoded.offsets]
                    for run in _in_slices(texts.fill_null("").to_pylist())
                    for encoded in tokenizer.encode_batch(run, add_special_tokens=False)
                ]
                yield pa.array(found, kind)

        return offsets(text)

    def decode(self, ids: Column) -> Column:
        """Bytes that token ids stand for; valid UTF-8 whenever the ids encode a whole text."""
        definition = self._definition

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = pa.array(_token_bytes(definition.value), pa.large_binary())
            for lists in batches:
                for part in _parts(lists, lists.value_lengths(), IDS_AT_ONCE):
                    yield decode_batch(table, part)

        return decode(ids)
