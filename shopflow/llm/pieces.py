"""SentencePiece encoding and decoding on the multithreaded ``tokenizers`` backend.

The model file is a protobuf message: pieces with scores, and the settings of its
normaliser. From these the same tokenizer is rebuilt: normaliser, metaspace marker,
unigram scores or BPE merges, and byte fallback. Its parity with the original is
verified on every text: texts are cut where no piece can reach across, and each
distinct segment is encoded both ways. Where they differ, the original's ids count.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from shopflow.llm.rows import with_computed
from shopflow.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
#: Segments that a task remembers, and how much text and how many ids it handles at once.
KNOWN_SEGMENTS, SLICE_TEXT, SLICE_IDS = 300_000, 1 << 21, 1 << 18
MARKER = "▁"
_SEGMENT = f"{MARKER}*[^{MARKER}]+|{MARKER}+"
_UNIGRAM, _BPE = 1, 2
_UNUSED, _BYTE = 5, 6


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and raw values of the fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All pairs of pieces that make a piece, best piece first."""
    pairs = [(-score, piece[:i], piece[i:]) for piece, score in scores.items() for i in range(1, len(piece))
             if piece[:i] in scores and piece[i:] in scores]
    return [(a, b) for _, a, b in sorted(pairs, key=lambda p: p[0])]


def rebuild(model: bytes) -> tuple[Tokenizer, bool, bool]:
    """The tokenizer of a SentencePiece model, whether texts may be cut before
    markers, and whether its normaliser only puts and writes markers."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in message_fields(model):
        if number == 1:
            piece = dict(message_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
        elif number == 2:
            trainer = dict(message_fields(value))
        elif number == 3:
            normaliser = dict(message_fields(value))
    kind, unknown, fallback = trainer.get(3, _UNIGRAM), trainer.get(40, 0), bool(trainer.get(35, 0))
    cut = not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in pieces)
    if kind == _UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in pieces], unknown, fallback))
    elif kind == _BPE:
        usable = {p: s for p, s, t in pieces if t == 1}
        tokenizer = Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(usable),
                                         unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(normaliser[2])] if normaliser.get(2) else []
    if normaliser.get(4, 1):
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if normaliser.get(3, 1):
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if cut:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(_SEGMENT), "isolated")
    plain = not normaliser.get(2) and not normaliser.get(4, 1) and bool(normaliser.get(3, 1))
    after = [decoders.Strip(" ", 1, 0)] if normaliser.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *after])
    return tokenizer, cut, plain


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` one after the other, and where each starts and the last ends."""
    bounds = np.append(0, np.cumsum(sizes))
    return values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


class Codec:
    """A rebuilt tokenizer beside the original, and the segments met so far."""

    def __init__(self, model: bytes):
        self.tokenizer, cut, self.plain = rebuild(model)
        self.bare = Tokenizer(self.tokenizer.model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.segment = re.compile(_SEGMENT if cut else r"(?s).+")
        #: The marker that the original puts before a text by itself, if it does.
        self.added = MARKER if self.tokenizer.normalizer.normalize_str("x")[0] == MARKER else ""
        # What the rebuilt decoder makes of each piece, to decode whole columns at once.
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        texts = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(MARKER, " ").encode() for p in pieces]
        self.bytes, self.ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        self.ids, self.bounds, self.uses, self.wrong = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64), set()
        self.remember([])

    def remember(self, segments: list[str]) -> None:
        self.place: defaultdict[str, int] = defaultdict(None, zip(segments, range(len(segments))))
        self.place.default_factory = self.place.__len__

    def forget(self) -> None:
        """Keep only segments that came more than once, or none if those are too many."""
        keep = np.flatnonzero(self.uses > 1)
        keep = keep[:0] if len(keep) > KNOWN_SEGMENTS // 2 else keep
        self.ids, self.bounds = _gathered(self.ids, self.bounds[keep], np.diff(self.bounds)[keep])
        self.uses, kept = self.uses[keep], np.isin(np.arange(len(self.place)), keep)
        self.remember(list(compress(self.place, kept.tolist())))
        self.wrong.intersection_update(self.place)

    def learn(self, segments: list[str]) -> None:
        """Encode new segments, a bounded number at a time. The original confirms the ids,
        and gives those of segments on which the two differ."""
        ids, sizes = [self.ids], [np.zeros(0, np.int64)]
        for start in range(0, len(segments), 10_000):
            new = segments[start:start + 10_000]
            theirs = self.original.encode([s.removeprefix(self.added).replace(MARKER, " ") for s in new], num_threads=1)
            if self.added in new:  # the original puts none before nothing
                theirs[new.index(self.added)] = [self.original.piece_to_id(self.added)]
            ours = [found.ids for found in self.bare.encode_batch_fast(new, add_special_tokens=False)]
            for i, (own, other) in enumerate(zip(ours, theirs)):
                if own != other:
                    self.wrong.add(new[i])
                    ours[i] = other
            ids.append(np.fromiter(chain.from_iterable(ours), np.int32))
            sizes.append(np.fromiter(map(len, ours), np.int64))
        self.ids = np.concatenate(ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes)))

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Ids of each text, and whether the rebuilt tokenizer agreed on all its segments."""
        if len(self.place) > KNOWN_SEGMENTS:
            self.forget()
        write = (lambda t: t and (" " + t).replace(" ", MARKER)) if self.plain else self.tokenizer.normalizer.normalize_str
        parts, known = [self.segment.findall(write(text)) for text in texts], len(self.place)
        order = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64)
        self.learn(list(islice(self.place, known, None)))
        self.uses = np.pad(self.uses, (0, len(self.place) - known)) + np.bincount(order, minlength=len(self.place))
        ids, bounds = _gathered(self.ids, self.bounds[order], np.diff(self.bounds)[order])
        bounds = bounds[np.cumsum([0, *map(len, parts)])]
        return (pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                [not self.wrong or self.wrong.isdisjoint(part) for part in parts])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that are no UTF-8 show as replacement characters."""
        rows = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
        flat, texts, start = ids.flatten().to_numpy(zero_copy_only=False), [], 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(rows, rows[start] + SLICE_IDS, "right")) - 1)
            own = flat[rows[start]:rows[end]]
            data, bounds = _gathered(self.bytes, self.ends[own], np.diff(self.ends)[own])
            data, at = data.tobytes(), bounds[rows[start:end + 1] - rows[start]].tolist()
            texts += [data[a:b].decode("utf-8", "replace").removeprefix(" " if self.added else "") for a, b in zip(at, at[1:])]
            start = end
        return texts


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` of the whole ``text`` and ``parity``, whether the
    rebuilt tokenizer agreed with the original. A null text has null ids; columns of
    these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column, ids, same = batch.column("text"), [pa.array([], pa.list_(pa.int32()))], []
        for start, end, _, _ in slices(column, SLICE_TEXT):
            found, agree = codec(shared.value).encode(column.slice(start, end - start).fill_null("").to_pylist())
            ids.append(found)
            same += agree
        return [pc.if_else(column.is_valid(), pa.concat_arrays(ids), None), pa.array(same, pa.bool_())]

    return with_computed(docs, {"token_ids": T.ArrayType(T.IntegerType()), "parity": T.BooleanType()}, compute)


def decoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``token_ids``; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column("token_ids")
        return [pc.if_else(ids.is_valid(), pa.array(codec(shared.value).decode(ids), pa.string()), None)]

    return with_computed(docs, {"decoded": T.StringType()}, compute)


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of tokens, the CRC-32 of their ids as 32-bit numbers,
    whether the rebuilt tokenizer agreed with the original, and whether decoding
    returns the text. Encodes and decodes in one pass; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        own, columns = codec(shared.value), ([], [], [], [])
        for start, end, _, _ in slices(batch.column("text"), SLICE_TEXT):
            texts = batch.column("text").slice(start, end - start).fill_null("").to_pylist()
            ids, same = own.encode(texts)
            bounds, flat = ids.offsets.to_pylist(), ids.values.to_numpy(zero_copy_only=False)
            for column, values in zip(columns, (
                    np.diff(bounds).tolist(), [zlib.crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:])], same,
                    [a == b for a, b in zip(texts, own.decode(ids))])):
                column += values
        return [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.bool_()))]

    found = with_computed(docs.select("doc_id", "text"), {
        "n_tokens": T.LongType(), "ids_crc32": T.LongType(), "parity": T.BooleanType(), "round_trip": T.BooleanType()}, compute)
    return found.drop("text")
