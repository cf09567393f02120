"""Pack tokenised documents into training sequences of fixed length.

Documents are tokenised and only those longer than a sequence are cut.  Pieces are first placed by
best fit, longest first.  A local search then drains the emptiest sequences: it moves a piece to a
fuller sequence, or exchanges one for one, two for one or one for two, whenever that makes the fuller
one fuller still (which raises the sum of squared fills), until sequences are empty and go.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import written

SEQUENCE = 1024
END_OF_TEXT = 2
#: Pieces that one task packs; each such group wastes less than one sequence in the usual case.
GROUP = 50_000
#: The search ends after so many passes in a row that emptied no sequence.
PATIENCE = 40

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a run of this many characters without a change of kind go to the slower encoder.
_LONG_RUN = 2_000


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _any_text_encoder(path: str):
    """The encoder that takes any text and finds special tokens written out in it; loaded only for texts that need it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _fast_encoder(path: str):
    """A fast encoder with the same vocabulary, and the special tokens' texts, which it doesn't know."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    special = tuple(token["content"] for token in content.get("added_tokens") or ())
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if set(token) <= letters.keys()}
    for token in special:
        ranks.pop(token.encode(), None)
    fast = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    return fast, special


def _has_long_run(text: str) -> bool:
    return len(text) >= _LONG_RUN and any(
        text[i:i + _LONG_RUN // 2].isspace() or " " not in text[i:i + _LONG_RUN // 2]
        for i in range(0, len(text) - _LONG_RUN // 2 + 1, _LONG_RUN // 2))


def encode(text: str | None, path: str) -> np.ndarray:
    """Token ids of a text, the end of text included."""
    fast, special = _fast_encoder(path)
    text = text or ""
    slow = _has_long_run(text) or any(token in text for token in special)
    ids = _any_text_encoder(path).encode(text, add_special_tokens=False).ids if slow else fast.encode_ordinary(text)
    return np.array([*ids, END_OF_TEXT], "<u4")


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise every document and cut the long ones; the first piece takes what is left over."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py(), tokenizer)
                ends = range((len(ids) - 1) % sequence + 1, len(ids) + 1, sequence)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Place pieces, longest first, where they leave the least room; gives the pieces of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            left = (fitting & -fitting).bit_length() - 1 + length
            chosen = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, chosen = room, len(bins)
            bins.append([])
        bins[chosen].append(piece)
        by_room[left - length].append(chosen)
        rooms |= 1 << (left - length)
    return bins


def _exchange(giver: list[int], taker: list[int], lengths: list[int], gap: int) -> tuple[list[int], list[int]] | None:
    """The pieces to swap so that the taker gains most, at most its gap; None if it can't gain."""
    given = {lengths[i]: i for i in giver}
    taken = {lengths[i]: i for i in taker}
    best, swap = 0, None
    for a, i in given.items():
        if best < a <= gap:
            best, swap = a, ([i], [])
        for b, j in taken.items():
            if best < a - b <= gap:
                best, swap = a - b, ([i], [j])
    if swap:
        return swap
    for pairs, singles, turned in ((giver, taken, False), (taker, given, True)):
        some = sorted(pairs, key=lambda i: lengths[i])
        # Equal lengths are alike, so two pieces of each length are enough to try.
        some = [i for k, i in enumerate(some) if k < 2 or lengths[some[k - 2]] != lengths[i]]
        for x, i in enumerate(some):
            for j in some[x + 1:]:
                both = lengths[i] + lengths[j]
                for b, k in singles.items():
                    gain = b - both if turned else both - b
                    if best < gain <= gap:
                        best, swap = gain, (([k], [i, j]) if turned else ([i, j], [k]))
    return swap


def drain(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Empty sequences by exchanges between those with room left; gives the sequences that remain."""
    fill = [sum(lengths[i] for i in pieces) for pieces in bins]
    fewest = -(-sum(fill) // room)
    count = len(bins)
    failed: set[int] = set()  # sequences without an exchange since the last one made
    passes = 0
    while count > fewest and passes < PATIENCE:
        unfilled = sorted((b for b in range(len(bins)) if bins[b] and fill[b] < room), key=lambda b: -fill[b])
        giver = next((b for b in reversed(unfilled) if b not in failed), None)
        if giver is None:
            break
        before = len(bins[giver]), fill[giver]
        for taker in unfilled:
            while taker != giver and fill[taker] < room and fill[giver] <= fill[taker] and (
                    swap := _exchange(bins[giver], bins[taker], lengths, room - fill[taker])):
                gone, back = swap
                bins[giver] = [i for i in bins[giver] if i not in gone] + back
                bins[taker] = [i for i in bins[taker] if i not in back] + gone
                gain = sum(lengths[i] for i in gone) - sum(lengths[i] for i in back)
                fill[giver] -= gain
                fill[taker] += gain
            if not bins[giver]:
                break
        if before == (len(bins[giver]), fill[giver]):
            failed.add(giver)
        else:
            failed = {giver}
        passes += 1
        if not bins[giver]:
            count -= 1
            passes = 0
    return [pieces for pieces in bins if pieces]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Per piece: its document, place and length, a checksum of its ids, and its place in a sequence.

    ``tokenizer`` is the file of a byte-level vocabulary, by default ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names.  Null and empty texts are one piece of one id, the end of text.
    Repeated rows and null ids are packed like others; an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(token_pieces(docs, tokenizer, sequence), "pieces")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches, schema)
        lengths = group["length"].to_pylist()
        bins = drain(best_fit(lengths, sequence), lengths, sequence)
        order = np.array([i for pieces in bins for i in pieces], np.int64)
        numbers = np.repeat(np.arange(len(bins)), [len(pieces) for pieces in bins])
        offsets = np.array([at for pieces in bins
                            for at in np.cumsum([0, *(lengths[i] for i in pieces[:-1])])], np.int64)
        group = group.take(order)
        group = group.append_column("sequence_id", pa.array(numbers + (TaskContext.get().partitionId() << 32)))
        yield from group.append_column("offset", pa.array(offsets)).to_batches()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return pieces.repartition(max(1, -(-pieces.count() // GROUP))).mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
