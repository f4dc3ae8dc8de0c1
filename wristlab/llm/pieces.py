"""Sampled SentencePiece segmentations that decode to the exact text.

The pieces of a word form a lattice.  A forward pass sums the weights of all
ways to each position; pieces are then drawn from the end of the word
backwards, in proportion.  Draws depend on the row's key alone, so a text gets
the same pieces wherever and whenever it is encoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wristlab.llm.words import ragged, text_blocks

SPACE = 0xFF  # stands for the space before a word; no UTF-8 text has this byte
RESCALE = 16  # bytes after which the sums of a long stretch are scaled back to about one
BLOCK_CHARS = 400_000
BLOCK_PIECES = 200_000
SLOTS = 22


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that any two inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Pieces:
    """The pieces of a SentencePiece model that may be drawn, by their bytes.

    A piece's weight falls with its rank in the model, to the power `alpha`:
    a small `alpha` evens out the choice.  Single bytes keep every text
    encodable and are drawn where nothing else fits.
    """
    ids: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray
    seen: np.ndarray
    longest: int
    texts: np.ndarray
    text_starts: np.ndarray
    text_sizes: np.ndarray

    @classmethod
    def load(cls, model_path: str, alpha: float) -> Pieces:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        texts, rows = [b""] * model.get_piece_size(), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                texts[i] = bytes([int(piece[3:5], 16)])
                rows.setdefault(texts[i], (i, 1e-8))
            elif not (model.is_control(i) or model.is_unknown(i) or "▁" in piece[1:]):
                texts[i] = b"\xff" * piece.startswith("▁") + piece.lstrip("▁").encode()
                rows[texts[i]] = i, (1 / (10 * (10 - model.get_score(i)))) ** alpha
        hashes = np.array([cls.hash_of(t) for t in rows], np.uint64)
        order, seen = np.argsort(hashes), np.zeros(1 << SLOTS, bool)
        seen[hashes >> np.uint64(64 - SLOTS)] = True
        sizes = np.array([len(t) for t in texts])
        return cls(np.array([i for i, _ in rows.values()])[order], np.array([w for _, w in rows.values()])[order],
                   hashes[order], seen, max(map(len, rows)), np.frombuffer(b"".join(texts), np.uint8),
                   np.cumsum(sizes) - sizes, sizes)

    @staticmethod
    def hash_of(text: bytes) -> int:
        h = 0
        for b in text:
            h = ((h + b + 1) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        return h

    def lattice(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces that may end at each byte and how likely they are.

        `offsets` are the bytes' places within their word.  Returns (begins,
        pieces, sizes, ways).  Words fall into stretches at the places that no
        piece crosses, so each can be drawn alone; `begins` are their first
        bytes.  The other three have an entry for each piece found, by its
        last byte i and size.  `ways` is i plus the share of all ways to
        byte i that end in a piece up to so long, so it grows over all entries.
        """
        n, found = len(flat), []
        firsts, hashes = np.arange(n), np.zeros(n, np.uint64)
        for k in range(self.longest):  # hashes of the k + 1 bytes from each place on, as long as they stay in its word
            inside = firsts < n - k
            inside[inside] = offsets[firsts[inside] + k] >= k
            firsts = firsts[inside]
            hashes = (hashes[inside] + flat[firsts + k].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - SLOTS)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[at]
            found.append((firsts[at[hit]] + k, place[hit].astype(np.int32), np.full(hit.sum(), k + 1, np.int32)))
        ends, pieces, sizes = map(np.concatenate, zip(*found))
        order = np.argsort(ends, kind="stable")
        ends, pieces, sizes = ends[order], pieces[order], sizes[order]
        crossed = np.cumsum(np.bincount(ends - sizes + 2, minlength=n + 1) - np.bincount(ends + 1, minlength=n + 1))
        begins = np.flatnonzero(crossed[:n] == 0)
        lengths = np.diff(np.append(begins, n))
        # the sums of all ways to each byte, after one entry for the start of the stretch
        stretch = np.repeat(np.arange(len(begins)), lengths)
        starts, total, shares = begins + np.arange(len(begins)), np.zeros(n + len(begins)), np.empty(len(ends))
        total[starts] = 1
        to, depth = ends + stretch[ends] + 1, ends - begins[stretch[ends]]
        weights, order, live = self.weights[pieces], np.argsort(depth, kind="stable"), np.arange(len(begins))
        for i, at in enumerate(np.split(order, np.cumsum(np.bincount(depth))[:-1])):
            shares[at] = total[to[at] - sizes[at]] * weights[at]
            np.add.at(total, to[at], shares[at])
            if i % RESCALE == RESCALE - 1:
                live = live[lengths[live] > i + 1]
                last = starts[live] + i + 1
                total[last[:, None] - np.arange(min(self.longest, i + 2))] /= total[last][:, None]
        first = np.searchsorted(ends, np.arange(n))
        counts = np.diff(np.append(first, len(ends)))
        shares /= np.repeat(np.add.reduceat(shares, first), counts)
        ways = np.cumsum(shares)
        ways = np.minimum(ways - np.repeat(ways[first] - shares[first], counts), 1) + ends
        ways[first + counts - 1] = np.arange(1, n + 1)
        return begins, pieces, sizes, ways

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, one after the other, and their number for each text."""
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded, empty = split.flatten().dictionary_encode(), pc.equal(pc.fill_null(texts, ""), "").to_numpy(zero_copy_only=False)
        words, numbers = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        numbers, owner, sizes = numbers[~empty[owner]], owner[~empty[owner]], np.where(empty, 0, sizes)
        # the bytes of all distinct words, each after its space
        flat = np.frombuffer(b"\xff" + b"\xff".join(words.cast(pa.large_binary()).to_pylist()), np.uint8)
        spaces = np.flatnonzero(flat == SPACE)[:len(words)]
        if not len(spaces):
            return np.empty(0, np.int32), sizes
        begins, pieces, lengths, ways = self.lattice(flat, np.arange(len(flat)) - np.repeat(
            spaces, np.diff(np.append(spaces, len(flat)))))
        part_ends = np.append(begins[1:], len(flat)) - 1
        first_parts = np.searchsorted(begins, spaces)
        parts = np.diff(np.append(first_parts, len(begins)))
        # one draw per stretch, place in the text and piece
        which = ragged(first_parts[numbers], parts[numbers])
        owner = np.repeat(owner, parts[numbers])
        per_text = np.bincount(owner, minlength=len(sizes))
        place = np.arange(len(which)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        seeds = _mix(keys[owner] + _mix(place.astype(np.uint64)))
        at, left, active, steps = part_ends[which], (part_ends - begins + 1)[which], np.arange(len(which)), []
        while len(active):
            seeds = _mix(seeds + np.uint64(0x9E3779B97F4A7C15))
            entry = np.searchsorted(ways, at + (seeds >> np.uint64(34)) / float(1 << 30), "right")
            size = lengths[entry]
            steps.append((active, self.ids[pieces[entry]]))
            more = left > size
            at, left, active, seeds = (at - size)[more], (left - size)[more], active[more], seeds[more]
        counts = np.zeros(len(which), np.int64)
        for drawn_by, _ in steps:
            counts[drawn_by] += 1
        ends, ids = np.cumsum(counts), np.empty(counts.sum(), np.int32)
        for step, (drawn_by, piece) in enumerate(steps):
            ids[ends[drawn_by] - 1 - step] = piece
        return ids, np.bincount(owner, counts, len(sizes)).astype(np.int64)

    def encode_all(self, texts: pa.Array, keys: np.ndarray) -> pa.Array:
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for a, b in text_blocks(texts, BLOCK_CHARS):
            found = self.encode(texts[a:b], keys[a:b])
            ids.append(found[0])
            sizes.append(found[1])
        ends = np.append(0, np.cumsum(np.concatenate(sizes)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)), mask=texts.is_null())

    def decode_all(self, ids: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(ends, np.arange(BLOCK_PIECES, ends[-1] if len(ends) else 0, BLOCK_PIECES), "right")
        cuts = np.unique([0, *cuts, len(ids)])
        return pa.chunked_array([self.decode(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string()).combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        flat = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = ids.flatten().to_numpy(zero_copy_only=False)
        sizes = self.text_sizes[pieces]
        text = self.texts[ragged(self.text_starts[pieces], sizes)]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(flat))]
        keep = np.ones(len(text), bool)
        keep[ends[:-1][np.diff(ends) > 0]] = False  # the space before the first word
        text = np.where(text == SPACE, np.uint8(32), text)[keep]
        ends = ends - np.append(0, np.cumsum(np.diff(ends) > 0))
        return pa.Array.from_buffers(pa.large_string(), len(ids), [
            pc.is_valid(ids).buffers()[1] if ids.null_count else None, pa.py_buffer(ends.astype(np.int64).tobytes()),
            pa.py_buffer(text.tobytes())]).cast(pa.string())


@lru_cache(maxsize=2)
def _pieces(model_path: str, alpha: float) -> Pieces:
    return Pieces.load(model_path, alpha)


def encode_pieces(model_path: str, text: str = "text", key: str = "doc_id", alpha: float = 0.5) -> Column:
    """Piece ids of a text column, drawn by the key column; null for a null text, none for an empty one.

    Rows with the same text and key get the same pieces; rows without a key
    share one.  A word is a run without spaces: no piece spans two of them.
    """
    encode = F.arrow_udf(lambda t, k: _pieces(model_path, alpha).encode_all(
        t, k.to_numpy(zero_copy_only=False).astype(np.uint64)), "array<int>")
    # so marked, Spark doesn't encode once more for every use of the column
    return encode.asNondeterministic()(F.col(text), F.xxhash64(key))


def decode_pieces(model_path: str, ids: str = "pieces") -> Column:
    """The exact text that the ids were drawn for; null for null."""
    return F.arrow_udf(lambda x: _pieces(model_path, 0.5).decode_all(x), "string")(F.col(ids))


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add column pieces; one of that name is replaced."""
    return docs.withColumn("pieces", encode_pieces(model_path))
