"""Encode texts into the pieces of a byte-pair SentencePiece model.

Words are encoded together, not one by one. All their symbols lie in one flat
array; in each round every word's best-ranked pair of neighbours is found by a
segmented minimum and merged, from left to right, and the array is compacted,
until no pair is left to merge. A word that was seen before is looked up.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from callmetrics.llm.storage import read_table

SPACE = "▁"
#: Ids above the vocabulary stand for characters: the sum of this and the code point.
CHARACTERS = 1 << 24
NEVER = np.iinfo(np.int64).max
#: Words remembered by a worker process, and characters of text encoded at once.
KNOWN_WORDS, TEXT_CHARACTERS = 250_000, 1_000_000


class Numbered(dict):
    """Numbers the words looked up in it, in order of first use, across all
    dictionaries that share a list of words."""

    def __init__(self, words: list[str], lead: str):
        super().__init__()
        self.words, self.lead = words, lead

    def __missing__(self, word: str) -> int:
        # A line break before a word takes the place of the space.
        self.words.append(word if word[:1] == "\n" else self.lead + word)
        self[word] = number = len(self.words) - 1
        return number


class PieceEncoder:
    """Encoder for a byte-pair model with an identity normaliser, byte fallback
    and no user-defined pieces; other models are refused."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        plain = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
            or plain.precompiled_charsmap or plain.remove_extra_whitespaces
            or not (plain.add_dummy_prefix and plain.escape_whitespaces and proto.trainer_spec.byte_fallback)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        ):
            raise ValueError("the model needs a kind of encoding that this encoder does not have")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = self.decoder.bos_id(), self.decoder.eos_id()
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = np.array([self.decoder.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        self.character_ids = np.arange(0x110000) + CHARACTERS
        for piece, (i, _) in pieces.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = i
        symbol = lambda s: pieces[s][0] if s in pieces else int(self.character_ids[ord(s)]) if len(s) == 1 else None
        scores = np.zeros(len(proto.pieces))
        # Merging one occurrence can open a pair that ranks as high; the other occurrences then have to wait.
        self.one_by_one = np.zeros(len(proto.pieces), dtype=bool)
        pairs = []
        for piece, (i, score) in pieces.items():
            scores[i] = score
            for cut in range(1, len(piece)):
                for part in (piece[:cut], piece[cut:]):
                    if part in pieces and score >= pieces[part][1]:
                        self.one_by_one[pieces[part][0]] = True
                a, b = symbol(piece[:cut]), symbol(piece[cut:])
                if a is not None and b is not None:
                    pairs.append(((a << 32) | b, i))
        pairs.sort()
        self.pairs, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

        # No piece continues past a word's end, nor a run of spaces past the longest piece of spaces.
        runs = {len(p) for p in pieces if not p.strip(SPACE)}
        longest = max(runs)
        cut_runs = f"{SPACE}{{{longest}}}(?={SPACE})|" if runs == set(range(1, longest + 1)) else ""
        if any("\n" in p for p in pieces):
            raise ValueError("the model has pieces that cross lines")
        self.split = re.compile(f"{cut_runs}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.forget()

    def forget(self) -> None:
        self.words: list[str] = []
        self.after_space, self.as_written = Numbered(self.words, SPACE), Numbered(self.words, "")
        self.ids, self.starts = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words."""
        if not text:
            return np.empty(0, dtype=np.int64)
        if "  " in text or " \n" in text or text[0] in " \n" or SPACE in text:
            words, known = self.split(SPACE + text.replace(" ", SPACE)), self.as_written
        else:  # single spaces only
            words, known = text.replace("\n", " \n").split(" "), self.after_space
        return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words, and each word's number of ids."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.character_ids[points]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            inside = word[1:] == word[:-1]
            starts = np.flatnonzero(np.r_[True, ~inside])
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            piece = np.r_[np.where(inside & (self.pairs[at] == pair), self.merged[at], -1), -1]
            rank = np.where(piece >= 0, self.ranks[piece], NEVER)
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            ended = np.repeat(best == NEVER, lengths)
            done.append((word[ended], symbols[ended]))
            chosen = np.flatnonzero((rank == np.repeat(best, lengths)) & ~ended)
            # Of pairs that overlap, the first, third and so on; of some pieces only the word's first.
            run = np.r_[True, np.diff(chosen) != 1][: len(chosen)]
            run_start = chosen[np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))]
            first = np.r_[True, np.diff(word[chosen]) != 0][: len(chosen)]
            chosen = chosen[((chosen - run_start) % 2 == 0) & (first | ~self.one_by_one[piece[chosen]])]
            symbols[chosen] = piece[chosen]
            keep = ~ended
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        # Characters without a piece become the ids of their bytes.
        points = np.where(symbols >= CHARACTERS, symbols - CHARACTERS, 0)
        size = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        ids, as_bytes = np.repeat(symbols, size), np.repeat(symbols >= CHARACTERS, size)
        unknown = points[symbols >= CHARACTERS].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[as_bytes] = self.byte_ids[np.frombuffer(unknown, dtype=np.uint8)]
        return ids.astype(np.uint32), np.bincount(np.repeat(word, size), minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text between the begin and end ids."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        before = len(self.words)
        split = [self.numbers(t) for t in texts]
        if len(self.words) > before:
            ids, counts = self.merge_words(self.words[before:])
            self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(counts)]
            self.ids = np.r_[self.ids, ids]
        out = []
        for at in split:
            counts = self.starts[at + 1] - self.starts[at]
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            ids = np.empty(total + 2, dtype=np.uint32)
            ids[0], ids[-1] = self.begin, self.end
            ids[1:-1] = self.ids[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(total)]
            out.append(ids)
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.decoder.decode([x.tolist() for x in ids])


@functools.lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, which keeps its words from task to task."""
    return PieceEncoder(model)


def text_chunks(texts: pa.Array, characters: int) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of stretches of about so many characters; null is empty."""
    start, chunk, size = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= characters or i == len(texts) - 1:
            yield start, chunk
            start, chunk, size = i + 1, [], 0


ENCODED = "doc_id long, ids array<int>, decoded string"


def encoded_and_decoded(docs: DataFrame, model: bytes, digests: bool = False) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text and the text ``decoded`` from
    them. With ``digests``: the number of ids and the SHA-256 digests of the ids
    and of the decoded text, for checking a stored encoding.

    A null or empty text has only the begin and end ids. Each row is encoded
    for itself, so repeated rows and ids give repeated results; other columns
    of the input are ignored."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else ENCODED

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for start, texts in text_chunks(batch.column(1), TEXT_CHARACTERS):
                ids = encoder.encode(texts)
                decoded = encoder.decode(ids)
                columns = (
                    [
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
                    ]
                    if digests
                    else [pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                )
                names = [f.split()[0] for f in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of the
    text decoded from them."""
    return encoded_and_decoded(read_table(spark, source_dir, "documents"), read_model(), digests=True)
