"""Exact SentencePiece encoding (merge type) by backtracking, and decoding.

Merging starts from characters and joins the best-scored pair again and again. The same segmentation
is found left to right: take the longest piece that starts here, and accept it if merging it with the
piece before gives back just these two. If no piece fits, the position is marked as failed, and the
piece before is taken back and tried shorter. A position fails at most once, as each prefix of a text has one
valid segmentation.

Pieces hold blanks only at their front, and many characters never share a piece: letters and full stops, say, or a line
break and anything. No merge crosses from one to the other, so text is encoded in chunks of blanks and a run of characters
that may share pieces, and frequent chunks are remembered. A vocabulary with other pieces is encoded in one chunk per text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from shopmetrics.llm.common import read_table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
ENTRY_BYTES = 200  # of a remembered result besides its characters


class Remembered(dict):
    """Results of a function within a bound of memory. Once half of ``most_bytes`` is taken, entries move to an older half,
    from which they come back when asked for again; what stays there until the next move is forgotten."""

    def __init__(self, function: Callable, most_bytes: int):
        self.function, self.half, self.taken, self.older = function, most_bytes // 2, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if self.taken > self.half:
            self.older, self.taken = dict(self), 0
            self.clear()
        self.taken += ENTRY_BYTES + len(key) + (len(value) if isinstance(value, bytes) else 0)
        self[key] = value
        return value


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Splits text into blanks and what follows them: a run of characters that pieces connect, directly or through other
    characters, or one character that stands alone in every piece."""
    group = {}
    for piece in pieces:
        for c in piece if len(piece) > 1 else "":
            known, joined = group.setdefault(piece[0], {piece[0]}), group.setdefault(c, {c})
            if known is not joined:
                small, large = sorted((known, joined), key=len)
                large |= small
                group.update(dict.fromkeys(small, large))
    runs = {id(members): members for members in group.values()}.values()
    classes = [f"[{re.escape(''.join(sorted(members)))}]+" for members in sorted(runs, key=len, reverse=True)]
    return re.compile(f"{BLANK}*(?:{'|'.join([*classes, f'[^{BLANK}]'])})|{BLANK}+", re.DOTALL)


class PieceCodec:
    """Encoder and decoder for the vocabulary of a serialised model. Expects a model of merge type with byte
    fallback, blanks escaped and one blank put before the text, and no other normalisation."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.scores, self.written, self.spelled = {}, {}, {}
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(vocabulary.vocab_size()):
            piece, number = vocabulary.id_to_piece(i), b"%d" % i
            if vocabulary.is_control(i):
                self.spelled[number] = b""
            elif vocabulary.is_unknown(i):
                self.spelled[number] = " ⁇ ".encode()
            elif vocabulary.is_byte(i):
                self.spelled[number] = bytes([self.byte_ids.index(i)])
            else:
                self.spelled[number] = piece.replace(BLANK, " ").encode()
                self.written[piece], self.scores[piece] = number, vocabulary.get_score(i)
        self.most_characters = max(map(len, self.written))
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.written), None)
                        for piece in self.written}
        by_chunk = all(BLANK not in piece.lstrip(BLANK) for piece in self.written)
        self.chunks = chunk_pattern([piece.lstrip(BLANK) for piece in self.written]) if by_chunk else None
        self.stable = Remembered(self.is_stable, 64 << 20)
        self.encoded = Remembered(self.chunk_ids, 48 << 20)
        self.decoded = Remembered(lambda ids: b"".join(map(self.spelled.__getitem__, ids.split(b","))), 32 << 20)

    def is_stable(self, pieces: str) -> bool:
        """Whether merging gives back one piece, or two with a zero character between."""
        cut = pieces.find("\0", 1)
        parts = [pieces] if cut < 0 else [pieces[:cut], pieces[cut + 1:]]
        return self.merged("".join(parts)) == parts

    def merged(self, text: str) -> list[str]:
        """Segmentation by merging, for the few characters of one or two pieces."""
        parts, score = list(text), self.scores.get
        never = float("-inf")
        gains = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > never:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def longest(self, chunk: str, at: int) -> str:
        """The longest piece that starts here, or a character outside the vocabulary."""
        for end in range(min(len(chunk), at + self.most_characters), at + 1, -1):
            if chunk[at:end] in self.written:
                return chunk[at:end]
        return chunk[at:at + 1]

    def segmented(self, chunk: str) -> list[str]:
        """Segmentation by backtracking. Characters outside the vocabulary stand alone."""
        failed, pieces, at = set(), [], 0
        piece = self.longest(chunk, at)
        while at < len(chunk):
            while piece and (at + len(piece) in failed or not self.stable[f"{pieces[-1]}\0{piece}" if pieces else piece]):
                piece = self.shorter.get(piece)
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = self.longest(chunk, at)
            else:
                failed.add(at)
                last = pieces.pop()
                at -= len(last)
                piece = self.shorter.get(last)
        return pieces

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids as decimal numbers joined by commas. Characters outside the vocabulary give one id per byte."""
        return b",".join([self.written.get(piece) or b",".join([b"%d" % self.byte_ids[b] for b in piece.encode()])
                          for piece in self.segmented(chunk)])

    def encode(self, text: str) -> list[bytes]:
        """Ids of a text as decimal numbers joined by commas, one string per chunk."""
        if not text:
            return []
        text = BLANK + text.replace(" ", BLANK)
        chunks = self.chunks.findall(text) if self.chunks else [text]
        return list(map(self.encoded.__getitem__, chunks))

    def decode(self, ids: list[bytes]) -> str:
        """Text of ids in the form that encode returns. The blank put before the text goes again."""
        return b"".join(map(self.decoded.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def shared_model(spark: SparkSession, model_path: str) -> Broadcast:
    """The model file, half a megabyte for 32,000 pieces, read once and sent along."""
    with open(model_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every document row: doc_id, ids array<int>, without begin or end marks.

    Null and empty texts have no ids. Other columns are left out; repeated rows are encoded each; an empty table gives no rows."""
    model = shared_model(docs.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        ids = [np.fromstring(b",".join(codec.encode(text.as_py() or "")), np.int32, sep=",") for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return docs.select("doc_id", encode(F.col("text")).alias("ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids as decimal numbers joined by commas, and the text that they decode to. Otherwise as encode_documents."""
    model = shared_model(docs.sparkSession, model_path)

    @arrow_udf("ids string, text string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        ids, decoded = [], []
        for text in texts:
            encoded = codec.encode(text.as_py() or "")
            ids.append(b",".join(encoded))
            decoded.append(codec.decode(encoded))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()).cast(pa.string()), pa.array(decoded, pa.string())], ["ids", "text"])

    return docs.select("doc_id", there_and_back(F.col("text")).alias("encoded")).select("doc_id", "encoded.*")


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and digests of ids and decoded text, for comparing tokenisations of a corpus."""
    ids = F.col("ids")
    commas = F.length(ids) - F.length(F.translate(ids, ",", ""))
    return round_trip(docs, model_path).select(
        "doc_id", F.when(ids == "", 0).otherwise(commas + 1).cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document. The folder of the model file is $TOKENIZER_DIR."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
