"""Best-fit packing of tokenised documents into fixed-length training sequences.

Tokenising is a map over the documents. Only the thin list of pieces is shuffled;
each packing task fills its own sequences by the sum-of-squares rule: a piece goes
where the squared counts of open sequences per remaining gap become smallest.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tagpulse.llm.text import text_blocks

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Words whose ids a worker remembers; then it starts anew.
REMEMBERED = 400_000
#: Texts with these go to the tokenizer whole: controls that only Python takes for white
#: space, and letters whose lower case depends on their neighbours or on composition. So do
#: texts that composing their letters would change.
_WHOLE = re.compile("[\x1c-\x1f\u0130\u0300-\u036f\u03a3]")
# The letter before is looked at last: most positions already fail at the mark.
_STOPS = re.compile(r"[.,](?=\s|$)(?<=[^\W\d_].)")


class WordIds:
    """Ids of texts under a tokenizer that lower-cases and drops white space, word by word.

    Since no token spans white space, a text's ids are those of its words in turn, and
    the tokenizer has to see each word only once. Unknown plain words go through it
    joined by spaces and are cut apart again at the tokens that end a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        for start in range(0, len(plain), 5000):
            some = plain[start : start + 5000]
            data = self._encode([" ".join(some)])[0]
            ends = np.flatnonzero(self.ends_word[np.frombuffer(data, "<u4")]) + 1
            if len(ends) == len(some):
                cuts = [0, *(4 * ends).tolist()]
                self.words.update(zip(some, (data[a:b] for a, b in zip(cuts, cuts[1:]))))
            else:
                self.words.update(zip(some, self._encode(some)))
        odd = [word for word in words if not word.isalpha()]
        self.words.update(zip(odd, self._encode(odd)))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        cut = [None if _WHOLE.search(text) or not is_normalized("NFC", text) else _STOPS.sub(r" \g<0>", text.lower()).split() for text in texts]
        self._learn(list(set().union(*filter(None, cut)).difference(self.words)))
        look = self.words.__getitem__
        return [self._encode([text])[0] if words is None else b"".join(map(look, words)) for words, text in zip(cut, texts)]


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def document_pieces(df: DataFrame, tokenizer_file: str, id_column: str, text_column: str, limit: int) -> DataFrame:
    """Per piece of at most ``limit`` tokens: id, piece, start, length and a CRC-32 of its ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    rows = df.select(id_column, text_column)
    id_type = rows.schema[id_column].dataType.simpleString()
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches):
        encoder = word_ids(definition.value)
        for batch, texts in text_blocks(batches, text_column):
            row, start, length, crc = [], [], [], []
            for i, ids in enumerate(encoder.ids(texts.to_pylist())):
                ids += separator
                for at in range(0, len(ids), 4 * limit):
                    piece = ids[at : at + 4 * limit]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
            start = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // limit).astype(np.int32)), pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=[id_column, "piece", "start", "length", "ids_crc32"],
            )

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT")


def sum_of_squares_places(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, in the order given.

    Of the gaps that can take a piece, and a new sequence if none can, it takes that
    which leaves the smallest sum of squared counts; the smallest gap on a tie.
    """
    count = np.zeros(limit + 1, np.int64)  # open sequences by remaining gap
    waiting = defaultdict(list)
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gaps = count[size:]
        # Moving one sequence from gap g to g - size changes the sum by 2 (after - before) + 2.
        change = 2 * (count[: len(gaps)] - gaps) + 2
        change[0] -= 1  # a full sequence is closed and no longer counted
        change[gaps == 0] = 4 * limit * len(lengths)
        best = int(change.argmin())
        gap = best + size
        if count[gap]:
            chosen = waiting[gap].pop()
            count[gap] -= 1
        else:
            chosen, gap, opened = opened, limit, opened + 1
        sequence[i], offset[i] = chosen, limit - gap
        if gap > size:
            count[gap - size] += 1
            waiting[gap - size].append(chosen)
    return sequence, offset


def pack_documents(
    df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` tokens.

    Every document ends with a separator token. Only documents longer than ``limit``
    are cut. One row per piece: id, piece, start, length, ids_crc32, sequence_id and
    offset. A null or empty text is its separator alone. Rows that repeat an id are
    packed each on their own. Other columns are left out.

    A packing task holds the thin rows of one shuffle partition, which adaptive
    execution merges up to its target size, so few sequences stay partly filled.
    """
    pieces = document_pieces(df, tokenizer_file, id_column, text_column, limit)

    def pack(batches):
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        # Longest first, in an order that a repeated task finds again.
        table = table.sort_by([("length", "descending"), (id_column, "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = sum_of_squares_places(table["length"].to_numpy(), limit)
        sequence += TaskContext.get().partitionId() << 40
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches(max_chunksize=50_000)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(F.xxhash64(id_column, "start", "ids_crc32")).mapInArrow(pack, schema)
