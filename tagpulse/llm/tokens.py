"""Exact token counts under a byte-level BPE vocabulary, merged with numpy.

Texts are cut into pre-tokens. The distinct pre-tokens of a block that the worker
hasn't met yet are held as one ragged array of symbols; in every step each sequence
merges all occurrences of its lowest-ranked pair, all sequences at once, until no
pair can merge. What survives is counted.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagpulse.llm.text import text_blocks

#: How a byte-level vocabulary of this kind cuts text before it merges.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-token counts that a worker remembers; then it starts anew.
REMEMBERED = 400_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter by which such vocabularies write each byte: printable
    Latin-1 bytes stand for themselves, the others for letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairMerges:
    """The merge table of a tokenizer file, and the counting of merged symbols."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab = parsed["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.byte_ids = np.array([vocab[c] for _, c in sorted(byte_letters().items())])
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.counts: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """The number of symbols that each non-empty byte string ends with."""
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        out, number = lengths.copy(), np.arange(len(pieces))
        of = np.repeat(number, lengths)
        ranks = np.full(len(symbols), NO_RANK)  # of the pair that begins at each symbol
        joined = np.flatnonzero(of[:-1] == of[1:])
        ranks[joined] = self._rank(symbols[joined], symbols[joined + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            lengths = np.diff(starts, append=len(of))
            lowest = np.minimum.reduceat(ranks, starts)
            out[of[starts]] = lengths
            going = lowest < NO_RANK
            if not going.all():  # finished sequences leave
                keep = np.repeat(going, lengths)
                symbols, ranks, of = symbols[keep], ranks[keep], of[keep]
                lengths, lowest = lengths[going], lowest[going]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run of overlapping hits (a a a) every second one merges.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            hits = hits[place % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = np.cumsum(keep)[hits] - 1
            symbols, ranks, of = symbols[keep], ranks[keep], of[keep]
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            after = np.minimum(changed + 1, len(of) - 1)
            whole = (of[after] == of[changed]) & (after > changed)
            ranks[changed] = np.where(whole, self._rank(symbols[changed], symbols[after]), NO_RANK)
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside a text count as one token."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        extra = [0] * len(texts)
        cut = []
        for i, text in enumerate(texts):
            parts = [text]
            for special in self.special:
                if special in text:
                    parts = [p for part in parts for p in part.split(special)]
            extra[i] = len(parts) - 1
            cut.append([piece for part in parts for piece in PRE_TOKENS.findall(part)])
        new = list(set().union(*cut).difference(self.counts))
        if new:
            self.counts.update(zip(new, self.merge([p.encode() for p in new]).tolist()))
        look = self.counts.__getitem__
        return [sum(map(look, pieces)) + more for pieces, more in zip(cut, extra)]


@lru_cache(maxsize=2)
def pair_merges(definition: str) -> PairMerges:
    return PairMerges(definition)


def count_tokens(df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, UTF-8 bytes and tokens of the whole text.

    A null text counts as empty: no bytes, no tokens. Null and repeated ids stay as
    they are; other columns are left out. ``tokenizer_file`` is read where this is
    called and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    rows = df.select(id_column, text_column)
    id_type = rows.schema[id_column].dataType.simpleString()

    def run(batches):
        merges = pair_merges(definition.value)
        for batch, texts in text_blocks(batches, text_column):
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
            counts = merges.count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(counts, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, n_bytes BIGINT, n_tokens BIGINT")
