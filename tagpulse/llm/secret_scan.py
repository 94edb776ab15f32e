"""Secrets in texts: fixed patterns, and a linear-chain conditional random field beyond them.

The field tags every token of a text as begin, inside or outside of a secret, by its shape, its neighbours and what kind of file the text resembles. It's
trained on a sample in which the patterns' finds are the labels, so it carries what
surrounds known secrets over to secrets that no pattern describes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.spans import CELLS, Covered, FeatureTable, find_spans, softmax, training_texts
from tagpulse.llm.text import mix, text_blocks

KINDS = ("assign", "access", "hex", "secret")
#: Documents whose patterns the field learns from, at most.
TRAINING_ROWS = 4_000
#: Text whose features are made at once for training.
BLOCK_CHARACTERS = 1 << 18
#: The first letter stands apart so that the search can skip to it.
ASSIGN = re.compile(
    r"""[pPsStTaA](?:(?<=[pP])(?i:assword|asswd)|(?<=[sS])(?i:ecret)|(?<=[tT])(?i:oken)|(?<=[aA])(?i:pi_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Longer texts are cut into chains of this many tokens to learn from.
CHAIN = 80
#: Chains without anything that looks like a key that one step of learning takes at least.
PLAIN_CHAINS = 1_000
#: Long tokens that hold a digit and a letter look like keys.
KEY_LENGTH = 12
BEGIN, INSIDE, OUTSIDE = range(3)
LOWER, UPPER, DIGIT, FOREIGN, MARK = 1, 2, 4, 256, 512


def _character_kinds() -> np.ndarray:
    """What each character adds to its token's shape; 0 for white space. The last entry stands for all further ones."""
    kinds = np.full(0x3002, FOREIGN, np.int32)
    kinds[:128] = MARK + (np.arange(128) << 10)
    for characters, kind in (("az", LOWER), ("AZ", UPPER), ("09", DIGIT), *((c + c, 8 << i) for i, c in enumerate("+/_=-"))):
        kinds[ord(characters[0]) : ord(characters[1]) + 1] = kind
    kinds[[code for code in range(0x3001) if chr(code).isspace()]] = 0
    return kinds


_KINDS = _character_kinds()


def pattern_spans(text: str) -> list[tuple[str, int, int, bool]]:
    found = [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), True) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span(), True) for m in HEX.finditer(text)]


class Tokens:
    """All tokens of some texts: runs of key characters, and single other ones.

    ``starts`` and ``ends`` count code points from the start of the first text, as ``offsets``
    does for each text; ``first`` holds the number of each text's first token, with the total at the end.
    """

    def __init__(self, texts: list[str]):
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
        inside = (kinds > 0) & (kinds < FOREIGN)
        before = np.append(False, inside[:-1])
        opens = (kinds > 0) & ~(inside & before)
        self.starts = np.flatnonzero(opens)
        after = np.append(inside[1:], False)
        self.ends = np.flatnonzero((kinds > 0) & ~(inside & after)) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        if not len(self.starts):
            self.shapes = self.words = np.zeros(0, np.uint64)
            self.key_like = np.zeros(0, bool)
            return
        held = np.bitwise_or.reduceat(kinds, self.starts)
        lengths = self.ends - self.starts
        self.key_like = (lengths >= KEY_LENGTH) & (held & DIGIT > 0) & (held & (LOWER | UPPER) > 0) & (held < FOREIGN)
        self.shapes = held.astype(np.uint64) * np.uint64(8) + np.minimum(np.frexp(lengths)[1], 7).astype(np.uint64)
        place = np.arange(len(codes)) - self.starts[np.cumsum(opens) - 1]
        lowered = codes + np.where(kinds == UPPER, 32, 0).astype(np.uint32)
        letters = np.where(kinds > 0, mix(lowered.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), np.uint64(0))
        self.words = np.add.reduceat(letters, self.starts)

    def features(self, texts: list[str]) -> np.ndarray:
        """Feature cells of every token; those of neighbours stay within a text."""
        of_text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        kind = np.array([("prose", "settings", "code").index(file_kind(text)) + 1 for text in texts], np.uint64)[of_text]

        def at(values: np.ndarray, by: int) -> np.ndarray:
            moved, same = np.roll(values, -by), np.roll(of_text, -by) == of_text
            same[len(same) - by if by > 0 else 0 : len(same) if by > 0 else -by] = False
            return np.where(same, moved, np.uint64(0))

        none, last = np.zeros(len(of_text), np.uint64), at(self.words, -1)
        pairs = [(none, none), (self.shapes, none), (last, none), (last, at(self.words, -2)), (at(self.shapes, 1), none), (self.shapes, kind), (self.shapes, at(self.shapes, -1))]
        cells = [mix(mix(a + np.uint64(i)) + b) % np.uint64(CELLS) for i, (a, b) in enumerate(pairs, 1)]
        return np.stack(cells, 1).astype(np.int16)


def file_kind(text: str) -> str:
    """Whether a text looks like settings, code or prose, by its first and last characters' marks."""
    marks = text.count("=") + text.count("{") + text.count(";")
    return "code" if marks * 50 > len(text) else "settings" if marks * 400 > len(text) else "prose"


class SecretTagger:
    """A linear-chain field over begin, inside and outside."""

    def __init__(self):
        self.table, self.moves = FeatureTable(3), np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -30.0  # nothing is inside before it begins

    def fit(self, features: np.ndarray, labels: np.ndarray, marked: np.ndarray, steps: int = 60) -> None:
        """Gradient steps on the likelihood of labelled chains (forward-backward), whose unused ends are labelled -1.

        Each step takes all ``marked`` chains and a part of the others; all parts have their turn.
        """
        if not len(labels):
            self.table.scores[:, OUTSIDE] = 1.0
            return
        pace = np.full((3, 3), 1e-6)
        others = np.flatnonzero(~marked)
        parts = min(steps, max(1, len(others) // PLAIN_CHAINS))
        for step in range(steps):
            taken = np.append(np.flatnonzero(marked), others[step % parts :: parts])
            self._step(features[taken], labels[taken], pace)

    def _step(self, features: np.ndarray, labels: np.ndarray, pace: np.ndarray) -> None:
        there, longest = labels >= 0, labels.shape[1]
        truth = np.eye(3)[labels] * there[..., None]
        scores = self.table.scores[features].sum(axis=2) * there[..., None]
        ahead, back = [scores[:, 0]], [np.zeros((len(labels), 3))]
        for t in range(1, longest):
            on = np.logaddexp.reduce(ahead[-1][:, :, None] + self.moves, axis=1) + scores[:, t]
            ahead.append(np.where(there[:, t, None], on, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            on = np.logaddexp.reduce(self.moves + (scores[:, t] + back[-1])[:, None, :], axis=2)
            back.append(np.where(there[:, t, None], on, back[-1]))
        back.reverse()
        error = softmax(np.stack(ahead, 1) + np.stack(back, 1)) - truth
        slope = 0.1 * np.where(self.moves > -30, self.moves, 0)
        for t in range(1, longest):
            pair = ahead[t - 1][:, :, None] + self.moves + (scores[:, t] + back[t])[:, None, :]
            pair = softmax(pair.reshape(-1, 9)).reshape(-1, 3, 3) - truth[:, t - 1, :, None] * truth[:, t, None, :]
            slope += pair[there[:, t]].sum(axis=0)
        self.table.step(features[there], error[there])
        pace += slope**2
        change = 0.3 * slope / np.sqrt(pace)
        change[OUTSIDE, INSIDE] = 0
        self.moves -= change

    def tag(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest tag of every token (Viterbi), chains side by side; ``first`` tells where each begins, and the end."""
        order = np.argsort(-np.diff(first), kind="stable")[: np.count_nonzero(np.diff(first))]
        lengths, begins = np.diff(first)[order], first[:-1][order]
        tags = np.full(len(features), OUTSIDE, np.int8)
        if not len(lengths):
            return tags
        scores = np.concatenate([self.table.rate(features[at : at + 50_000]) for at in range(0, len(features), 50_000)])
        best, came = scores[begins], []
        best[:, INSIDE] -= 30.0
        for t in range(1, lengths[0]):
            going = int(np.searchsorted(-lengths, -t, "left"))  # chains longer than t
            ways = best[:going, :, None] + self.moves
            came.append(ways.argmax(axis=1).astype(np.int8))
            best[:going] = ways.max(axis=1) + scores[begins[:going] + t]
        state = best.argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            going = int(np.searchsorted(-lengths, -t, "left"))
            tags[begins[:going] + t] = state[:going]
            if t:
                state[:going] = came[t - 1][np.arange(going), state[:going]]
        return tags


def labelled_chains(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and labels of all tokens in chains, the labels being the values that the
    patterns found, and whether a chain holds such a value or what looks like a key."""
    tokens = Tokens(texts)
    labels = np.full(len(tokens.starts), OUTSIDE, np.int8)
    for text, offset in zip(texts, tokens.offsets):
        values = [m.span(1) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] + [s[1:3] for s in pattern_spans(text) if s[0] != "assign"]
        for start, end in sorted(values):
            at, to = np.searchsorted(tokens.ends, offset + start, "right"), np.searchsorted(tokens.starts, offset + end)
            labels[at + 1 : to] = INSIDE
            if labels[at] == OUTSIDE:
                labels[at] = BEGIN
    begins = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(tokens.first[:-1], tokens.first[1:])] or [np.zeros(0, int)]).astype(int)
    ends = np.minimum(begins + CHAIN, tokens.first[np.searchsorted(tokens.first, begins, "right")])
    place = begins[:, None] + np.arange(CHAIN)
    there = place < ends[:, None]
    place = np.where(there, place, 0)
    marked = ((labels != OUTSIDE) | tokens.key_like)[place] & there if len(place) else there
    return tokens.features(texts)[place], np.where(there, labels[place], -1) if len(place) else there.astype(np.int8), marked.any(axis=1)


def chains_in_blocks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``labelled_chains`` made for ``BLOCK_CHARACTERS`` of text (or one text) at a time, since
    the steps to a feature take many times the memory of the text and of the features."""
    ends = np.cumsum([len(text) for text in texts])
    blocks, start = [], 0
    while start < len(texts) or not blocks:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_CHARACTERS, "right")))
        blocks.append(labelled_chains(texts[start:stop]))
        start = stop
    features, labels, marked = zip(*blocks)
    return np.concatenate(features), np.concatenate(labels), np.concatenate(marked)


def train_tagger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS) -> SecretTagger:
    """Fit the tagger on the patterns' finds in at most ``rows`` documents."""
    tagger = SecretTagger()
    tagger.fit(*chains_in_blocks(training_texts(documents, id_column, text_column, rows)))
    return tagger


def scan_texts(texts: list[str], tagger: SecretTagger) -> list[list[tuple[str, int, int, bool]]]:
    """The patterns' spans of each text, and those that the tagger adds where no pattern matched."""
    out, tokens = [pattern_spans(text) for text in texts], Tokens(texts)
    tags = tagger.tag(tokens.features(texts), tokens.first)
    begins = np.flatnonzero(tags == BEGIN)
    outside = np.append(np.flatnonzero(tags != INSIDE), len(tags))
    lasts = outside[np.searchsorted(outside, begins, "right")] - 1  # tokens inside follow their beginning
    known: dict[int, Covered] = {}
    for i, a, b in zip((np.searchsorted(tokens.first, begins, "right") - 1).tolist(), begins, lasts):
        b = min(b, tokens.first[i + 1] - 1)
        start, end = int(tokens.starts[a] - tokens.offsets[i]), int(tokens.ends[b] - tokens.offsets[i])
        if i not in known:
            known[i] = Covered(s[1:3] for s in out[i])
        if not known[i](start, end):
            out[i].append(("secret", start, end, False))
    return out


def scan_secrets(documents: DataFrame, tagger: SecretTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``spans`` (kind, start, end, base) of secrets per row of ``documents``, with its id.

    Positions are in code points, ends exclusive. ``base`` marks the patterns' finds. Null
    texts count as empty and have no spans; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    return find_spans(documents, id_column, text_column, lambda texts: scan_texts(texts, shared.value), KINDS)


def redact(documents: DataFrame, tagger: SecretTagger, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret replaced by ``mark``; other columns and null texts stay."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    at = documents.columns.index(text_column)

    def run(batches):
        for batch, column in text_blocks(batches, text_column):
            texts = column.to_pylist()
            for i, spans in enumerate(scan_texts(texts, shared.value)):
                parts, done = [], 0
                for _, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                    if start >= done:
                        parts += [texts[i][done:start], mark]
                    done = max(done, end)
                if parts:
                    texts[i] = "".join(parts) + texts[i][done:]
            missing = batch.column(at).is_null().to_pylist()
            yield batch.set_column(at, batch.schema.field(at), pa.array([None if gone else t for t, gone in zip(texts, missing)], batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
