"""Personal data in texts: fixed patterns, and a skip-chain conditional random field beyond them.

The field's nodes are the tokens that could be part of an address or number. Neighbours are
joined by chain edges; a token that repeats or resembles an earlier one in the document is
joined to it by a skip edge, however far away. Message passing over both makes such tokens
agree, so a number recognised once is found again where it's written without its
prefix, and an address where only its first part is repeated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tagpulse.llm.spans import Covered, FeatureTable, cell, find_spans, softmax, training_texts

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, None)
#: Documents whose patterns the field learns from, at most.
TRAINING_ROWS = 4_000
ROUNDS = 8
#: How much likelier tokens that resemble each other are to agree, before any evidence.
AGREE = 200
#: Probability from which the field's finds are reported.
SURE = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){5,}")
#: Words with a mark or digit inside, such as user names.
HANDLE = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z]++[._%+-]?[A-Za-z]*+[0-9]++[A-Za-z0-9]*+(?!@)")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ outwards, so that long runs of letters cost nothing."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    return out


def pattern_spans(text: str) -> list[tuple[str, int, int, bool]]:
    found = [("email", a, b, True) for a, b in emails(text)]
    found += [("ip", *m.span(), True) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span(), True))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span(), True))
    return found


@dataclass
class Node:
    start: int
    end: int
    key: str  # equal for tokens that repeat or resemble each other
    features: list[int]
    known: int  # the label of the pattern that found it, else that of nothing


def nodes(text: str, spans: list[tuple[str, int, int, bool]]) -> list[Node]:
    """What the field labels in a text, by position: the patterns' finds and tokens like them."""
    taken = sorted((a, b, KINDS.index(kind)) for kind, a, b, _ in spans)
    found, covered = [], Covered((a, b) for a, b, _ in taken)
    for m in (*NUMBER.finditer(text), *HANDLE.finditer(text)):
        if not covered(*m.span()):
            found.append((*m.span(), len(KINDS)))
    out = []
    for start, end, known in sorted(taken + found):
        token = text[start:end]
        digits = "".join(filter(str.isdigit, token))
        name = token.partition("@")[0].lower()
        # Telephone numbers are alike without their country code.
        key = name if re.search("[A-Za-z]", name) else digits if len(digits) > 13 or token.count(".") == 3 else digits[-9:]
        before = text[max(0, start - 30) : start].split()[-1:]
        marks = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", token))))
        facts = ("all", f"b {before[0].lower() if before else ''}", f"n {len(digits)} {name[:1].isalpha()}", f"m {marks}", f"+ {text[start - 1 : start]} {token[:1] == '+'}", f"l {len(digits) > 13 and passes_luhn(digits)}")
        out.append(Node(start, end, key, [cell(f) for f in facts], known))
    return out


def edges(found: list[Node], first: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain edges between neighbours, and skip edges to the last token with the same key."""
    chain, skip, last = [], [], {}
    for i, node in enumerate(found, first):
        if i > first and node.start - found[i - first - 1].end < 60:
            chain.append((i - 1, i))
        if len(node.key) >= 5:
            if node.key in last:
                skip.append((last[node.key], i))
            last[node.key] = i
    return chain, skip


class SkipChainField:
    """Label scores by feature, and how well labels go together along either kind of edge."""

    def __init__(self):
        n = len(LABELS)
        self.table = FeatureTable(n)
        self.table.scores[:, -1] = 0.5
        self.chain, self.skip = np.zeros((n, n)), 2.0 * np.eye(n)

    def fit(self, texts: list[str], steps: int = 80) -> None:
        """Piecewise training: features on single tokens, edges on how often labels meet."""
        found, chain, skip = [], [], []
        for text in texts:
            some = nodes(text, pattern_spans(text))
            c, s = edges(some, len(found))
            found.extend(some)
            chain.extend(c)
            skip.extend(s)
        if not found:
            return
        labels = np.array([n.known for n in found])
        # That no pattern fits a token which resembles a find says nothing about the token.
        mixed = {pair for pair in skip if len({labels[i] < len(KINDS) for i in pair}) == 2}
        doubtful, skip = {i for pair in mixed for i in pair}, [pair for pair in skip if pair not in mixed]
        use = np.array([known < len(KINDS) or i not in doubtful for i, known in enumerate(labels)])
        features, truth = np.array([n.features for n in found])[use], np.eye(len(LABELS))[labels[use]]
        for _ in range(steps):
            self.table.step(features, softmax(self.table.rate(features)) - truth)
        share = truth.mean(axis=0) + 1e-3
        for name, pairs, start in (("chain", chain, 50.0), ("skip", skip, 5.0)):
            met = start * (np.outer(share, share) + (name == "skip") * np.diag(share) * AGREE)
            for a, b in pairs:
                met[labels[a], labels[b]] += 1
                met[labels[b], labels[a]] += 1
            setattr(self, name, np.clip(np.log(met / met.sum() / np.outer(share, share)), -8, 8))

    def beliefs(self, features: np.ndarray, known: np.ndarray, chain: list[tuple[int, int]], skip: list[tuple[int, int]]) -> np.ndarray:
        """Label probabilities after loopy sum-product message passing over all edges at once.

        What a pattern found keeps its label and passes it on.
        """
        scores = self.table.rate(features)
        sure = known < len(KINDS)
        scores[sure] = -20.0
        scores[sure, known[sure]] = 0.0
        pairs = np.array([*chain, *skip], np.int64).reshape(-1, 2)
        if not len(pairs):
            return softmax(scores)
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        reverse = np.roll(np.arange(len(source)), len(pairs))
        kind = np.tile(np.arange(len(pairs)) >= len(chain), 2).astype(int)
        together = np.stack([self.chain, self.skip])[kind]
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS):
            total = scores.copy()
            np.add.at(total, target, messages)
            sent = np.logaddexp.reduce((total[source] - messages[reverse])[:, :, None] + together, axis=1)
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        total = scores.copy()
        np.add.at(total, target, messages)
        return softmax(total)


def train_field(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS) -> SkipChainField:
    """Fit the field on the patterns' finds in at most ``rows`` documents."""
    field = SkipChainField()
    field.fit(training_texts(documents, id_column, text_column, rows))
    return field


def find_in_texts(texts: list[str], field: SkipChainField) -> list[list[tuple[str, int, int, bool]]]:
    out = [pattern_spans(text) for text in texts]
    found, owner, chain, skip = [], [], [], []
    for i, text in enumerate(texts):
        some = nodes(text, out[i])
        c, s = edges(some, len(found))
        found.extend(some)
        owner.extend([i] * len(some))
        chain += c
        skip += s
    if found:
        known = np.array([n.known for n in found])
        beliefs = field.beliefs(np.array([n.features for n in found]), known, chain, skip)
        labels = beliefs.argmax(axis=1)
        for at in np.flatnonzero((known == len(KINDS)) & (labels < len(KINDS)) & (beliefs.max(axis=1) >= SURE)):
            out[owner[at]].append((KINDS[labels[at]], found[at].start, found[at].end, False))
    return out


def find_personal_data(documents: DataFrame, field: SkipChainField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``spans`` (kind, start, end, base) of personal data per row of ``documents``, with its id.

    Positions are in code points, ends exclusive. ``base`` marks the patterns' finds; the
    others are added by the field. Null texts count as empty and have no spans; other
    columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    return find_spans(documents, id_column, text_column, lambda texts: find_in_texts(texts, shared.value), KINDS)
