"""Toxicity scores by weak supervision.

Many voters look at a document: words of a lexicon, and word beginnings that toxic
training rows hold far more often than clean ones. A generative label model estimates by
expectation maximisation how often each voter speaks up in toxic and in clean documents,
discounts voters that speak together, and gives every training document a posterior label.
A linear classifier on hashed words and word beginnings is trained on these posteriors
and scores every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.text import WordHashes, text_blocks

#: Insults and slurs against anyone's worth, by language; each is a voter.
LEXICON = {
    "en": "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb imbecile jerk bastard filth vermin retard bitch",
    "de": "idiot dumm trottel abschaum arschloch wertlos widerlich versager dreck missgeburt schwachkopf",
    "fr": "idiot imbécile crétin connard salaud ordure stupide minable débile abruti pourriture",
    "es": "idiota imbécil estúpido basura escoria inútil asqueroso patético perdedor tonto cabrón",
}
#: Labelled rows to learn from, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
CELLS = 1 << 20
BEGINNINGS = (4, 5, 6, 8)
#: Words and word beginnings considered as voters, by strength of evidence.
CANDIDATES = 5_000
#: Toxic rows that a mined voter has to explain, less what other voters explain already.
EXPLAINS = 4.0
#: Least log-likelihood ratio between toxic and clean rows for a voter.
EVIDENCE = 12.0
#: Two voters whose votes correlate more than this count as repeating each other.
REPEATS = 0.5
NOT_LETTERS = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and cells of the distinct words and word beginnings of each text."""
    words = WordHashes(pc.utf8_lower(texts), NOT_LETTERS)
    cells = np.concatenate([words.prefix(n) for n in (None, *BEGINNINGS)]) % np.uint64(CELLS)
    both = np.unique(np.tile(words.text, len(BEGINNINGS) + 1) * CELLS + cells.astype(np.int64))
    return both // CELLS, both % CELLS


def lexicon_cells() -> np.ndarray:
    words = sorted({word for words in LEXICON.values() for word in words.split()})
    return np.unique(WordHashes(pa.array(words, pa.large_string()), NOT_LETTERS).prefix().astype(np.uint64) % np.uint64(CELLS)).astype(np.int64)


def choose_voters(spoken: np.ndarray) -> list[int]:
    """Columns of ``spoken`` (toxic rows by candidates) that explain the rows between them.

    A row counts half for every voter it has already. So words that are only frequent
    because a toxic text was copied don't crowd out the insults in it.
    """
    need, chosen = np.ones(len(spoken), np.float32), []
    while spoken.size:
        gain = need @ spoken
        best = int(gain.argmax())
        if gain[best] < EXPLAINS:
            break
        chosen.append(best)
        need[spoken[:, best] > 0] /= 2
        spoken[:, best] = 0
    return chosen


def posterior_labels(row: np.ndarray, voter: np.ndarray, voters: int, marked: np.ndarray, toxic_share: float, steps: int = 30) -> np.ndarray:
    """The label model: each row's probability of being toxic, from (row, voter) votes.

    ``marked``, the human label, is one more voter, whose errors are estimated like those of
    the others; the model starts from it. Each voter's weight is divided by how many
    others it repeats, measured by the correlation of their votes.
    """
    rows = len(marked)
    spoken = np.bincount(voter, minlength=voters).astype(float)
    together = np.zeros((voters, voters), np.float32)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(row)]):
        together[np.ix_(voter[a:b], voter[a:b])] += 1
    scale = np.sqrt(np.maximum(np.outer(spoken, spoken), 1))
    alike = together / scale
    weight = 1 / np.maximum(np.where(alike > REPEATS, alike, 0).sum(axis=1), 1)
    belief = np.where(marked, 0.9, toxic_share / 10)
    for _ in range(steps):
        total = belief.sum()
        often = (np.bincount(voter, weights=belief[row], minlength=voters) + 0.1) / (total + 1)
        seldom = (np.bincount(voter, weights=1 - belief[row], minlength=voters) + 0.1) / (rows - total + 1)
        often, seldom = np.clip(often, 1e-6, 0.999), np.clip(seldom, 1e-6, 0.999)
        silent = weight * (np.log1p(-often) - np.log1p(-seldom))
        speaks = weight * (np.log(often) - np.log(seldom)) - silent
        odds = np.log(toxic_share / (1 - toxic_share)) + silent.sum() + np.bincount(row, weights=speaks[voter], minlength=rows)
        right = np.clip([(belief[marked].sum() + 1) / (total + 2), ((1 - belief)[marked].sum() + 0.1) / (rows - total + 1)], 1e-4, 1 - 1e-4)
        odds += np.where(marked, np.log(right[0] / right[1]), np.log((1 - right[0]) / (1 - right[1])))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass
class ToxicityModel:
    bias: float
    weights: np.ndarray  # by cell

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, cell = features(texts)
        odds = self.bias + np.bincount(row, weights=self.weights[cell], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_classifier(row: np.ndarray, column: np.ndarray, target: np.ndarray, prior: np.ndarray, steps: int = 300) -> tuple[float, np.ndarray]:
    """Logistic regression on binary features, drawn towards ``prior`` weights."""
    weights, bias, pace = prior.copy(), -2.0, np.full(len(prior) + 1, 1e-6)
    for _ in range(steps if len(target) else 0):
        odds = bias + np.bincount(row, weights=weights[column], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.append(np.bincount(column, weights=error[row], minlength=len(prior)) + 0.05 * (weights - prior), error.sum())
        pace += slope**2
        step = 0.3 * slope / np.sqrt(pace)
        weights -= step[:-1]
        bias -= step[-1]
    return bias, weights


def train_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", toxic_column: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the scorer on at most ``rows`` labelled documents.

    Rows with a null id or label teach nothing. Without toxic training rows the lexicon
    alone decides.
    """
    spark = documents.sparkSession
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(toxic_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(toxic_column).cast("int").alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(rows))
    sample = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id").persist()

    def seen(batches):
        for batch, texts in text_blocks(batches, "text"):
            row, cell = features(texts)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[row] == 1
            cells, at = np.unique(cell, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.bincount(at, weights=toxic).astype(np.int64)), pa.array(np.bincount(at))], names=["cell", "toxic", "n"])

    n, toxic = sample.agg(F.count("*"), F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0))).first()
    share = min(max((toxic or 0) / max(n, 1), 0.001), 0.5)
    counts = sample.mapInArrow(seen, "cell BIGINT, toxic BIGINT, n BIGINT").groupBy("cell").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n")).where(f"t >= 3 and t > {(1 + share) / 2} * n")
    ratio = F.expr(f"t * ln(t / n / {share}) + if(n > t, (n - t) * ln((n - t) / n / {1 - share}), 0)")
    mined = [r["cell"] for r in counts.select("cell", ratio.alias("evidence")).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "cell").limit(CANDIDATES).collect()]
    known = lexicon_cells()
    candidates = np.unique(np.concatenate([known, np.array(mined, np.int64)]))

    def votes(batches):
        for batch, texts in text_blocks(batches, "text"):
            row, cell = features(texts)
            keep = np.isin(cell, candidates)
            cells, ends = np.searchsorted(candidates, cell[keep]), np.cumsum(np.bincount(row[keep], minlength=len(texts)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(cells, pa.int64())), batch.column("toxic")], names=["votes", "toxic"])

    found = sample.mapInArrow(votes, "votes ARRAY<BIGINT>, toxic INT").collect()  # at most `rows` short lists
    said, marked = [r["votes"] for r in found], np.array([r["toxic"] == 1 for r in found], bool)
    spoken = np.zeros((marked.sum(), len(candidates)), np.float32)
    for i, at in enumerate(np.flatnonzero(marked)):
        spoken[i, said[at]] = 1
    chosen = np.union1d(np.searchsorted(candidates, known), np.array(choose_voters(spoken), np.int64))
    said = [np.searchsorted(chosen, [v for v in some if v in kept]) for kept in [set(chosen.tolist())] for some in said]
    voters = candidates[chosen]
    sample.unpersist()
    row = np.repeat(np.arange(len(said)), [len(v) for v in said]).astype(np.int64)
    voter = np.array([v for some in said for v in some], np.int64)
    target = posterior_labels(row, voter, len(voters), marked, share)
    bias, fitted = fit_classifier(row, voter, target, np.where(np.isin(voters, known), 3.0, 0.0))
    weights = np.zeros(CELLS, np.float32)
    weights[voters] = fitted
    return ToxicityModel(float(bias), weights)


def score_documents(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher: likelier toxic) per row of ``documents``, with its id.

    Null and empty texts get the score of a text without any sign. Other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(id_column, text_column)

    def run(batches):
        for batch, texts in text_blocks(batches, text_column):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(texts))], names=[id_column, "score"])

    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, score DOUBLE")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, texts in text_blocks(batches, text_column):
            yield batch.filter(pa.array(shared.value.scores(texts) < threshold))

    return documents.mapInArrow(run, documents.schema)
