"""Score text quality with attention over passages.

A document is a bag of passages and only the whole bag has a label. Every passage is
encoded; a gated attention layer learns from the document labels how much each
passage counts; the weighted passage representation gives the score. So one long run
of junk in an otherwise clean document, or the reverse, gets the weight it deserves.

Passages are described by their form: which kinds of characters follow each other,
how often words repeat and how long they are. No vocabulary is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 768
KINDS = 12
FEATURES = KINDS * KINDS + 3


def _kinds() -> np.ndarray:
    """The kind of each byte: letters, digits, spaces and groups of signs."""
    kinds = np.full(256, 11)
    for kind, members in enumerate(
        [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:", b"'\"-()", b"!?", b"|/\\<>[]{}=_", bytes(range(128, 256))]
    ):
        kinds[list(members)] = kind
    kinds[list(b"#$%&*+@^`~")] = 10
    return kinds


KIND_OF = _kinds()


def passages(text: str | None) -> np.ndarray:
    """Describe every passage of a text, one row each. An empty text has one empty passage."""
    data = (text or "").encode()
    rows = np.zeros((max(1, -(-len(data) // PASSAGE_BYTES)), FEATURES), dtype=np.float32)
    kinds = KIND_OF[np.frombuffer(data, dtype=np.uint8)]
    for row, at in zip(rows, range(0, len(data), PASSAGE_BYTES)):
        own = kinds[at : at + PASSAGE_BYTES]
        pairs = np.bincount(own[:-1] * KINDS + own[1:], minlength=KINDS * KINDS)
        row[:-3] = np.sqrt(pairs / len(own))
        if words := data[at : at + PASSAGE_BYTES].split():
            row[-3:] = len(set(words)) / len(words), min(2.0, len(own) / len(words) / 10), min(1.0, len(words) / 100)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """The weights of the encoder, the gated attention and the output."""

    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, hidden: int = 24, gates: int = 12, seed: int = 5) -> PassageAttention:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
        return cls(draw(FEATURES, hidden), np.zeros(hidden), draw(hidden, gates), draw(hidden, gates), draw(gates), np.zeros(hidden), np.zeros(1))

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages of several documents, which begin at ``starts``."""
        sizes = np.diff(np.append(starts, len(rows)))
        encoded = np.tanh(rows @ self.encode + self.encode_bias)
        attend, gate = np.tanh(encoded @ self.attend), _sigmoid(encoded @ self.gate)
        energy = (attend * gate) @ self.attention
        raised = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        pooled = np.add.reduceat(share[:, None] * encoded, starts)
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return {"sizes": sizes, "encoded": encoded, "attend": attend, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of the fields."""
        f = self.forward(rows, starts)
        encoded, attend, gate, share = f["encoded"], f["attend"], f["gate"], f["share"]
        error = (f["score"] - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * self.output, f["sizes"], axis=0)
        to_share = (encoded * to_pooled).sum(axis=1)
        mean = np.repeat(np.add.reduceat(share * to_share, starts), f["sizes"])
        to_energy = share * (to_share - mean)
        to_both = to_energy[:, None] * self.attention
        to_attend = to_both * gate * (1 - attend**2)
        to_gate = to_both * attend * gate * (1 - gate)
        to_encoded = share[:, None] * to_pooled + to_attend @ self.attend.T + to_gate @ self.gate.T
        to_encoder = to_encoded * (1 - encoded**2)
        return [
            rows.T @ to_encoder,
            to_encoder.sum(axis=0),
            encoded.T @ to_attend,
            encoded.T @ to_gate,
            (attend * gate).T @ to_energy,
            f["pooled"].T @ error,
            error.sum(keepdims=True),
        ]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on shuffled batches of documents; the order is the same in every run."""
        rng, step = np.random.default_rng(11), 0
        weights = list(vars(self).values())
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(bags)), -(-len(bags) // batch)):
                step += 1
                own = [bags[i] for i in chosen]
                starts = np.cumsum([0, *map(len, own[:-1])])
                for w, g, (m, v) in zip(weights, self.gradients(np.concatenate(own), starts, labels[chosen]), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_documents: int = 3000,
) -> PassageAttention:
    """Learn from at most ``most_documents`` labelled documents, chosen by a hash of the id.

    All passages of these documents are used. Rows without a label are ignored, a document or
    label that repeats counts each time, and an empty table has nothing to learn from. Without any
    labelled document every score is one half.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_documents)
    )

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: passages(text).tobytes(), na_action=None)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded, so it may go to every task.
    found = texts.join(F.broadcast(sample), "id").select("id", "label", described("text").alias("rows")).toPandas()
    model = PassageAttention.start()
    if len(found):
        found = found.sort_values(["id", "label"])
        bags = [np.frombuffer(x, dtype=np.float32).reshape(-1, FEATURES) for x in found["rows"]]
        model.fit(bags, found["label"].to_numpy())
    return model


def quality_score(model: PassageAttention, text: Column | str) -> Column:
    """The score of a text column: 0 to 1, higher for text like that labelled 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for at in range(0, len(texts), 256):
                bags = [passages(text) for text in texts.iloc[at : at + 256]]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                scores.append(model.forward(np.concatenate(bags), starts)["score"])
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
