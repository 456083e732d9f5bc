"""Language of whole texts, from averaged hashed subword embeddings.

Every run of two to four bytes of a text's letters is hashed to a row of an
embedding table. The mean of these rows goes through a linear softmax. Table
and weights are learned together by stochastic gradient descent. A
temperature, fitted on examples held back from training, makes the largest
probability the chance of being right; a text is rejected where that is low.

Training runs on a bounded sample; prediction reads every text in full.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
GRAMS = (2, 3, 4)

#: ASCII characters other than letters become spaces, and A-Z lower case.
_AS_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LETTER = re.compile(r"[^\W\d_]")


def features(text: str) -> np.ndarray:
    """Hash buckets of all subwords of a text, repeats included."""
    letters = b" " + b" ".join(text.encode().translate(_AS_LETTERS).split()) + b" "
    code = np.frombuffer(letters, np.uint8).astype(np.uint32)
    out, gram = [], code
    for n in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + code[n - 1:]
        if n in GRAMS:
            out.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
    return np.concatenate(out).astype(np.int64)


@dataclass
class LanguageModel:
    """Scores per bucket and language; ``least`` is the lowest accepted score."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.5

    def logits(self, text: str) -> np.ndarray:
        found = features(text)
        return np.bincount(found, minlength=BUCKETS) @ self.scores / max(1, len(found)) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, accepted); unknown for texts without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        z = self.logits(text) / self.temperature
        p = np.exp(z - z.max())
        best = int(p.argmax())
        score = float(p[best] / p.sum())
        return self.languages[best], score, score >= self.least


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 6, batch: int = 32,
          rate: float = 8.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings, softmax and temperature; a tenth of the texts is held back."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, used = order[:len(order) // 10], order[len(order) // 10:]
    # Short cuts of each text teach the model to read short texts as well.
    examples = [(features(part), languages.index(labels[i])) for i in used
                for size in (len(texts[i]), 120, 30, 10)
                for at in [int(rng.integers(0, max(1, len(texts[i]) - size + 1)))]
                if _LETTER.search(part := texts[i][at:at + size])]
    table = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    steps, step = epochs * (len(examples) // batch + 1), 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(examples))
        for start in range(0, len(shuffled), batch):
            some = [examples[i] for i in shuffled[start:start + batch]]
            size = np.array([len(f) for f, _ in some])
            rows = np.concatenate([f for f, _ in some])
            mean = np.add.reduceat(table[rows], np.cumsum(size) - size) / size[:, None]
            z = mean @ weights + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(some)), [y for _, y in some]] -= 1
            now = rate * (1 - step / steps) / len(some)
            pull = np.repeat(p @ weights.T / size[:, None], size, axis=0)
            weights -= now * 0.1 * mean.T @ p
            bias -= now * 0.01 * p.sum(axis=0)
            np.add.at(table, rows, -now * pull)
            step += 1
    model = LanguageModel(languages, table @ weights, bias)
    if len(held):
        z = np.array([model.logits(texts[i]) for i in held])
        y = np.array([languages.index(labels[i]) for i in held])

        def loss(t: float) -> float:
            s = z / t
            top = s.max(axis=1)
            return float((top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(y)), y]).mean())

        model.temperature = min(np.geomspace(0.2, 5, 33), key=loss)
    return model


def fit_languages(docs: DataFrame, text_column: str = "text", label_column: str = "lang",
                  per_language: int = 500, excerpt: int = 600) -> LanguageModel:
    """Train on about ``per_language`` random labelled texts of each language.

    From each, ``excerpt`` characters at a random place reach the driver, so
    the sample is bounded however large the table is. Rows with a null text or
    label are left out; without any, the model knows no language.
    """
    text, label = F.col(text_column), F.col(label_column)
    labelled = docs.where(text.isNotNull() & label.isNotNull() & (text != ""))
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, per_language / n)))])
    at = F.floor(F.rand(2) * F.greatest(F.length(text) - excerpt, F.lit(1))).cast("int") + 1
    sample = labelled.where(F.rand(1) < share[label]).select(F.substring(text, at, F.lit(excerpt)), label).collect()
    return train([r[0] for r in sample], [r[1] for r in sample])


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for each text."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return of(text)
