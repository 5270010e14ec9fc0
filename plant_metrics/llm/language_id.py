"""Language identification with a string kernel over character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.llm.workers import tidied

# n-gram lengths blended in the kernel, and the hashed places their presence is kept in.
SPECTRUM = (1, 2, 3, 4)
PLACES = 1 << 15
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(text: str | None) -> np.ndarray:
    """Places of all n-grams of a text, lower-cased, with everything but letters as one kind of gap.

    Empty when the text is null or has no letters.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 0).astype(np.uint64)
    codes = np.concatenate([[0], codes[np.concatenate([[True], letter[1:] | letter[:-1]])], [0]]).astype(np.uint64)
    found, gram = [], np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, max(SPECTRUM) + 1):
        gram = gram[:-1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
        if n in SPECTRUM:
            found.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACES.bit_length() + 1))
    return np.concatenate(found).astype(np.int64)


def presence(texts: list[str | None]) -> np.ndarray:
    """Rows of unit length (texts x PLACES), so that their products are kernel values; zero without letters."""
    rows = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(rows, texts):
        row[grams(text)] = 1
    return rows / np.maximum(1, np.sqrt(rows.sum(1, keepdims=True)))


@dataclass(frozen=True)
class LanguageModel:
    """One column of weights per language; a text's row times them is its score for each."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        rows = presence(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = rows @ self.weights
        known = rows.any(1)
        named = [self.languages[i] if k else UNKNOWN for i, k in zip(scores.argmax(1), known)]
        return named, np.where(known, np.clip(scores.max(1), 0, 1), 0).astype(float)


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on landmark texts.

    The kernel between two texts is the share of n-grams they have in common.
    It is approximated from its values at the landmarks (Nyström); as it is a plain
    product of rows, the landmarks fold into one weight per place and language.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((PLACES, 0), np.float32))
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    marks = presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.concatenate([presence(texts[i:i + 64]) @ marks.T for i in range(0, len(texts), 64)]) @ root
    target = np.array([[name == n for n in names] for name in languages], float)
    solved = np.linalg.solve(features.T @ features + ridge * len(texts) / len(names) * np.eye(features.shape[1]) * 1e-1,
                             features.T @ target)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def fit_languages(labelled: DataFrame, per_language: int = 512, sample_bytes: int = 1 << 26, key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from at most ``per_language`` documents of each language, drawn by hash.

    Rows without a language or text are left out. The sample goes to the driver and
    holds at most ``sample_bytes`` of text; where that is too little for all, every
    language in turn gives its next document.
    """
    draw = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("sampled"), F.col(lang).alias("language"), F.octet_length(text).alias("size"),
        F.xxhash64(F.lit(3), F.col(key)).alias("draw"))
    share = Window.partitionBy("language", F.pmod("draw", F.lit(per_language // 2))).orderBy("draw", "sampled")
    few = draw.withColumn("nth", F.row_number().over(share)).where("nth <= 2")
    turn = few.withColumn("turn", F.row_number().over(Window.partitionBy("language").orderBy("nth", "draw", "sampled")))
    # At most per_language rows of each language are left, without their texts.
    total = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("turn", "language"))
    sample = turn.withColumn("total", total).where(F.col("total") <= sample_bytes).select("sampled", "draw")
    rows = (labelled.where(F.col(lang).isNotNull()).join(F.broadcast(sample), F.col(key) == F.col("sampled"))
            .select(F.col(text).alias("text"), F.col(lang).alias("lang"), "draw").collect())
    rows.sort(key=lambda r: r["draw"])
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) of every whole text.

    Texts that are null or have no letters are ``und`` with score 0. Input columns of
    these names are replaced.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(texts.iloc[i:i + 64].tolist()) for i in range(0, len(texts), 64)]
            yield pd.DataFrame({"lang": [n for names, _ in parts for n in names],
                                "score": np.concatenate([np.empty(0), *(s for _, s in parts)])})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from tidied(predict(batches))

    found = F.pandas_udf(judged, "lang string, score double")(F.col(text)).alias("found_lang")
    return docs.select(*kept, found).select(*kept, F.col("found_lang.lang").alias("lang_pred"),
                                            F.col("found_lang.score").alias("lang_score"))
