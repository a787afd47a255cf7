"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, gives every byte position a
probability for each language, and a text's probabilities are the means over
all its positions.  It is trained in numpy by backpropagation through time on
a bounded sample of labelled texts.  Texts are read whole, in windows of
``WINDOW`` bytes that start from an empty state, so thousands of windows move
through the network together whatever the lengths of the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 64
UNITS = 12
TRAINING_TEXTS = 1_000  # per language; up to so many, Spark cuts each partition before the shuffle
TRAINING_CHARS = 600  # of a text, from a place chosen by its hash
TRAINING_LANGUAGES = 200
STEPS = 320
UNKNOWN = "und"
_TOGETHER = 2_048  # windows that move through the network at once
_TEXTS = 500  # texts unpacked from an Arrow batch at a time


def _gates(inputs: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Update gate and candidate, stacked: (2 * units, windows).  The gate is a sigmoid, written as a tanh."""
    return np.tanh(inputs + recurrent @ state)


@dataclass
class ByteTagger:
    """One gated layer per direction; a byte selects its input weights from a table."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> "ByteTagger":
        languages = sorted(set(labels))
        model, rng = cls(languages), np.random.default_rng(seed)
        for way in ("forward", "backward"):
            model.weights[f"{way}_in"] = rng.normal(0, 0.3, (2 * UNITS, 256)).astype(np.float32)
            model.weights[f"{way}_re"] = rng.normal(0, 0.2, (2 * UNITS, UNITS)).astype(np.float32)
            model.weights[f"{way}_out"] = rng.normal(0, 0.3, (len(languages), UNITS)).astype(np.float32)
        model.weights["bias"] = np.zeros((len(languages), 1), np.float32)
        if not texts or len(languages) < 2:
            return model
        windows, owner, held = _windows(texts)
        target = np.array([languages.index(x) for x in labels])[owner]
        by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
        first = {k: np.zeros_like(w) for k, w in model.weights.items()}
        second = {k: np.zeros_like(w) for k, w in model.weights.items()}
        for step in range(1, steps + 1):
            picks = np.concatenate([rng.choice(rows, max(4, 256 // len(languages))) for rows in by_language])
            slopes = model._slopes(windows[:, picks], held[picks], target[picks])
            rate = 0.02 * (1 - step / (steps + 1)) + 0.0005
            for k, slope in slopes.items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                model.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                     / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return model

    def _states(self, way: str, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(position, gates, state after it) in reading order."""
        table, recurrent = self.weights[f"{way}_in"], self.weights[f"{way}_re"]
        state = np.zeros((UNITS, windows.shape[1]), np.float32)
        order = range(len(windows)) if way == "forward" else range(len(windows) - 1, -1, -1)
        for t in order:
            gates = _gates(table.take(windows[t], axis=1), recurrent, state)
            state = state + (0.5 + 0.5 * gates[:UNITS]) * (gates[UNITS:] - state)
            yield t, gates, state

    def probabilities(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each position of (position, window) bytes: (language, window) probabilities."""
        ahead = np.empty((len(windows), len(self.languages), windows.shape[1]), np.float32)
        for t, _, state in self._states("forward", windows):
            np.matmul(self.weights["forward_out"], state, out=ahead[t])
        ahead += self.weights["bias"]
        for t, _, state in self._states("backward", windows):
            scores = np.exp(np.minimum(ahead[t] + self.weights["backward_out"] @ state, 60))
            yield t, scores / scores.sum(0)

    def _slopes(self, windows: np.ndarray, held: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, through time."""
        kept = {way: {t: (g, s) for t, g, s in self._states(way, windows)} for way in ("forward", "backward")}
        length, wide = windows.shape
        scores = np.stack([self.weights["forward_out"] @ kept["forward"][t][1]
                           + self.weights["backward_out"] @ kept["backward"][t][1] for t in range(length)])
        scores = np.exp(scores + self.weights["bias"] - scores.max(1, keepdims=True))
        error = scores / scores.sum(1, keepdims=True)
        error[:, target, np.arange(wide)] -= 1
        error *= (np.arange(length)[:, None] < held)[:, None] / max(1, held.sum())
        error = error.astype(np.float32)
        out = {k: np.zeros_like(w) for k, w in self.weights.items()}
        out["bias"] = error.sum((0, 2))[:, None]
        for way, states in kept.items():
            order = list(states)
            recurrent = self.weights[f"{way}_re"]
            back = np.zeros((UNITS, wide), np.float32)
            slopes = np.empty((length, 2 * UNITS, wide), np.float32)
            for i in range(length - 1, -1, -1):
                t = order[i]
                gates, state = states[t]
                before = states[order[i - 1]][1] if i else np.zeros_like(state)
                out[f"{way}_out"] += error[t] @ state.T
                back = back + self.weights[f"{way}_out"].T @ error[t]
                update, candidate = 0.5 + 0.5 * gates[:UNITS], gates[UNITS:]
                inner = np.concatenate([back * (candidate - before) * 0.5, back * update]) * (1 - gates * gates)
                out[f"{way}_re"] += inner @ before.T
                slopes[t] = inner
                back = back * (1 - update) + recurrent.T @ inner
            flat = slopes.transpose(1, 0, 2).reshape(2 * UNITS, -1)
            for unit in range(2 * UNITS):
                out[f"{way}_in"][unit] = np.bincount(windows.ravel(), flat[unit], 256)
        return out

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """(text, language) mean probabilities over all positions of each whole text; zeros for empty texts."""
        total = np.zeros((len(texts), len(self.languages)))
        for windows, owner, held in _window_blocks(texts):
            sums = np.zeros((len(self.languages), len(owner)), np.float32)
            short = held.min() < WINDOW
            for t, probability in self.probabilities(windows):
                sums += probability * (held > t) if short else probability
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner, sums[k], len(texts))
        return total / np.maximum(1, [len(t) for t in texts])[:, None]


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as (position, window), each window's text, and how many of its positions are filled."""
    lengths = np.array([len(t) for t in texts])
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    held = np.full(len(owner), WINDOW)
    ends = np.cumsum(counts)[counts > 0] - 1
    held[ends] = (lengths - (counts - 1) * WINDOW)[counts > 0]
    padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    return np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T), owner, held


def _window_blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    windows, owner, held = _windows(texts)
    order = np.argsort(-held, kind="stable")  # windows that aren't full come last, together
    for start in range(0, len(order), _TOGETHER):
        block = order[start:start + _TOGETHER]
        yield np.ascontiguousarray(windows[:, block]), owner[block], held[block]


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteTagger:
    """Train on at most ``TRAINING_TEXTS`` texts of each language, ``TRAINING_CHARS`` of each.

    Rows with a null text or language are left out.  The sample is chosen by
    hash, so it doesn't depend on the order of rows or on partitions.
    """
    text = F.col(text_col)
    key = F.xxhash64(text)
    start = 1 + F.pmod(key, F.greatest(F.length(text) - TRAINING_CHARS, F.lit(1)))
    first = Window.partitionBy("lang").orderBy("key", "text")
    rows = (labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), key.alias("key"),
                    F.substring(text, start.cast("int"), F.lit(TRAINING_CHARS)).alias("text"))
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= TRAINING_TEXTS)
            .orderBy("n", "lang").limit(TRAINING_TEXTS * TRAINING_LANGUAGES).toArrow().to_pylist())
    rows = [r for r in rows if r["text"]]
    return ByteTagger.fit([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: ByteTagger, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judging its whole text.

    A text that is null or has no letter is ``und`` with score 0.  A model that
    saw no language calls every text ``und``; one that saw one, that language.
    Existing columns of the two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    languages = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), len(languages)))
        shares[:, -1] = not model.languages
        for start in range(0, len(texts) if model.languages else 0, _TEXTS):
            block = [t or b"" for t in texts[start:start + _TEXTS].to_pylist()]
            shares[start:start + len(block), :-1] = model.shares(block)
        judged = pa.StructArray.from_arrays(
            [pa.array(languages[shares.argmax(1)], pa.string()),
             pa.array(np.clip(shares.max(1), 0, 1) if model.languages else np.zeros(len(texts)))], ["lang_pred", "score"])
        pa.default_memory_pool().release_unused()  # idle Python workers shouldn't hold on to a batch's memory
        return judged

    judged = docs.select(*[F.col(f"`{c}`") for c in names], judge(F.col(text_col).cast("binary")).alias("_judged"))
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return judged.select(*[F.col(f"`{c}`") for c in names],
                         F.when(letters, F.col("_judged.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(letters, F.col("_judged.score")).otherwise(0.0).alias("score"))
