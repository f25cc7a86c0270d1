"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of a text forwards and backwards (Cho et al., 2014;
Schuster and Paliwal, 1997), gives every byte a probability for each language,
and a document the mean over all its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamtally.llm.quality import held_out

UNKNOWN = "und"
TRAITS = 8             # numbers that stand for a byte
HIDDEN = 8             # units of each direction
STRETCH = 128          # bytes that the network reads in one go; longer texts are many stretches
EXAMPLES = 400         # documents of each language learned from, at most
EXAMPLE_CHARS = 400    # of each, from a random place
_SIDE_BY_SIDE = 2048   # stretches read at the same time
_HALF = np.float32(0.5)


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes in rows of STRETCH, each row's text and filled length."""
    sizes = np.array([len(t) for t in texts])
    rows = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), rows)
    first = np.cumsum(rows) - rows
    filled = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * STRETCH, STRETCH)
    data = np.frombuffer(b"".join(t.ljust(n * STRETCH, b"\0") for t, n in zip(texts, rows.tolist())), np.uint8)
    return data.reshape(-1, STRETCH), owner, filled


class _Direction:
    """One gated recurrent layer; ``inputs`` and ``recurrent`` weigh a byte's
    traits and the state for the update gate, the reset gate and the candidate."""

    def __init__(self, weights: dict[str, np.ndarray], side: str):
        self.inputs, self.recurrent = weights[f"inputs_{side}"], weights[f"recurrent_{side}"]

    def step(self, traits: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, one column for each stretch, and how it came about."""
        n = len(h)
        x, u = self.inputs @ traits.T, self.recurrent @ h
        gates = x[:2 * n] + u[:2 * n]
        gates *= _HALF
        np.tanh(gates, out=gates)
        gates *= _HALF
        gates += _HALF
        update, reset = gates[:n], gates[n:]
        candidate = np.tanh(x[2 * n:] + reset * u[2 * n:])
        return candidate + update * (h - candidate), update, reset, candidate, u[2 * n:]

    def run(self, traits: np.ndarray, order: range, keep: slice | int = slice(None)) -> list:
        """What ``step`` gives at every position, or the part to keep of it."""
        h, steps = np.zeros((self.recurrent.shape[1], traits.shape[1]), np.float32), [None] * len(order)
        for t in order:
            step = self.step(traits[t], h)
            h, steps[t] = step[0], step[keep]
        return steps

    def backward(self, traits, order, steps, d_states) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of ``inputs``, ``recurrent`` and the traits, back through time."""
        d_inputs, d_recurrent, d_traits = map(np.zeros_like, (self.inputs, self.recurrent, traits))
        n, carried = self.recurrent.shape[1], 0
        for t, before in zip(reversed(order), [*list(reversed(order))[1:], None]):
            _, update, reset, candidate, u = steps[t]
            h = steps[before][0] if before is not None else np.zeros_like(update)
            d = d_states[t] + carried
            d_candidate = d * (1 - update) * (1 - candidate ** 2)
            d_gates = [d * (h - candidate) * update * (1 - update), d_candidate * u * reset * (1 - reset)]
            d_u = np.concatenate([*d_gates, d_candidate * reset])
            d_x = np.concatenate([*d_gates, d_candidate])
            d_inputs += d_x @ traits[t]
            d_traits[t] = d_x.T @ self.inputs
            d_recurrent += d_u @ h.T
            carried = d * update + self.recurrent.T @ d_u
        return d_inputs, d_recurrent, d_traits


@dataclass
class ByteNetwork:
    """Weights and the languages they tell apart."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shapes = {"traits": (256, TRAITS), "inputs_f": (3 * HIDDEN, TRAITS), "recurrent_f": (3 * HIDDEN, HIDDEN),
                  "inputs_b": (3 * HIDDEN, TRAITS), "recurrent_b": (3 * HIDDEN, HIDDEN), "out": (len(languages), 2 * HIDDEN), "bias": (len(languages), 1)}
        return cls(languages, {k: (draw.normal(size=s) * 0.3).astype(np.float32) for k, s in shapes.items()})

    def _orders(self, n: int) -> dict[str, range]:
        return {"f": range(n), "b": range(n - 1, -1, -1)}

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions of full rows, and its gradients."""
        data, n = np.ascontiguousarray(rows.T), HIDDEN
        layers = {s: _Direction(self.weights, s) for s in "fb"}
        orders = self._orders(len(data))
        traits = self.weights["traits"][data]
        steps = {s: layers[s].run(traits, orders[s]) for s in "fb"}
        h = np.concatenate([np.stack([x[0] for x in steps[s]]) for s in "fb"], 1)
        p = self._softmax(self.weights["out"] @ h + self.weights["bias"])
        rows = np.arange(len(target))
        own = p[:, target, rows]
        p[:, target, rows] -= 1
        p /= own.size
        found = {"out": np.einsum("tlb,thb->lh", p, h), "bias": p.sum((0, 2))[:, None],
                 "traits": np.zeros_like(self.weights["traits"])}
        d = self.weights["out"].T @ p
        for s, part in (("f", d[:, :n]), ("b", d[:, n:])):
            found[f"inputs_{s}"], found[f"recurrent_{s}"], d_traits = layers[s].backward(
                traits, orders[s], steps[s], part)
            np.add.at(found["traits"], data, d_traits)
        return float(-np.log(own + 1e-9).mean()), found

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        """Probabilities from scores of shape (position, language, stretch)."""
        x = np.exp(np.minimum(x, np.float32(40)))
        x /= x.sum(1, keepdims=True)
        return x

    def learn(self, rows: np.ndarray, target: np.ndarray, steps: int = 150, batch: int = 192, seed: int = 0) -> None:
        """Adam over random batches, the same number for each language."""
        draw = np.random.default_rng(seed)
        groups = [np.flatnonzero(target == i) for i in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            own = np.concatenate([draw.choice(g, max(1, batch // len(groups))) for g in groups])
            _, found = self.gradients(rows[own], target[own])
            rate = 0.03 * (1 - step / (steps + 1)) + 0.001
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean probabilities over all its bytes."""
        data, owner, filled = _stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        layers, orders = {s: _Direction(self.weights, s) for s in "fb"}, self._orders(STRETCH)
        for at in range(0, len(data), _SIDE_BY_SIDE):
            part = np.ascontiguousarray(data[at:at + _SIDE_BY_SIDE].T)
            inside = np.arange(STRETCH)[:, None] < filled[at:at + _SIDE_BY_SIDE]
            traits = self.weights["traits"].take(part, axis=0)
            h = {s: np.stack(layers[s].run(traits, orders[s], 0)) for s in "fb"}
            x = sum(w @ h[s] for s, w in zip("fb", np.split(self.weights["out"], 2, axis=1))) + self.weights["bias"]
            pooled = np.einsum("tlb,tb->bl", self._softmax(x), inside.astype(np.float32))
            np.add.at(sums, owner[at:at + _SIDE_BY_SIDE], pooled)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-12)


def train(documents: DataFrame) -> ByteNetwork:
    """Learn from ``EXAMPLE_CHARS`` characters, from a random place, of at most
    ``EXAMPLES`` documents of each language, chosen by a hash of their ids; the
    held-out quarter is never among them.  Without any labelled text the network
    knows no language."""
    known = (documents.select("doc_id", "lang").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
             .where(~held_out("doc_id", 4, 2)))
    # The smallest hashes win.  Those far too large are left out first, so that
    # ranking a language takes one task a few thousand rows, however many it has.
    counts = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n")))
    few = known.join(counts, "lang").where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 < F.lit(4.0 * EXAMPLES) / F.col("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= EXAMPLES).select("doc_id").distinct()
    size = F.length("text")
    start = F.pmod(F.xxhash64("text"), F.greatest(size - EXAMPLE_CHARS, F.lit(1))) + 1
    rows = (documents.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & (size > 0))
            .join(F.broadcast(chosen), "doc_id")
            .select("lang", F.substring("text", start.cast("int"), F.lit(EXAMPLE_CHARS)).alias("text"))
            .toPandas().sort_values(["lang", "text"], ignore_index=True))
    languages = sorted(rows["lang"].unique())
    network = ByteNetwork.fresh(languages)
    if len(languages) > 1:
        data, owner, filled = _stretches([t.encode() for t in rows["text"]])
        # Short texts are repeated, so that every position counts.
        data = np.stack([np.resize(row[:n], STRETCH) for row, n in zip(data, filled)])
        network.learn(data, np.searchsorted(languages, rows["lang"])[owner])
    return network


def language(network: ByteNetwork, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text; texts that
    are null or have no letter are ``und`` with score 0."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lettered = [any(map(str.isalpha, t or "")) for t in texts]
        if not network.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        p = network.predict([t.encode() if own else b"" for t, own in zip(texts, lettered)])
        names = np.array(network.languages, object)[p.argmax(1)]
        return pd.DataFrame({"lang_pred": np.where(lettered, names, UNKNOWN),
                             "score": np.clip(np.where(lettered, p.max(1), 0.0), 0, 1)})

    return predict(F.col(text))


def identified(documents: DataFrame) -> DataFrame:
    """Every row's language and whether it was kept out of training.  Rows that
    repeat an id are judged by their own texts; an empty table gives no rows."""
    network = train(documents)
    found = documents.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), language(network).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
