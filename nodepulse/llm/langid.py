"""Language of documents by a small bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import text_bytes, text_slices, words

HIDDEN = 16
LONGEST = 32  # bytes that the network reads on end; longer words are read in parts
DOCUMENTS = 400  # about as many are learned from for each language, with WORDS words each
WORDS = 300  # spread over the whole text
SCORED = 2048  # words scored at once
STEPS, BATCH, RATE = 1200, 384, 0.01


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(codes: np.ndarray, w: np.ndarray, u: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States after each position (length, batch, hidden) of gated units and, for ``learning``, what ``backward`` needs."""
    h, n = np.zeros((codes.shape[1], len(u)), dtype=np.float32), len(u)
    states, kept = np.empty((*codes.shape, n), dtype=np.float32), []
    for t, code in enumerate(codes):
        x, a = w[code], h @ u
        gates = sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + r * a[:, 2 * n :])
        if learning:
            kept.append((h, z, r, new, a[:, 2 * n :]))
        h = states[t] = new + z * (h - new)
    return states, kept


def backward(codes: np.ndarray, u: np.ndarray, kept: list, grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and the state weights, from those of the states, back through time."""
    dw, du, carry = np.zeros((256, u.shape[1]), dtype=np.float32), np.zeros_like(u), 0
    for t in range(len(codes) - 1, -1, -1):
        h, z, r, new, a = kept[t]
        dh = grads[t] + carry
        dnew = dh * (1 - z) * (1 - new * new)
        dz, dr = dh * (h - new) * z * (1 - z), dnew * a * r * (1 - r)
        da = np.concatenate([dz, dr, dnew * r], axis=1)
        np.add.at(dw, codes[t], np.concatenate([dz, dr, dnew], axis=1))
        du += h.T @ da
        carry = dh * z + da @ u.T
    return dw, du


class Network:
    """Labels every byte of a word with the probability of each language."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng, n = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        shapes = [(256, 3 * n), (n, 3 * n), (256, 3 * n), (n, 3 * n), (2 * n + 1, len(languages))]
        self.weights = [rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]

    def run(self, codes: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log probabilities by position of words of one length, one word in each column."""
        w, u, w2, u2, out = self.weights
        (ahead, kept), (back, kept2) = forward(codes, w, u, learning), forward(codes[::-1], w2, u2, learning)
        states = np.concatenate([ahead, back[::-1], np.ones((*codes.shape, 1), dtype=np.float32)], axis=2)
        scores = states @ out
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states, (kept, kept2)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        log, states, (kept, kept2) = self.run(codes, learning=True)
        wrong = np.exp(log)
        wrong[:, np.arange(codes.shape[1]), labels] -= 1
        wrong /= codes.size
        out, n = self.weights[4], HIDDEN
        flat = states.reshape(-1, states.shape[2]).T @ wrong.reshape(-1, wrong.shape[2])
        down = wrong @ out.T
        first = backward(codes, self.weights[1], kept, down[:, :, :n])
        second = backward(codes[::-1], self.weights[3], kept2, down[::-1, :, n : 2 * n])
        return [*first, *second, flat]

    def fit(self, samples: list[tuple[bytes, int]], steps: int = STEPS, seed: int = 1) -> None:
        """Learn from (word, language) samples; each step takes words of one length."""
        rng, by_length = np.random.default_rng(seed), {}
        for word, label in samples:
            by_length.setdefault(min(len(word), LONGEST), []).append((word[:LONGEST], label))
        groups = [
            (np.frombuffer(b"".join(w for w, _ in group), dtype=np.uint8).reshape(-1, n), np.array([y for _, y in group]))
            for n, group in sorted(by_length.items())
        ]
        share = np.array([len(y) for _, y in groups], dtype=float)
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            codes, labels = groups[rng.choice(len(groups), p=share / share.sum())]
            pick = rng.integers(0, len(labels), BATCH)
            rate = RATE * (1 - step / (steps + 1)) + 1e-4
            for w, m, g in zip(self.weights, moments, self.gradients(codes[pick].T, labels[pick]), strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sum over each word's positions of the log probability of each language."""
        parts = -(-sizes // LONGEST)
        word = np.repeat(np.arange(len(sizes)), parts)
        skip = (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST
        at, size = starts[word] + skip, np.minimum(sizes[word] - skip, LONGEST)
        total = np.zeros((len(sizes), len(self.languages)))
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            for i in range(0, len(same), SCORED):
                some = same[i : i + SCORED]
                log = self.run(data[at[some] + np.arange(n)[:, None]])[0].sum(axis=0)
                np.add.at(total, word[some], log)
        return total


def learn(docs: DataFrame, train: Column) -> Network | None:
    """A network for the languages of the rows where ``train`` holds and ``lang`` isn't null."""
    labelled = docs.where(train & F.col("lang").isNotNull())
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return None
    languages, chance = sorted(sizes), F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, DOCUMENTS / sizes[lang])))
    sampled = labelled.where(chance < share[F.col("lang")])
    sampled = sampled.select("lang", F.split(F.trim(F.coalesce("text", F.lit(""))), r"[ \t-\r]+").alias("words"))
    step = F.ceil(F.size("words") / WORDS)
    rows = sampled.select("lang", F.filter("words", lambda _, i: i % step == 0)).collect()
    samples = [(w.encode().lower(), languages.index(lang)) for lang, found in rows for w in found if w]
    network = Network(languages)
    if samples and len(languages) > 1:
        network.fit(samples)
    return network


def detect_language(docs: DataFrame, train: Column) -> DataFrame:
    """Predict the language of every whole ``text``, with a network learned where ``train`` holds.

    The network labels each byte of each word; a document's probabilities are the
    geometric mean over its bytes.  Columns: ``doc_id``, ``held_out`` (not learned from),
    ``lang_pred`` and ``score``, the probability of that language.  ``lang_pred`` is
    ``und`` with score 0 for a null text, one without letters, or if no row is labelled.
    One row for each document, repeated rows included; other columns are ignored.
    """
    train = F.coalesce(train, F.lit(False))
    network = learn(docs, train)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, bounds = text_bytes(part["text"])
                hashes, starts, ends, sizes = words(data, bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                _, once, which = np.unique(hashes, return_index=True, return_inverse=True)
                small = data | ((data - 65 < 26).astype(np.uint8) << 5)
                found = network.word_scores(small, starts[once], (ends - starts)[once])
                length = np.maximum(np.bincount(text, ends - starts, len(sizes)), 1)
                log = np.stack([np.bincount(text, found[which, k], len(sizes)) / length for k in range(found.shape[1])], axis=1)
                odds = np.exp(log - log.max(axis=1, keepdims=True))
                best, letters = log.argmax(axis=1), part["letters"].to_numpy(zero_copy_only=False)
                names = np.where(letters, np.array(network.languages, dtype=object)[best], "und")
                score = np.where(letters, odds.max(axis=1) / odds.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"], "held_out": part["held_out"], "lang_pred": pa.array(names, pa.string()), "score": score}
                )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (~train).alias("held_out"), text.rlike(r"\p{L}").alias("letters"), text.alias("text"))
    if network is None:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
