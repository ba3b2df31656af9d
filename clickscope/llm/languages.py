"""Language of texts from a small bidirectional gated recurrent network over bytes.

Letters are read byte by byte, with one space for whatever stands between
words.  The network reads stretches of a text in both directions and gives every
position a probability for each language; a document's are their mean.  It is
trained in numpy, by back-propagation through time, on a bounded sample of whole
labelled texts.  Gates and states are piecewise linear, which costs a fraction
of exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bytetext import LOWER, text_chunks
from .staging import stage

#: Bytes read in one go; a longer text is read in several stretches.
STRETCH = 128
#: Labelled texts of each language to learn from, and bytes of them in total; only whole texts are taken.
TEXTS_PER_LANGUAGE, BYTES_PER_LANGUAGE = 400, 1_000_000
HIDDEN = 8

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SPACE = np.uint8(0x20)


def letter_bytes(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case and one space after each run of letters; and their new offsets."""
    letter = _LETTER[buf]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, LOWER[buf], _SPACE)[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def stretches(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of the stretches that together make up all texts."""
    size = np.diff(offsets)
    per_text = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = offsets[:-1][text] + nth * STRETCH
    return start, np.minimum(offsets[1:][text] - start, STRETCH), text


def cut(buf: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches as a table time x stretches, filled up with spaces, and which places are real."""
    place = np.arange(length.max())[:, None]
    real = place < length
    return np.where(real, buf[np.minimum(start + place, len(buf) - 1)], _SPACE), real


class ByteNetwork:
    """Gated recurrent units in both directions and a probability for each class at every byte.

    ``b`` holds what each byte adds to the update gate, the reset gate and the
    new state; ``h`` does the same for the state before.  Axis 0 is the direction.
    """

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {"b": rng.normal(0, 0.3, (2, 3, 256, hidden)), "h": rng.normal(0, 0.3, (2, 3, hidden, hidden)),
                  "out": rng.normal(0, 0.3, (2 * hidden, classes)), "bias": np.zeros(classes)}
        self.p["b"][:, :2] += 0.5
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def states(self, text: np.ndarray, way: int, saved: list | None = None) -> np.ndarray:
        """The state after each byte (time x stretches x hidden), read forwards (0) or backwards (1)."""
        (for_z, for_r, for_c), (from_z, from_r, from_c) = self.p["b"][way], self.p["h"][way]
        h = np.zeros((text.shape[1], for_z.shape[1]), for_z.dtype)
        out = np.empty((len(text), *h.shape), h.dtype)
        for t in range(len(text)) if way == 0 else range(len(text) - 1, -1, -1):
            z, r, c = (table.take(text[t], axis=0) for table in (for_z, for_r, for_c))
            z += h @ from_z
            r += h @ from_r
            if saved is not None:
                open_z, open_r = (z > 0) & (z < 1), (r > 0) & (r < 1)
            np.clip(z, 0, 1, out=z)
            np.clip(r, 0, 1, out=r)
            u = h @ from_c
            c += r * u
            if saved is not None:
                saved.append((h, z, r, u, open_z, open_r, np.abs(c) < 1))
            np.clip(c, -1, 1, out=c)
            if saved is not None:
                saved[-1] += (c.copy(),)
            c -= h
            c *= z
            h = np.add(h, c, out=out[t])
        return out

    def label(self, text: np.ndarray, states: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Probability of each class at every byte (time x stretches x classes)."""
        ahead, back = states or (self.states(text, 0), self.states(text, 1))
        half = ahead.shape[-1]
        odds = ahead @ self.p["out"][:half]
        odds += back @ self.p["out"][half:]
        odds += self.p["bias"]
        odds -= odds.max(axis=-1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=-1, keepdims=True)
        return odds

    def gradients(self, text: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all real bytes, by back-propagation through time."""
        saved: tuple[list, list] = ([], [])
        states = self.states(text, 0, saved[0]), self.states(text, 1, saved[1])
        d = self.label(text, states)
        d[:, np.arange(len(target)), target] -= 1
        d *= (real / real.sum())[..., None].astype(d.dtype)
        flat = d.reshape(-1, d.shape[-1])
        half = states[0].shape[-1]
        out = {"bias": flat.sum(axis=0), "out": np.concatenate([s.reshape(-1, half).T @ flat for s in states]),
               "b": np.empty_like(self.p["b"]), "h": np.zeros_like(self.p["h"])}
        for way in (0, 1):
            into = d @ self.p["out"][way * half:(way + 1) * half].T
            steps = np.empty((3, *into.shape), into.dtype)
            d_h = np.zeros_like(into[0])
            order = range(len(text)) if way == 0 else range(len(text) - 1, -1, -1)
            for t, (h, z, r, u, open_z, open_r, open_c, c) in zip(reversed(order), reversed(saved[way])):
                d_h = d_h + into[t]
                d_c = d_h * z * open_c
                d_z = d_h * (c - h) * open_z
                d_r = d_c * u * open_r
                steps[:, t] = d_z, d_r, d_c
                d_h = d_h * (1 - z)
                for gate, step in enumerate((d_z, d_r, d_c * r)):
                    out["h"][way, gate] += h.T @ step
                    d_h += step @ self.p["h"][way, gate].T
            seen = text.ravel()
            for gate in range(3):
                for i in range(half):
                    out["b"][way, gate, :, i] = np.bincount(seen, steps[gate, ..., i].ravel(), 256)
        return out


def train(texts: list[tuple[int, bytes]], classes: int, seed: int = 0, updates: int = 160, batch: int = 192, hidden: int = HIDDEN) -> ByteNetwork:
    """Fit a network to (class, text) pairs; every class fills an equal share of each batch."""
    rng = np.random.default_rng(seed)
    buf, offsets = letter_bytes(np.frombuffer(b"".join(t for _, t in texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for _, t in texts])]))
    start, length, text = stretches(offsets)
    kind = np.array([k for k, _ in texts])[text]
    own = [rng.permutation(np.flatnonzero(kind == k)) for k in range(classes)]
    own = [o for o in own if len(o)]
    net = ByteNetwork(classes, hidden, seed)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    share = -(-batch // max(1, len(own)))
    for step in range(1, updates + 1 if own else 1):
        pick = np.concatenate([o[np.arange((step - 1) * share, step * share) % len(o)] for o in own])
        gradients = net.gradients(*cut(buf, start[pick], length[pick]), kind[pick])
        size = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        rate = 0.02 * (1 - step / (updates + 1))
        for k, g in gradients.items():
            g = g / max(1.0, size)  # long dependencies may blow gradients up
            m, v = moment[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            net.p[k] -= (rate * m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def mean_labels(net: ByteNetwork, buf: np.ndarray, offsets: np.ndarray, at_once: int = 1024) -> np.ndarray:
    """Mean probability of each class over all bytes of every text; zeros for a text without letters."""
    buf, offsets = letter_bytes(buf, offsets)
    start, length, text = stretches(offsets)
    total = np.zeros((len(offsets) - 1, len(net.p["bias"])))
    order = np.argsort(length, kind="stable")  # stretches of like length waste no steps on filling
    for a in range(0, len(order), at_once):
        pick = order[a:a + at_once]
        bytes_, real = cut(buf, start[pick], length[pick])
        np.add.at(total, text[pick], np.einsum("tnk,tn->nk", net.label(bytes_), real.astype(np.float32)))
    return total / np.maximum(np.diff(offsets), 1)[:, None]


def labelled_sample(docs: DataFrame, per_language: int, most_bytes: int, seed: int) -> DataFrame:
    """(lang, text): whole texts of every language, chosen by a hash, as many as both bounds allow."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).where(F.octet_length("text") <= most_bytes)
    pick = F.xxhash64(F.lit(seed), "text")
    sized = usable.select("lang", pick.alias("pick"), F.octet_length("text").alias("size")).distinct()
    first = sized.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "size"))).where(F.col("nth") <= per_language)
    running = F.sum("size").over(Window.partitionBy("lang").orderBy("nth"))
    chosen = first.withColumn("total", running).where(F.col("total") <= most_bytes).select("lang", "pick")
    return usable.withColumn("pick", pick).join(F.broadcast(chosen), ["lang", "pick"]).select("lang", "text").distinct()


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", unknown: str = "und",
                       per_language: int = TEXTS_PER_LANGUAGE, most_bytes: int = BYTES_PER_LANGUAGE, seed: int = 0) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; only ``text`` is an input.

    ``labelled`` (text, lang) holds the rows to learn from: at most
    ``per_language`` different whole texts of each language, with
    ``most_bytes`` bytes in total; null languages teach nothing.  ``score`` is
    the mean probability of the predicted language over all bytes.  Null texts,
    and texts without a letter, are ``unknown`` with score 0, and so is every
    text if nothing could be learned.  Repeated rows and rows without an id get
    a row each.  Other columns are ignored.
    """
    sample = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = stage(labelled_sample(sample, per_language, most_bytes, seed), "language-texts").orderBy("lang", "text").collect()
    names = sorted({r["lang"] for r in rows})
    net = train([(names.index(r["lang"]), r["text"].encode()) for r in rows], len(names), seed) if names else None
    model = docs.sparkSession.sparkContext.broadcast((names, net))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, net = model.value
        for batch in batches:
            known, best, score = batch.column(2).to_numpy(zero_copy_only=False).astype(bool), np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            for a, b, buf, offsets in text_chunks(batch.column(1)) if net else ():
                mean = mean_labels(net, buf, offsets)
                best[a:b], score[a:b] = mean.argmax(axis=1), mean.max(axis=1).clip(0, 1)
            known &= net is not None
            found = [names[i] if k else unknown for i, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), has_letter.alias("known")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every corpus document: doc_id, held_out, lang_pred, score.

    Labels are held out, and never learned from, where the CRC-32 of the id's
    digits leaves 1 when divided by 3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
