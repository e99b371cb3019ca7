"""Text quality by attention over passages.

A document is a bag of passages with one label for the bag. Each passage is
encoded from the make-up of its characters and words; gated attention, learned
from the labels, decides how much each passage counts; and the weighted sum of
the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import slices
from orderlake.llm.words import find_words

PASSAGE_WORDS = 100
#: Labelled documents that the model is fitted on, chosen by a hash of their id.
SAMPLE = 3000
#: Characters counted in each passage: upper case, lower case, digits, and marks by kind.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:'\"()-?", "!", "|", "#$%&*+/<=>@[\\]^_`{}~")


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the text it belongs to. A text without a
    word has none."""
    words = find_words(texts)
    counts = words.counts()
    many = -(-counts // PASSAGE_WORDS)
    owner = np.repeat(np.arange(len(texts)), many)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    first = words.first[owner] + order * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.first[owner + 1])
    if not len(owner):
        return np.empty((0, len(KINDS) + 4)), owner
    a, b, size = words.starts[first], words.ends[last - 1], last - first
    letters = np.maximum(b - a, 1)
    columns = []
    for kind in KINDS:
        inside = np.zeros(256, dtype=np.int8)
        inside[list(kind.encode())] = 1
        total = np.cumsum(inside[words.data], dtype=np.int32)
        columns.append((total[b - 1] - total[a - 1]) / letters)
    place = np.repeat(np.arange(len(owner)), size).astype(np.uint64)
    pairs = np.sort((words.hashes() >> np.uint64(24)) | (place << np.uint64(40)))
    new = np.r_[True, pairs[1:] != pairs[:-1]]
    distinct = np.bincount((pairs[new] >> np.uint64(40)).astype(np.int64), minlength=len(owner))
    columns += [distinct / size, np.log(letters / size), np.log(size), np.log1p(counts[owner])]
    return np.sqrt(np.stack(columns, axis=1)), owner


@dataclass
class Attention:
    """Gated attention over encoded passages (Ilse and others, 2018). Passages
    come in the order of their bags, and every bag has one."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, owner: np.ndarray, bags: int) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((x - self.center) / self.scale, -8, 8)
        code = np.tanh(x @ w["code"] + w["code_0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        power = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        share = power / np.bincount(owner, power, bags)[owner]
        bag = np.add.reduceat(share[:, None] * code, np.searchsorted(owner, np.arange(bags)), axis=0)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_0"], -30, 30)))
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "bag": bag, "score": score}

    def gradients(self, x: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, owner, len(labels))
        wrong = (f["score"] - labels) / len(labels)
        to_bag = np.outer(wrong, w["out"])[owner]
        worth = (to_bag * f["code"]).sum(axis=1)
        mean = np.bincount(owner, f["share"] * worth, len(labels))[owner]
        to_power = (f["share"] * (worth - mean))[:, None]
        to_view = to_power * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_power * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = f["share"][:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "code": f["x"].T @ to_code,
            "code_0": to_code.sum(axis=0),
            "view": f["code"].T @ to_view,
            "gate": f["code"].T @ to_gate,
            "attend": ((f["view"] * f["gate"]) * to_power).sum(axis=0),
            "out": f["bag"].T @ wrong,
            "out_0": wrong.sum(),
        }


def fit_attention(x: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 200, width: int = 16, seed: int = 7) -> Attention:
    """Fit by Adam on the whole sample, with a small penalty on large weights."""
    draw = np.random.default_rng(seed)
    shapes = {"code": (x.shape[1], width), "code_0": (width,), "view": (width, width), "gate": (width, width), "attend": (width,), "out": (width,), "out_0": ()}
    weights = {k: draw.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s) for k, s in shapes.items()}
    model = Attention(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    speed = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, owner, labels).items():
            g = g + 1e-4 * weights[k]
            mean, square = speed[k]
            speed[k] = mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
            weights[k] = weights[k] - 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def held_out() -> Column:
    """Whether a row's label is kept from training: a fifth of all ids."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def train(df: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Attention | None:
    """Fit on at most ``sample`` labelled documents that are not held out, or
    return None if they don't hold both labels."""
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                x, owner = passages(part.column(1).cast(pa.binary()).to_pylist())
                columns = [part.column(i).take(pa.array(owner)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "quality", "x"])

    # the chosen ids are few by the bound above, so every task gets them
    texts = df.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("double"))
    kind = df.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"doc_id {kind}, quality double, x array<double>")
    found = rows.toPandas().sort_values("doc_id", kind="stable")
    if found["quality"].nunique() < 2:
        return None
    ids, owner = np.unique(found["doc_id"].to_numpy(), return_inverse=True)
    truth = np.zeros(len(ids))
    truth[owner] = found["quality"].to_numpy()
    return fit_attention(np.stack(found["x"].to_list()), owner, truth)


def scored(df: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` of every row: from 0 to 1, higher where label 1
    is likelier. Only the text is scored.

    Null and blank texts score 0. Without labels of both kinds every other
    text scores 0.5. Repeated rows and null ids give a row each.
    """
    model = train(df, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                x, owner = passages(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist())
                score = np.zeros(part.num_rows)
                filled = np.unique(owner)
                score[filled] = 0.5 if model is None else model.forward(x, np.searchsorted(filled, owner), len(filled))["score"]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], names=["doc_id", "score"])

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def good_documents(df: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns.
    Rows with a null ``doc_id`` stay."""
    poor = scored(df, labels).where(F.col("score") < least).select("doc_id").distinct()
    return df.join(poor, "doc_id", "left_anti").select(df.columns)
