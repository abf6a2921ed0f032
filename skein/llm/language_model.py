"""Log-likelihood of whole texts under a gated recurrent language model.

Texts are words between ASCII white space, with A to Z in lower case, then an end
mark.  Word counts cover all training texts and come from a distributed count.

The model is a gated recurrent unit over the ``CLASSES`` squared most frequent
words, trained in numpy by truncated backpropagation: gradients go back ``STEPS``
words, while the state runs on.  Its softmax has two factors, first the class of
a word and then the word in its class, so a step costs two small products
instead of one over the vocabulary.  All other words form a class of their own,
within which they have smoothed counts as probabilities.  The output starts as
the word counts and learns from there.

Training is data-parallel and takes in every word once: the training texts are cut
into successive windows of ``SPAN`` words, which are dealt over the tasks, so that a
long text is shared work.  Each of ``ROUNDS`` rounds has its part of the windows;
tasks learn from their own ones, and after the round their weights are averaged.

Scoring carries the state from the first word of a text to its end mark, however
long it is.  Null texts count as empty and consist of the end mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.storage import scratch_folder

HIDDEN = 16
CLASSES = 45
SPAN, STEPS = 64, 16
#: Windows that learn together: one in ``UPDATES`` of a task's share, within these bounds.
UPDATES, BATCH = 40, (32, 512)
ROUNDS = 3
RATE = 0.05
#: Rows that are computed together, few enough for a processor's cache.
TOGETHER = 1024
#: Exponents that 32 bits can hold the exponential of, with some room for sums.
LARGEST = 80
#: So many frequent words are known to every task; the counts of others are joined.
FREQUENT = 65_536
SMOOTHING = 0.1
#: No word is empty, so this can stand for the end of a text.
END = b""


def split_words(text: str | None) -> list[bytes]:
    """The words of one text and its end mark."""
    return [*(text or "").encode().lower().split(), END]


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``split_words`` of all texts in one array, and how many each text has."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    # The space at the end makes an empty word there, which is the end mark.
    lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, "", " "))
    words, edges = lists.values.cast(pa.binary()), lists.offsets.to_numpy()
    # White space at the start, or nothing but the added space, makes one there as well.
    extra = pc.equal(pc.binary_length(words.take(pa.array(edges[:-1]))), 0).to_numpy(zero_copy_only=False)
    if extra.any():
        kept = np.ones(len(words), dtype=bool)
        kept[edges[:-1][extra]] = False
        words = words.filter(pa.array(kept))
    return words, np.diff(edges) - extra


def find_words(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Each word's place in ``known``, or -1."""
    return pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``docs``, end marks included; written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(split_texts(batch["text"])[0])
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])

    path = scratch_folder(docs.sparkSession, "words")
    docs.select("text").mapInArrow(run, "word BINARY, n LONG").groupBy("word").agg(
        F.sum("n").alias("n")
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """At most ``FREQUENT`` words with their counts, the most frequent first.

    Words of similar counts are taken together or not at all, so that only the words
    of the result travel to the driver, and not as many from each task.
    """
    level = F.floor(16 * F.log2("n"))
    least, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > FREQUENT:
            break
        least = row.level
    if least is None:
        return []
    found = [(bytes(row.word), row.n) for row in counts.where(level >= least).collect()]
    return sorted(found, key=lambda item: (-item[1], item[0]))


def _parts(low: int, high: int) -> Iterator[slice]:
    """``low`` to ``high`` in parts whose arrays fit a processor's cache."""
    return (slice(at, min(at + TOGETHER, high)) for at in range(low, high, TOGETHER))


def _exponents(
    states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, steep: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's exponents over the choices, and where its chosen one lies in the flat array."""
    x = states @ weights
    if steep:
        np.clip(x, -LARGEST, LARGEST, out=x)
    return x, np.arange(0, x.size, x.shape[1]) + chosen


def _log_softmax(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, steep: bool) -> np.ndarray:
    """The logarithm of each row's chosen probability."""
    x, places = _exponents(states, weights, chosen, steep)
    own = x.take(places)
    np.exp(x, out=x)
    return own - np.log(x @ np.ones(x.shape[1], dtype=x.dtype))


def _softmax_errors(
    states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, steep: bool, grad: np.ndarray
) -> np.ndarray:
    """The loss's gradient by the states; adds that by the weights to ``grad``."""
    x, places = _exponents(states, weights, chosen, steep)
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], dtype=x.dtype)
    x.ravel()[places] -= sums
    # The narrow arrays are divided by the sums, not the wide one.
    sums = sums[:, None]
    grad += (states / sums).T @ x
    back = x @ weights[:-1].T
    back /= sums
    return back


class Model:
    """Word k > 0 is the (k - 1) % CLASSES-th of class (k - 1) // CLASSES; 0 is any other word.

    ``inputs`` and ``recurrent`` have a block for each of the gates "keep" and "reset" and for
    the new state. The last row of ``classes`` and of each of ``words`` is the bias.
    """

    SHAPES = {
        "inputs": (3, CLASSES**2 + 1, HIDDEN),
        "recurrent": (3, HIDDEN, HIDDEN),
        "classes": (HIDDEN + 1, CLASSES + 1),
        "words": (CLASSES, HIDDEN + 1, CLASSES),
    }

    def __init__(self, weights: np.ndarray):
        self.flat = weights.astype(np.float32)
        at = 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, counts: np.ndarray, others: float) -> Model:
        """``counts`` of the words 1 and up, ``others`` of all the rest together."""
        model = cls(np.zeros(sum(int(np.prod(shape)) for shape in cls.SHAPES.values())))
        draw = np.random.default_rng(1)
        for blocks in (model.inputs, model.recurrent):
            by_row = blocks.swapaxes(0, 1)
            by_row[:] = draw.normal(0, 0.3, by_row.shape)
        full = np.full(CLASSES**2, 1e-3)
        full[: len(counts)] = counts
        full = full.reshape(CLASSES, CLASSES)
        model.classes[-1] = np.log(np.r_[full.sum(axis=1), max(others, 1e-3)])
        model.words[:, -1] = np.log(full)
        return model

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after ``word``, and what backpropagation needs."""
        x, u = self.inputs.take(word, axis=1), state @ self.recurrent
        gates = x[:2]
        gates += u[:2]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates
        new = x[2]
        new += reset * u[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, (state, keep, reset, new, u[2])

    def log_likelihood(self, states: np.ndarray, words: np.ndarray, grad: Model | None = None):
        """Natural log of each word's probability after its state, and None; with ``grad``, None and
        the gradient of the loss by the states, while those of the weights are added to ``grad``."""
        kinds = np.where(words > 0, (words - 1) // CLASSES, CLASSES)
        # Grouped by class, so that each class is one slice.
        order = np.argsort(kinds.astype(np.uint8), kind="stable")
        kinds, inside = kinds.take(order), (words.take(order) - 1) % CLASSES
        edges = np.searchsorted(kinds, np.arange(CLASSES + 1)).tolist()
        grouped = np.ones((len(words), HIDDEN + 1), dtype=np.float32)
        grouped[:, :-1] = states.take(order, axis=0)
        # States lie between -1 and 1, so the weights tell how large exponents can get.
        steep = max(np.abs(self.classes).sum(axis=0).max(), np.abs(self.words).sum(axis=1).max()) > LARGEST
        found = np.empty((len(words), HIDDEN), dtype=np.float32) if grad else np.empty(len(words))
        for part in _parts(0, len(words)):
            given = grouped[part], self.classes, kinds[part], steep
            found[part] = _softmax_errors(*given, grad.classes) if grad else _log_softmax(*given)
        for kind in range(CLASSES):
            for part in _parts(edges[kind], edges[kind + 1]):
                given = grouped[part], self.words[kind], inside[part], steep
                found[part] += _softmax_errors(*given, grad.words[kind]) if grad else _log_softmax(*given)
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        found = found.take(places, axis=0)
        return (None, found) if grad else (found, None)

    def learn(self, windows: np.ndarray, squares: np.ndarray) -> None:
        """Adagrad steps over ``windows`` of word numbers, one for each ``STEPS`` words."""
        state = np.zeros((len(windows), HIDDEN), dtype=np.float32)
        for low in range(0, windows.shape[1], STEPS):
            words, grad = windows[:, low : low + STEPS].T, Model(np.zeros_like(self.flat))
            before_all = np.empty((*words.shape, HIDDEN), dtype=np.float32)
            # What an error of the state after a word is multiplied with to give those of the word's
            # three inputs and, last, of what the state before it gives to the new state.
            factors = np.empty((4, *words.shape, HIDDEN), dtype=np.float32)
            keeps = []
            for t, word in enumerate(words):
                before_all[t] = state
                state, (before, keep, reset, new, u) = self.step(state, word)
                keeps.append(keep)
                change = 1 - keep
                np.multiply((before - new) * keep, change, out=factors[0, t])
                change *= 1 - new * new
                factors[2, t] = change
                change *= reset
                factors[3, t] = change
                np.multiply(change * u, 1 - reset, out=factors[1, t])
            before_all = before_all.reshape(-1, HIDDEN)
            _, back = self.log_likelihood(before_all, words.ravel(), grad)
            back = back.reshape(*words.shape, HIDDEN)
            error = np.zeros_like(state)
            for t in reversed(range(len(words))):
                changes = factors[:, t]
                changes *= error
                error *= keeps[t]
                error += back[t]
                for block, weights in zip((0, 1, 3), self.recurrent):
                    error += changes[block] @ weights.T
            changes = factors.reshape(4, -1, HIDDEN)
            for block, weights in zip((0, 1, 3), grad.recurrent):
                weights += before_all.T @ changes[block]
            order = np.argsort(words.ravel().astype(np.int16), kind="stable")
            used, starts = np.unique(words.ravel()[order], return_index=True)
            for block, weights in zip(changes, grad.inputs):
                weights[used] = np.add.reduceat(block.take(order, axis=0), starts)
            gradient = grad.flat
            gradient /= len(windows)
            squares += gradient * gradient
            gradient *= RATE
            gradient /= np.sqrt(squares) + 1e-6
            self.flat -= gradient

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-likelihood of each text, given as word numbers; the state runs through."""
        out = np.empty(len(texts))
        order = np.argsort([-len(text) for text in texts], kind="stable")
        for first in range(0, len(order), TOGETHER):
            chosen = order[first : first + TOGETHER]
            out[chosen] = self._score_sorted([texts[i] for i in chosen])
        return out

    def _score_sorted(self, texts: list[np.ndarray]) -> np.ndarray:
        """``score`` of texts that are in falling order of length."""
        sizes = np.array([len(text) for text in texts])
        total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), dtype=np.float32)
        low = 0
        while low < sizes[0]:
            # Those that go on are the first ones.
            active = int(np.searchsorted(-sizes, -low, side="left"))
            high = min(low + max(1, 16_384 // active), int(sizes[0]))
            block = np.zeros((high - low, active), dtype=np.int64)
            for k in range(active):
                part = texts[k][low:high]
                block[: len(part), k] = part
            going = np.searchsorted(-sizes, -np.arange(low, high), side="left")
            states = []
            for word, active in zip(block, going.tolist()):
                states.append(state[:active])
                state, _ = self.step(states[-1], word[:active])
            inside = np.arange(block.shape[1]) < going[:, None]
            found, _ = self.log_likelihood(np.concatenate(states), block[inside])
            total += np.bincount(np.nonzero(inside)[1], found, minlength=len(texts))
            low = high
        return total


def cut_windows(docs: DataFrame, known: list[bytes]) -> DataFrame:
    """(turn, words) with all words of ``docs`` (text), ``SPAN`` a row; written once.

    ``words`` has two bytes a word: its place in ``known`` from 1, or 0.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, values = 0, pa.array(known, pa.binary())
        for batch in batches:
            words, sizes = split_texts(batch["text"])
            numbers = (find_words(words, values) + 1).astype(np.int16)
            # Windows lie one behind the other, so their starts are all that a column of them needs.
            windows = -(-sizes // SPAN)
            inside = np.arange(windows.sum()) - np.repeat(windows.cumsum() - windows, windows)
            starts = np.repeat(sizes.cumsum() - sizes, windows) + SPAN * inside
            edges = (numbers.itemsize * np.append(starts, len(numbers))).astype(np.int32)
            column = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(numbers)]
            )
            places = pa.array(np.arange(given, given + len(starts)))
            given += len(starts)
            yield pa.RecordBatch.from_arrays([places, column], ["place", "words"])

    path = scratch_folder(spark, "windows")
    # Dealt by their running number, so that neither long nor repeated texts fill one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.select("text").mapInArrow(run, "place LONG, words BINARY").repartition(tasks, "place").select(
        (F.col("place") % ROUNDS).cast("int").alias("turn"), "words"
    ).write.partitionBy("turn").parquet(path)
    return spark.read.schema("words BINARY, turn INT").parquet(path)


def train(docs: DataFrame, frequent: list[tuple[bytes, int]], n_tokens: int) -> np.ndarray:
    """The weights after all rounds over ``docs`` (text)."""
    spark = docs.sparkSession
    known = frequent[: CLASSES**2]
    table = cut_windows(docs, [word for word, _ in known])
    counts = np.array([n for _, n in known], dtype=np.float64)
    weights = Model.start(counts, n_tokens - counts.sum()).flat

    share = n_tokens // (SPAN * ROUNDS * int(spark.conf.get("spark.sql.shuffle.partitions")))
    together = int(np.clip(share // UPDATES, *BATCH))
    for turn in range(ROUNDS):
        current = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, seen = Model(current.value.copy()), 0
            squares = np.full_like(model.flat, 1e-4)
            for batch in batches:
                # Windows of equal length learn together.
                by_size = sorted(batch["words"], key=len)
                sizes = np.array([len(words) // 2 for words in by_size])
                for size in np.unique(sizes):
                    low, high = np.searchsorted(sizes, (size, size + 1))
                    for first in range(low, high, together):
                        joined = b"".join(by_size[first : min(first + together, high)])
                        chosen = np.frombuffer(joined, dtype=np.int16).reshape(-1, size).astype(np.int64)
                        model.learn(chosen, squares)
                        seen += chosen.size
            if seen:
                yield pd.DataFrame({"weights": [model.flat.astype(np.float64)], "seen": [float(seen)]})

        learned = table.where(F.col("turn") == turn).mapInPandas(learn, "weights ARRAY<DOUBLE>, seen DOUBLE")
        mean = Summarizer.metrics("mean")
        # Averaged in groups of tasks first, so that no task reads the weights of all.
        groups = (
            learned.select(array_to_vector("weights").alias("w"), "seen", (F.spark_partition_id() % 64).alias("g"))
            .groupBy("g")
            .agg(mean.summary(F.col("w"), F.col("seen")).alias("s"), F.sum("seen").alias("seen"))
        )
        # Grouped by nothing but a constant: without any windows there is no row.
        average = groups.groupBy(F.lit(True)).agg(mean.summary(F.col("s.mean"), F.col("seen")).alias("s"))
        row = average.select(vector_to_array("s.mean").alias("w")).first()
        weights = weights if row is None else np.array(row.w, dtype=np.float32)
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text) after learning from ``training`` (text).

    - ``n_tokens``, ``n_known``: words and end mark; those that the training texts have
    - ``train_tokens``: words and end marks of the training texts
    - ``base_score``: log10 probability by smoothed word counts alone
    - ``score``: log10 probability by the model
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = count_words(training)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = frequent_words(counts)
    weights = train(training, frequent, totals[0])
    inside = sum(n for _, n in frequent[: CLASSES**2])
    shared = spark.sparkContext.broadcast((weights, frequent))
    n_model = min(len(frequent), CLASSES**2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, frequent = shared.value
        model = Model(weights)
        known = pa.array([word for word, _ in frequent], pa.binary())
        # The last entry serves words that aren't frequent, whose counts are joined later.
        logs = np.log10(np.array([n for _, n in frequent] + [1 - SMOOTHING]) + SMOOTHING)
        for batch in batches:
            texts, parts = [], []
            # The model takes all texts at once, but only their numbers; words are held for a few.
            for part in _parts(0, batch.num_rows):
                given = batch.slice(part.start, part.stop - part.start)
                words, sizes = split_texts(given["text"])
                found, starts = find_words(words, known), sizes.cumsum() - sizes
                is_rare = found < 0
                other = is_rare | (found >= n_model)
                texts += np.split(np.where(other, 0, found + 1).astype(np.int16), starts[1:])
                own = logs.take(found, mode="wrap")
                rare_edges = np.append(0, np.add.reduceat(is_rare, starts, dtype=np.int32).cumsum())
                columns = {
                    "doc_id": given["doc_id"],
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "n_other": pa.array(np.add.reduceat(other, starts, dtype=np.int64)),
                    "base": pa.array(np.add.reduceat(own, starts)),
                    "other": pa.array(np.add.reduceat(own * other, starts)),
                    "rare": pa.ListArray.from_arrays(
                        pa.array(rare_edges, pa.int32()), words.filter(pa.array(is_rare))
                    ),
                }
                parts.append(pa.RecordBatch.from_pydict(columns))
            if parts:
                scores = pa.array(model.score(texts) / np.log(10))
                yield from pa.Table.from_batches(parts).append_column("model", scores).to_batches()

    path = scratch_folder(spark, "scores")
    docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_tokens LONG, n_other LONG, base DOUBLE, other DOUBLE, rare ARRAY<BINARY>, model DOUBLE",
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
            F.sum(F.col("n").isNull().cast("long")).alias("n_unknown"),
        )
    )
    whole = float(np.log10(totals[0] + SMOOTHING * (totals[1] + 1)))
    rest = float(np.log10(totals[0] - inside + SMOOTHING * (totals[1] - n_model + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("n_unknown", F.lit(0))).alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + F.col("other") + rare_log - F.col("n_other") * rest).alias("score"),
    )
