"""Score documents by the pseudo-likelihood of a small masked language model.

The network predicts each word from the two words on either side. Words are hashed to codes
of three or more base-16 digits, more for a larger vocabulary; the digits are predicted one
after the other, so a softmax over 16 classes for each gives an exact probability. Words that
share a code divide its probability by their frequencies in the corpus. A document's score is
the sum of its words' conditional log-probabilities.

Training passes once over the whole corpus: every partition starts from the same weights and
learns from its own documents, and the partitions' weights are averaged by their word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrand.llm.hashing import slices, word_hashes
from logstrand.llm.tables import stored

#: Codes of the words around, which are also those of the shortest predicted codes.
CODES, DIGIT, WIDTH, DIGITS = 4096, 16, 16, 3
#: Digits are added until no more words than this share a code on average.
WORDS_PER_CODE = 16
#: Words that make up at least this share of the corpus are looked up in memory; there are 65,536 at most.
FREQUENT = 2.0**-16
#: Where the words of the window stand, seen from the masked one.
PLACES = (-2, -1, 1, 2)
BATCH, RATE = 4096, 0.1


def code_digits(n_words: int) -> int:
    """How many digits the codes of a vocabulary of ``n_words`` have."""
    digits = DIGITS
    while n_words > WORDS_PER_CODE * DIGIT**digits:
        digits += 1
    return digits


def shapes(digits: int) -> tuple[tuple[int, ...], ...]:
    """Shapes of the weights: window embeddings (the last code is the text's border), hidden bias,
    embeddings of the digits known so far, and the outputs of all digits with their biases."""
    return ((4, CODES + 1, WIDTH), (WIDTH,), (_first_known(digits), WIDTH), (digits, WIDTH, DIGIT), (digits, DIGIT))


def _first_known(k: int) -> int:
    """Where the embeddings of ``k`` known digits begin: after those of 1 to k - 1 digits."""
    return (DIGIT**k - DIGIT) // (DIGIT - 1)


def initial_weights(digits: int = DIGITS) -> list[np.ndarray]:
    """The weights that every partition starts from.

    The outputs start large, so hidden units keep their meaning while partitions learn apart,
    and their average is better than each of them.
    """
    random = np.random.default_rng(0)
    weights = [np.zeros(s, np.float32) for s in shapes(digits)]
    weights[0] += random.normal(0, 0.1, weights[0].shape)
    weights[3] += random.normal(0, 1, weights[3].shape)
    return weights


def windows(texts: pa.Array, digits: int = DIGITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of every word, the codes around it, and where each text's words begin."""
    words, at = word_hashes(texts, fold_case=True)
    return *_coded(words, at, digits), at


def _coded(words: np.ndarray, at: np.ndarray, digits: int) -> tuple[np.ndarray, np.ndarray]:
    near = (words % CODES).astype(np.int32)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    around = np.full((len(words), len(PLACES)), CODES, np.int32)
    for j, shift in enumerate(PLACES):
        to, source = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
        same = text[to] == text[source]
        around[to, j] = np.where(same, near[source], CODES)
    return (words % DIGIT**digits).astype(np.int64), around


def forward(weights: list[np.ndarray], codes: np.ndarray, around: np.ndarray):
    """The hidden states, and for each digit its class, its inputs and all log-probabilities.

    Log-probabilities have a row for each class, which numpy adds up much faster than columns.
    """
    places, bias, known, out, out_bias = weights
    hidden = places[0].take(around[:, 0], axis=0)
    for j in range(1, len(PLACES)):
        hidden += places[j].take(around[:, j], axis=0)
    hidden = np.tanh(hidden + bias)
    steps = []
    for k in range(len(out)):
        rest = DIGIT ** (len(out) - 1 - k)
        digit, seen = codes // rest % DIGIT, _first_known(k) + codes // (rest * DIGIT) if k else None
        inputs = hidden if seen is None else hidden + known.take(seen, axis=0)
        logits = out[k].T @ inputs.T + out_bias[k][:, None]
        logits -= logits.max(0)
        logits -= np.log(np.exp(logits).sum(0))
        steps.append((digit, seen, inputs, logits))
    return hidden, steps


def log_probabilities(weights: list[np.ndarray], codes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The log-probability of every word's code given the words around it."""
    found = np.empty(len(codes))
    for a in range(0, len(codes), BATCH):
        _, steps = forward(weights, codes[a : a + BATCH], around[a : a + BATCH])
        found[a : a + BATCH] = sum(logs[digit, np.arange(logs.shape[1])] for digit, _, _, logs in steps)
    return found


def row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` in order, and the sum of the values of each; the values repeat as often as needed."""
    order = np.argsort(rows)
    ordered = rows[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.add.reduceat(values.take(order % len(values), axis=0), starts, axis=0)


def learn(weights: list[np.ndarray], squares: list[np.ndarray], codes: np.ndarray, around: np.ndarray) -> None:
    """One step of AdaGrad on a batch, in place. Of the embeddings, only those in use are touched."""
    hidden, steps = forward(weights, codes, around)
    out = weights[3]
    back, known = np.zeros_like(hidden), []
    slopes, biases = np.empty_like(out), np.empty_like(weights[4])
    for k, (digit, seen, inputs, logs) in enumerate(steps):
        error = np.exp(logs)
        error[digit, np.arange(error.shape[1])] -= 1
        slopes[k], biases[k] = (error @ inputs).T, error.sum(1)
        into = error.T @ out[k].T
        back += into
        if seen is not None:
            known.append((seen, into))
    back *= 1 - hidden * hidden
    # The four windows' embeddings are rows of one table here.
    spots = (around + np.arange(len(PLACES)) * (CODES + 1)).T.ravel()
    flat = [w[0].reshape(-1, WIDTH) for w in (weights, squares)]
    _step(*flat, *row_sums(spots, back))
    _step(weights[2], squares[2], *row_sums(*map(np.concatenate, zip(*known, strict=True))))
    for i, slope in ((1, back.sum(0)), (3, slopes), (4, biases)):
        _step(weights[i], squares[i], slice(None), slope)


def _step(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray | slice, slope: np.ndarray) -> None:
    total = squares[rows] + slope * slope
    squares[rows] = total
    weights[rows] -= RATE * slope / (np.sqrt(total) + 1e-6)


def train(docs: DataFrame, text_col: str = "text", digits: int = DIGITS) -> list[np.ndarray]:
    """The weights after one pass over all texts; the initial ones if there are no words."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = initial_weights(digits), 0
        squares = [np.zeros_like(w) for w in weights]
        for batch in batches:
            for part in slices(batch, "text"):
                codes, around, _ = windows(part["text"], digits)
                for a in range(0, len(codes), BATCH):
                    learn(weights, squares, codes[a : a + BATCH], around[a : a + BATCH])
                n += len(codes)
        flat = np.concatenate([w.ravel() for w in weights]) * np.float32(n)
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "weights": pa.array([flat.tobytes()], pa.binary())})

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(learned, "n long, weights binary")
    # The vectors are added up in a tree, so the driver gets a few sums only.
    vectors = parts.rdd.map(lambda r: (r.n, np.frombuffer(r.weights, np.float32).astype(np.float64)))
    sizes = [int(np.prod(s)) for s in shapes(digits)]
    n, total = vectors.treeAggregate((0, np.zeros(sum(sizes))), _add, _add, depth=3)
    if not n:
        return initial_weights(digits)
    flat = np.split((total / n).astype(np.float32), np.cumsum(sizes)[:-1])
    return [w.reshape(s) for w, s in zip(flat, shapes(digits), strict=True)]


def _add(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    return a[0] + b[0], a[1] + b[1]


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of the corpus, as its hash, with how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, n = np.unique(word_hashes(part["text"], fold_case=True)[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(n)})

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame,
    weights: list[np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
    words: DataFrame | None = None,
) -> DataFrame:
    """Each document's words, the sum of their conditional log-probabilities, and the mean per word.

    ``words`` is the corpus's vocabulary; without it, the probabilities are those of the words'
    codes. A word that the vocabulary lacks counts like one that occurs once in a code of average
    frequency. Texts without words and nulls have the sum 0 and no mean. Repeated rows are scored
    one by one.
    """
    texts, digits = docs.select(F.col(id_col), F.col(text_col).alias("text")), len(weights[3])
    frequent, shares = np.zeros(0, np.int64), np.zeros(0)
    if words is not None:
        total = words.agg(F.sum("n")).first()[0] or 1
        code = Window.partitionBy(F.col("word").bitwiseAND(F.lit(DIGIT**digits - 1)))
        shared = stored(words.withColumn("share", F.log(F.col("n") / F.sum("n").over(code))), "word-shares")
        is_frequent = F.col("n") >= FREQUENT * total
        top = sorted((r.word, r.share) for r in shared.where(is_frequent).collect())
        frequent, shares = np.array([w for w, _ in top], np.int64), np.array([x for _, x in top], float)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, at = word_hashes(part["text"], fold_case=True)
                logs, own = log_probabilities(weights, *_coded(hashes, at, digits)), hashes.view(np.int64)
                rare = np.zeros(len(own), bool)
                if words_given:
                    place = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
                    rare = frequent[place] != own if len(frequent) else ~rare
                    logs[~rare] += shares[place[~rare]]
                sums = np.concatenate([[0.0], np.cumsum(logs)])
                ends = np.concatenate([[0], np.cumsum(rare)])[at]
                columns = [
                    part[id_col],
                    pa.array(np.diff(at)),
                    pa.array(sums[at[1:]] - sums[at[:-1]]),
                    pa.array(np.arange(row, row + part.num_rows)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[rare])),
                ]
                row += part.num_rows
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "log_likelihood", "_row", "_rare"])

    words_given = words is not None
    kind = texts.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(score, f"`{id_col}` {kind}, n_words long, log_likelihood double, _row long, _rare array<long>")
    if words_given:
        scored = stored(scored, "code-scores")
        unseen = -float(np.log(max(total / DIGIT**digits, 1.0)))
        rest = (
            scored.select("_row", F.explode("_rare").alias("word"))
            .join(shared.where(~is_frequent).select("word", "share"), "word", "left")
            .groupBy("_row")
            .agg(F.sum(F.coalesce("share", F.lit(unseen))).alias("_rest"))
        )
        both = F.col("log_likelihood") + F.coalesce("_rest", F.lit(0.0))
        scored = scored.join(rest, "_row", "left").withColumn("log_likelihood", both)
    per_word = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.select(id_col, "n_words", "log_likelihood", per_word.alias("per_word"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = stored(vocabulary(docs), "vocabulary")
    return score_texts(docs, train(docs, digits=code_digits(words.count())), words=words)
