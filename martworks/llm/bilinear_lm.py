"""Log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a symbol from the two before it.  Frequent words are
symbols of their own; all other words share symbols by their last two
letters.  A word's probability is that of its symbol, times that of the word
among the symbol's words after the symbol before it, so the probabilities of
all words and one unseen word per shared symbol add up to 1.  Every word seen
``SEEN`` times has a vector of its own for this, however many there are; the
others count by their share.

All training documents take part: their words are counted by Spark, then every
text is cut once more and written as word numbers, which all later steps read.  In
each round every task trains its own copy of the model on its texts; the
copies are averaged, weighted by their tokens.  The vectors of single words are
then fitted from sums over all their places in the texts.

Counts and vectors of the ``HEAD`` most frequent words are sent to the
executors; all other words are joined with theirs, so the vocabulary may have
any size.

Results in odd cases: a null or empty text is its end token alone; documents
without an id are held out; without training documents every word counts as unseen; repeated rows each get their
own result; an empty table gives an empty one; other columns are dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from operator import add
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from martworks.llm.columns import few_rows, remainder
from martworks.session import new_run_dir
from martworks.sources.tables import read_table

#: Words whose counts are sent to the executors, and those with a symbol of their own.
HEAD, OWN, SHARED = 100_000, 512, 128
SYMBOLS, SIZE = OWN + SHARED, 24
#: How often a word with a vector of its own is seen at least.
SEEN = 10
#: Added to every count.
MORE = 0.1
#: The end of a text, as a word.
END = ""
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def tokens(text: str | None) -> list[str]:
    """The words of a text, with A-Z in small letters, and the end."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(_BLANKS)  # of bytes, lower() changes A-Z only
    return [w for w in raw.decode("utf-8", "surrogatepass").split(" ") if w] + [END]


def shared_symbol(word: str) -> int:
    """Symbol of a word without one of its own."""
    return OWN + crc32(word[-2:].encode("utf-8", "surrogatepass")) % SHARED


def _shared_symbol(word: Column) -> Column:
    return F.crc32(F.substring(word, -2, 2).cast("binary")) % SHARED


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, and totals of all words and of each shared symbol's words."""

    counts: dict[str, int]
    symbols: dict[str, int]
    tokens: int
    distinct: int
    shared_tokens: np.ndarray
    shared_distinct: np.ndarray
    head_symbols: np.ndarray  # of the words in ``counts``, in their order

    def shared_mass(self) -> np.ndarray:
        return self.shared_tokens + MORE * (self.shared_distinct + 1)


def count_words(docs: DataFrame, path: str) -> tuple[DataFrame, Vocabulary]:
    """Write and read (word, n) for all words of (text), and summarise them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(tokens(text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    words = docs.sparkSession.read.parquet(path)
    head = [(r.word, r.n) for r in words.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(HEAD).collect()]
    own = {w: i for i, w in enumerate([END, *(w for w, _ in head if w != END)][:OWN])}
    totals = words.where(~F.col("word").isin(list(own))).groupBy(_shared_symbol(F.col("word")).alias("s")).agg(F.sum("n"), F.count("n")).collect()
    shared = np.zeros((2, SHARED))
    for symbol, n, distinct in totals:
        shared[:, symbol] = n, distinct
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    symbols = np.array([own[w] if w in own else shared_symbol(w) for w, _ in head] or [0], dtype=np.int64)
    return words, Vocabulary(dict(head), own, n, distinct, *shared, symbols)


def cut_texts(docs: DataFrame, vocabulary: Vocabulary, path: str) -> DataFrame:
    """Write and read the documents with their words in place of ``text``:
    ``numbers`` has the place of each word in ``Vocabulary.counts`` or, for the
    words listed in ``rare``, -1 less their symbol (32 bits each)."""
    kept = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value.counts)}
        for batch in few_rows(batches):
            split = [tokens(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, split)])
            words = list(chain.from_iterable(split))
            numbers = np.fromiter(map(number.get, words, repeat(-1)), dtype=np.int32, count=len(words))
            places = np.flatnonzero(numbers < 0)
            rare = [words[i] for i in places.tolist()]
            numbers[places] = [-1 - shared_symbol(w) for w in rare]
            raw = pa.Array.from_buffers(pa.binary(), len(split), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(numbers)])
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {
                "numbers": raw, "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(places, ends), pa.int32()), pa.array(rare, pa.string()))})

    schema = StructType(docs.select(*kept).schema.fields).add("numbers", BinaryType()).add("rare", ArrayType(StringType()))
    docs.select(*kept, "text").mapInArrow(cut, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_numbers(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the texts in a column ``numbers``: how many words each has, the place
    of each word in ``Vocabulary.counts`` (-1: not there), the symbols with two
    ends before each text, and where each word stands in them."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) // 4
    numbers = np.frombuffer(b"".join(column.to_pylist()), np.int32)
    at = np.arange(len(numbers)) + np.repeat(np.arange(len(sizes)), sizes) + 2
    symbols = np.full(len(numbers) + len(sizes) + 2, vocabulary.symbols.get(END, 0))
    symbols[at] = np.where(numbers < 0, -1 - numbers, vocabulary.head_symbols[np.maximum(numbers, 0)])
    return sizes, np.maximum(numbers, -1), symbols, at


def _cells(symbols: np.ndarray) -> np.ndarray:
    """Where the row of each symbol lies in a flat matrix."""
    return symbols[:, None] * SIZE + np.arange(SIZE)


def _sums(cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each symbol, given its :func:`_cells`."""
    return np.bincount(cells.ravel(), weights=rows.ravel(), minlength=SYMBOLS * SIZE).reshape(SYMBOLS, SIZE).astype(np.float32)


@dataclass(frozen=True)
class WordVectors:
    """Biases and vectors of words with a shared symbol.  ``path`` has (word, n,
    head, vector) of those seen ``SEEN`` times, ``head`` the vectors by place in
    ``Vocabulary.counts``, and ``wholes`` the logarithm of the normaliser of
    each shared symbol after each symbol."""

    path: str
    head: np.ndarray
    wholes: np.ndarray


@dataclass
class Bilinear:
    """Vectors of context and predicted symbols, a matrix for each place in the context, and biases."""

    context: np.ndarray
    places: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    words: WordVectors | None = None

    @classmethod
    def new(cls, frequency: np.ndarray) -> Bilinear:
        rng = np.random.default_rng(0)
        draw = lambda *s: (rng.standard_normal(s) * 0.1).astype(np.float32)
        return cls(draw(SYMBOLS, SIZE), np.stack([np.eye(SIZE)] * 2).astype(np.float32), draw(SYMBOLS, SIZE),
                   np.log(frequency).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.places, self.output, self.bias]

    def pack(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    @classmethod
    def unpack(cls, flat: np.ndarray) -> Bilinear:
        shapes = [(SYMBOLS, SIZE), (2, SIZE, SIZE), (SYMBOLS, SIZE), (SYMBOLS,)]
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        return cls(*(x.reshape(s).astype(np.float32) for x, s in zip(np.split(flat, cuts), shapes)))

    def train(self, symbols: np.ndarray, noise: np.ndarray, seed: int, past: list[np.ndarray], rate: float = 0.1,
              batch: int = 4096, samples: int = 32) -> None:
        """One pass over the symbols of some texts: tell each true symbol from
        noise drawn by frequency.  ``past`` holds sums of squared slopes,
        which shorten the steps (Adagrad)."""
        rng = np.random.default_rng(seed)
        drawn = np.searchsorted(np.cumsum(noise), rng.random((len(symbols) // batch + 1, samples))).clip(0, SYMBOLS - 1)
        expected = np.log(samples * noise).astype(np.float32)
        for i, at in enumerate(range(2, len(symbols), batch)):
            true = symbols[at:at + batch]
            before, cells = [symbols[at - k:at - k + len(true)] for k in (1, 2)], _cells(symbols[at - 2:at + len(true)])
            predicted, wanted = self._predicted(*before), self.output.take(true, axis=0)
            false = drawn[i]
            good = np.einsum("ij,ij->i", predicted, wanted) + (self.bias - expected)[true]
            bad = predicted @ self.output[false].T
            bad += self.bias[false] - expected[false]
            up = 1 / (1 + np.exp(good.clip(-30, 30)))          # slope for the true symbols
            np.exp(np.negative(bad.clip(-30, 30, out=bad), out=bad), out=bad)
            bad += 1
            down = np.divide(-1, bad, out=bad)                 # and for the noise
            slope = down @ self.output[false]
            wanted *= up[:, None]
            slope += wanted
            output = _sums(cells[2:], up[:, None] * predicted)
            np.add.at(output, false, down.T @ predicted)
            bias = np.bincount(true, weights=up, minlength=SYMBOLS)
            np.add.at(bias, false, down.sum(axis=0))
            places = [_sums(cells[2 - k:2 - k + len(true)], slope) for k in (1, 2)]
            slopes = [sum(x @ p.T for x, p in zip(places, self.places)), np.stack([self.context.T @ x for x in places]),
                      output, bias.astype(np.float32)]
            for value, sum_of_squares, x in zip(self.parts(), past, slopes):
                x = x / len(true)
                sum_of_squares += x * x
                value += rate * x / np.sqrt(sum_of_squares + 1e-8)

    def last_symbols(self) -> np.ndarray:
        """1 and the vector of each symbol as the last of a context."""
        return np.hstack([np.ones((SYMBOLS, 1)), self.context @ self.places[0]]).astype(np.float32)

    def _predicted(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        found = (self.context @ self.places[0]).take(last, axis=0)
        found += (self.context @ self.places[1]).take(before, axis=0)
        return found

    def log_probabilities(self, symbols: np.ndarray, wholes: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of each symbol's probability after the two before
        it, from the third on.  ``wholes`` keeps the normaliser of each context
        between calls: SYMBOLS * SYMBOLS numbers, NaN at first."""
        if wholes is None:
            wholes = np.full(SYMBOLS * SYMBOLS, np.nan, dtype=np.float32)
        context = symbols[1:-1] * SYMBOLS + symbols[:-2]
        new = np.unique(context[np.isnan(wholes[context])])
        for at in range(0, len(new), 2048):
            part = new[at:at + 2048]
            score = self._predicted(part // SYMBOLS, part % SYMBOLS) @ self.output.T
            score += self.bias
            most = score.max(axis=1)
            score -= most[:, None]
            wholes[part] = most + np.log(np.exp(score, out=score).sum(axis=1))
        true = symbols[2:]
        return np.einsum("ij,ij->i", self._predicted(symbols[1:-1], symbols[:-2]), self.output[true]) + self.bias[true] - wholes[context]


def fit_words(counts: np.ndarray, sums: np.ndarray, after: np.ndarray, last: np.ndarray, share: np.ndarray,
              steps: int = 8, prior: float = 1.0) -> np.ndarray:
    """Bias and vector of each word (Poisson regression by Newton's method), from
    its count, the sum of the vectors before it, how often its symbol comes
    ``after`` each symbol, and its share among the symbol's words."""
    found = np.zeros((len(counts), SIZE + 1), dtype=np.float32)
    found[:, 0] = np.log(share)
    target, squares = np.column_stack([counts, sums]), (last[:, :, None] * last[:, None, :]).reshape(len(last), -1)
    for _ in range(steps):
        expected = after * np.exp((found @ last.T).clip(-30, 3))
        slope = target - expected @ last - prior * (found - np.log(share)[:, None] * (np.arange(SIZE + 1) == 0))
        curve = (expected @ squares).reshape(-1, SIZE + 1, SIZE + 1) + prior * np.eye(SIZE + 1)
        step = np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
        found += step / np.maximum(1, np.abs(step @ last.T).max(axis=1, keepdims=True) / 2)  # no chance changes by more than e^2 at once
    return found


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sums of (n, total)."""
    seen, total = 0, 0.0
    for batch in batches:
        for n, raw in zip(batch.column("n").to_pylist(), batch.column("total").to_pylist()):
            seen, total = seen + n, total + np.frombuffer(raw)
    if seen:
        yield pa.RecordBatch.from_pydict({"n": pa.array([seen]), "total": pa.array([total.tobytes()])})


def _total(sums: DataFrame) -> list[np.ndarray]:
    """Add up (n, total) of all tasks in steps, so that neither a task nor the
    driver takes a row from every task; gives the sum of n and that of the totals."""
    schema = "n long, total binary"
    parts = sums.withColumn("task", F.spark_partition_id()).repartition("task").select("n", "total").mapInArrow(_add, schema) \
        .repartition(8).mapInArrow(_add, schema).collect()
    return [sum(r.n for r in parts), sum(np.frombuffer(r.total) for r in parts)] if parts else []


def _last_table(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """(last, w0, w1, ...) with a row for each symbol, small enough to be sent to all tasks."""
    names = ", ".join(f"w{k} double" for k in range(vectors.shape[1]))
    return F.broadcast(spark.createDataFrame([(i, *row) for i, row in enumerate(vectors.tolist())], f"last int, {names}"))


def train_words(docs: DataFrame, vocabulary: Vocabulary, model: Bilinear, follows: np.ndarray, path: str) -> WordVectors:
    """Vectors of the words of (numbers, rare), written to ``path``.  ``follows``
    counts each shared symbol after each symbol."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model.last_symbols(), follows))

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum of the vectors before each word of ``Vocabulary.counts`` with a shared symbol."""
        own, vectors, _ = shared.value
        sums = np.zeros((SIZE, len(own.counts)))
        for batch in few_rows(batches):
            _, numbers, symbols, at = read_numbers(batch.column("numbers"), own)
            several = np.flatnonzero((numbers >= 0) & (symbols[at] >= OWN))
            places, last = numbers[several], symbols[at[several] - 1]
            for k in range(SIZE):
                sums[k] += np.bincount(places, weights=vectors[:, k + 1][last], minlength=sums.shape[1])
        names, seen = list(own.counts), np.flatnonzero(sums.any(axis=0))
        for at in range(0, len(seen), 10_000):
            part = seen[at:at + 10_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array([names[i] for i in part.tolist()], pa.string())} | {f"w{k + 1}": pa.array(sums[k][part]) for k in range(SIZE)})

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each place of a rare word, with the symbol before it."""
        for batch in few_rows(batches):
            _, numbers, symbols, at = read_numbers(batch.column("numbers"), shared.value[0])
            yield pa.RecordBatch.from_pydict({"word": batch.column("rare").flatten(), "last": pa.array(symbols[at[numbers < 0] - 1], pa.int32())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors, after = shared.value
        mass = own.shared_mass()
        for batch in few_rows(batches):
            words = batch.column("word").to_pylist()
            sums = np.column_stack([batch.column(f"w{k}").to_numpy() for k in range(1, SIZE + 1)])
            n = np.array([own.counts.get(w, k) for w, k in zip(words, batch.column("n").to_pylist())], dtype=np.int64)
            often = np.flatnonzero(n >= SEEN)
            symbols = np.array([shared_symbol(words[i]) - OWN for i in often.tolist()], dtype=np.int64)
            words = [words[i] for i in often.tolist()]
            found = fit_words(n[often], sums[often], after[symbols], vectors, (n[often] + MORE) / mass[symbols])
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.string()), "n": pa.array(n[often]), "head": pa.array([w in own.counts for w in words], pa.bool_()),
                "vector": pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * (SIZE + 1), pa.int32()), pa.array(found.ravel(), pa.float32()))})

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors, _ = shared.value
        mass, total, seen = own.shared_mass(), np.zeros((SHARED, SYMBOLS)), 0
        for batch in few_rows(batches):
            symbols = np.array([shared_symbol(w) - OWN for w in batch.column("word").to_pylist()], dtype=np.int64)
            found = batch.column("vector").flatten().to_numpy().reshape(-1, SIZE + 1)
            more = np.exp((found @ vectors.T).astype(float)) - ((batch.column("n").to_numpy() + MORE) / mass[symbols])[:, None]
            np.add.at(total, symbols, more)
            seen += len(symbols)
        if seen:
            yield pa.RecordBatch.from_pydict({"n": pa.array([seen]), "total": pa.array([total.tobytes()])})

    columns = [f"w{k}" for k in range(1, SIZE + 1)]
    total = [F.sum(c).alias(c) for c in columns]
    frequent = docs.select("numbers").mapInArrow(add_frequent, "word string, " + ", ".join(f"{c} double" for c in columns)).groupBy("word").agg(
        F.lit(0).cast("long").alias("n"), *total)
    # Dealt by word before the vectors are joined, so that only words and symbols are shuffled.
    rare = docs.select("numbers", "rare").mapInArrow(find_rare, "word string, last int").repartition("word").join(
        _last_table(spark, model.last_symbols()), "last").groupBy("word").agg(F.count(F.lit(1)).alias("n"), *total).where(F.col("n") >= SEEN)
    frequent.unionByName(rare).mapInArrow(fit, "word string, n long, head boolean, vector array<float>").write.parquet(path)
    fitted = spark.read.parquet(path)
    sums = _total(fitted.select("word", "n", "vector").mapInArrow(wholes, "n long, total binary"))
    whole = 1 + (sums[1].reshape(SHARED, SYMBOLS) if sums else np.zeros((SHARED, SYMBOLS)))

    number, mass = {w: i for i, w in enumerate(vocabulary.counts)}, vocabulary.shared_mass()
    head = np.zeros((len(number) + 1, SIZE + 1), dtype=np.float32)  # the last stands for words that are joined later
    for word, i in number.items():
        if word not in vocabulary.symbols:
            head[i, 0] = np.log((vocabulary.counts[word] + MORE) / mass[shared_symbol(word) - OWN])
    for r in fitted.where("head").select("word", "vector").collect():
        head[number[r.word]] = r.vector
    return WordVectors(path, head, np.log(np.maximum(whole, (MORE / mass)[:, None])))


def train_model(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> Bilinear:
    """Train on all of (numbers, rare), one pass per round.  Sums of squared slopes go on
    from round to round, so that later steps stay short."""
    frequency = np.full(SYMBOLS, MORE)
    for word, symbol in vocabulary.symbols.items():
        frequency[symbol] += vocabulary.counts.get(word, 0)
    frequency[OWN:] += vocabulary.shared_tokens
    frequency /= frequency.sum()
    model, spark, follows = Bilinear.new(frequency), docs.sparkSession, np.zeros((SHARED, SYMBOLS))
    squares = Bilinear(*(np.zeros_like(x) for x in model.parts()))
    shared = spark.sparkContext.broadcast(vocabulary)

    for number in range(rounds):
        start = spark.sparkContext.broadcast((model.pack(), squares.pack()))

        def fit(batches: Iterator[pa.RecordBatch], rate: float = 0.1 / (1 + number)) -> Iterator[pa.RecordBatch]:
            own, past = (Bilinear.unpack(x) for x in start.value)
            seen, pairs = 0, np.zeros(SHARED * SYMBOLS)
            for batch in few_rows(batches):
                symbols = read_numbers(batch.column("numbers"), shared.value)[2]
                own.train(symbols, frequency, seen, past.parts(), rate)
                seen += len(symbols)
                at = np.flatnonzero(symbols >= OWN)
                pairs += np.bincount((symbols[at] - OWN) * SYMBOLS + symbols[at - 1], minlength=len(pairs))
            if seen:
                total = np.concatenate([own.pack().astype(float) * seen, past.pack().astype(float) * seen, pairs])
                yield pa.RecordBatch.from_pydict({"n": pa.array([seen]), "total": pa.array([total.tobytes()])})

        if sums := _total(docs.select("numbers").mapInArrow(fit, "n long, total binary")):
            seen, total = sums
            model, squares = (Bilinear.unpack(x) for x in np.split(total[:-follows.size] / seen, 2))
            follows = total[-follows.size:].reshape(follows.shape)
    model.words = train_words(docs, vocabulary, model, follows, f"{new_run_dir(spark, 'word-vectors')}/words")
    return model


def score_texts(docs: DataFrame, words: DataFrame, vocabulary: Vocabulary, model: Bilinear, path: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each of (doc_id, numbers, rare).
    ``path`` is a new folder for what is known before the join with rare words."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, lm = shared.value
        wholes = np.full(SYMBOLS * SYMBOLS, np.nan, dtype=np.float32)
        base = np.log10(np.array([*own.counts.values(), 0]) + MORE) - np.log10(own.tokens + MORE * (own.distinct + 1))
        base[-1], vectors = 0.0, lm.last_symbols()  # the last stands for words that are joined later
        for batch in few_rows(batches):
            sizes, numbers, symbols, at = read_numbers(batch.column("numbers"), own)
            chances, last = lm.log_probabilities(symbols, wholes)[at - 2].astype(float), symbols[at - 1]
            several = np.flatnonzero(symbols[at] >= OWN)
            chances[several] += np.einsum("ij,ij->i", lm.words.head[numbers[several]], vectors[last[several]]) \
                - lm.words.wholes[symbols[at[several]] - OWN, last[several]]
            starts, rare = np.cumsum(sizes) - sizes, np.flatnonzero(numbers < 0)
            places = pa.StructArray.from_arrays([batch.column("rare").flatten(), pa.array(last[rare], pa.int32())], ["word", "last"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes),
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, [*starts, len(numbers)]), pa.int32()), places),
                "base_score": pa.array(np.add.reduceat(base[numbers], starts)), "score": pa.array(np.add.reduceat(chances, starts) / np.log(10))})

    docs.select("doc_id", "numbers", "rare").mapInArrow(
        score, "doc_id long, n_tokens long, rare array<struct<word: string, last: int>>, base_score double, score double") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    masses = F.array(*[F.lit(float(x)) for x in vocabulary.shared_mass()])
    n = F.coalesce("n", F.lit(0)) + MORE
    fitted = spark.read.parquet(model.words.path).where(~F.col("head")).select("word", "vector")
    product = reduce(add, [F.get("vector", F.lit(k)) * F.col(f"w{k}") for k in range(SIZE + 1)])
    share = F.log10(n / F.get(masses, _shared_symbol(F.col("word")).cast("int")))
    rare = scored.select("row", F.inline("rare")).join(words, "word", "left").join(fitted, "word", "left") \
        .join(_last_table(spark, model.last_symbols()), "last").groupBy("row").agg(
            F.count("n").alias("rare_known"), F.sum(F.log10(n / (vocabulary.tokens + MORE * (vocabulary.distinct + 1)))).alias("rare_base"),
            F.sum(F.coalesce(product / float(np.log(10)), share)).alias("rare_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.withColumn("head_known", F.col("n_tokens") - F.size("rare")).drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("head_known", "rare_known").alias("n_known"), plus("base_score", "rare_base").alias("base_score"),
        plus("score", "rare_score").alias("score"))


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned without the held-out tenth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 10) == 0
    folder = new_run_dir(spark, "language-model")
    words, vocabulary = count_words(docs.where(~held_out), f"{folder}/words")
    texts = cut_texts(docs, vocabulary, f"{folder}/texts")
    model = train_model(texts.where(~held_out), vocabulary)
    scored = score_texts(texts, words, vocabulary, model, f"{folder}/scores")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
