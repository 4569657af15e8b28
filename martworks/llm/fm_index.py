"""Benchmark passages in training documents, found with FM-indexes.

The benchmark's texts become phrases: every run of ``window`` words, or the
whole text if it is shorter.  Each shard of documents (some 2000
neighbouring rows) gets an FM-index over its words.  All phrases are
searched backwards in it together, by ranks in a wavelet matrix; occurrences
are located from sampled suffix positions; and the spans they cover are
merged per document.

A phrase can only lie in a run of words that occur in some phrase, and which
is no shorter than the shortest phrase, so only such runs are indexed.  That
loses nothing and keeps the index small.

Documents are never shuffled.  The benchmark is sent to the executors in
blocks of bounded size; each block is one more pass over the rows, so a
benchmark of any size is searched in whole.

Results in odd cases: a null or blank text has no words and no spans; null
and blank benchmark texts have no phrases, and without any phrase nothing is
found; benchmark rows with equal ids count as one item; repeated documents
each get their own result; an empty table gives an empty one; other columns
pass through.  ``n_words``, ``spans`` and ``items`` replace input columns of
the same names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.llm.columns import few_rows
from martworks.sources.tables import read_table

#: Words of a lower-cased text, as UTF-8: digits, letters and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPANS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def words_in(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in small letters."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())  # of bytes, lower() changes A-Z only


class FmIndex:
    """Index of a sequence of symbols from 1 to ``highest``, in which 0 ends
    each run.  The last symbol must be 0.  Phrases never contain 0."""

    def __init__(self, symbols: np.ndarray, highest: int, sample: int = 16):
        n = len(symbols)
        suffixes = self._sorted_suffixes(symbols)
        before = symbols[suffixes - 1]
        self.n, self.levels = n, max(1, highest.bit_length())
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.levels))])
        self.zeros, rest = [], before
        for bit in reversed(range(self.levels)):
            one = rest >> bit & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - one)]).astype(np.int32))
            rest = np.concatenate([rest[one == 0], rest[one == 1]])
        # A walk back from any suffix meets a sampled one before it leaves its run.
        sampled = (suffixes % sample == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)]).astype(np.int32)
        self.positions = suffixes[sampled]

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling.  Ends of runs differ from each
        other, so no comparison goes beyond a run."""
        n, ends = len(symbols), symbols == 0
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
        width = 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[:max(0, n - width)] = rank[width:] + 1
            key = rank.astype(np.int64) * (int(rank.max(initial=0)) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, dtype=np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            width *= 2

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the rows up to ``row``."""
        low = np.zeros_like(row)
        for bit, zeros in zip(reversed(range(self.levels)), self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
        return row - low

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before the suffix in each row."""
        found = np.zeros_like(row)
        for zeros in self.zeros:
            one = zeros[row + 1] == zeros[row]
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
            found = found * 2 + one
        return found

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [first, last) of each phrase; the phrases are right-aligned."""
        first, last = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.n, dtype=np.int64)
        for step in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= step) & (first < last))
            symbol = phrases[on, -step]
            first[on] = self.less[symbol] + self._rank(symbol, first[on])
            last[on] = self.less[symbol] + self._rank(symbol, last[on])
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of the suffix in each row."""
        found, on, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(on):
            here = self.sampled[rows + 1] > self.sampled[rows]
            found[on[here]] = self.positions[self.sampled[rows[here]]] + steps
            on, rows, steps = on[~here], rows[~here], steps + 1
            symbol = self._symbol(rows)
            rows = self.less[symbol] + self._rank(symbol, rows)
        return found


class Phrases:
    """The phrases of a block of benchmark items, as numbered words."""

    def __init__(self, rows: list[tuple[str, str]], window: int):
        items: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in rows:
            words = words_in(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                items.setdefault(tuple(words[i:i + window]), set()).add(str(item_id))
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for p in items for w in p}))}
        self.items = [sorted(x) for x in items.values()]
        self.lengths = np.array([len(p) for p in items], dtype=np.int64)
        self.words = np.zeros((len(items), window), dtype=np.int64)
        for i, p in enumerate(items):
            self.words[i, window - len(p):] = [self.number[w] for w in p]

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], list[str]]]]:
        """Number of words of each text; merged spans and item ids of the texts that hold a phrase."""
        empty = np.zeros(1, dtype=np.int64)
        numbered = []
        for text in texts:
            words = words_in(text)
            numbered.append(np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.int64, count=len(words)))
        counts = np.array([len(x) for x in numbered], dtype=np.int64)
        if not len(self.lengths) or not counts.sum():
            return counts, {}
        starts = np.concatenate([[0], np.cumsum(counts + 1)])
        words = np.concatenate([y for x in numbered for y in (x, empty)])
        ends = np.flatnonzero(words == 0)
        runs = np.diff(ends, prepend=-1)
        long_enough = np.repeat(runs > self.lengths.min(), runs)
        where = np.flatnonzero(long_enough)
        if not len(where):
            return counts, {}
        index = FmIndex(words[where], len(self.number))
        first, last = index.search(self.words, self.lengths)
        often = last - first
        phrase = np.repeat(np.arange(len(often)), np.maximum(often, 0))
        if not len(phrase):
            return counts, {}
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(often) - often, often) + first[phrase]
        at = where[index.locate(rows)]
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.lengths[phrase], -1)
        hit = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
        found: dict[int, tuple[list, list]] = {}
        for a, b in zip(np.flatnonzero(hit == 1).tolist(), np.flatnonzero(hit == -1).tolist()):
            doc = int(np.searchsorted(starts, a, side="right")) - 1
            found.setdefault(doc, ([], []))[0].append((a - int(starts[doc]), b - int(starts[doc])))
        docs = np.searchsorted(starts, at, side="right") - 1
        for doc, p in np.unique(np.stack([docs, phrase], axis=1), axis=0).tolist():
            found[doc][1].extend(self.items[p])
        return counts, {doc: (spans, sorted(set(ids))) for doc, (spans, ids) in found.items()}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_text: str = "text",
                  item_id: str = "item_id", block_bytes: int = 16 << 20, cut_text: str | None = None) -> DataFrame:
    """Add ``n_words``, ``spans`` (the words [first, last) that lie in benchmark
    phrases, merged) and ``items`` (ids of the items found, sorted as text).
    ``block_bytes`` bounds the benchmark text that is sent out at once.  A column
    ``cut_text``, if named, gets the texts without their spans, null where there are none."""
    spark = docs.sparkSession
    items = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("string").alias("i"), F.col(item_text).alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    docs = docs.drop("n_words", "spans", "items")
    schema = StructType(docs.schema.fields + StructType.fromDDL(SPANS).fields)
    for block in range(blocks):
        cut = cut_text if block == blocks - 1 else None  # once all spans are known
        if cut:
            schema = StructType(schema.fields + StructType.fromDDL(f"`{cut}` string").fields)
        rows = [(str(r.i), r.t) for r in items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()]
        phrases = spark.sparkContext.broadcast(Phrases(rows, window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, cut=cut) -> Iterator[pa.RecordBatch]:
            for batch in few_rows(batches, 2000):
                texts = batch.column(text_col).to_pylist()
                counts, found = phrases.value.find(texts)
                spans, ids = [[] for _ in counts], [[] for _ in counts]
                if "spans" in batch.schema.names:  # of earlier blocks
                    spans = [[(x["first"], x["last"]) for x in y] for y in batch.column("spans").to_pylist()]
                    ids = batch.column("items").to_pylist()
                for doc, (new_spans, new_ids) in found.items():
                    spans[doc], ids[doc] = _merged(spans[doc] + new_spans), sorted({*ids[doc], *new_ids})
                new = [pa.array([without_spans(t, x) if x else None for t, x in zip(texts, spans)], pa.string())] if cut else []
                spans = [[{"first": a, "last": b} for a, b in x] for x in spans]
                own = [pa.array(counts, pa.int64()),
                       pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                       pa.array(ids, pa.list_(pa.string())), *new]
                kept = [i for i, name in enumerate(batch.schema.names) if name not in ("n_words", "spans", "items")]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *own],
                                                 [*(batch.schema.names[i] for i in kept), "n_words", "spans", "items", *([cut] if cut else [])])

        docs = docs.mapInArrow(search, schema)
    return docs


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words [first, last) of each span and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw.lower())]
    out, at = [], 0
    for first, last in spans:
        out.append(raw[at:words[first][0]])
        at = words[last - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def cut_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: benchmark passages are cut out of the texts.  Documents
    left without a word by that go; all others keep their columns."""
    row, columns = F.col("row"), docs.columns
    others = F.struct(*[docs[c] for c in columns if c != "text"], F.lit(0).alias("_none"))  # each text is sent to Python once
    found = find_passages(docs.select("text", others.alias("row")), read_table(spark, root, "benchmark"), cut_text="new_text")
    hit = F.size("spans") > 0
    new = found.where(~hit | F.col("new_text").rlike("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"))
    value = {"text": F.when(hit, F.col("new_text")).otherwise(F.col("text")),
             "n_chars": F.when(hit, F.length("new_text")).otherwise(row["n_chars"] if "n_chars" in columns else 0).cast("long")}
    return new.select(*[(value[c] if c in value else row[c]).alias(c) for c in columns])
