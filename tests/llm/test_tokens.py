import os
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from martworks.llm import curve_packing, repair_codec
from martworks.llm.columns import many_bytes
from martworks.llm.token_ids import Encoder, encoding, tokenizer_json
from martworks.session import short_batches

TEXTS = [None, "", " ", "a", "a  b \n c\t d  ", "\n\n x\n  y", "It's 12 o'clock!! don't", "é ü  z  w", "ab " * 3000,
         " lead", "trail ", "\x1c x \x1c y", "<|endoftext|> a", "x" * 5000]


@pytest.fixture(scope="module")
def plain():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    own = Encoder(tokenizer_json())
    return {t: own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS}


def test_pieces_encode_like_whole_texts(plain):
    assert [x.tolist() for x in Encoder(tokenizer_json()).encode(TEXTS, 7)] == [plain[t] + [7] for t in TEXTS]


def test_lines_and_marks_are_encoded_like_whole_texts(plain):
    own = Encoder(tokenizer_json())
    texts = ["one two.\nThree, four", "\nA", "a\n", "a \nb", "a\t\nb\n c", "a,\n,b É\nÉé, é***", "1.\n2\r\n3", "a\x1c\nb\n\x1cc", "a\n\n\nb"]
    assert [x.tolist() for x in own.encode(texts, 7)] == [own.tokenizer.encode(t, add_special_tokens=False).ids + [7] for t in texts]
    assert "two.\nThree," not in own.pieces and "two" in own.pieces  # words are remembered without their lines


def test_white_space_before_an_added_token_is_encoded_like_whole_texts(plain):
    own = Encoder(tokenizer_json())
    texts = ["a\n\n<|endoftext|>b", "a b", "  <|endoftext|>", "\n\n", "a \n\t b\n\n\nc  "]
    assert [x.tolist() for x in own.encode(texts, 7)] == [own.tokenizer.encode(t, add_special_tokens=False).ids + [7] for t in texts]


def test_a_repeated_word_is_looked_up_once(plain):
    own, asked = Encoder(tokenizer_json()), []

    class Asked(type(own.pieces)):
        def __getitem__(self, piece):
            asked.append(piece)
            return super().__getitem__(piece)

    own.pieces = Asked(own.tokenizer)
    own.encode(["one two " * 100 + "end"] * 5, 7)
    assert sorted(asked) == ["end", "one", "two"]


def test_small_batches_are_joined():
    batches = [pa.RecordBatch.from_pydict({"n": [i]}) for i in range(7)]
    assert [b.column("n").to_pylist() for b in many_bytes(iter(batches), 24)] == [[0, 1, 2], [3, 4, 5], [6]]


def test_words_of_every_task_are_remembered(plain):
    for word in ("first", "second", "third"):
        with encoding(tokenizer_json()) as own:
            own.encode([f"the {word}"], 7)
    assert {"first", "second", "third"} <= own.pieces.older.keys()


def test_encoding_hands_few_texts_at_once_to_python(spark, plain, scratch, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, write = spark.conf.get(name), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **b: (seen.append(int(spark.conf.get(name))), write(*a, **b))[1])
    curve_packing.encode_documents(_rows(spark), scratch + "/few-ids")
    repair_codec.write_token_files(_rows(spark), scratch + "/few-files")
    assert len(seen) == 2 and max(seen) <= 500 and spark.conf.get(name) == before
    with short_batches(spark, 3):
        sizes = spark.range(10, numPartitions=1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long").collect()
    assert max(r.n for r in sizes) <= 3


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(0)
    for size in (1, 2, 50, 5000):
        ids = rng.integers(0, 6, size)
        symbols, rules = repair_codec.compress(ids, 6, least=2)
        lengths = repair_codec.expansion_lengths(rules, 6)
        assert (repair_codec.decode(symbols, rules, lengths, 6) == ids).all()
        a, b = sorted(rng.integers(0, size + 1, 2))
        assert (repair_codec.decode(symbols, rules, lengths, 6, a, b) == ids[a:b]).all()
    assert len(symbols) < size / 2


def test_pairs_are_counted_among_more_symbols_than_16_bits_hold():
    ids = np.concatenate([np.arange(70_000), np.arange(70_000)])
    symbols, rules = repair_codec.compress(ids, 70_000, least=2, at_once=100)
    lengths = repair_codec.expansion_lengths(rules, 70_000)
    assert len(rules) and len(symbols) == len(ids) - 2 * len(rules)
    assert (repair_codec.decode(symbols, rules, lengths, 70_000) == ids).all()


def _rows(spark):
    rows = [(None if i == 3 else i // 2, t, 1) for i, t in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int")


def test_token_files_round_trip(spark, plain, scratch):
    repair_codec.write_token_files(_rows(spark), scratch + "/files", shard_ids=500)
    rows = sorted(repair_codec.read_token_files(spark, scratch + "/files").collect(), key=lambda r: r.start)
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda x: -1 if x is None else x)
    want = sorted(zlib.crc32(np.array(plain[t] + [0], dtype="<u4").tobytes()) for t in TEXTS * 2)
    assert sorted(zlib.crc32(r.ids) for r in rows) == want


def test_packing_keeps_every_id_once(spark, plain, scratch):
    encoded = curve_packing.encode_documents(_rows(spark).where("doc_id is not null").selectExpr("row_number() over (order by doc_id, text) doc_id", "text"), scratch + "/ids")
    rows = curve_packing.pack_documents(encoded, sequence=64).collect()
    docs, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert r.start == len(docs.setdefault(r.doc_id, []))
        docs[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    stored = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in encoded.collect()}
    assert docs == stored
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and at & at - 1 == 0


def test_places_and_ranges_are_found_in_one_python_step(spark, plain, scratch):
    packed = curve_packing.pack_documents(curve_packing.encode_documents(_rows(spark), scratch + "/ids-of-ranges"))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(product(range(8), repeat=3)))
    key = curve_packing.hilbert_key(cells, bits=3)
    assert sorted(key) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_ranges_of_the_curve_hold_even_sums(spark):
    rng = np.random.default_rng(0)
    sizes = [int(x) for x in np.concatenate([rng.integers(1, 50, 3000), rng.integers(2000, 4000, 60)])]
    rows = [(1 if i < 1000 else i * 7, bytes(4 * n)) for i, n in enumerate(sizes)]  # a third of all rows lie at one place
    placed = spark.createDataFrame([((p << 32) + i, b) for i, (p, b) in enumerate(rows)], "place long, ids binary")
    cuts = curve_packing._even_cuts(placed, 8)
    part = np.searchsorted(cuts, [(p << 32) + i for i, (p, _) in enumerate(rows)], side="right")
    held = np.bincount(part, weights=sizes, minlength=8)
    assert len(held) == 8 and held.max() < 2 * held.mean()
