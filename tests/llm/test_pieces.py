import os
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drillyard.llm import pieces
from drillyard.llm.textbytes import text_buffer


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(pieces.default_model())


def test_round_trip_and_repeatable(documents, texts, vocabulary):
    strange = documents.sparkSession.createDataFrame([(k, t) for k, t in enumerate(["▁▁ a▁b", "  two  spaces \r\n", "\n", " ", "漢字 😀😀", "\x00\x01", "a" * 5000])], "doc_id bigint, text string")
    table = documents.select("doc_id", "text").unionByName(strange.withColumn("doc_id", F.col("doc_id") + 9_000_000))
    source = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    encoded = pieces.encode_documents(table, vocabulary)
    first = {r["doc_id"]: r["pieces"] for r in encoded.collect()}
    assert encoded.filter("not lossless").count() == 0
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, vocabulary).collect()} == source
    again = {r["doc_id"]: r["pieces"] for r in pieces.encode_documents(table.repartition(5), vocabulary).collect()}
    assert again == first
    other = {r["doc_id"]: r["pieces"] for r in pieces.encode_documents(table, vocabulary, seed=1).collect()}
    assert sum(other[k] != v for k, v in first.items()) > 0.8 * len(texts)


def test_model_library_decodes_the_pieces(documents, texts, vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in pieces.encode_documents(documents, vocabulary).filter("doc_id < 100").collect():
        assert model.decode(r["pieces"]) == texts[r["doc_id"]]


def test_segmentations_are_drawn_in_proportion_to_their_weight(vocabulary):
    word, n = "then", 40_000
    number = {bytes(vocabulary.pool[vocabulary.starts[i] : vocabulary.starts[i + 1]]): w for i, w in zip(vocabulary.ids, vocabulary.weights, strict=True)}
    text = b" " + word.encode()
    weight = {}
    for cuts in product([0, 1], repeat=len(text) - 1):
        at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(text)]
        parts = [text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        if all(p in number for p in parts):
            weight[tuple(parts)] = np.exp(sum(number[p] for p in parts))
    data, offsets = text_buffer(pa.array([word] * n))
    ids, row = pieces.sample_pieces(vocabulary, data, offsets, np.random.default_rng(2).integers(0, 1 << 63, n).astype(np.uint64))
    split = np.split(ids, np.flatnonzero(np.diff(row)) + 1)
    drawn = Counter(tuple(bytes(vocabulary.pool[vocabulary.starts[i] : vocabulary.starts[i + 1]]) for i in x) for x in split)
    assert set(drawn) <= set(weight)
    for parts, w in weight.items():
        share = w / sum(weight.values())
        assert abs(drawn[parts] / n - share) < 5 * np.sqrt(share / n) + 1e-4


@pytest.mark.parametrize("part", [1, 50, 4000])
def test_long_text_in_parts_has_the_pieces_of_the_whole(vocabulary, part):
    text = "  Two words,\n\nthen 漢字 and  some\tmore.\n " * 60 + "x" * 300 + " end"
    data, offsets = text_buffer(pa.array([text]))
    key = np.array([7], np.uint64)
    whole, _ = pieces.sample_pieces(vocabulary, data, offsets, key)
    assert pieces.sample_long_text(vocabulary, data, key, part).tolist() == whole.tolist()


def test_no_documents(documents, vocabulary):
    assert pieces.encode_documents(documents.filter(F.lit(False)), vocabulary).count() == 0
