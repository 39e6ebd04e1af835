import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from hitmeter.llm.token_counts import SPACE, UnigramCounter, read_pieces, token_counts


def reference(pieces):
    """The tokenizer itself, with a byte piece for every byte."""
    lowest = min(pieces.values())
    vocab = [("<unk>", lowest), *pieces.items(), *((f"<0x{b:02X}>", lowest) for b in range(256))]
    return Tokenizer(Unigram(vocab, unk_id=0, byte_fallback=True))


def count(tokenizer, text):
    return len(tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


def test_counts_equal_the_tokenizer_with_many_ties():
    rng = random.Random(3)
    for _ in range(40):
        pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 5))): -float(rng.randrange(1, 4)) for _ in range(12)}
        pieces |= {SPACE: -2.0, SPACE + "a": -2.0, SPACE * 2: -1.0}
        counter, tokenizer = UnigramCounter(pieces), reference(pieces)
        for _ in range(40):
            text = "".join(rng.choices("abcé \n", weights=[5, 5, 5, 1, 2, 1], k=rng.randrange(0, 30)))
            assert counter.count(text) == count(tokenizer, text), (pieces, text)


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_counts_of_whole_texts_equal_the_tokenizer(spark, tiny, model):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "  two  spaces\n\n"), (-4, "\U0001f600 x▁y")], "doc_id long, text string")
    docs = docs.union(odd)
    tokenizer = reference(read_pieces(model))
    found = {r.doc_id: r.n_tokens for r in token_counts(docs, model).collect()}
    assert found == {r.doc_id: count(tokenizer, r.text) for r in docs.collect()}
