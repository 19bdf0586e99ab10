import os
import random

import pytest
from tilth.llm import bpe

tokenizers = pytest.importorskip("tokenizers")

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.read_vocabulary(PATH))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(PATH)


def made_up_texts():
    # Made-up strings: random letters, signs and other scripts.
    rng = random.Random(5)
    texts = ["".join(rng.choice("aehinorst") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += ["".join(rng.choice("abcdefghijklmnoprstuvwxyzéÉ'!?1 \n") for _ in range(80)) for _ in range(500)]
    texts += ["", "  ", "<|endoftext|>foo<|startoftext|> bar", "ΣΑΣ ΟΔΟΣ", "é ́x", "a\x1cb c\x85d", "aaaaaaaaaaa" * 50]
    return [*texts, "İstanbul ǅ", "don't I'LL we're'", "12 345 ½", "日本語 テスト", "x​y 👩‍🔬", "a" * 5000]


def test_tokens_and_decoding_equal_the_library(codec, library):
    texts = made_up_texts()
    for text, found in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert found.tolist() == expected, text
        assert codec.decode(found) == library.decode(expected, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(codec, monkeypatch):
    texts = made_up_texts()
    whole = [x.tolist() for x in codec.encode(texts)]
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    assert [x.tolist() for t in texts for x in codec.encode([t])] == whole


def test_documents_round_trip(spark):
    rows = [(1, "Hello, wörld!", "x"), (2, None, None), (3, "", "y"), (1, "Hello, wörld!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_by string")
    vocabulary = bpe.read_vocabulary(PATH)
    encoded = bpe.encode_documents(docs, vocabulary)
    assert encoded.columns == ["doc_id", "decoded_by", "n_tokens", "token_ids"]
    found = sorted((r.doc_id, r.n_tokens, r.decoded) for r in bpe.decode_documents(encoded, vocabulary).collect())
    assert found[0] == found[1] and found[2:] == [(2, 0, ""), (3, 0, "")]
    spelled = found[0][2].replace("</w>", "").replace(" ", "").translate({v if isinstance(v, int) else ord(v): k for k, v in bpe._byte_letters().items()})
    assert spelled.encode("latin-1").decode() == "hello,wörld!"


def test_clashing_columns_are_refused(spark):
    docs = spark.createDataFrame([(1, "a", 3)], "doc_id long, text string, n_tokens long")
    with pytest.raises(ValueError, match="n_tokens"):
        bpe.encode_documents(docs, bpe.read_vocabulary(PATH))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, bpe.read_vocabulary(PATH)).count() == 0
