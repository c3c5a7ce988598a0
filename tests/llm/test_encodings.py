import hashlib
import os
import random
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from callmetrics.llm import piece_encoding, token_store
from callmetrics.llm.storage import new_folder


def test_pieces_equal_the_library(texts):
    model = piece_encoding.read_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_encoding.PieceEncoder(model)
    pick = random.Random(7)
    made = ["".join(pick.choice("abththeinger   \n\t-=.0É日") for _ in range(pick.randint(1, 200))) for _ in range(2000)]
    made += [t or "" for _, t in texts] + [" " * n + "a" * n for n in (1, 2, 15, 16, 17, 33, 100)] + ["ab" * 500, "-" * 1000]
    found = own.encode(made)
    assert [x.tolist() for x in found] == library.encode(made, add_bos=True, add_eos=True)
    assert own.decode(found) == library.decode([x.tolist() for x in found])


def test_piece_results_for_odd_rows(docs, no_docs, texts):
    model = piece_encoding.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.encoded_and_decoded(docs, model).collect()
    expected = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in texts]
    assert sorted(((r.doc_id or 0, r.ids) for r in rows)) == sorted((i or 0, x) for i, x in expected)
    digests = {r.doc_id: r for r in piece_encoding.encoded_and_decoded(docs, model, digests=True).collect()}
    assert digests[4].n_tokens == 2
    assert digests[4].ids_sha256 == hashlib.sha256(np.array([1, 2], dtype="<u4").tobytes()).hexdigest()
    assert piece_encoding.encoded_and_decoded(no_docs, model).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 700, 5000).astype(np.uint16)
    plain, matrix = ids.tolist(), token_store.WaveletMatrix.of(ids, 10)
    assert matrix.unpack().tolist() == plain
    assert [matrix.access(i) for i in range(0, 5000, 97)] == plain[::97]
    for token in (plain[0], plain[-1], 701):
        assert matrix.count(token) == plain.count(token)
        assert matrix.count(token, 513, 4096) == plain[513:4096].count(token)
        places = [i for i, x in enumerate(plain) if x == token]
        assert [matrix.find(token, n) for n in range(len(places) + 1)] == [*places, None]


def test_word_ids_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = token_store.WordIds(file.read())
    assert own.in_parts
    pick = random.Random(3)
    letters = ["a", "The", "ing", "É", "ß", "İ", "Σ", "ǅ", "e\u0301", "½", "7", "'s", "'LL", "'", "!", ",", "<|", "|>", "日", "\xa0", "\x1f", " ", "\n", "\t"]
    made = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 25))) for _ in range(4000)]
    made += [t or "" for _, t in texts] + ["word word, word. Word", "<|endoftext|> <|startoftext|>x", "".join(map(chr, range(33, 0x250)))]
    for start in range(0, len(made), 500):
        some = made[start : start + 500]
        assert [x.tolist() for x in own.encode(some)] == [library.encode(t, add_special_tokens=False).ids + [token_store.END] for t in some]


def test_stored_ids_equal_the_tokenizer(spark, docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(spark, "test-tokens")
    token_store.write_shards(docs, folder, tokenizer, block_ids=1000)
    rows = sorted(token_store.read_documents(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, token_store.END], dtype="<u4") for _, t in texts]
    assert sorted((r.n_tokens, r.ids_crc32) for r in rows) == sorted((len(x), zlib.crc32(x.tobytes())) for x in ids)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in texts)
    empty = new_folder(spark, "test-tokens")
    token_store.write_shards(no_docs, empty, tokenizer)
    assert token_store.read_documents(spark, empty).count() == 0
