import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from callmetrics.llm import token_alignment
from callmetrics.llm.piece_encoding import read_model

VOCABULARY = "byte_bpe_50k.json"


def plain_alignment(texts):
    """The same numbers from both libraries, text by text and pair by pair."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    letters = token_alignment.byte_alphabet()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    aligned = []
    for text in texts:
        groups = []
        if text:
            x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            x_bytes, y_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in x], [piece(i) for i in y]
            if b"".join(x_bytes) == b"".join(y_bytes) == (" " + text).encode():
                i = j = 0
                while i < len(x):
                    first, m, n = (i, j), len(x_bytes[i]), len(y_bytes[j])
                    while m != n:
                        if m < n:
                            i += 1
                            m += len(x_bytes[i])
                        else:
                            j += 1
                            n += len(y_bytes[j])
                    i, j = i + 1, j + 1
                    groups.append((x[first[0] : i], y[first[1] : j]))
        aligned.append(groups)
    links = [Counter((i, j) for x, y in groups for i in x for j in y) for groups in aligned]
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
            sum(n for p, n in found.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in found.items()),
            ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g),
        )
        for g, found in zip(aligned, links, strict=True)
    ]


def made_texts():
    """Invented texts of letters, signs and white space in any order."""
    pick = random.Random(11)
    alphabet = ["a", "b", "the", "ing", "é", "日本", " ", " ", " ", "\n", "\t", " ", "　", "\x1f", "'s", "12", ".", "!!", "<s>", "\U0001F600", "\x00"]
    made = ["".join(pick.choice(alphabet) for _ in range(pick.randint(1, 60))) for _ in range(1500)]
    return made + ["a▁b", " ", "\n", "  two  spaces ", "line\n\nline\n", "\n \n x", "<|endoftext|> text", "x" * 9000, "　" * 3000, "don't\nwon't it's"]


def test_alignment_equals_a_plain_one(spark, texts):
    rows = [*enumerate([*made_texts(), *(t for _, t in texts)])]
    docs = spark.createDataFrame([(i, t, "n_a") for i, t in rows], "doc_id long, text string, groups string").repartition(5)
    vocabulary, model = read_model(name=VOCABULARY).decode(), read_model()
    expected = plain_alignment([t for _, t in rows])
    for table_pairs in (token_alignment.TABLE_PAIRS, 300):  # one table, and one for each few slices
        found = {r.doc_id: tuple(r)[1:] for r in token_alignment.aligned_tokens(docs, vocabulary, model, table_pairs=table_pairs).collect()}
        assert [found[i] for i, _ in rows] == expected


def test_long_groups_count_each_link(monkeypatch, spark):
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 2)
    own = token_alignment.Aligner(read_model(name=VOCABULARY).decode(), read_model())
    text = "unbelievably misaligned 日本語 \U0001F600\U0001F600"
    words = own.numbers([text], with_groups=True)[0]
    at, _ = own.pairs_of(words)
    assert own.times[at].sum() == own.sizes[3][words].sum() == plain_alignment([text])[0][3]


def test_empty_table(no_docs):
    assert token_alignment.aligned_tokens(no_docs, read_model(name=VOCABULARY).decode(), read_model()).count() == 0


def test_perfect_hash_gives_each_key_a_place():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 40, 50_000))
    places = token_alignment.PerfectHash(token_alignment.PerfectHash.build(keys)).find(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))
