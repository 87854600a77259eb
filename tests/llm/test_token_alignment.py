"""Token alignment against a plain walk over each text's bytes."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm.token_alignment import GROUP_CHARS, PairIndex, align_documents, block_of, hash_levels
from tests.llm.samples import documents, words

FILES = [f"{os.environ.get('TOKENIZER_DIR')}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text):
    """(id, first byte, end) of both tokenizers' tokens, or nothing if they change the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    whole = (" " + text).encode()
    sides = [[], []]
    ids = a.encode(" " + text, add_special_tokens=False).ids
    # Each byte of a byte-level token is written as one character.
    for token in ids:
        start = sides[0][-1][2] if sides[0] else 0
        sides[0].append((token, start, start + len(a.id_to_token(token))))
    joined = b""
    for token in b.encode(text):
        piece = b.id_to_piece(token)
        octets = bytes([int(piece[3:5], 16)]) if b.is_byte(token) else piece.replace("▁", " ").encode()
        sides[1].append((token, len(joined), len(joined) + len(octets)))
        joined += octets
    return sides if text and joined == whole else [[], []]


def brute_force(texts):
    aligned = [plain_tokens(text or "") for text in texts]
    links = [[(a, b) for a, s, e in sides[0] for b, t, f in sides[1] if s < f and t < e] for sides in aligned]
    counts = Counter(pair for found in links for pair in set(found))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    rows = []
    for (a, b), found in zip(aligned, links, strict=True):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(t) for t, s, e in side if begin <= s and e <= end) for side in (a, b))
            for begin, end in zip([0, *ends], ends)
        ]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == most[pair[0]] for pair in found)
        rows.append((len(a), len(b), len(groups), len(found), digest, best, sum(counts[pair] for pair in found)))
    return rows


#: Made up to try white space, special tokens, other scripts and characters that the second tokenizer cannot give back.
ODD = [
    None, "", " ", "  a", "a ", "a  b\n\n c\t d\n", "\n", "it's <|endoftext|> 12,345.67 </s> <unk> <0x41>", "naïve — 東京に行く 🙂👍🏽 مرحبا",
    "a ▁ b", "x y  z \u0085 q", "é ﬁ Ⅷ \x00 \x1c ﻿", "....... !!!???   ((([[[", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa",
]


@pytest.mark.parametrize("lookup_pairs", [1 << 24, 200])
def test_alignment_equals_plain_walk(spark, lookup_pairs):
    rng = random.Random(8)
    texts = ODD + [words(rng, rng.randint(1, 40), lang) for lang in ("aa", "bb", "cc") for _ in range(8)]
    texts += ["The quick brown fox jumps over the lazy dogs, doesn't it?"] * 3
    docs = documents(spark, [(k, text) for k, text in enumerate(texts)]).selectExpr("*", "'x' AS n_a", "1 AS pair").repartition(20)
    found = align_documents(docs, *FILES, lookup_pairs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(brute_force(texts)))


def test_long_text_and_repeated_rows(spark):
    rng = random.Random(9)
    long = words(rng, 150_000) + "x" * 3000
    assert len(long) > GROUP_CHARS
    rows = [(1, long), (2, "ka mo"), (2, "ka mo"), (None, "ka mo")]
    found = align_documents(documents(spark, rows), *FILES).collect()
    small = [tuple(r)[1:] for r in found if r.doc_id != 1]
    assert len(found) == 4 and len(small) == 3 and len(set(small)) == 1
    few = align_documents(documents(spark, rows), *FILES, 1000).collect()
    assert sorted(map(str, few)) == sorted(map(str, found))
    assert align_documents(documents(spark, []), *FILES).count() == 0


def test_texts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(text):
        read.add(1)
        return text

    docs = documents(spark, [(k, f"ka mo {k}") for k in range(30)]).withColumn("text", F.udf(noted)("text"))
    assert align_documents(docs, *FILES, 10).count() == 30
    assert read.value == 30


def test_hash_numbers_pairs_from_zero():
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 20_000))
    blocks = []
    for block in range(0, 128, 3):
        sizes, bits = hash_levels(pairs[block_of(pairs) == block])
        blocks.append((block, sizes, np.packbits(bits).tobytes()))
    index, hashed = PairIndex(blocks), pairs[block_of(pairs) % 3 == 0]
    assert sorted(index.find(hashed)) == list(range(len(hashed)))
