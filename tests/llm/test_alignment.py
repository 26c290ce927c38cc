"""Alignment of two tokenizers against plain loops over all links, on texts made up here."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ferrox.llm import alignment
from ferrox.llm.encoding import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "One word", "don't stop,  now!\n\nNew line \t tab\r\n", "héllo wörld 日本語テキスト 😀😀 end ", "a▁b c",
         "<|endoftext|> is text, <s> too </s>", "One word", "x" * 90 + " 12345 67,89", "\x00\x85 odd\xa0spaces   é ",
         " leading and trailing  ", "pneumonoultramicroscopic one two one two one two One", "'s 's 'll a 's"]


def tokens(text: str | None, a: Tokenizer, b) -> tuple[list, list] | None:
    """(first byte, end, id) of both tokenizers' tokens."""
    if not text:
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {i: chr(i) for i in plain} | {x: chr(256 + i) for i, x in enumerate(i for i in range(256) if i not in plain)}
    byte = {c: i for i, c in chars.items()}
    ids = a.encode(" " + text, add_special_tokens=False).ids
    parts = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids]
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    found = []
    for side in (parts, pieces):
        if b"".join(x for _, x in side) != (" " + text).encode():
            return None
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        found.append([(end - len(x), end, i) for end, (i, x) in zip(ends, side)])
    return tuple(found)


def expected(texts: list) -> list[tuple]:
    import sentencepiece

    a = Tokenizer.from_file(tokenizer_file(A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    found = [tokens(t, a, b) for t in texts]
    links = [[(i, j) for s, e, i in x[0] for t, f, j in x[1] if s < f and t < e] if x else [] for x in found]
    count = Counter(pair for pairs in links for pair in pairs)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    rows = []
    for i, (x, pairs) in enumerate(zip(found, links)):
        if not x:
            rows.append((i, 0, 0, 0, 0, "", 0, 0))
            continue
        cuts = sorted({e for _, e, _ in x[0]} & {e for _, e, _ in x[1]})
        text = ";".join("|".join(",".join(str(k) for s, e, k in side if start <= s and e <= end) for side in x)
                        for start, end in zip([0, *cuts], cuts))
        rows.append((i, len(x[0]), len(x[1]), len(cuts), len(pairs), hashlib.sha256(text.encode()).hexdigest(),
                     sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs)))
    return rows


def test_alignment(spark):
    random = np.random.default_rng(3)
    texts = TEXTS + ["".join(random.choice(list("ab é.,'\n\t日1"), 40)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = alignment.align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)).collect()
    assert sorted(tuple(r) for r in found) == expected(texts)
    assert alignment.align_tokenizers(docs.where("false"), tokenizer_file(A), tokenizer_file(B)).count() == 0


def test_bitmaps_hold_their_places():
    sets = [np.array([5]), np.arange(4095), np.arange(0, 65536, 2), np.arange(65536), np.array([0, 65535])]
    starts = np.cumsum([0, *map(len, sets[:-1])])
    places, sizes = alignment.members(alignment.bitmaps(np.concatenate(sets), starts))
    assert sizes.tolist() == [len(s) for s in sets]
    assert (places == np.concatenate(sets)).all()
