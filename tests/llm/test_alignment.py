"""Token alignment against a plain version that compares every token with every other one."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tollgate.llm.alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
# Made up for the test: mixed scripts, odd white space, special tokens' strings, a literal piece marker.
TEXTS = [
    "The unbelievable tokenizers' ends don't meet.", "The unbelievable tokenizers' ends don't meet.", None, "", " ", "a▁b", "<|endoftext|> <s>x</s>",
    "\n\n  Zwölf  Boxkämpfer\tjagen \n Viktor 🙂🙂 你好,世界", "\x00\x01\x7f", "word " * 300 + "x" * 90, "é ﬁ ½ ²",
]


def tokens(text):
    """(id, start, end) of each token, both ways; none where the bytes differ from the text's."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    sides = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids], []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        sides[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return [], []
    out = []
    for side in sides:
        at, spans = 0, []
        for i, t in side:
            spans.append((i, at, at := at + len(t)))
        out.append(spans)
    return out


def plain(texts):
    links, rows = [], []
    for text in texts:
        a, b = tokens(text or "")
        links.append(Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e))
        groups, i, j = [], 0, 0
        for end in sorted({e for _, _, e in a} & {f for _, _, f in b}):
            new_i, new_j = (next(k for k, x in enumerate(side) if x[2] == end) + 1 for side in (a, b))
            groups.append("|".join(",".join(str(x[0]) for x in part) for part in (a[i:new_i], b[j:new_j])))
            i, j = new_i, new_j
        rows.append((len(a), len(b), len(groups), links[-1].total(), sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    count = Counter(pair for found in links for pair in found)
    best = {x: max(n for (y, _), n in count.items() if y == x) for x, _ in count}
    sums = [(sum(m for p, m in found.items() if count[p] == best[p[0]]), sum(m * count[p] for p, m in found.items())) for found in links]
    return [(i, *r[:4], *s, r[4]) for i, (r, s) in enumerate(zip(rows, sums))]


@pytest.mark.parametrize("common", [2**16, 40])
def test_alignment_equals_the_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr("tollgate.llm.alignment.COMMON", common)
    made = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    found = align_tokenizers(spark.createDataFrame(made, "doc_id long, text string, codes string"), RANKS, MODEL)
    assert sorted(map(tuple, found.collect())) == plain(TEXTS)


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), RANKS, MODEL).count() == 0
