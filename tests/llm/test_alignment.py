"""The alignment of two tokenizers against a plain search for shared ends, odd rows included."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.tokens import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test.
TEXTS = [
    "The quick brown fox doesn't jump.", "the  two   spaces\tand\r\n lines \n", "é ﬁ 漢字 🙂🙂 über", "", None, " ", "a▁b",
    "<|endoftext|> <s> </s> <unk>x <0x41>", "a\x00b", "x" * 3000, " " * 700, "#" * 999, " lead and trail ", "　full​width",
    "one two one two " * 300, " " * 60_000 + "far", "The quick brown fox doesn't jump.",
]


def plain_alignment(texts):
    a = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    to_byte = {character: byte for byte, character in enumerate(byte_characters())}

    def of_a(i):
        return bytes(to_byte[c] for c in a.id_to_token(i))

    def of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(tokens):
        at = 0
        return [at := at + len(token) for token in tokens]

    found = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens = [of_a(i) for i in ids_a], [of_b(i) for i in ids_b]
        if not text or any(b"".join(side) != (" " + text).encode() for side in tokens):
            found.append((0, 0, [], ""))
            continue
        ends_a, ends_b = map(ends, tokens)
        groups, links, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:to_a])) + "|" + ",".join(map(str, ids_b[j:to_b])))
            links.append((ids_a[to_a - 1], ids_b[to_b - 1]))
            i, j = to_a, to_b
        found.append((len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


def test_alignment_equals_a_plain_search(spark):
    rows = [(i, text, -i, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", 1, "x"), (0, TEXTS[0], 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, links int, n string").repartition(3)
    plain = plain_alignment([row[1] for row in rows])
    counts = Counter(link for row in plain for link in row[2])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = [
        (row[0], n_a, n_b, len(links), len(links), sum(counts[link] == highest[link[1]] for link in links),
         sum(counts[link] for link in links), digest)
        for row, (n_a, n_b, links, digest) in zip(rows, plain, strict=True)
    ]
    assert sum(row[1] > 0 for row in expected) > 12
    assert sorted(map(tuple, alignment.token_alignment(docs, FOLDER).collect()), key=str) == sorted(expected, key=str)


def test_tables_without_tokens(spark):
    schema = "doc_id bigint, text string"
    assert alignment.token_alignment(spark.createDataFrame([], schema), FOLDER).collect() == []
    (row,) = alignment.token_alignment(spark.createDataFrame([(1, None)], schema), FOLDER).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")
