"""Token alignment against a plain Python version on another tokenizer library. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from payguard.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox", "the  quick\n\nbrown\tfox  ", None, "", " ", "naïve café – 漢字かな 🙂👩‍👩‍👧 ñ", "<|endoftext|> <s> </s> <unk> <0x41>",
    "▁marks ▁▁ here", "nul \x00 byte", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "1234567 3.14, don't we'll", "The quick brown fox",
    "word " * 3000, "漢" * 700, "Zażółć gęślą jaźń", "é combining ​ zero", "مرحبا بالعالم",
]


@pytest.fixture(scope="module")
def files():
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(FOLDER, name), "rb") as file:
            contents.append(file.read())
    return contents


def plain_groups(text, a_tokenizer, b_tokenizer, a_bytes, b_bytes):
    if not text:
        return []
    want = (" " + text).encode()
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    if b"".join(a_bytes[i] for i in a) != want or b"".join(b_bytes[i] for i in b) != want:
        return []

    def ends(ids, spelled):
        at, found = 0, {}
        for k, i in enumerate(ids):
            at += len(spelled[i])
            found[at] = k + 1
        return found

    ends_a, ends_b = ends(a, a_bytes), ends(b, b_bytes)
    groups, x, y = [], 0, 0
    for cut in sorted(ends_a.keys() & ends_b.keys()):
        groups.append((a[x : ends_a[cut]], b[y : ends_b[cut]]))
        x, y = ends_a[cut], ends_b[cut]
    return groups


def test_alignment_matches_plain_python(spark, files):
    a_tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_bytes, b_bytes = alignment.byte_level_tokens(files[0]), alignment.piece_tokens(b_tokenizer)
    groups = [plain_groups(t, a_tokenizer, b_tokenizer, a_bytes, b_bytes) for t in TEXTS]
    assert [bool(g) for g in groups].count(False) == 3  # null, empty, and the text with the marker of a space
    links = [Counter(pair for a, b in g for pair in product(a, b)) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))

    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long")
    rows = {r.id: r for r in alignment.align(docs, *files).collect()}
    assert len(rows) == len(TEXTS)
    for i, (found, linked) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        row = rows[i]
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
        assert (row.n_groups, row.n_links) == (len(found), sum(linked.values()))
        assert row.count_sum == sum(n * counts[pair] for pair, n in linked.items())
        assert row.n_best == sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])

    shown = docs.select("doc_id", alignment.token_groups(docs["text"], *files).alias("groups")).collect()
    assert {r.doc_id: [(g.a, g.b) for g in r.groups] for r in shown} == dict(enumerate(groups))


def test_pairs_beyond_the_broadcast_bound_are_joined_alike(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    sent = alignment.align(docs, *files).collect()
    monkeypatch.setattr(alignment, "SENT_PAIRS", 0)
    assert sorted(alignment.align(docs, *files).collect()) == sorted(sent)


def test_no_rows(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
