"""Text operators on small rows, checked against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payguard.llm import exact_dedup, markov, mixing, near_duplicates, neighbours, pieces, quality_rules, sharding, toxicity
from payguard.llm.fuzzy import FuzzyLexicon
from payguard.llm.main_text import main_text
from payguard.llm.words import shingle_sets, slices, split

SCHEMA = "doc_id long, text string, source string, score string"


def documents(spark, texts, sources=None):
    """Rows with an extra column whose name clashes with an output."""
    return spark.createDataFrame([(i, t, sources[i] if sources else "a", "x") for i, t in enumerate(texts)], SCHEMA)


def ascii_lower(text):
    return (text or "").encode().lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_words_and_shingles_match_plain_python():
    texts = ["One two\tthree", None, "", "  ", "É é A b c d e f", "x" * 3000, "a b c d e a b c d e f", "end "]
    seen = {}
    for _, _, data, offsets in slices(pa.array(texts), size=16):
        words = split(data, offsets)
        for a, b, sets in zip(words.first[:-1], words.first[1:], shingle_sets(words, 5), strict=True):
            found = [words.text(i) for i in range(a, b)]
            seen[len(seen)] = (found, len(sets))
    for i, text in enumerate(texts):
        want = ascii_lower(text).split()
        assert seen[i][0] == want
        assert seen[i][1] == len({tuple(want[k : k + 5]) for k in range(max(1, len(want) - 4))} if want else ())


def test_exact_groups(spark):
    texts = ["Same", "sAME", None, "", "É", "é", "same", "other"]
    rows = exact_dedup.exact_groups(documents(spark, texts), keep="largest").collect()
    by_text = {}
    for i, text in enumerate(texts):
        by_text.setdefault(ascii_lower(text), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = by_text[ascii_lower(texts[row.id])]
        assert (row.keep_id, row.copies, row.kept) == (max(group), len(group), row.id == max(group))
        assert bytes(row.digest) == hashlib.sha256(ascii_lower(texts[row.id])).digest()
    assert exact_dedup.exact_groups(documents(spark, texts).limit(0)).count() == 0


def test_mix_reaches_targets_and_limits(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10), ("c", 0)], "source string, size long")
    found = {r.source: r for r in mixing.source_targets(sizes).collect()}
    assert found["a"].target == 300 and found["c"].target == 0
    assert sum(r.target for r in found.values()) == pytest.approx(1110)
    assert all(r.rate <= 3 for r in found.values())
    draw = random.Random(5)
    lengths = [int(3 * 2 ** draw.uniform(0, 9)) for _ in range(50)] + [int(3 * 2 ** draw.uniform(0, 9)) for _ in range(400)]
    docs = documents(spark, ["w " * n for n in lengths] + [None, "x", "x"], ["a"] * 50 + ["b"] * 400 + [None, "c", "c"])
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes)
    mixed = mixing.mix(docs, mixing.draws(sizes, targets))
    assert mixed.columns == docs.columns
    words = {r.source: r.words for r in mixing.document_sizes(mixed).groupBy("source").agg(F.sum("size").alias("words")).collect()}
    for row in targets.where("source in ('a', 'b')").collect():
        assert words[row.source] == pytest.approx(row.target, rel=0.1)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    empty = docs.limit(0)
    none = mixing.document_sizes(empty)
    assert mixing.mix(empty, mixing.draws(none, mixing.source_targets(none))).count() == 0


def test_shards_are_even_and_carry_the_mixture(spark):
    sources = [["a", "b", None][(i % 10 > 5) + (i % 10 > 8)] for i in range(600)]
    rows = sharding.interleaved_shards(documents(spark, ["text"] * 600, sources), shards=7).collect()
    assert len({r.id for r in rows}) == 600
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert len(own) in (85, 86) and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "a" for r in own) - 0.6 * len(own)) <= 2


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "one", "One", "a b c"]
    for _ in range(12):
        base = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([6, 40, 90]))]
        for _ in range(draw.choice([1, 6, 40])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = ascii_lower(text).split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = {r.id: (r.size, r.component) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_fuzzy_lexicon_matches_edit_distance():
    terms, draw = ["badword", "nasty", "bad", "stem*"], random.Random(1)
    words = ["badwrd", "badword", "nastyy", "bda", "bad", "stemming", "stem", "ste", "", "xnasty"]
    words += ["".join(draw.choice("nastybd") for _ in range(draw.randrange(3, 8))) for _ in range(300)]
    data, ends = np.frombuffer("".join(words).encode(), np.uint8), np.cumsum([len(w) for w in words])
    term, distance = FuzzyLexicon(terms).match(data, ends - [len(w) for w in words], ends)
    for word, t, d in zip(words, term, distance, strict=True):
        near = min([(edits(word, x), i) for i, x in enumerate(terms[:3]) if edits(word, x) <= (len(x) >= 5)] + [(0, 3)] * word.startswith("stem"), default=(0, -1))
        assert (int(d), int(t)) == near or (int(d) == near[0] and t >= 0), word


def test_toxicity_on_unseen_texts(spark):
    draw = random.Random(5)
    plain = [f"word{i}" for i in range(60)]

    def text(toxic):
        words = draw.choices(plain, k=30)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(30), draw.choice(["dreadfulo", "nastiness"]))
        return " ".join(words)

    rows = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(240)] + [(None, 1), ("", 0)], "text string, label int")
    model = toxicity.fit_toxicity(rows)
    tests = [text(1), text(0), "dreadfuo word1 nastines word2", "", None]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in tests], "text string").select(model.score(F.col("text"))).collect()]
    assert min(scores[0], scores[2]) > 0.5 and max(scores[1], scores[3], scores[4]) < 0.5


def test_misspelled_words_of_a_stem_count_as_toxic(spark):
    draw = random.Random(6)
    plain, toxic = [f"word{i}" for i in range(60)], ["dreadfulo", "dreadfula", "dreadfuli"]
    rows = [(" ".join(draw.choices(plain, k=30) + draw.choices(toxic, k=3 * (i % 4 == 0)) + draw.choices(plain, k=5)), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert any(t.endswith("*") for t in model.terms)
    tests = ["word1 dreedfulo word2 draadfuli word3", "word1 word2 word3"]  # misspelled for the test
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in tests], "text string").select(model.score(F.col("text"))).collect()]
    assert scores[0] > 0.5 > scores[1]


def test_quality_rules_on_unseen_texts(spark):
    good = ["Some plain words make a line of text here. " * (1 + i % 5) for i in range(60)]
    poor = ["Some### words*** with%%% signs&&& " * (1 + i % 5) for i in range(60)]
    docs = documents(spark, good + poor + ["", None])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "id long, label int")
    scores = {r.id: r.score for r in quality_rules.score_quality(docs, labels).collect()}
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.7) == (i < 60) for i in range(0, 120, 3))


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n words of the text.<br><p>To.</p><script>x()</script>"
        "<div id=comments><p>Nice article, thank you very much indeed!</p></div></article><footer>&copy; me</footer>"
    )
    assert main_text(page) == "Head & line\n\nFirst bold words of the text.\n\nTo."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


def test_pieces_round_trip():
    model = pieces.PieceModel(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    texts = pa.array(["Hello  world \n x", "", None, " ", "a ▁b▁ 𝄞 日本", "  lead", "trail  ", "long" * 500])
    assert model.decode(model.encode(texts)).equals(texts)
    assert model.decode(model.encode(texts.slice(2, 3))).equals(texts.slice(2, 3))


def test_pieces_of_many_new_words_take_little_memory():
    content = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = np.random.default_rng(6).integers(97, 123, (80, 1500, 9), dtype=np.uint8)
    letters[:, :, 8] = 32
    texts = pa.array([text.tobytes().decode() for text in letters])
    model = pieces.PieceModel(content)
    model.encode(texts[:1])
    tracemalloc.start()
    sizes = [len(ids) for ids in model.encoded(texts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 80 and len(sizes) > 1
    assert peak < 60e6


def test_pieces_do_not_depend_on_the_batch():
    content = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = pa.array([letter * n + " " + letter * (n + 7) for letter in "aelnorst" for n in range(2, 60)])
    together = pieces.PieceModel(content).encode(texts)
    alone = [pieces.PieceModel(content).encode(texts.slice(k, 58)) for k in range(0, len(texts), 58)]
    assert together.equals(pa.concat_arrays(alone))


@pytest.mark.parametrize("step", [np.random.default_rng(1).dirichlet(np.ones(3), 3), np.full((3, 3), 1 / 3)], ids=["any", "singular"])
def test_forward_recursion_matches_plain_sum(step):
    random_ = np.random.default_rng(2)
    emit = random_.dirichlet(np.ones(9), 3).T
    model = markov.HiddenMarkov(random_.dirichlet(np.ones(3)), step, emit)
    counts = np.array([1, 200, 64, 65])
    classes = random_.integers(0, 9, counts.sum())
    for at, n, got in zip(np.cumsum(counts) - counts, counts, model.log10(classes, counts), strict=True):
        state, total = model.first, 0.0
        for t in range(n):
            state = (state if t == 0 else state @ step) * emit[classes[at + t]]
            total, state = total + np.log10(state.sum()), state / state.sum()
        assert got == pytest.approx(total)


def test_likelihoods_learn_the_corpus(spark):
    docs = documents(spark, ["the cat sat on the mat"] * 30 + ["le chat est sur la table"] * 30 + ["", None, "unknown words only"])
    rows = {r.id: r for r in markov.score(docs, docs.where("doc_id < 60")).collect()}
    assert rows[0].n_tokens == 7 and rows[0].n_known == 7 and rows[0].score > rows[0].base_score
    times = Counter(t for r in docs.where("doc_id < 60").collect() for t in [*r.text.split(), None])
    every = sum(times.values())
    for i, text in ((0, "the cat sat on the mat"), (60, ""), (62, "unknown words only")):
        base = sum(np.log10((times[t] + 1) / (every + len(times) + 1)) for t in [*text.split(), None])
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == every
    assert rows[60].n_tokens == rows[61].n_tokens == 1 and rows[62].n_known == 1 and np.isfinite(rows[62].score)


def test_rare_words_have_chances_of_their_own_in_each_state(spark):
    """Two rare words with equal counts and last letters: the one that belongs to the topic of a text is likelier there."""
    draw = random.Random(7)
    many = [f"filler{i}" for i in range(markov.FREQUENT)]
    texts = [" ".join(2 * many[i : i + 100]) for i in range(0, len(many), 100)]
    for topic in "ab":
        for i in range(300):
            common = [f"{topic}{draw.randrange(8)}" for _ in range(40)]
            texts.append(" ".join([*common[:20], f"rare{topic}{i}x", *common[20:]]))
    tests = [f"{' '.join('a1 a2 a3 a4 a5'.split() * 3)} rare{topic}7x a6 a7 a1 a2" for topic in "ab"]
    rows = {r.id: r for r in markov.score(documents(spark, tests), documents(spark, texts)).collect()}
    assert rows[0].n_known == rows[1].n_known == rows[0].n_tokens
    assert rows[0].base_score == pytest.approx(rows[1].base_score) and rows[0].score > rows[1].score + 0.1


def test_blocks_of_texts_are_split_in_little_memory():
    texts = pa.array([f"word{i} " * 5000 for i in range(130)])
    tracemalloc.start()
    blocks = list(markov._blocks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row for row, *_ in blocks] == [0, blocks[0][3].size]
    assert all((counts == 5001).all() and len(hashes) == len(last) == counts.sum() for _, hashes, last, counts in blocks)
    assert peak < 100e6


def test_tokens_of_a_block_take_few_bytes():
    draw = np.random.default_rng(3)
    hashes = np.where(draw.random(200_000) < 0.8, draw.zipf(1.3, 200_000) % 5000, draw.integers(5000, 60_000, 200_000)).astype(np.uint64)
    counts = np.bincount(hashes[hashes < 5000].astype(int), minlength=5000)
    order = draw.permutation(5000)  # places in the vocabulary say nothing of frequency
    places = np.concatenate([order, np.zeros(55_000, int)])
    classes = np.where(hashes < 5000, 256 + places[hashes.astype(int)], hashes.astype(int) % 256)
    codes = markov.TokenCodes(np.argsort(-counts[np.argsort(order)], kind="stable"))
    packed, kinds, rare = codes.pack(hashes, classes)
    found = codes.unpack(packed, len(hashes))
    seldom = classes < 256
    assert (found[~seldom] == classes[~seldom] - 256).all()
    assert (rare[-1 - found[seldom]] == hashes[seldom]).all() and (kinds[-1 - found[seldom]] == classes[seldom]).all()
    assert len(set(rare.tolist())) == len(rare)
    _, plain = np.unique(hashes, return_inverse=True)
    assert len(packed) < 0.75 * len(pa.compress(plain.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "lz4", asbytes=True))
    assert codes.unpack(codes.pack(hashes[:0], classes[:0])[0], 0).size == 0


def test_long_blocks_are_scored_in_runs_of_whole_texts(spark):
    assert list(markov._runs(np.array([5, markov.TOGETHER, 2, 3, markov.TOGETHER + 1]))) == [
        (0, 1, 0, 5), (1, 2, 5, markov.TOGETHER + 5), (2, 4, markov.TOGETHER + 5, markov.TOGETHER + 10), (4, 5, markov.TOGETHER + 10, 2 * markov.TOGETHER + 11),
    ]
    texts = ["a bb ccc " * 2000, "one two three four " * 1500] * 20
    docs = documents(spark, texts).coalesce(1)
    rows = markov.score(docs, docs).collect()
    assert sorted(r.id for r in rows) == list(range(40)) and all(r.n_tokens == 6001 == r.n_known for r in rows)
    for k in range(2):
        assert len({round(r.score, 6) for r in rows if r.id % 2 == k}) == 1
    assert len({round(r.score, 6) for r in rows}) == 2


def test_nearest_vectors_against_all_pairs(spark):
    vectors = np.random.default_rng(4).normal(size=(800, 16))
    vectors[100:140] = vectors[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 800, 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        best = np.lexsort((np.arange(800), -near))[:5]
        own = sorted((r["rank"], r.id) for r in rows if r.query_id == query)
        assert [r for r, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(best.tolist()))
    assert hits >= 0.9 * 80


def test_nearest_vectors_sends_no_queries_through_the_driver(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0"))
    assert len(found.collect()) == 15
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
