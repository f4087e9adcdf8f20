"""Token counts, packing, scores and languages against the plain libraries, brute force and held-out labels."""

import collections
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import chains, language, ngrams, packing, quality, token_counts

# Made up: empty and odd texts, special strings of the tokenizers, rare white space, one very long word.
ODD = ["", None, " a", "a  ", " ", "x y ▁ z", "ﬁ a b\tc \n d", "<s> a </s>", "日本 語 é", "a  b   c", " \n ", "a\x00b", "x<|endoftext|> y", "don't  stop\t\n it's", "\x85 a \x1c b", "y" * 4000, "a b", "a b"]


def small(text: str | None) -> list[str | None]:
    """Words in small letters (A-Z only) and the end of the text."""
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    odd = spark.createDataFrame(list(enumerate(ODD, -100)), "doc_id long, text string")
    return odd.unionByName(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")).withColumn("id", F.lit("clash")).persist()


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    for r in docs.collect():
        n = len(model.encode(r.text or ""))
        assert (got[r.doc_id].n_bytes, got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (len((r.text or "").encode()), n, n > 4096)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_packed_ids_are_whole_and_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in packing.pack_documents(docs, path, length=512, windows=8).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        mine = sorted(pieces[r.doc_id], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in mine) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in mine] == [0, *itertools.accumulate(p.length for p in mine)][:-1]
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        ends = list(itertools.accumulate(p.length for p in held))
        assert [p.offset for p in held] == [0, *ends[:-1]] and ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0


@pytest.mark.parametrize("steps", [2, 3, 48])
def test_chain_marginals_equal_all_paths(steps, monkeypatch):
    monkeypatch.setattr(chains, "STEPS", steps)
    rng = np.random.default_rng(1)
    scores, moves, before = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 5, 5, 9])
    found, pairs = chains.marginals(scores, before, moves, pairs=True)
    want, want_pairs = np.zeros_like(scores), np.zeros((3, 3))
    for a, b in itertools.pairwise(before):
        paths = list(itertools.product(range(3), repeat=b - a + 1)) if b > a else []
        weights = [math.exp(sum(scores[a + i, p[i + 1]] + moves[p[i], p[i + 1]] for i in range(b - a))) for p in paths]
        for p, w in zip(paths, weights, strict=True):
            for i in range(b - a):
                want[a + i, p[i + 1]] += w / sum(weights)
                want_pairs[p[i], p[i + 1]] += w / sum(weights)
    assert np.allclose(found, want) and np.allclose(pairs, want_pairs)


@pytest.mark.parametrize("merge_at", [2_000_000, 500])
def test_trigram_scores_equal_a_plain_model(docs, merge_at, monkeypatch):
    monkeypatch.setattr(ngrams, "_MERGE_AT", merge_at)
    rows = docs.select("doc_id", "text").collect()
    train = [small(r.text) for r in rows if r.doc_id % 3]
    runs = lambda t: zip([None, None, *t], [None, *t], t, strict=False)
    uses, triples = collections.Counter(itertools.chain(*train)), collections.Counter(x for t in train for x in runs(t))
    pairs = collections.Counter((v, w) for _, v, w in triples)
    words = collections.Counter(w for _, w in pairs)

    def follow(counts):
        """For each context the sum of its counts, and how many have count 1, 2 and more."""
        found = collections.defaultdict(lambda: np.zeros(4))
        for (*before, _), n in counts.items():
            found[tuple(before)] += [n, n == 1, n == 2, n > 2]
        return dict(found)

    after_two, after_one = follow(triples), follow(pairs)
    of_triples, of_pairs, of_words = (ngrams._discounts(np.array([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)], float)) for c in (triples, pairs, words))
    cut = lambda n, d: n - d[min(n, 3) - 1] if n else 0.0
    held = sum(of_words[min(n, 3) - 1] for n in words.values())

    def p(u, v, w):
        chance = (cut(words[w], of_words) + held / (len(uses) + 1)) / len(pairs)
        for known, n, d in ((after_one.get((v,)), pairs[v, w], of_pairs), (after_two.get((u, v)), triples[u, v, w], of_triples)):
            if known is not None:
                chance = (cut(n, d) + known[1:] @ d * chance) / known[0]
        return chance

    for u, v in [(None, None), (None, "the"), next((u, v) for u, v in after_two if after_two[u, v][0] > 2 and v)]:
        assert math.isclose(sum(p(u, v, w) for w in uses) + p(u, v, "never seen"), 1)
    got = {r.doc_id: r for r in ngrams.score_texts(docs, ngrams.train(docs.where("doc_id % 3 != 0"))).collect()}
    n_all = sum(uses.values())
    for r in rows:
        words_of, g = small(r.text), got[r.doc_id]
        base = sum(math.log10((uses[w] + 0.1) / (n_all + 0.1 * (len(uses) + 1))) for w in words_of)
        assert (g.n_tokens, g.n_known, g.train_tokens) == (len(words_of), sum(w in uses for w in words_of), n_all)
        assert math.isclose(g.base_score, base) and math.isclose(g.score, sum(math.log10(p(*x)) for x in runs(words_of)))


def test_a_model_of_no_texts_scores_all_words_alike(docs):
    model = ngrams.train(docs.limit(0))
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in ngrams.score_texts(docs, model).collect())
    assert ngrams.score_texts(docs.limit(0), model).count() == 0


def _made_up(spark):
    """Texts made up of two word lists; bad ones shout or repeat a word."""
    r, words = random.Random(3), {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["kivi", "talo", "joki", "puu"]}
    rows = []
    for i in range(240):
        lang, good = ("xx", "yy")[i % 2], i % 3 > 0
        line = lambda: " ".join(r.choice(words[lang]) for _ in range(9)) + "."
        rows.append((i, "\n".join(line() if good else r.choice([line().upper() + "!!", (r.choice(words[lang]) + " ") * 9]) for _ in range(4)), lang, int(good)))
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "", "xx", None), (902, "12 — !", None, None), (901, "", "xx", None)], "doc_id long, text string, lang string, quality int")


def test_quality_and_language_of_held_out_texts(spark):
    docs = _made_up(spark)
    rows = {r.doc_id: r for r in docs.collect()}
    scores = quality.score_quality(docs, docs.where("doc_id % 4 > 0")).collect()
    assert len(scores) == len(rows) + 1 and all(0 <= s.score <= 1 for s in scores)
    held = [s for s in scores if s.doc_id < 900 and s.doc_id % 4 == 0]
    assert sum((s.score >= 0.3) == rows[s.doc_id].quality for s in held) >= 0.95 * len(held)
    found = {r.doc_id: r for r in language.identify_language(docs, docs.where("doc_id % 4 < 2")).collect()}
    assert all(found[i].lang_pred == rows[i].lang for i in rows if i < 900 and i % 4 > 1)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_words_of_a_mixed_text_get_their_own_language(spark):
    from clicklens.llm.text_arrays import blocks

    sample = _made_up(spark).where("doc_id < 900").orderBy("doc_id").toArrow()
    model = language.fit(["xx", "yy"], np.array([x == "yy" for x in sample["lang"].to_pylist()], int), sample["text"])
    import pyarrow as pa

    (_, _, data, offsets), = blocks(pa.array(["lorem ipsum dolor amet lorem ipsum talo joki puu kivi talo joki"]))
    assert language.word_languages(model, data, offsets)[0].argmax(axis=1).tolist() == [0] * 6 + [1] * 6


def test_without_labels_there_is_a_defined_result(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"), "text", F.lit(None).cast("string").alias("lang"))
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {1.0}
    assert {r.lang_pred for r in language.identify_language(docs, labels).collect()} == {"und"}


def test_filters_keep_whole_rows_by_score(spark):
    docs = _made_up(spark).withColumn("score", F.lit("clash"))
    for least in (0.3, 0.9):
        good = quality.keep_good(docs, docs.where("doc_id % 4 > 0"), least)
        assert good.schema == docs.schema
        want = quality.score_quality(docs, docs.where("doc_id % 4 > 0")).where(F.col("score") >= least)
        assert sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in want.collect())
        known = language.keep_known(docs, docs, least)
        found = language.identify_language(docs, docs).where((F.col("lang_pred") != "und") & (F.col("score") >= least))
        assert sorted(r.doc_id for r in known.collect()) == sorted(r.doc_id for r in found.collect())


@pytest.mark.parametrize("at_once", [1, 2, 5])
def test_line_features_do_not_depend_on_how_many_are_made_at_once(at_once, monkeypatch):
    import pyarrow as pa

    from clicklens.llm.text_arrays import blocks

    (_, _, data, offsets), = blocks(pa.array(["a b b\n\nC, 1", "", None, "\n", "one line", "x\ny y\nz z z\n"]))
    whole = [np.concatenate(part) for part in zip(*quality.line_features(data, offsets), strict=True)]
    monkeypatch.setattr(quality, "LINES_AT_ONCE", at_once)
    parts = [np.concatenate(part) for part in zip(*quality.line_features(data, offsets), strict=True)]
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts, strict=True))


def test_a_long_text_of_short_lines_needs_little_memory():
    import tracemalloc

    import pyarrow as pa

    rng = np.random.default_rng(5)
    model = rng.normal(size=(3 * (len(quality._KINDS) + 6), 2)), rng.normal(size=(2, 2))
    text = "a\n" * 2_000_000
    quality.text_scores(model, pa.array(["a"]))
    tracemalloc.start()
    quality.text_scores(model, pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * len(text)
