"""Target shares, tokenizer fertility rules and dated URL lists."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix_sources
from tickerlake.llm import fertility
from tickerlake.llm.mixing import keep_probabilities, mixed, rake, target_shares
from tickerlake.llm.queries import mixed_sources
from tickerlake.llm.tokens import token_counter, tokenizer_path, word_tokenizer
from tickerlake.llm.url_filter import judge_urls

TOKENIZER = tokenizer_path("byte_bpe_50k.json")


def test_raked_shares_are_the_targets():
    tokens = np.random.default_rng(1).uniform(50, 100, (4, 3, 2))
    targets = [np.array(t) for t in ([0.3, 0.3, 0.2, 0.2], [0.4, 0.3, 0.3], [0.55, 0.45])]
    categories = list(np.indices(tokens.shape).reshape(3, -1))
    sample = rake(tokens.ravel(), categories, targets, 0.5).reshape(tokens.shape) * tokens
    assert (sample <= tokens + 1e-9).all()
    for axis, target in enumerate(targets):
        now = sample.sum(axis=tuple(i for i in range(3) if i != axis)) / sample.sum()
        assert np.allclose(now, target, atol=1e-4)


def test_sample_has_the_target_shares(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", "big" if i % 3 else None, 0.5) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_tokens double")
    targets = {"lang": {"en": 0.6, "de": 0.4}}
    sample = mixed(docs, TOKENIZER, targets, keep=0.5)
    assert sample.columns == docs.columns
    share = sample.agg(F.avg((F.col("lang") == "de").cast("int"))).first()[0]
    assert abs(share - 0.4) < 0.04
    assert abs(sample.count() - 3000) < 200
    assert sorted(r.doc_id for r in sample.collect()) == sorted(r.doc_id for r in mixed(docs.repartition(7), TOKENIZER, targets, keep=0.5).collect())
    assert keep_probabilities(docs.limit(0), TOKENIZER).count() == 0


def test_every_category_has_its_own_target(spark):
    # 300 sources of falling size; the smallest are wanted most.
    rows = [(i, "word " * 5, "en", f"s{s}") for i, s in enumerate(s for s in range(300) for _ in range(2 + (s < 250)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {f"s{s}": 1.0 + (s >= 250) for s in range(300)}}
    found = keep_probabilities(docs, TOKENIZER, targets, keep=0.3).select("source", "mix_probability").distinct().collect()
    chances = {r.source: r.mix_probability for r in found}
    assert len(chances) == len(found) == 300
    assert abs(chances["s299"] * 2 / (chances["s0"] * 3) - 2) < 1e-3


def test_texts_without_spaces_count_by_their_tokens(spark):
    # Made-up texts of equal length in tokens, with and without spaces.
    rows = [(i, "天地玄黄宇宙洪荒" * 20 if i % 2 else "天 地 玄 黄 宇 宙 洪 荒 " * 20, "zh" if i % 2 else "xx", "s") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sizes = {r.lang: len(next(word_tokenizer(TOKENIZER).encode([r.text]))) // 4 + 1 for r in docs.limit(2).collect()}
    found = keep_probabilities(docs, TOKENIZER, {"lang": {"zh": 0.5, "xx": 0.5}}, keep=0.4)
    chances = {r.lang: r.mix_probability for r in found.collect()}
    assert abs(chances["zh"] * sizes["zh"] / (chances["xx"] * sizes["xx"]) - 1) < 1e-4


def test_counted_tokens_are_those_of_the_tokenizer():
    # Made-up texts with runs of white space, numbers, marks and special tokens.
    texts = ["", " ", "It's 12 345  o'clock\n\n now...", "天地 玄黄\u2003x\x1cy", "a<|endoftext|> b <|ENDOFTEXT|>", "É\u0301t\u00e9 " * 9 + "\t\n", "=" * 5000 + " " * 5000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        count = token_counter(tokenizer_path(name))
        assert [count(t) for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_a_large_source_is_evened_out(spark, scratch):
    # One source with a third of all texts beside 19 equal ones.
    rows = [(i, "word " * 5, "en", "big" if i % 3 == 0 else f"s{i % 19}") for i in range(5700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for sample in (mixed_sources(spark, scratch), mix_sources(spark, docs, scratch)):
        assert sample.agg(F.avg((F.col("source") == "big").cast("int"))).first()[0] < 0.15


def test_text_counts():
    assert fertility.text_counts("") == (0, 0, 0, 0, 0)
    assert fertility.text_counts("a b c\nx a b c # é\n\n \na b c") == (12, 12, 1, 1, 9)
    assert fertility.text_counts("a a a a") == (4, 4, 0, 0, 4)


def test_unusual_documents_are_rejected(spark):
    usual = "the people of the town went to the market and bought bread for their families every morning "
    texts = [f"{usual * 4}number {i} was quite different from all that came before it" for i in range(60)]
    texts = [" ".join(w + str(i % 7) * (j % 5 == 0) for j, w in enumerate(t.split())) for i, t in enumerate(texts)]
    odd = " ".join(chr(0x12000 + i) * 3 for i in range(80))  # a script that the vocabulary lacks
    rows = [(i, t, "en") for i, t in enumerate([*texts, odd, "too short", None, "same words again " * 40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in fertility.quality_verdicts(docs, tokenizer_path("piece_bpe_32k.model")).collect()}
    assert not got[60].kept and not got[60].base_failed and got[60].fallback_share > 0.5
    assert all(got[i].base_failed and not got[i].kept for i in (61, 62, 63))
    assert sum(got[i].kept or got[i].base_failed for i in range(60)) == 60


def test_urls_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [
        ("bad", "Example.com", day(5), True), ("bad", "example.com", day(9), False), ("bad", "example.com", day(20), True),
        ("bad", "other.org/a", day(1), True), ("bad", "other.org/a", day(1), True), ("ads", None, day(1), True),
    ]
    captures = [
        (1, "http://www.EXAMPLE.com:80/x", day(4)), (2, "http://www.example.com/x", day(5)), (3, "//example.com", day(8)),
        (4, "https://example.com/", day(9)), (5, "https://u@example.com./?q", day(25)), (6, "https://notexample.com/", day(6)),
        (7, "http://other.org/a/b?x", day(2)), (8, "http://other.org/ab", day(2)), (9, None, day(2)), (10, "junk", day(2)),
        (11, "http://example.com/", None), (2, "http://www.example.com/x", day(5)),
    ]
    listed = spark.createDataFrame(entries, "list_name string, pattern string, changed_at timestamp, listed boolean")
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("pattern", F.lit(1))
    got = judge_urls(pages, listed).collect()
    assert sorted(r.page_id for r in got if r.blocked) == [2, 2, 3, 5, 7]
    assert len(got) == len(captures)
    assert {tuple(r.blocked_by) for r in got if r.page_id == 7} == {("bad: other.org/a",)}
    assert not any(r.blocked for r in judge_urls(pages, listed.limit(0)).collect())


def test_case_counts_in_paths_only(spark):
    when = datetime(2025, 1, 1)
    listed = spark.createDataFrame([("bad", " Example.com/Promo", when, True)], "list_name string, pattern string, changed_at timestamp, listed boolean")
    urls = ["http://example.com/Promo/x", "http://EXAMPLE.com/Promo", "http://example.com/promo/x", "http://example.com/"]
    pages = spark.createDataFrame([(u, when) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in judge_urls(pages, listed).collect()} == dict(zip(urls, [True, True, False, False]))


def test_categories_without_a_target_keep_their_share():
    tokens = np.array([60.0, 20.0, 20.0])
    assert np.allclose(target_shares(["en", "de", "fr"], tokens, {"en": 1, "fr": 1}, 0.5), [0.4, 0.2, 0.4])
    assert np.allclose(target_shares(["en", "de", "fr"], tokens, {"en": 1, "fr": 0}, 0.5), [0.8, 0.2, 0.0])
